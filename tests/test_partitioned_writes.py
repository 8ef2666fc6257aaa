"""Partitioned writes of trips must not buffer a task's rows in memory or spill them to disk."""

import json

import pytest

from flagfall.cli import all_queries
from flagfall.cluster import MAX_OPEN_FILES, OPEN_FILES_SETTING, allow_unsorted_writes
from flagfall.incremental.split import QUARANTINED, VALID, StoredSplit
from flagfall.plans.warehouse import Warehouse
from flagfall.sources.tables import TableSet
from flagfall.streaming.load import start_validity_split
from flagfall.streaming.runner import read_raw_stream
from tests.compare import collect_rows
from tests.tables import RUN_DATE, lookups, to_raw_arrow_table, trip, write_file

WRITE_QUERIES = [
    "backfill_months",
    "select_file_month",
    "incremental_fact_refresh",
    "load_new_files",
    "replace_revised_months",
    "requalify_quarantine",
    "views_follow_loads",
    "warehouse_catch_up",
    "fact_trips",
    "warehouse_build",
]


@pytest.fixture
def sorting_writers(spark, tmp_path_factory):
    """Yield a function that counts the tasks in Spark's event log that buffered rows between scan and write."""
    log_dir = tmp_path_factory.mktemp("events")
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "writes",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )

    def count_sorting_tasks() -> int:
        sc.listenerBus().waitUntilEmpty()
        lines = (log_dir / "writes.inprogress").read_bytes().splitlines()
        tasks = [
            json.loads(line)
            for line in lines
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
        task_metrics = [
            {metric.get("Name") for metric in task["Task Info"]["Accumulables"]}
            for task in tasks
        ]
        read_write_metrics = {
            "internal.metrics.input.recordsRead",
            "internal.metrics.output.recordsWritten",
        }
        writer_metrics = [
            names for names in task_metrics if read_write_metrics <= names
        ]
        assert writer_metrics
        return sum("peak memory" in names for names in writer_metrics)

    spark.conf.unset(OPEN_FILES_SETTING)
    listener.start()
    sc.addSparkListener(listener)
    yield count_sorting_tasks
    sc.removeSparkListener(listener)
    listener.stop()


@pytest.fixture
def inbox(tmp_path):
    write_file(
        tmp_path / "inbox" / "trips.parquet",
        to_raw_arrow_table([trip(), trip("2090-01-01"), trip()]),
    )
    return str(tmp_path / "inbox")


def test_allow_unsorted_writes_preserves_existing_open_files_limit(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 0)
    allow_unsorted_writes(session)
    assert session.conf.get(OPEN_FILES_SETTING) == "0"


def test_streaming_split_writes_without_sorting(
    spark, tmp_path, inbox, sorting_writers
):
    split = StoredSplit(spark, str(tmp_path / "split"))
    start_validity_split(
        read_raw_stream(spark, inbox), split, RUN_DATE
    ).awaitTermination()
    assert (split.read(VALID).count(), split.read(QUARANTINED).count()) == (2, 1)
    assert sorting_writers() == 0


def test_writes_all_rows_when_partitions_exceed_open_files_limit(spark, tmp_path):
    n_partitions = MAX_OPEN_FILES + 5
    df = spark.range(0, 2 * n_partitions, numPartitions=1).selectExpr(
        "id", f"id % {n_partitions} AS part"
    )
    assert collect_rows(
        TableSet(spark, str(tmp_path)).replace("numbers", df, ["part"])
    ) == collect_rows(df)


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_query_writes_trips_without_sorting(spark, awkward_dir, sorting_writers, name):
    all_queries()[name](spark, awkward_dir)
    assert sorting_writers() == 0


def test_gated_build_writes_fact_table_without_sorting(spark, inbox, sorting_writers):
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(inbox)
    assert not warehouse.build(lookups(spark), RUN_DATE).skipped_tables
    assert sorting_writers() == 0


def test_adopted_trips_are_partitioned_without_sorting(spark, inbox, sorting_writers):
    raw = Warehouse.scratch(spark).raw
    raw.adopt(inbox)
    original_rows = collect_rows(raw.rows())
    raw.lay_out()
    assert collect_rows(raw.rows()) == original_rows
    assert sorting_writers() == 0
