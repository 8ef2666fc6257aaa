"""Streaming queries must match their batch equivalents across micro-batches, restarts and replays."""

import os
from datetime import date, datetime
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from flagfall.incremental.split import QUARANTINED, VALID, StoredSplit
from flagfall.operators import marts
from flagfall.operators.staging import quarantined_trips, valid_trips
from flagfall.plans.warehouse import Warehouse
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.tables import TableSet
from flagfall.streaming import live_tables
from flagfall.streaming.load import start_file_load, start_validity_split
from flagfall.streaming.runner import read_raw_stream
from tests.compare import collect_rows
from tests.tables import (
    LOADED_AT,
    RUN_DATE,
    fact_frame,
    lookups,
    new_layout,
    old_layout,
    raw_frame,
    to_raw_arrow_table,
    staged_frame,
    trip,
    write_file,
    zone_frame,
)

# The second trip falls in a DST gap in the session time zone. The last batch arrives years late.
BATCHES = [
    [
        trip("2026-10-31 23:59:59"),
        trip("2024-03-10 02:30:00", pu=4),
        trip("2090-01-01"),
    ],
    [
        trip(dropoff=None),
        trip(dropoff=-1),
        trip("2024-03-10 02:00:00", 60, pu=4, vendorid=2, total_amount=None),
    ],
    [
        trip("2024-03-10 02:59:59", pu=4),
        trip("2020-01-01", vendorid=None, total_amount=None),
    ],
]
ALL_TRIPS = [row for batch in BATCHES for row in batch]


@pytest.fixture
def arrive(tmp_path):
    file_ids = count()
    return lambda trips: write_file(
        tmp_path / "inbox" / f"{next(file_ids)}.parquet", to_raw_arrow_table(trips)
    )


@pytest.fixture
def stream(spark, tmp_path):
    return lambda: read_raw_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def table(spark, tmp_path):
    return live_tables.LiveTable(spark, str(tmp_path / "table"))


def run_and_fail_after_publishing(start_query):
    """Fail the query after a batch is published but before its checkpoint commit, forcing a replay on restart."""
    original_publish = TableSet.publish

    def publish_then_fail(tables, **metadata):
        original_publish(tables, **metadata)
        raise InterruptedError

    with patch.object(TableSet, "publish", publish_then_fail), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()


@pytest.fixture
def stream_everything(arrive, stream):
    def process_all_batches(start_query):
        arrive(BATCHES[0])
        start_query(stream()).awaitTermination()
        arrive(BATCHES[1])
        run_and_fail_after_publishing(lambda: start_query(stream()))
        arrive(BATCHES[2])
        start_query(stream()).awaitTermination()

    return process_all_batches


def test_validity_split_matches_batch(spark, tmp_path, arrive, stream):
    split = StoredSplit(spark, str(tmp_path / "split"))
    for batch_id, batch in enumerate(BATCHES):
        arrive(batch)
        start_validity_split(stream(), split, RUN_DATE).awaitTermination()
        if batch_id == 1:
            # Simulate a crash between the write and the checkpoint commit, so that Spark replays the batch.
            (tmp_path / "split/_stream/commits/1").unlink()
            (tmp_path / "split/_stream/commits/.1.crc").unlink(missing_ok=True)
    staged_df = staged_frame(spark, ALL_TRIPS)
    assert collect_rows(split.read(VALID)) == collect_rows(
        valid_trips(staged_df, RUN_DATE)
    )
    assert collect_rows(split.read(QUARANTINED)) == collect_rows(
        quarantined_trips(staged_df, RUN_DATE)
    )


def test_streaming_split_can_advance_to_later_run_date(spark, tmp_path, arrive, stream):
    split = StoredSplit(spark, str(tmp_path / "split"))
    later_run_date = date(2027, 1, 1)
    trips = [trip(), trip("2026-12-01"), trip("2090-01-01")]
    arrive(trips)
    start_validity_split(stream(), split, RUN_DATE).awaitTermination()
    assert split.requalify(later_run_date).count() == 1
    arrive(trips)
    start_validity_split(stream(), split, later_run_date).awaitTermination()
    assert collect_rows(split.read(VALID)) == collect_rows(
        staged_frame(spark, trips[:2] * 2)
    )
    assert collect_rows(split.read(QUARANTINED)) == collect_rows(
        staged_frame(spark, trips[2:] * 2)
    )


def test_revenue_mart_matches_batch(spark, table, stream_everything):
    stream_everything(
        lambda trips: live_tables.start_revenue_mart(
            trips, zone_frame(spark), RUN_DATE, table
        )
    )
    assert collect_rows(table.read()) == collect_rows(
        marts.revenue_by_borough_hour(fact_frame(spark, ALL_TRIPS))
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_vendor_mart_matches_batch(spark, table, stream_everything):
    vendors = lookups(spark).vendors
    stream_everything(
        lambda trips: live_tables.start_vendor_mart(
            trips, zone_frame(spark), vendors, RUN_DATE, table
        )
    )
    expected_df = marts.vendor_performance(fact_frame(spark, ALL_TRIPS), vendors)
    assert collect_rows(table.read().drop("trip_count")) == collect_rows(expected_df)


def test_late_trips_update_their_event_time_window(spark, table, stream_everything):
    stream_everything(
        lambda trips: live_tables.start_demand_windows(
            trips, zone_frame(spark), RUN_DATE, table
        )
    )
    assert sorted(table.read().collect()) == [
        ("Harbour", datetime(2020, 1, 1, 0), datetime(2020, 1, 1, 1), 1, None),
        ("Harbour", datetime(2026, 10, 31, 23), datetime(2026, 11, 1), 1, 12.0),
        ("Hills", datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3), 3, 24.0),
    ]


def test_late_trip_rewrites_only_its_month_partition(spark, table, arrive, stream):
    def ingest_and_list_files(trips):
        arrive(trips)
        live_tables.start_demand_windows(
            stream(), zone_frame(spark), RUN_DATE, table
        ).awaitTermination()
        return set(table.read().inputFiles())

    changed_files = ingest_and_list_files(ALL_TRIPS) ^ ingest_and_list_files(
        [trip("2024-03-31 23:00:00")]
    )
    assert (
        changed_files
        and all("month=2024-03-01" in path for path in changed_files)
        and table.read().count() == 4
    )


def test_quarantine_alerts_are_raised_and_cleared(table, arrive, stream):
    def ingest_and_collect_alerts(trips):
        arrive(trips)
        live_tables.start_quarantine_alerts(
            stream(), RUN_DATE, table
        ).awaitTermination()
        return table.read().drop("source_file").collect()

    valid_trip = trip(vendorid=None)
    invalid_trip = trip(dropoff=-1, vendorid=None)
    assert ingest_and_collect_alerts([invalid_trip, valid_trip, valid_trip]) == []
    assert ingest_and_collect_alerts([invalid_trip]) == [(None, 4, 2, 0.5)]
    assert ingest_and_collect_alerts([valid_trip] * 96) == []


def test_landed_files_load_exactly_once_regardless_of_age_or_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "our warehouse"))
    landing_dir = tmp_path / "our warehouse/landing/raw"

    def start_query():
        return start_file_load(warehouse.landing, warehouse.raw, now=lambda: LOADED_AT)

    start_query().awaitTermination()
    write_file(landing_dir / "by batch.parquet", new_layout([trip()]))
    warehouse.raw.load_new_files(warehouse.landing, LOADED_AT)
    for part_file in ("a.parquet", "b.parquet"):
        write_file(
            landing_dir / "2026/süd 50%+.parquet" / part_file, new_layout([trip()])
        )
    run_and_fail_after_publishing(start_query)
    write_file(landing_dir / "backfill.parquet", old_layout([trip()] * 3))
    os.utime(landing_dir / "backfill.parquet", (1, 1))
    start_query().awaitTermination()

    expected = {
        ("raw/by batch.parquet",): 1,
        ("raw/2026/süd 50%+.parquet",): 2,
        ("raw/backfill.parquet",): 3,
    }
    assert collect_rows(warehouse.raw.rows(), "_source_file") == expected
    assert collect_rows(warehouse.raw.history(), "source_file") == dict.fromkeys(
        expected, 1
    )


def test_partially_landed_month_loads_only_after_successful_retry(spark):
    warehouse = Warehouse.scratch(spark)
    original_move = FileSystem.move_into_place
    source_df = raw_frame(spark, [trip()] * 4).repartition(4)

    def move_one_part_then_fail(fs, temp_path, target_path):
        part_file = next(fs.entries(temp_path)).name
        original_move(fs, f"{temp_path}/{part_file}", f"{target_path}/{part_file}")
        raise InterruptedError

    def ingest_and_count_rows():
        start_file_load(warehouse.landing, warehouse.raw).awaitTermination()
        return warehouse.raw.rows().count()

    with patch.object(
        FileSystem, "move_into_place", move_one_part_then_fail
    ), pytest.raises(InterruptedError):
        warehouse.landing.land(source_df, "raw/month.parquet")
    assert ingest_and_count_rows() == 0
    warehouse.landing.land(source_df, "raw/month.parquet")
    assert (ingest_and_count_rows(), ingest_and_count_rows()) == (4, 4)
