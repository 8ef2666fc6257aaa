import json
import os

import pytest
from pyspark.sql import SparkSession

from flagfall.dataset import RUN_DATE_ENV_VAR
from tests.tables import RUN_DATE, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight-saving time zone to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Toronto")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # The tests run thousands of tiny jobs, and these settings reduce the per-job overhead.
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def fixed_run_date(monkeypatch):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, RUN_DATE.isoformat())


def exported_tables_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return exported_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return exported_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def every_dir(small_dir, awkward_dir, empty_dir):
    return small_dir, awkward_dir, empty_dir


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_setting(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Yield a function that uses Spark's event log to count the rows read from files since its last call."""
    log_dir = tmp_path_factory.mktemp("events")
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "reads",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )

    def count_rows_read() -> int:
        context.listenerBus().waitUntilEmpty()
        tasks = [
            json.loads(line)
            for line in event_log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in tasks
            if "Task Metrics" in task
        )

    listener.start()
    context.addSparkListener(listener)
    with (log_dir / "reads.inprogress").open("rb") as event_log:
        yield count_rows_read
    context.removeSparkListener(listener)
    listener.stop()
