"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from flagfall.schemas import RAW_SCHEMA
from flagfall.sources.filesystem import escape_glob

# By default Spark ignores files over a week older than the latest one it has seen, which would skip backfills.
_MAX_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def watch_files(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that recursively discovers files of any age and fails on corrupt or missing files."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        ignoreCorruptFiles=False,
        ignoreMissingFiles=False,
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_raw_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of raw trips from the Parquet files in `source_dir`."""
    return (
        watch_files(spark, files_per_batch)
        .schema(RAW_SCHEMA)
        .parquet(escape_glob(source_dir))
    )


def start_writer(
    writer: DataStreamWriter, root: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `root`, alongside its output tables.

    With `trigger_interval` (such as '5 minutes') it keeps running; otherwise it processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{root}/_stream")
        .trigger(**trigger)
        .start()
    )


def start_stream(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that passes each micro-batch to `handle_batch`. See `start_writer`.

    Trips are partially aggregated map-side, so state size depends on key cardinality rather than
    cluster size. `state_partitions` sets the number of state store partitions.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    # A query copies the session config when it starts, so the original value can be restored immediately.
    conf = df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        return start_writer(writer, root, trigger_interval)
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
