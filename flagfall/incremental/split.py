"""Persisted valid and quarantined trip tables, appended in batches and revalidated as the run date advances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flagfall.cluster import allow_unsorted_writes, create_local_df
from flagfall.functions.validity import verdict
from flagfall.sources.filesystem import FileSystem, escape_glob
from flagfall.sources.tables import TableSet

VALID = "valid"
QUARANTINED = "quarantined"

_STORED = "trips"
_STREAMED = "streamed"
_PARTITIONS = ("side", "judged_on")


class StoredSplit:
    """Valid and quarantined trips under `root`, partitioned by validation status (`side`) and run date (`judged_on`).

    Streaming appends use Spark's file sink, whose metadata log provides exactly-once semantics. Batch writes
    are published together with the run date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)

    def read(self, side: str) -> DataFrame:
        return self._read(self._tables(), side)

    def start(self, staged: DataFrame, run_date: date) -> None:
        """Initialize a new split, storing valid and quarantined trips in a single write."""
        tables = self._tables()
        if tables.version:
            raise ValueError(f"The split at {self.root} already has content.")
        tables.replace(_STORED, _classify_trips(staged, run_date), _PARTITIONS)
        tables.publish(run_date=run_date.isoformat())

    def appender(self, staged_stream: DataFrame, run_date: date) -> DataStreamWriter:
        """Return a stream writer that routes trips to the valid or quarantined partition.

        All micro-batches share one run date. Use `requalify` to advance it.
        """
        stored_date = self._tables().notes.get("run_date")
        if stored_date is None:
            self.start(create_local_df(self.spark, [], staged_stream.schema), run_date)
        elif stored_date != run_date.isoformat():
            raise ValueError(
                f"The split was made for {stored_date}; requalify it before using {run_date}."
            )
        allow_unsorted_writes(staged_stream.sparkSession)
        writer = (
            _classify_trips(staged_stream, run_date)
            .writeStream.format("parquet")
            .partitionBy(*_PARTITIONS)
        )
        return writer.option("path", self._files.url(_STREAMED))

    def requalify(self, run_date: date) -> DataFrame:
        """Advance the run date and return the trips released from quarantine. Stop the stream first.

        A later date only raises the upper bound on pickup time, so valid trips stay valid and are not read.
        A trip with a null dropoff that was quarantined only for being future-dated becomes undecided and is
        excluded from both tables, as it would be in a new split.
        """
        tables = self._tables()
        quarantined = self._read(tables, QUARANTINED)
        stored_date = date.fromisoformat(tables.notes["run_date"])
        if run_date < stored_date:
            raise ValueError(
                f"The run date cannot move back from {stored_date} to {run_date}."
            )
        if run_date == stored_date:
            return quarantined.limit(0)
        stale_partitions = [f"side={QUARANTINED}/judged_on={stored_date}"]
        revalidated = tables.swap(
            _STORED,
            _classify_trips(quarantined, run_date),
            _PARTITIONS,
            stale_partitions,
        )
        tables.publish(run_date=run_date.isoformat())
        return revalidated.filter(F.col("side") == VALID).drop(*_PARTITIONS)

    def released_files(self) -> str:
        """Return a glob for batch-written valid trips. In a streaming split, these were released from quarantine."""
        base_url = self._files.url("stored/")
        valid_urls = (
            url
            for key, url in self._tables().folders(_STORED).items()
            if key.startswith(f"side={VALID}/")
        )
        return (
            escape_glob(base_url)
            + "{"
            + ",".join(["none", *(url.removeprefix(base_url) for url in valid_urls)])
            + "}"
        )

    def _tables(self) -> TableSet:
        return TableSet(self.spark, self._files.url("stored"))

    def _read(self, tables: TableSet, side: str) -> DataFrame:
        trips = tables.read(
            _STORED,
            only=[
                key
                for key in tables.folders(_STORED)
                if key.startswith(f"side={side}/")
            ],
        )
        if self._files.exists(f"{_STREAMED}/_spark_metadata"):
            trips = trips.unionByName(
                self.spark.read.schema(trips.schema).parquet(self._files.url(_STREAMED))
            )
        if side == QUARANTINED:
            # Quarantine partitions from earlier run dates have been revalidated and are fully superseded.
            trips = trips.filter(
                F.col("judged_on") == date.fromisoformat(tables.notes["run_date"])
            )
        return trips.filter(F.col("side") == side).drop(*_PARTITIONS)


def _classify_trips(staged: DataFrame, run_date: date) -> DataFrame:
    classified = staged.withColumns(
        {"side": verdict(run_date), "judged_on": F.lit(run_date)}
    )
    return classified.filter(F.col("side").isin(VALID, QUARANTINED))
