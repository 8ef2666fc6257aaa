"""Raw table that stores every landed row exactly once, with a unified schema and source file lineage."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df
from flagfall.functions.months import file_month
from flagfall.schemas import LOAD_HISTORY_SCHEMA, RAW_MONTH, RAW_PARTITIONS, RAW_SCHEMA
from flagfall.sources.conform import as_raw_rows
from flagfall.sources.landing import LandingZone
from flagfall.sources.ledger import LOAD_HISTORY, LoadHistory
from flagfall.sources.tables import TableSet

log = logging.getLogger(__name__)

TRIPS = "trips"


class RawTable:
    """Raw trips and their load history, stored under `root`.

    Trips are partitioned by file month, then by source file. A load adds a file's partition and a
    revision overwrites it; neither causes a shuffle or affects other files.

    A load writes the data, then the history entries, and publishes both atomically. If it fails or is
    killed before publishing, readers see neither, and the next load starts from the same state.
    The `announce` callback receives the published tables after every job, so a catalog can be kept in sync.
    `loaded_at` defaults to the start time of the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        announce: Callable[[TableSet], None] = lambda tables: None,
    ):
        self.spark = spark
        self.root = root
        self._announce = announce

    def tables(self) -> TableSet:
        return TableSet(self.spark, self.root)

    def rows(self) -> DataFrame:
        """Return the raw trips without the partition columns."""
        return self.tables().read(TRIPS, empty_schema=RAW_SCHEMA).drop(*RAW_PARTITIONS)

    def files(self) -> DataFrame:
        """Return the month of each non-empty source file from partition metadata, without scanning trips.

        For external data not yet partitioned by `lay_out`, return each trip's source file path instead.
        """
        tables = self.tables()
        if TRIPS in tables and not tables.partition_columns(TRIPS):
            return self.rows().select("_source_file")
        months = [
            [partition.split("/")[0].removeprefix(f"{RAW_MONTH}=")]
            for partition in tables.folders(TRIPS)
        ]
        # Files without a month are in the default partition, whose name is not a date and casts to null.
        return create_local_df(self.spark, months, f"{RAW_MONTH} string").select(
            F.col(RAW_MONTH).try_cast("date")
        )

    def history(self) -> DataFrame:
        return LoadHistory(self.tables()).entries()

    def adopt(self, trips_location: str, history_location: str | None = None) -> None:
        """Initialise the table by registering existing raw trips and load history as read-only external data.

        The data is read in place until the first load or revision calls `lay_out`.
        """
        tables = self.tables()
        if tables.version:
            raise ValueError(f"The raw table at {self.root} already has content.")
        tables.adopt(TRIPS, trips_location, RAW_SCHEMA)
        if history_location:
            tables.adopt(LOAD_HISTORY, history_location, LOAD_HISTORY_SCHEMA)
        tables.publish()
        self._announce(tables)

    def lay_out(self) -> TableSet:
        """Copy external trips into partitions if not already partitioned, and return the published tables."""
        tables = self.tables()
        if TRIPS in tables and not tables.partition_columns(TRIPS):
            tables.replace(
                TRIPS, _with_partition_columns(tables.read(TRIPS)), RAW_PARTITIONS
            )
            tables.publish()
            self._announce(tables)
        return tables

    def load_new_files(
        self,
        landing: LandingZone,
        loaded_at: datetime | None = None,
        among: Iterable[str] | None = None,
    ) -> list[str]:
        """Append landed files that are not in the load history, and return their paths.

        Previously loaded paths are skipped even if their content has changed. `among` limits the candidate paths.
        """
        tables = self.tables()
        loaded_at = loaded_at or datetime.now()
        paths = LoadHistory(tables).unrecorded(
            landing.paths() if among is None else among
        )
        if paths:
            tables = self.lay_out()
            trips_df = self._read(landing, paths, loaded_at)
            if _partitions_for_files(tables, paths):
                # An external table may have rows for a path missing from its history. Keep them in the new partition.
                trips_df = trips_df.unionByName(read_rows_for_files(tables, paths))
                _increment_restatement_count(tables)
            tables.swap(TRIPS, trips_df, RAW_PARTITIONS)
            self.record_load(tables, paths, loaded_at)
        self._announce(tables)
        log.info("Loaded %d new file(s)", len(paths))
        return paths

    def reload_files(
        self,
        landing: LandingZone,
        paths: Sequence[str],
        loaded_at: datetime | None = None,
    ) -> None:
        """Reload the given files, overwriting any rows previously loaded from them."""
        if not paths:
            return
        tables = self.lay_out()
        loaded_at = loaded_at or datetime.now()
        tables.swap(
            TRIPS,
            self._read(landing, paths, loaded_at),
            RAW_PARTITIONS,
            _partitions_for_files(tables, paths),
        )
        _increment_restatement_count(tables)
        self.record_load(tables, paths, loaded_at)
        self._announce(tables)

    def reload_all(
        self, landing: LandingZone, loaded_at: datetime | None = None
    ) -> list[str]:
        """Fully refresh the trips and load history from the landing zone, e.g. after a fix to the load logic."""
        tables = self.tables()
        paths = landing.paths()
        loaded_at = loaded_at or datetime.now()
        tables.replace(TRIPS, self._read(landing, paths, loaded_at), RAW_PARTITIONS)
        LoadHistory(tables).start_over(paths, loaded_at)
        _increment_restatement_count(tables)
        tables.publish()
        self._announce(tables)
        log.info("Reloaded %d file(s)", len(paths))
        return paths

    def record_load(
        self, tables: TableSet, paths: Sequence[str], loaded_at: datetime
    ) -> None:
        """Commit a load by recording its files in the history and publishing the history and data together."""
        LoadHistory(tables).record(paths, loaded_at)
        tables.publish()

    def _read(
        self, landing: LandingZone, paths: Sequence[str], loaded_at: datetime
    ) -> DataFrame:
        raw_df = (
            as_raw_rows(landing.open(paths), loaded_at)
            if paths
            else create_local_df(self.spark, [], RAW_SCHEMA)
        )
        return _with_partition_columns(raw_df)


def read_rows_for_files(tables: TableSet, paths: Sequence[str]) -> DataFrame:
    """Read the raw rows for the given source files, with partition pruning if the table is partitioned."""
    partitions = (
        _partitions_for_files(tables, paths)
        if TRIPS in tables and tables.partition_columns(TRIPS)
        else None
    )
    return tables.read(TRIPS, RAW_SCHEMA, partitions).filter(
        F.col("_source_file").isin(paths)
    )


def get_restatement_count(tables: TableSet) -> int:
    """Return how many times loaded rows were replaced. Incremental tables need a full refresh when this changes."""
    return tables.notes.get("restatements", 0)


def _increment_restatement_count(tables: TableSet) -> None:
    tables.notes["restatements"] = get_restatement_count(tables) + 1


def _with_partition_columns(raw_df: DataFrame) -> DataFrame:
    """Add the file month and path hash partition columns. During a load, both are constant per file.

    The path is hashed because it may be too long for a directory name.
    """
    return raw_df.withColumns(
        dict(zip(RAW_PARTITIONS, [file_month("_source_file"), F.md5("_source_file")]))
    )


def _partitions_for_files(tables: TableSet, paths: Iterable[str]) -> list[str]:
    path_hashes = {
        md5(path.encode(), usedforsecurity=False).hexdigest() for path in paths
    }
    return [
        partition
        for partition in tables.folders(TRIPS)
        if partition.rpartition("=")[2] in path_hashes
    ]
