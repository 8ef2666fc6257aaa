"""Load history that tracks which files have been ingested into a table, making reruns idempotent."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df
from flagfall.schemas import LOAD_HISTORY_SCHEMA
from flagfall.sources.tables import TableSet

LOAD_HISTORY = "load_history"


class LoadHistory:
    """One row per ingested file. Stored in the same table set as the data, so both are published atomically."""

    def __init__(self, tables: TableSet):
        self._tables = tables

    def entries(self) -> DataFrame:
        return self._tables.read(LOAD_HISTORY, empty_schema=LOAD_HISTORY_SCHEMA)

    def unrecorded(self, paths: Iterable[str]) -> list[str]:
        """Return the paths that are not in the load history."""
        paths = sorted(set(paths))
        if not paths or LOAD_HISTORY not in self._tables:
            return paths
        recorded_entries = (
            self.entries().filter(F.col("source_file").isin(paths)).collect()
        )
        return sorted(set(paths) - {entry.source_file for entry in recorded_entries})

    def record(self, paths: Iterable[str], loaded_at: datetime) -> None:
        """Append entries. The history has only one row per file, so it is rewritten in full to keep it compact."""
        self._tables.replace(
            LOAD_HISTORY,
            self.entries().unionByName(self._new_entries(paths, loaded_at)).coalesce(1),
        )

    def start_over(self, paths: Iterable[str], loaded_at: datetime) -> None:
        """Overwrite the load history with entries for `paths`."""
        self._tables.replace(LOAD_HISTORY, self._new_entries(paths, loaded_at))

    def _new_entries(self, paths: Iterable[str], loaded_at: datetime) -> DataFrame:
        entries = [(path, loaded_at) for path in paths]
        return create_local_df(
            self._tables.spark, entries, LOAD_HISTORY_SCHEMA
        ).coalesce(1)
