"""Data sources for the monthly trip files."""

from collections.abc import Sequence
from datetime import date
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import union_all
from flagfall.functions.months import (
    file_name,
    landing_path,
    month_of_file,
    month_of_landing_path,
)
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.landing import LandingZone, read_source_file


class Publisher(Protocol):
    def months(self) -> list[date]:
        """Return the released months in ascending order."""

    def offers(self, month: date) -> bool:
        """Return whether the month has been released."""

    def read_month(self, month: date) -> DataFrame:
        """Read all rows for a released month in their source schema."""


class FolderPublisher:
    """Reads from a directory or bucket containing one `<dataset>_YYYY-MM.parquet` file per month."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._files = FileSystem(spark, source_dir)

    def months(self) -> list[date]:
        return sorted(
            filter(
                None, (month_of_file(entry.name) for entry in self._files.entries(""))
            )
        )

    def offers(self, month: date) -> bool:
        return self._files.exists(file_name(month))

    def read_month(self, month: date) -> DataFrame:
        return read_source_file(self._spark, self._files.url(file_name(month)))


class LandedPublisher:
    """Reads the latest version of each month from the landing zone, for audits without source access."""

    def __init__(self, landing: LandingZone):
        self._landing = landing

    def months(self) -> list[date]:
        return sorted(filter(None, map(month_of_landing_path, self._landing.paths())))

    def offers(self, month: date) -> bool:
        return month in self.months()

    def read_month(self, month: date) -> DataFrame:
        return self._landing.open([landing_path(month)])[landing_path(month)]


class TablePublisher:
    """Reads from one table per source schema, where `file_month` identifies each row's source file."""

    def __init__(self, source_dfs: Sequence[DataFrame]):
        self._layouts = source_dfs
        self._layout_by_month: dict[date, int] | None = None
        self._listing = Lock()

    def months(self) -> list[date]:
        return sorted(self._index())

    def offers(self, month: date) -> bool:
        return month in self._index()

    def read_month(self, month: date) -> DataFrame:
        return (
            self._layouts[self._index()[month]]
            .filter(F.col("file_month") == month)
            .drop("file_month")
        )

    def _index(self) -> dict[date, int]:
        with self._listing:
            if self._layout_by_month is None:
                months_df = union_all(
                    df.select("file_month", F.lit(layout_index).alias("layout"))
                    for layout_index, df in enumerate(self._layouts)
                )
                self._layout_by_month = dict(months_df.distinct().collect())
            return self._layout_by_month
