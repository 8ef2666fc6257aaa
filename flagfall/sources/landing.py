"""The landing zone keeps a copy of every source file version, so the raw table can always be rebuilt.

    raw/<dataset>/YYYY/MM/<dataset>_YYYY-MM.parquet    original version of a monthly file
    revisions/<that path>/NNNN                         later versions of the same file
    piece_counts/<either path>/N                       marker with a version's expected part file count
    _tmp/                                              in-progress writes, or leftovers from interrupted jobs

A landed file is either a single Parquet file or a `.parquet` directory of part files.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flagfall.cluster import run_in_parallel, create_local_df
from flagfall.functions.months import LANDING_PREFIX, landing_folder
from flagfall.schemas import LANDING_OBJECTS_SCHEMA
from flagfall.sources.filesystem import FileSystem, escape_glob

REVISIONS = "revisions"


def read_source_file(spark: SparkSession, url: str) -> DataFrame:
    """Read a source file with its own schema. Fails on corrupt or missing part files, regardless of session config."""
    return spark.read.options(
        mergeSchema=True,
        recursiveFileLookup=True,
        ignoreCorruptFiles=False,
        ignoreMissingFiles=False,
    ).parquet(escape_glob(url))


class UnreadableFileError(Exception):
    """A landed file cannot be opened as Parquet."""


class LandingZone:
    """Landed files under `root`, identified by their relative paths."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)

    def paths(self) -> list[str]:
        """Recursively list all fully landed files."""
        return sorted(self._walk(LANDING_PREFIX))

    def listing(self) -> DataFrame:
        """Return one row per complete version of each landed file, like a versioned object store listing."""
        versions = [
            (path, version_path)
            for path in self.paths()
            for version_path in self._complete_deliveries(path)
        ]
        rows = [
            (path, version_path, self.files.modified_at(version_path))
            for path, version_path in versions
        ]
        return create_local_df(self.spark, rows, LANDING_OBJECTS_SCHEMA)

    def has_month(self, month: date) -> bool:
        return any(self._walk(landing_folder(month).rstrip("/")))

    def land(self, df: DataFrame, path: str) -> None:
        """Write `df` unchanged as the latest version of `path`. Earlier versions are kept for audit.

        Data is written to a temporary path and then renamed. Directory renames are not atomic on object
        stores, so the part file count is recorded first and directories with missing parts are ignored.
        """
        temp_path = self.write_draft(df)
        target = (
            f"{REVISIONS}/{path}/{len(self._deliveries(path)):04}"
            if self.files.exists(path)
            else path
        )
        marker_path = f"piece_counts/{target}/{self.files.count_entries(temp_path)}"
        if not self.files.exists(marker_path):
            self.files.create_text(marker_path, "")
        self.files.move_into_place(temp_path, target)

    def write_draft(self, df: DataFrame) -> str:
        """Write `df` to a temporary directory hidden from readers and return its path."""
        temp_path = f"_tmp/{uuid4().hex}.parquet"
        df.write.parquet(self.files.url(temp_path))
        return temp_path

    def open(self, paths: Iterable[str]) -> dict[str, DataFrame]:
        """Read the latest complete version of each path, each with its own schema.

        Files are read separately because a single scan cannot read a column that is an integer
        in one file and a double in another.
        """
        paths = list(paths)
        return dict(
            zip(
                paths,
                run_in_parallel(
                    self.spark, [partial(self._open, path) for path in paths]
                ),
            )
        )

    def _open(self, path: str) -> DataFrame:
        version_path = self._newest_complete(path)
        if version_path is None:
            raise UnreadableFileError(f"{path} has not been landed completely")
        try:
            return read_source_file(self.spark, self.files.url(version_path))
        except Exception as error:
            raise UnreadableFileError(f"Cannot read the landed file {path}") from error

    def _deliveries(self, path: str) -> list[str]:
        revisions_dir = f"{REVISIONS}/{path}"
        return [
            path,
            *sorted(
                f"{revisions_dir}/{entry.name}"
                for entry in self.files.entries(revisions_dir)
            ),
        ]

    def _newest_complete(self, path: str) -> str | None:
        return next(self._complete_deliveries(path), None)

    def _complete_deliveries(self, path: str) -> Iterator[str]:
        """Yield complete versions, newest first. Externally written files have no marker and are assumed complete."""
        for version_path in reversed(self._deliveries(path)):
            expected_counts = [
                int(entry.name)
                for entry in self.files.entries(f"piece_counts/{version_path}")
            ]
            if (
                not expected_counts
                or self.files.count_entries(version_path) in expected_counts
            ):
                yield version_path

    def _walk(self, folder: str) -> Iterator[str]:
        for name, is_folder in self.files.entries(folder):
            path = f"{folder}/{name}"
            if not is_folder:
                yield path
            elif not name.endswith(".parquet"):
                yield from self._walk(path)
            elif self.files.count_entries(path) and self._newest_complete(path):
                yield path
