"""File operations not covered by the DataFrame API, for any storage that Spark can access.

Delete is intentionally omitted: jobs only add files, and the storage retention policy handles expiry.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(root)
        self._store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = self._store.makeQualified(path).toString().rstrip("/")

    def url(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._store.exists(self._resolve(path))

    def entries(self, folder: str) -> Iterator[Entry]:
        """Yield directory entries, skipping those Spark treats as hidden. A missing directory yields nothing."""
        if not self.exists(folder):
            return
        for status in self._store.listStatus(self._resolve(folder)):
            name = status.getPath().getName()
            if not (name.startswith(".") or (name.startswith("_") and "=" not in name)):
                yield Entry(name, status.isDirectory())

    def count_entries(self, folder: str) -> int:
        """Count entries whose names don't start with `_` or `.`, using a single glob call."""
        pattern = self._hadoop_path(f"{escape_glob(self.url(folder))}/[!_.]*")
        return len(self._store.globStatus(pattern) or [])

    def modified_at(self, path: str) -> datetime:
        """Return the modification time of a file or directory in this machine's local time."""
        return datetime.fromtimestamp(
            self._store.getFileStatus(self._resolve(path)).getModificationTime() / 1000
        )

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._resolve(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._store.create(self._resolve(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._resolve(path))

    def move_into_place(self, temp_path: str, target: str) -> None:
        """Rename a fully written file or directory to its final path. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.url(target))
        destination = self._resolve(target)
        self._store.mkdirs(destination.getParent())
        if not self._store.rename(self._resolve(temp_path), destination):
            raise OSError(f"Could not move {self.url(temp_path)} to {self.url(target)}")

    def _resolve(self, path: str):
        return self._hadoop_path(self.url(path))
