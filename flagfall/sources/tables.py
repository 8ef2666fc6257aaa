"""Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement and has no multi-write transactions,
so a job that fails midway can leave a mart missing or loaded rows unrecorded. Instead, every write goes to
a new directory, and a small manifest, written last, maps each table or partition to its current directory.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.cluster import allow_unsorted_writes, create_local_df
from flagfall.sources.filesystem import FileSystem, escape_glob

_MANIFESTS = "_manifests"


class TableSet:
    """The latest published snapshot of the tables under `root`, plus this instance's uncommitted changes.

    Changes are not visible to other readers until `publish`. Use one writer at a time: if two writers
    start from the same version, the second to publish fails.

    Partitions are identified by their Spark directory name, such as `month=2024-01-01`. An unpartitioned table has
    the single partition `""`. `notes` holds small JSON metadata values that are published with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        manifest_path = next(self._manifests_newest_first(_MANIFESTS), None)
        manifest = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def partition_columns(self, name: str) -> list[str]:
        return self._tables[name]["partition_by"]

    def folders(self, name: str) -> dict[str, str]:
        """Return the storage location of each of the table's partitions."""
        table = self._tables.get(name, {"folders": {}})
        if "adopted" in table:
            return {"": table["adopted"]}
        return {
            partition: self._files.url(path)
            for partition, path in table["folders"].items()
        }

    def read(
        self,
        name: str,
        empty_schema: StructType | None = None,
        only: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a table. If `only` is given, read just those partitions and skip file listing for the rest.

        If the table does not exist and `empty_schema` is given, return an empty DataFrame with that schema.
        """
        schema = (
            self.schema(name) if name in self or empty_schema is None else empty_schema
        )
        locations = self.folders(name)
        paths = [
            escape_glob(locations[key])
            for key in (locations if only is None else only)
            if key in locations
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if not self.partition_columns(name):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._files.url(name))
            .parquet(*paths)
            .select(schema.names)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table with `df` and return the written data, read back from storage."""
        return self.swap(name, df, partition_by, emptied=self.folders(name))

    def swap(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        emptied: Iterable[str] = (),
    ) -> DataFrame:
        """Drop the partitions in `emptied`, overwrite those present in `df`, and read back the written data."""
        write_dir, emptied = f"{name}/write={self.version + 1:06}-{uuid4().hex}", set(
            emptied
        )
        allow_unsorted_writes(df.sparkSession)
        df.write.partitionBy(*partition_by).parquet(self._files.url(write_dir))
        leaf_dirs = [write_dir]
        for _ in partition_by:
            leaf_dirs = [
                f"{parent}/{entry.name}"
                for parent in leaf_dirs
                for entry in self._files.entries(parent)
            ]
        written = {path[len(write_dir) + 1 :]: path for path in leaf_dirs}
        retained = {
            key: path
            for key, path in self._tables.get(name, {}).get("folders", {}).items()
            if key not in emptied
        }
        self._tables[name] = _description(df.schema, partition_by) | {
            "folders": retained | written
        }
        return self.read(name, only=written)

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table. The data is not copied and is never modified."""
        self._tables[name] = _description(schema, ()) | {
            "adopted": FileSystem(self.spark, location).root
        }

    def publish(self, **notes) -> None:
        """Atomically commit all pending changes, along with any new metadata in `notes`."""
        self.notes.update(notes)
        version = self.version + 1
        tmp_path = f"{_MANIFESTS}/_draft-{uuid4().hex}"
        self._files.create_text(
            tmp_path,
            json.dumps(
                {"version": version, "tables": self._tables, "notes": self.notes}
            ),
        )
        # Shard manifests into at most 100 entries per directory, so finding the latest has a bounded listing cost.
        self._files.move_into_place(
            tmp_path, "{}/{}{}/{}{}/{}{}/{}{}.json".format(_MANIFESTS, *f"{version:08}")
        )
        self.version = version

    def unused_paths(self, also_in_use: Iterable[str] = ()) -> list[str]:
        """Return paths left by superseded or incomplete writes. They can be deleted once no running job needs them."""
        manifest_path = next(self._manifests_newest_first(_MANIFESTS), _MANIFESTS)
        used = {self._files.url(manifest_path), *also_in_use}.union(
            *(self.folders(name).values() for name in self._tables)
        )
        used_ancestors = {
            url[:index] for url in used for index, char in enumerate(url) if char == "/"
        }

        def find_unused(directory: str) -> Iterator[str]:
            for entry in self._files.entries(directory):
                url = self._files.url(f"{directory}/{entry.name}")
                if url in used_ancestors:
                    yield from find_unused(f"{directory}/{entry.name}")
                elif url not in used:
                    yield url

        table_dirs = [
            entry.name for entry in self._files.entries("") if entry.is_folder
        ]
        return sorted(
            url
            for directory in (*table_dirs, _MANIFESTS)
            for url in find_unused(directory)
        )

    def _manifests_newest_first(self, directory: str) -> Iterator[str]:
        for name, is_dir in sorted(self._files.entries(directory), reverse=True):
            yield from (
                self._manifests_newest_first(f"{directory}/{name}")
                if is_dir
                else [f"{directory}/{name}"]
            )


def _description(schema: StructType, partition_by: Sequence[str]) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "partition_by": list(partition_by),
    }
