"""Expose views and stored tables to SQL users, with one catalog database per warehouse layer."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flagfall.sources.tables import TableSet

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_string_literal(text: str) -> str:
    """Quote a string as a Spark SQL literal. Dollar signs are also escaped to prevent `${...}` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


class Catalog:
    """Manage databases named `<prefix><layer>`. A prefix lets several warehouses share one metastore.

    Tables are external, so the catalog never owns their files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._spark = spark
        self._root = root
        self._prefix = prefix

    def full_name(self, layer: str, name: str) -> str:
        return f"`{self._prefix}{layer}`.`{name}`"

    def kind(self, layer: str, name: str) -> str:
        """Return the relation's type in the catalog: 'view' or 'table'."""
        metadata = self._spark.catalog.getTable(self.full_name(layer, name))
        return "view" if metadata.tableType == "VIEW" else "table"

    def publish_view(self, layer: str, name: str, select_sql: str) -> None:
        self._create_layer(layer)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(layer, name)} AS {select_sql}"
        )

    def publish_table(self, layer: str, name: str, tables: TableSet) -> None:
        """Create or update an external table to point to its published locations.

        Each table or partition switches atomically between fully written directories, so readers never see
        a partial write. The table is recreated only if its schema or partition columns change.
        """
        table = self.full_name(layer, name)
        locations = tables.folders(name)
        partition_by = tables.partition_columns(name)
        schema = tables.schema(name)
        columns = StructType(
            [
                *(f for f in schema if f.name not in partition_by),
                *(schema[n] for n in partition_by),
            ]
        )
        expected_layout = columns.simpleString(), ",".join(partition_by)
        metadata = self._description(table)
        if metadata is not None and metadata.tableType().name() != "EXTERNAL":
            # Dropping a managed table or its partitions would delete the data files.
            raise ValueError(f"{table} exists, and was not published by a warehouse.")
        if (
            metadata is None
            or (
                metadata.schema().catalogString(),
                metadata.partitionColumnNames().mkString(","),
            )
            != expected_layout
        ):
            if metadata is not None:
                self._spark.sql(f"DROP TABLE {table}")
            self._create_layer(layer)
            partitioning = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            location_sql = sql_string_literal(
                locations.get("", f"{self._root}/{layer}/{name}")
            )
            self._spark.sql(
                f"CREATE TABLE {table} ({columns.toDDL()}) USING parquet {partitioning} LOCATION {location_sql}"
            )

        current_locations = self.folders(layer, name)
        if add_clauses := [
            f"{_partition_clause(key)} LOCATION {sql_string_literal(locations[key])}"
            for key in locations.keys() - current_locations
        ]:
            self._spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
        for key in locations.keys() & current_locations:
            if locations[key] != current_locations[key]:
                self._spark.sql(
                    f"ALTER TABLE {table} {_partition_clause(key)} SET LOCATION {sql_string_literal(locations[key])}"
                )
        if drop_clauses := [
            _partition_clause(key) for key in current_locations.keys() - locations
        ]:
            self._spark.sql(f"ALTER TABLE {table} DROP {', '.join(drop_clauses)}")

    def folders(self, layer: str, name: str) -> dict[str, str]:
        """Return the registered location of each partition of a table, keyed as in `TableSet.folders`."""
        metadata = self._description(self.full_name(layer, name))
        if metadata is None or metadata.tableType().name() == "VIEW":
            return {}
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path
        if metadata.partitionColumnNames().isEmpty():
            return {"": hadoop_path(metadata.location()).toString()}
        columns = metadata.partitionColumnNames().mkString(",").split(",")
        partitions = self._session_catalog().listPartitions(
            metadata.identifier(), self._spark._jvm.scala.Option.empty()
        )
        partition_iter = partitions.iterator()
        locations = {}
        while partition_iter.hasNext():
            partition = partition_iter.next()
            key = "/".join(
                f"{column}={partition.spec().apply(column) or _NULL_PARTITION}"
                for column in columns
            )
            locations[key] = hadoop_path(partition.location()).toString()
        return locations

    def _description(self, table: str):
        """Return Spark's internal table metadata, or None. SQL has no way to list all partition locations."""
        identifier = (
            self._spark._jsparkSession.sessionState()
            .sqlParser()
            .parseTableIdentifier(table)
        )
        catalog = self._session_catalog()
        return (
            catalog.getTableMetadata(identifier)
            if catalog.tableExists(identifier)
            else None
        )

    def _session_catalog(self):
        return self._spark._jsparkSession.sessionState().catalog()

    def _create_layer(self, layer: str) -> None:
        database = f"`{self._prefix}{layer}`"
        if not self._spark.catalog.databaseExists(database):
            location_sql = sql_string_literal(f"{self._root}/{layer}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location_sql}"
            )


def _partition_clause(partition: str) -> str:
    """Build the PARTITION clause for a partition name, or an empty string for an unpartitioned table."""
    if not partition:
        return ""
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == _NULL_PARTITION else sql_string_literal(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
