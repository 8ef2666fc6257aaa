"""Read and validate the zone and vendor CSV lookup tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.schemas import VENDOR_LOOKUP_SCHEMA, ZONE_LOOKUP_SCHEMA
from flagfall.sources.filesystem import escape_glob

_STRICT_CSV = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    # Use a null sentinel that never occurs in the data, so 'N/A' and quoted empty strings are preserved.
    "nullValue": "\0",
}


class Lookups(NamedTuple):
    zones: DataFrame
    vendors: DataFrame


class LookupKeyError(ValueError):
    """Raised when a lookup table has a null or duplicate key."""


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    return _read_lookup(spark, path, ZONE_LOOKUP_SCHEMA)


def read_vendor_lookup(spark: SparkSession, path: str) -> DataFrame:
    return _read_lookup(spark, path, VENDOR_LOOKUP_SCHEMA)


def require_unique_key(lookup_df: DataFrame) -> None:
    """Validate that the first column is unique and non-null. Duplicate join keys would fan out the joined trips."""
    key_column = lookup_df.columns[0]
    invalid_keys = (
        lookup_df.groupBy(key_column)
        .count()
        .filter((F.col("count") > 1) | F.col(key_column).isNull())
        .take(5)
    )
    if invalid_keys:
        raise LookupKeyError(
            f"Null or repeated {key_column}, such as {[row[key_column] for row in invalid_keys]}"
        )


def _read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV with an explicit schema, failing on a header mismatch or malformed record.

    Strings are preserved exactly, except that the file's line endings are normalised to LF inside quoted fields.
    """
    return spark.read.schema(schema).options(**_STRICT_CSV).csv(escape_glob(path))
