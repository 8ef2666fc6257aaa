"""Handle schema drift by conforming the publisher's files to the raw schema while preserving values."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from flagfall.cluster import union_all
from flagfall.functions.clock import from_epoch_micros, wall_clock_literal
from flagfall.schemas import TRIP_SCHEMA


def conform_trips(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in `keep`, followed by the 20 trip fields cast to their raw schema types.

    Fields are matched by name, ignoring case. Missing fields become null and unknown ones are dropped.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        _cast_field(source_fields.get(target.name), target).alias(target.name)
        for target in TRIP_SCHEMA
    ]
    return df.select(*keep, *columns)


def as_raw_rows(dfs_by_path: Mapping[str, DataFrame], loaded_at: datetime) -> DataFrame:
    """Conform each file separately, add load time and source path columns, and union the results."""
    return union_all(
        conform_trips(df).withColumns(
            {"_ingested_at": wall_clock_literal(loaded_at), "_source_file": F.lit(path)}
        )
        for path, df in dfs_by_path.items()
    )


def _cast_field(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return F.lit(None).cast(target.dataType)
    value = F.col(source.name)
    if source.dataType == target.dataType:
        return value
    if isinstance(target.dataType, TimestampNTZType):
        # A plain cast would apply the session time zone and cannot infer the unit of a numeric epoch.
        if isinstance(source.dataType, NumericType):
            return from_epoch_micros(value.cast("long"))
        if isinstance(source.dataType, TimestampType):
            return from_epoch_micros(F.unix_micros(value))
    return value.cast(target.dataType)
