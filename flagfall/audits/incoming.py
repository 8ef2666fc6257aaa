"""Audits of the publisher's source files, for review before a month is loaded or replaced."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df, union_all
from flagfall.functions.clock import (
    MICROS_PER_SECOND,
    from_epoch_micros,
    integer_divide,
)
from flagfall.functions.measures import row_count, sum_or_zero, sum_columns, to_cents
from flagfall.functions.months import file_month
from flagfall.functions.validity import verdict
from flagfall.operators.fact import fact_from_raw
from flagfall.operators.marts import REVENUE_KEYS, revenue_by_borough_hour
from flagfall.operators.staging import STAGING_COLUMN_NAMES
from flagfall.schemas import TRIP_SCHEMA
from flagfall.sources.conform import as_raw_rows, conform_trips

TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TICKS_PER_SECOND = {
    "seconds": 1,
    "milliseconds": 10**3,
    "microseconds": 10**6,
    "nanoseconds": 10**9,
}

# An epoch value's unit is inferred as the one that places it in this year range. At most one unit can match.
_BELIEVABLE_FROM, _BELIEVABLE_UNTIL = (
    int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) for year in (2000, 2100)
)

_DRIFT_SCHEMA = "source_file string, field string, change string, delivered_type string, raw_type string, filled_rows long"


def detect_schema_drift(
    spark: SparkSession, files: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each file's 'missing', 'unknown' and 'retyped' fields relative to the raw schema.

    The load silently accepts all three kinds of drift. `filled_rows` counts the non-null values it would
    drop or cast. Only the fields that differ are read.
    """
    reports = (_detect_file_drift(path, df) for path, df in files.items())
    return union_all(
        [
            create_local_df(spark, [], _DRIFT_SCHEMA),
            *(report for report in reports if report is not None),
        ]
    )


def epoch_unit_audit(source_trips: DataFrame) -> DataFrame:
    """Count rows by inferred epoch unit, per `file_month` and timestamp column.

    The load assumes microseconds. Any other unit loads without an error but produces incorrect timestamps.
    """
    unit_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            _infer_epoch_unit(F.col(name)).alias("unit"),
        )
        for name in TIME_COLUMNS
    ]
    counts = (
        source_trips.select("file_month", F.inline(F.array(*unit_structs)))
        .groupBy("file_month", "column_name", "unit")
        .agg(row_count())
    )
    month_row_count = F.sum("row_count").over(
        Window.partitionBy("file_month", "column_name")
    )
    return counts.withColumn("share", F.col("row_count") / month_row_count)


def epoch_repair_preview(source_trips: DataFrame, run_date: date) -> DataFrame:
    """Preview rows that use the wrong epoch unit, with each timestamp converted from its inferred unit.

    The verdicts before and after repair show which quarantined trips a corrected file would recover.
    """
    wrong_units = [
        name for name, scale in TICKS_PER_SECOND.items() if scale != MICROS_PER_SECOND
    ]
    pickup_unit, dropoff_unit = (
        _infer_epoch_unit(F.col(name)) for name in TIME_COLUMNS
    )
    return (
        source_trips.filter(
            pickup_unit.isin(wrong_units) | dropoff_unit.isin(wrong_units)
        )
        .withColumns(
            {
                STAGING_COLUMN_NAMES[name]: from_epoch_micros(F.col(name))
                for name in TIME_COLUMNS
            }
        )
        .withColumn("verdict_as_sent", verdict(run_date))
        .withColumns(
            {
                STAGING_COLUMN_NAMES[name]: from_epoch_micros(_as_micros(F.col(name)))
                for name in TIME_COLUMNS
            }
        )
        .select(
            "file_month",
            F.col("vendorid").alias("vendor_id"),
            pickup_unit.alias("pickup_unit"),
            dropoff_unit.alias("dropoff_unit"),
            "pickup_datetime",
            "dropoff_datetime",
            "total_amount",
            "verdict_as_sent",
            verdict(run_date).alias("verdict_if_repaired"),
        )
    )


def source_revision_diff(raw: DataFrame, files: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the current source `files`, keyed by landing path, with their loaded snapshots.

    Trips have no primary key, so both sides are compared as multisets, and an updated trip counts as one
    removed row and one added row. Months that were never loaded are neither read nor reported.
    """
    snapshots = raw.filter(F.col("_source_file").isin(list(files)))
    loaded_paths = [
        path for (path,) in snapshots.select("_source_file").distinct().collect()
    ]

    def tag_origin(df: DataFrame, path: Column, is_loaded: bool) -> DataFrame:
        return df.select(
            *TRIP_SCHEMA.names, path.alias("path"), F.lit(is_loaded).alias("is_loaded")
        )

    source_dfs = [
        tag_origin(conform_trips(files[path]), F.lit(path), False)
        for path in loaded_paths
    ]
    record_counts = (
        union_all([tag_origin(snapshots, F.col("_source_file"), True), *source_dfs])
        .groupBy("path", *TRIP_SCHEMA.names)
        .agg(
            F.count_if("is_loaded").alias("loaded_rows"),
            F.count_if(~F.col("is_loaded")).alias("source_rows"),
        )
    )
    loaded_count = F.col("loaded_rows")
    source_count = F.col("source_rows")
    unchanged_count = F.least(loaded_count, source_count)
    per_file = record_counts.groupBy("path").agg(
        *sum_columns("loaded_rows", "source_rows"),
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(loaded_count - unchanged_count).alias("removed_rows"),
        F.sum(source_count - unchanged_count).alias("added_rows"),
        F.sum(F.when(loaded_count > 0, loaded_count * F.col("total_amount"))).alias(
            "loaded_amount"
        ),
        F.sum(F.when(source_count > 0, source_count * F.col("total_amount"))).alias(
            "source_amount"
        ),
    )
    return per_file.select(file_month("path").alias("file_month"), "*").drop("path")


def revision_revenue_impact(
    raw: DataFrame, files: Mapping[str, DataFrame], zones: DataFrame, run_date: date
) -> DataFrame:
    """Return trip and revenue deltas for the revenue mart rows that loading or replacing `files` would change.

    The mart is additive, so only the loaded and incoming rows of those files need to be aggregated.
    """
    dfs_by_sign = {-1: raw.filter(F.col("_source_file").isin(list(files)))}
    if files:
        dfs_by_sign[1] = as_raw_rows(
            files, datetime.combine(run_date, datetime.min.time())
        )
    signed_revenue = union_all(
        revenue_by_borough_hour(fact_from_raw(df, zones, run_date)).withColumn(
            "sign", F.lit(sign)
        )
        for sign, df in dfs_by_sign.items()
    )
    return (
        signed_revenue.groupBy(*REVENUE_KEYS)
        .agg(
            F.sum(F.col("sign") * F.col("trip_count")).alias("trip_change"),
            to_cents(sum_or_zero(F.col("sign") * F.col("total_revenue"))).alias(
                "revenue_change"
            ),
        )
        .filter((F.col("trip_change") != 0) | (F.col("revenue_change") != 0))
    )


def _detect_file_drift(path: str, df: DataFrame) -> DataFrame | None:
    expected_types = {
        field.name: field.dataType.simpleString() for field in TRIP_SCHEMA
    }
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    findings = []
    for name in expected_types | actual_types:
        if expected_types.get(name) != actual_types.get(name):
            change = (
                "missing"
                if name not in actual_types
                else "unknown" if name not in expected_types else "retyped"
            )
            labels = map(
                F.lit,
                (path, name, change, actual_types.get(name), expected_types.get(name)),
            )
            value = (
                F.col("`" + name.replace("`", "``") + "`")
                if name in actual_types
                else F.lit(None)
            )
            findings.append(
                F.struct(*labels, F.count(value)).cast(f"struct<{_DRIFT_SCHEMA}>")
            )
    return (
        df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
        if findings
        else None
    )


def _infer_epoch_unit(ticks: Column) -> Column:
    unit = F.when(ticks.isNull(), "missing")
    for name, scale in TICKS_PER_SECOND.items():
        unit = unit.when(
            (ticks >= _BELIEVABLE_FROM * scale) & (ticks < _BELIEVABLE_UNTIL * scale),
            name,
        )
    return unit.otherwise("none")


def _as_micros(ticks: Column) -> Column:
    unit = _infer_epoch_unit(ticks)
    return (
        F.when(unit == "seconds", ticks * MICROS_PER_SECOND)
        .when(unit == "milliseconds", ticks * 1000)
        .when(unit == "nanoseconds", integer_divide(ticks, 1000))
        .otherwise(ticks)
    )
