"""Data profiles that detect invalid values, missing values and distribution drift in successful loads."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flagfall.cluster import join_lookup, create_local_df, materialize
from flagfall.functions.measures import (
    log_band,
    row_count,
    sum_or_zero,
    sum_columns,
    trip_count,
)
from flagfall.functions.months import with_file_month
from flagfall.schemas import (
    PAYMENT_TYPES,
    RATE_CODES,
    STORE_AND_FORWARD_FLAGS,
    TRIP_SCHEMA,
)

MEASURES = [
    field.name for field in TRIP_SCHEMA if isinstance(field.dataType, DoubleType)
]

# High-cardinality measures. The rest are low-cardinality codes and flat fees.
_METERED_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

_COMPARISON_COLUMNS = ("file_month", "previous_month", "fare_count", "previous_count")


def code_domain_checks(raw: DataFrame) -> DataFrame:
    """Report rate codes, payment types and flags that are not listed in the data dictionary."""
    allowed_values = {
        "ratecodeid": RATE_CODES,
        "payment_type": PAYMENT_TYPES,
        "store_and_fwd_flag": STORE_AND_FORWARD_FLAGS,
    }

    def build_domain_check(name: str) -> Column:
        is_numeric = name in MEASURES
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if is_numeric else F.lit(None).cast("double")).alias(
                "bad_number"
            ),
            (F.lit(None).cast("string") if is_numeric else F.col(name)).alias(
                "bad_text"
            ),
            (~F.col(name).isin(*allowed_values[name])).alias("unlisted"),
        )

    return (
        raw.groupBy("_source_file", *allowed_values)
        .agg(row_count())
        .select(
            F.inline(F.array(*map(build_domain_check, allowed_values))),
            "_source_file",
            "row_count",
        )
        .filter("unlisted")
        .groupBy("column_name", "bad_number", "bad_text")
        .agg(
            *sum_columns("row_count"),
            F.count_distinct("_source_file").alias("file_count")
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, zero, negative and exact distinct counts, plus min, max and mean, per file and measure.

    All statistics derive from value frequencies, so one scan covers all columns and only distinct
    values are shuffled. Codes and flat fees share one grouping set, which expands each trip
    to five rows instead of fourteen.
    """
    column_groups = [[name] for name in _METERED_COLUMNS] + [
        [name for name in MEASURES if name not in _METERED_COLUMNS]
    ]
    value_structs = [
        F.when(
            F.grouping(name) == 0,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")),
        )
        for name in MEASURES
    ]
    value, frequency = F.col("value"), F.col("copies")
    return (
        raw.groupingSets(
            [["_source_file", *names] for names in column_groups],
            "_source_file",
            *MEASURES
        )
        .agg(F.count("*").alias("copies"), F.array(*value_structs).alias("readings"))
        .select(
            F.col("_source_file").alias("source_file"),
            F.inline(F.array_compact("readings")),
            frequency,
        )
        .groupBy("source_file", "column_name", "value")
        .agg(*sum_columns("copies"))
        .groupBy("source_file", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(frequency, where=value.isNull()).alias("null_count"),
            sum_or_zero(frequency, where=value == 0).alias("zero_count"),
            sum_or_zero(frequency, where=value < 0).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (
                F.sum(value * frequency) / F.sum(F.when(value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )


def vendor_metric_profile(fact: DataFrame) -> DataFrame:
    """Flag vendors whose duration or tip is zero on every trip, which makes that metric's average meaningless."""
    return (
        fact.groupBy("vendor_id")
        .agg(
            trip_count(),
            F.count_if(F.col("dropoff_datetime") == F.col("pickup_datetime")).alias(
                "zero_duration_trips"
            ),
            F.count_if(F.col("tip_amount") == 0).alias("zero_tip_trips"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .withColumns(
            {
                "duration_always_zero": F.col("zero_duration_trips")
                == F.col("trip_count"),
                "tip_always_zero": F.col("zero_tip_trips") == F.col("trip_count"),
            }
        )
    )


def fare_distribution_drift(staged: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the fare distributions of successive file months.

    The distance is the maximum absolute CDF difference, computed as a running sum over all fares. The sum
    runs within narrow fare bands first and then across bands, so no task sorts a whole month.
    """
    fare_counts = materialize(
        staged.filter(F.col("fare_amount").isNotNull())
        .groupBy("source_file", "fare_amount")
        .agg(F.count("*").alias("copies"))
        .transform(with_file_month)
        .select(F.col("file_month").alias("month"), "fare_amount", "copies")
    )
    comparisons = _comparison_roles(
        fare_counts.groupBy("month").agg(*sum_columns("copies"))
    )
    cdf_steps = (
        join_lookup(fare_counts, comparisons, ["month"])
        .groupBy(*_COMPARISON_COLUMNS, "fare_amount", "signed_size")
        .agg((F.sum("copies") / F.col("signed_size")).alias("step"))
        .withColumn("band", log_band(F.col("fare_amount"), per_doubling=64))
    )
    bands = (
        cdf_steps.withColumn(
            "gap",
            F.sum("step").over(
                Window.partitionBy(*_COMPARISON_COLUMNS, "band").orderBy("fare_amount")
            ),
        )
        .groupBy(*_COMPARISON_COLUMNS, "band")
        .agg(
            *sum_columns("step"),
            F.max("gap").alias("highest"),
            F.min("gap").alias("lowest")
        )
    )
    band_offset = F.sum("step").over(
        Window.partitionBy(*_COMPARISON_COLUMNS).orderBy("band")
    ) - F.col("step")
    max_abs_gap = F.greatest(
        F.abs(band_offset + F.col("highest")), F.abs(band_offset + F.col("lowest"))
    )
    return (
        bands.withColumn("widest", max_abs_gap)
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(F.least(F.max("widest"), F.lit(1.0)).alias("max_gap"))
    )


def _comparison_roles(monthly_counts: DataFrame) -> DataFrame:
    """Map each month to its comparisons, with a positive count as the current month and a negative one as the previous."""
    rows = [
        (
            current.month,
            previous.month,
            current.copies,
            previous.copies,
            side.month,
            sign * side.copies,
        )
        for previous, current in pairwise(sorted(monthly_counts.collect()))
        for side, sign in ((current, 1), (previous, -1))
    ]
    schema = "file_month date, previous_month date, fare_count long, previous_count long, month date, signed_size long"
    return create_local_df(monthly_counts.sparkSession, rows, schema)
