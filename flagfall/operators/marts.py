"""The revenue and vendor performance marts.

Both are built from sums and counts, which are additive across tasks, months and micro-batches. The
full rebuild, the incremental merge and the streaming job therefore share these definitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.measures import (
    clock_minutes,
    pickup_hour,
    sum_columns,
    tip_percentage,
    total_revenue,
    trip_count,
)
from flagfall.operators.fact import with_vendor_name

REVENUE_KEYS = ("pu_borough", "pickup_hour")


def revenue_by_borough_hour(fact: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup borough and hour of day. Hours without trips have no row."""
    return fact.groupBy("pu_borough", pickup_hour()).agg(trip_count(), total_revenue())


def vendor_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the sums and counts needed to compute each vendor's averages."""
    return fact.groupBy("vendor_id").agg(
        trip_count(),
        F.sum(clock_minutes().cast("double")).alias("minutes_sum"),
        F.sum(tip_percentage()).alias("tip_percentage_sum"),
        F.count(tip_percentage()).alias("tip_percentage_count"),
    )


def vendor_averages(totals: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute averages from `vendor_totals`, weighting every trip equally."""
    return with_vendor_name(totals, vendors).select(
        "vendor_id",
        "vendor_name",
        "trip_count",
        (F.col("minutes_sum") / F.col("trip_count")).alias("avg_trip_minutes"),
        F.try_divide("tip_percentage_sum", "tip_percentage_count").alias(
            "avg_tip_percentage"
        ),
    )


def vendor_performance(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute average clock minutes and average tip percentage for each known vendor that has trips.

    The tip average is a mean of per-trip ratios. Zero-fare trips are excluded from it but count toward minutes.
    """
    return vendor_averages(vendor_totals(fact), vendors).drop("trip_count")


def merge_totals(
    existing_totals: DataFrame, new_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two sets of totals, summing the measures for matching keys and keeping unmatched rows."""
    measure_cols = [name for name in existing_totals.columns if name not in keys]
    return (
        existing_totals.unionByName(new_totals)
        .groupBy(*keys)
        .agg(*sum_columns(*measure_cols))
    )
