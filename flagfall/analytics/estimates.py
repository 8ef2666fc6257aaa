"""Approximate aggregates with known error, using quantile sketches and a sample of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.measures import pickup_month, sum_or_zero, trip_count

SAMPLE_FRACTION = 0.1


def approx_fare_quantiles(
    fact: DataFrame,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate fare quantiles per pickup month and overall, with a null month marking the overall rows.

    A fare's rank is off by at most `rank_error` times the group size. Only bounded-size sketches are shuffled.
    """
    quantiles = F.percentile_approx(
        "fare_amount", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        fact.filter(F.col("fare_amount").isNotNull())
        .select(pickup_month(), "fare_amount")
        .rollup("pickup_month")
        .agg(
            trip_count(),
            quantiles.alias("fare"),
            F.lit(list(percentiles)).alias("percent"),
        )
        .select("pickup_month", "trip_count", F.inline(F.arrays_zip("percent", "fare")))
        .select("pickup_month", "percent", "trip_count", "fare")
    )


def sample_trips(
    fact: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Sample each trip independently, including duplicate rows. The seed makes task retries deterministic."""
    return fact.sample(fraction=fraction, seed=seed)


def revenue_from_sample(
    sample: DataFrame, fact: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate each borough's trips and revenue from a sample, and include the exact trip count."""
    estimates = sample.groupBy("pu_borough").agg(
        F.round(F.count("*") / fraction).cast("long").alias("estimated_trips"),
        (sum_or_zero("total_amount") / fraction).alias("estimated_revenue"),
    )
    return (
        fact.groupBy("pu_borough")
        .agg(trip_count())
        .join(estimates, "pu_borough", "left")
        .fillna(0)
    )
