"""Origin-destination reports for zones and boroughs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import MICROS_PER_SECOND
from flagfall.functions.measures import (
    clock_minutes,
    pickup_month,
    total_revenue,
    trip_count,
    trip_micros,
)
from flagfall.operators.fact import ROUTE, with_zone_attributes
from flagfall.operators.percentiles import exact_percentiles

BOROUGH_PAIR = ["pu_borough", "do_borough"]


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean duration per ordered borough pair, with its share of the origin's trips."""
    flows = fact.groupBy(*BOROUGH_PAIR).agg(
        trip_count(), total_revenue(), F.avg(clock_minutes()).alias("avg_trip_minutes")
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("pu_borough"))
    return flows.withColumn("origin_share", F.col("trip_count") / origin_total)


def top_routes_by_month(
    fact: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's busiest routes, breaking ties by lower zone ids. Zone names are joined after filtering."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    top_routes = (
        fact.groupBy(pickup_month(), *ROUTE)
        .agg(trip_count(), total_revenue())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    return with_zone_attributes(top_routes, zones, ["zone"]).select(
        "pickup_month",
        "route_rank",
        *ROUTE,
        "pu_zone",
        "do_zone",
        "trip_count",
        "total_revenue",
    )


def heavy_routes(fact: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter routes that account for at least `min_share` of all trips.

    The zone lookup bounds route cardinality, so exact partial counts are as small as a
    frequent-items sketch would be, with no approximation error.
    """
    route_counts = fact.groupBy(*ROUTE).agg(trip_count())
    with_total = route_counts.withColumn(
        "all_trips", route_counts.agg(F.sum("trip_count")).scalar()
    )
    return with_total.filter(F.col("trip_count") / F.col("all_trips") >= min_share)


def trip_duration_percentiles(
    fact: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles in seconds per borough pair. Zero durations are excluded as missing data."""
    timed_trips = fact.filter(
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    ).withColumn("micros", trip_micros())
    percentile_cols = {f"p{p}_seconds": p for p in percentiles}
    return exact_percentiles(
        timed_trips, BOROUGH_PAIR, "micros", percentile_cols
    ).select(
        *BOROUGH_PAIR,
        F.col("group_size").alias("trip_count"),
        *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in percentile_cols),
    )
