"""Entry points for running analytics queries on a warehouse or a directory of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import (
    demand,
    districts,
    estimates,
    fleet,
    network,
    revenue,
    routes,
)
from flagfall.dataset import open_dataset
from flagfall.plans.warehouse import Warehouse


def revenue_cube(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Aggregate trips and revenue by month, borough and hour, with all subtotals."""
    return revenue.revenue_cube(open_dataset(spark, data_dir, run_date).fact)


def monthly_revenue_growth(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compare each borough's revenue month over month and year over year."""
    return revenue.monthly_revenue_growth(open_dataset(spark, data_dir, run_date).fact)


def tips_by_payment_type(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute each vendor's tip percentage by payment type."""
    data = open_dataset(spark, data_dir, run_date)
    return revenue.tips_by_payment_type(data.fact, data.vendors)


def airport_trips_by_hour(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Aggregate trips, revenue and fees by airport, direction and hour of day."""
    data = open_dataset(spark, data_dir, run_date)
    return revenue.airport_trips_by_hour(data.fact, data.zones)


def congestion_fee_impact(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compare trips, fees and speeds before and after the congestion fee took effect."""
    data = open_dataset(spark, data_dir, run_date)
    return revenue.congestion_fee_impact(data.fact, data.zones)


def daily_demand_rolling(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return zero-filled daily pickups per borough with 7-day and 28-day rolling means."""
    return demand.daily_demand_rolling(open_dataset(spark, data_dir, run_date).fact)


def demand_anomaly_days(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Find days with an anomalous spike or drop in a borough's trip count."""
    return demand.demand_anomaly_days(open_dataset(spark, data_dir, run_date).fact)


def zone_net_flow(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) by zone and hour of day."""
    data = open_dataset(spark, data_dir, run_date)
    return fleet.zone_net_flow(data.fact, data.zones)


def concurrent_trips_peak(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Find each day's peak number of concurrent trips and the time it is first reached."""
    return fleet.concurrent_trips_peak(open_dataset(spark, data_dir, run_date).fact)


def occupied_time_by_hour(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute revenue per occupied hour, by borough and hour of day."""
    return fleet.occupied_time_by_hour(open_dataset(spark, data_dir, run_date).fact)


def next_pickup_wait(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute the mean wait between a dropoff and the next pickup in the same zone."""
    return fleet.next_pickup_wait(open_dataset(spark, data_dir, run_date).fact)


def borough_flow_matrix(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Aggregate trips, revenue and mean duration by origin and destination borough."""
    return routes.borough_flow_matrix(open_dataset(spark, data_dir, run_date).fact)


def top_routes_by_month(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return each month's top ten routes by trip count."""
    data = open_dataset(spark, data_dir, run_date)
    return routes.top_routes_by_month(data.fact, data.zones)


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.2% of all trips."""
    data = open_dataset(spark, data_dir, run_date)
    heavy_hitters = routes.heavy_routes(data.fact)
    return heavy_hitters.withColumnRenamed("trip_count", "estimated_trips")


def trip_duration_percentiles(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per borough pair."""
    return routes.trip_duration_percentiles(
        open_dataset(spark, data_dir, run_date).fact
    )


def zone_flow_rank(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute each zone's PageRank on the trip graph."""
    data = open_dataset(spark, data_dir, run_date)
    return network.rank_zones(network.zone_flows(data.fact, data.zones))


def zone_flow_districts(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Cluster zones into districts by community detection on the trip graph."""
    data = open_dataset(spark, data_dir, run_date)
    return districts.group_into_districts(
        network.zone_flows(data.fact, data.zones), data.zones
    )


def zone_travel_time_paths(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute shortest travel times between zones, using multi-hop paths where direct trips are sparse or slow."""
    data = open_dataset(spark, data_dir, run_date)
    return network.shortest_paths(network.median_edge_durations(data.fact, data.zones))


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Estimate fare quantiles per month and overall."""
    return estimates.approx_fare_quantiles(open_dataset(spark, data_dir, run_date).fact)


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Write a 10% sample of the fact table and estimate each borough's trips and revenue from it."""
    data = open_dataset(spark, data_dir, run_date)
    sample = Warehouse.scratch(spark).publish_table(
        "fct_trips_sample", estimates.sample_trips(data.fact)
    )
    return estimates.revenue_from_sample(sample, data.fact)
