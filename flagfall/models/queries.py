"""Queries that fit and score the models on a warehouse or a directory of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.dataset import open_dataset
from flagfall.functions.clock import wall_clock_literal
from flagfall.functions.measures import is_measurable_trip, trip_minutes
from flagfall.functions.months import add_months
from flagfall.models import anomalies, clusters, durations, forecast, tariffs, tips
from flagfall.operators import marts
from flagfall.operators.fact import ROUTE
from flagfall.plans.warehouse import Warehouse

# Default offsets, in months before the run date's month, for the start of scoring and for the forecast month.
# Both are well beyond the publication lag, so that actuals are available for comparison.
SCORED_MONTHS_BACK = 9
FORECAST_MONTHS_BACK = 5


def fare_tariff_fit(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Estimate each vendor's effective tariff per year."""
    dataset = open_dataset(spark, data_dir, run_date)
    return tariffs.fit_tariffs(dataset.fact, dataset.vendors)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    scored_from: date | None = None,
) -> DataFrame:
    """Train the duration model on trips before `scored_from` and predict durations for the rest."""
    dataset = open_dataset(spark, data_dir, run_date)
    train_df, test_df = _split_at(
        dataset.fact.filter(is_measurable_trip()), scored_from, dataset.run_date
    )
    scored = durations.predict_durations(
        durations.fit_duration_model(train_df, dataset.zones), test_df, dataset.zones
    )
    actual = trip_minutes().alias("actual_minutes")
    return scored.select(
        "pickup_datetime", *ROUTE, "trip_distance", actual, "predicted_minutes"
    )


def card_tip_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    scored_from: date | None = None,
) -> DataFrame:
    """Train the tip model on card trips before `scored_from` and predict tip probabilities for the rest."""
    dataset = open_dataset(spark, data_dir, run_date)
    train_df, test_df = _split_at(
        tips.card_trips(dataset.fact), scored_from, dataset.run_date
    )
    scored = tips.predict_tips(tips.fit_tip_model(train_df), test_df)
    return scored.select(
        "vendor_id",
        "pickup_datetime",
        *ROUTE,
        "fare_amount",
        "tipped",
        "tip_probability"
    )


def borough_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    forecast_month: date | None = None,
) -> DataFrame:
    """Forecast a month of hourly pickups per borough from earlier trips, alongside the actuals."""
    dataset = open_dataset(spark, data_dir, run_date)
    month = forecast_month or add_months(dataset.run_date, -FORECAST_MONTHS_BACK)
    return forecast.forecast_hourly_pickups(dataset.fact, month.replace(day=1))


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Group zones into four clusters by hourly demand profile."""
    return clusters.cluster_zones(
        clusters.hourly_profiles(open_dataset(spark, data_dir, run_date).fact)
    )


def estimate_unrecorded_durations(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish duration estimates for vendors that record none, and join them to the unchanged vendor mart."""
    dataset = open_dataset(spark, data_dir, run_date)
    warehouse = Warehouse.scratch(spark)
    mart = warehouse.publish_table(
        "mart_vendor_performance",
        marts.vendor_performance(dataset.fact, dataset.vendors),
    )
    estimates = durations.estimate_unrecorded_durations(
        dataset.fact, dataset.zones, dataset.vendors
    )
    return mart.join(
        warehouse.publish_table("mart_vendor_duration_estimates", estimates),
        ["vendor_id", "vendor_name"],
    )


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute an anomaly score for every valid trip from its distance, duration, fare, tip and route."""
    dataset = open_dataset(spark, data_dir, run_date)
    return anomalies.score_trips(dataset.valid, dataset.zones)


def _split_at(
    trips: DataFrame, day: date | None, run_date: date
) -> tuple[DataFrame, DataFrame]:
    day = day or add_months(run_date.replace(day=1), -SCORED_MONTHS_BACK)
    is_before_cutoff = F.col("pickup_datetime") < wall_clock_literal(day)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
