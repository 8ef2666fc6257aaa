"""Predict trip duration from distance, pickup and dropoff areas, and pickup time."""

from functools import partial
from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.audits.profiles import vendor_metric_profile
from flagfall.cluster import run_in_parallel, join_lookup, materialize
from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.functions.measures import (
    has_plausible_distance,
    has_plausible_duration,
    log_band,
    trip_minutes,
)
from flagfall.models.additive import AdditiveModel, fit_additive_model
from flagfall.operators.fact import with_vendor_name, with_zone_attributes

_CATEGORIES = ["pu_area", "do_area", "time_slot", "unmeasured_route"]
_NUMBERS = ["log_miles", "log_miles_squared"]

# Clamps the exponent to prevent overflow and underflow. Realistic predictions are far from this bound.
_SAFE_EXPONENT = 600

# Used when there is no training data: five minutes plus five minutes per mile.
_FALLBACK_MODEL = AdditiveModel(intercept=log(5), slopes={"log_miles": 1.0})


def fit_duration_model(fact: DataFrame, zones: DataFrame) -> AdditiveModel:
    """Fit a ridge regression on log minutes, so that area and time-of-day effects are multiplicative.

    Trips are pre-aggregated by areas, time slot and distance band. The zone lookup bounds the
    number of groups, so the cost of the regression is independent of the number of trips.
    """
    training_df = (
        _with_features(fact.filter(has_plausible_duration()), zones)
        .groupBy(*_CATEGORIES, log_band(F.col("miles"), 3).alias("distance_band"))
        .agg(
            F.count("*").alias("trips"),
            F.avg(F.log(trip_minutes())).alias("label"),
            *(F.avg(name).alias(name) for name in _NUMBERS),
        )
    )
    # MLlib solves the normal equations for small feature counts and uses an iterative solver otherwise.
    estimator = LinearRegression(solver="auto")
    return (
        fit_additive_model(training_df, _CATEGORIES, _NUMBERS, estimator, prior_trips=1)
        or _FALLBACK_MODEL
    )


def predict_durations(
    model: AdditiveModel, fact: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add `predicted_minutes`, which is finite and positive. The dropoff time is not used as a feature."""
    trips = _with_features(fact, zones)
    minutes = F.exp(
        F.greatest(
            F.lit(-_SAFE_EXPONENT), F.least(model.score(trips), F.lit(_SAFE_EXPONENT))
        )
    )
    return trips.select(*fact.columns, minutes.alias("predicted_minutes"))


def estimate_unrecorded_durations(
    fact: DataFrame, zones: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Flag whether each known vendor records durations, and estimate the average minutes for those that don't.

    Some meters log identical pickup and dropoff times. Their durations are imputed by a model fitted on other vendors.
    """
    vendor_metrics = vendor_metric_profile(fact).select(
        "vendor_id", "trip_count", "duration_always_zero"
    )
    vendor_profile, model = run_in_parallel(
        fact.sparkSession,
        [
            partial(materialize, vendor_metrics),
            partial(fit_duration_model, fact, zones),
        ],
    )
    zero_duration_vendors = vendor_profile.filter("duration_always_zero").select(
        "vendor_id"
    )
    trips_to_impute = join_lookup(
        fact, zero_duration_vendors, ["vendor_id"], "left_semi"
    )
    estimates = (
        predict_durations(model, trips_to_impute, zones)
        .groupBy("vendor_id")
        .agg(F.avg("predicted_minutes").alias("estimated_trip_minutes"))
    )
    return with_vendor_name(
        vendor_profile.join(estimates, "vendor_id", "left"), vendors
    ).select(
        "vendor_id",
        "vendor_name",
        "trip_count",
        (~F.col("duration_always_zero")).alias("records_durations"),
        "estimated_trip_minutes",
    )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the model features. Zones are encoded by borough and service zone, which generalizes to unseen zones.

    When the distance is missing or implausible, the pickup and dropoff area pair is used as a proxy.
    """
    areas = zones.withColumn("area", F.concat_ws(" / ", "borough", "service_zone"))
    is_weekend = F.weekday("pickup_datetime") >= 5
    miles = F.when(has_plausible_distance(), F.col("trip_distance"))
    log_miles = F.log1p(F.zeroifnull(miles))
    return with_zone_attributes(trips, areas, ["area"]).withColumns(
        {
            "time_slot": F.hour("pickup_datetime")
            + HOURS_PER_DAY * is_weekend.cast("int"),
            "unmeasured_route": F.when(
                miles.isNull(), F.concat_ws(" to ", "pu_area", "do_area")
            ),
            "miles": miles,
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
        }
    )
