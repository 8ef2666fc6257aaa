"""Estimate each vendor's effective tariff from metered fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.measures import is_measurable_trip, trip_count, trip_minutes
from flagfall.operators.fact import with_vendor_name
from flagfall.schemas import STANDARD_RATE

MAX_METERED_FARE = 250

# Relative tolerance within which a difference is floating-point error and is treated as zero.
_NUMERICAL_TOLERANCE = 1e-13


def fit_tariffs(fact: DataFrame, vendors: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit fare = base + per_mile * miles + per_minute * minutes by least squares, per vendor and year.

    With two predictors the fit has a closed form in means and covariances, so one aggregation fits all
    groups at once. The fit is null when miles and minutes are collinear or either is constant.
    """
    fare = F.col("fare_amount")
    metered_trips = fact.filter(
        (F.col("rate_code_id") == STANDARD_RATE)
        & (fare > 0)
        & (fare <= MAX_METERED_FARE)
        & is_measurable_trip()
    ).select(
        "vendor_id",
        F.year("pickup_datetime").alias("pickup_year"),
        F.col("trip_distance").alias("miles"),
        trip_minutes().alias("minutes"),
        fare.alias("fare"),
    )

    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_miles_fare = F.covar_pop("miles", "fare")
    cov_minutes_fare = F.covar_pop("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (
        (F.min("miles") < F.max("miles"))
        & (F.min("minutes") < F.max("minutes"))
        & (determinant > var_miles * var_minutes * _NUMERICAL_TOLERANCE)
    )
    per_mile = F.try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes, determinant
    )
    var_residual = (
        F.var_pop("fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    tariff_exprs = {
        "base_fare": F.avg("fare")
        - per_mile * F.avg("miles")
        - per_minute * F.avg("minutes"),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.when(
            var_residual > F.var_pop("fare") * _NUMERICAL_TOLERANCE,
            F.sqrt(var_residual),
        ).otherwise(0.0),
    }
    tariffs = (
        metered_trips.groupBy("vendor_id", "pickup_year")
        .agg(
            trip_count(),
            *(
                F.when(is_solvable, expr).alias(name)
                for name, expr in tariff_exprs.items()
            )
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    return with_vendor_name(tariffs, vendors).drop("vendor_name")
