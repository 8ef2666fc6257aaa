"""Dimensions and measures for staged trips, defined once to keep all reports consistent."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions import clock

# Readings outside these bounds are treated as meter errors and excluded from speed calculations and model fitting.
MAX_PLAUSIBLE_MILES = 100
MIN_PLAUSIBLE_MINUTES = 1
MAX_PLAUSIBLE_MINUTES = 180


def _trip_time_columns() -> tuple[Column, Column]:
    return F.col("pickup_datetime"), F.col("dropoff_datetime")


def pickup_hour() -> Column:
    return F.hour("pickup_datetime").alias("pickup_hour")


def pickup_date() -> Column:
    return F.col("pickup_datetime").cast("date").alias("pickup_date")


def pickup_month() -> Column:
    return clock.month_of(F.col("pickup_datetime")).alias("pickup_month")


def clock_minutes() -> Column:
    """Return trip duration as reported in the marts: the number of minute boundaries crossed."""
    return clock.minute_boundaries_crossed(*_trip_time_columns())


def trip_micros() -> Column:
    return clock.elapsed_micros(*_trip_time_columns())


def trip_whole_seconds() -> Column:
    return clock.elapsed_whole_seconds(*_trip_time_columns())


def trip_minutes() -> Column:
    """Return trip duration in fractional minutes."""
    return trip_micros() / clock.MICROS_PER_MINUTE


def has_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (
        F.col("trip_distance") <= MAX_PLAUSIBLE_MILES
    )


def has_plausible_duration() -> Column:
    min_duration = timedelta(minutes=MIN_PLAUSIBLE_MINUTES)
    max_duration = timedelta(minutes=MAX_PLAUSIBLE_MINUTES)
    return clock.is_duration_between(*_trip_time_columns(), min_duration, max_duration)


def is_measurable_trip() -> Column:
    """Check whether both distance and duration are plausible enough to estimate a speed or tariff."""
    return has_plausible_distance() & has_plausible_duration()


def tip_percentage() -> Column:
    """Return the tip as a percentage of the metered fare, or null if the fare is zero."""
    return F.try_divide("tip_amount", "fare_amount") * 100


def row_count() -> Column:
    return F.count("*").alias("row_count")


def trip_count() -> Column:
    return F.count("*").alias("trip_count")


def total_revenue() -> Column:
    """Sum `total_amount`, including refunds. Returns null if there are no non-null amounts."""
    return F.sum("total_amount").alias("total_revenue")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its original name, e.g. to roll up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount`, optionally only over rows matching `where`. Returns 0 instead of null if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def to_cents(dollars: Column) -> Column:
    """Round a dollar amount to two decimal places."""
    return F.round(dollars, 2)


def log_band(value: Column, per_doubling: int) -> Column:
    """Map a value to an integer bucket on a signed logarithmic scale. The mapping is monotonically non-decreasing.

    Zero has its own bucket, and all finite doubles span only about 2,000 x `per_doubling` buckets.
    """
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1) * per_doubling)).cast(
        "int"
    )
