"""Forecast hourly pickups for the months that the publisher hasn't released yet."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.cluster import materialize, union_all
from flagfall.functions.clock import HOURS_PER_DAY, wall_clock_literal, integer_divide
from flagfall.functions.measures import pickup_date, sum_or_zero
from flagfall.functions.months import add_months

HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# The weekly level is the trimmed mean of this many recent weeks, excluding the highest and the lowest.
_LEVEL_WEEKS = 4

# Half-life of the exponential decay applied to each week's weight in the seasonal profile.
_SEASONALITY_HALF_LIFE_WEEKS = 26

# Each borough's seasonality is shrunk toward a citywide prior with the weight of this many trips.
_CITY_SEASONALITY_PRIOR_TRIPS = 500

# Weeks are assigned round-robin to this many groups, and seasonality is the median across groups. A one-off event
# or a heavily duplicated record affects only one group, so it isn't repeated in every forecast week.
_WEEK_GROUPS = 5


def forecast_hourly_pickups(fact: DataFrame, month: date) -> DataFrame:
    """Forecast each borough's pickups for every hour of `month`, using only earlier trips.

    The forecast is the weekly level multiplied by the seasonal share for that weekday and hour.
    The result also includes the actuals and a seasonal naive baseline that repeats the last week.
    """
    hour, trips = F.col("hour"), F.col("trips")
    hours_from_start = F.datediff(pickup_date(), F.lit(month)) * HOURS_PER_DAY + F.hour(
        "pickup_datetime"
    )
    counts = materialize(
        fact.groupBy("pu_borough", hours_from_start.alias("hour")).agg(
            F.count("*").alias("trips")
        )
    )

    last_hour = (add_months(month, 1) - month).days * HOURS_PER_DAY - 1
    slot_hours = F.sequence("slot", F.lit(last_hour), F.lit(HOURS_PER_WEEK))
    return (
        _forecast_weekly_slots(counts.filter(hour < 0))
        .withColumn("hour", F.explode(slot_hours))
        .join(counts.filter(hour >= 0), ["pu_borough", "hour"], "left")
        .select(
            "pu_borough",
            F.timestamp_add("HOUR", hour, wall_clock_literal(month)).alias(
                "hour_start"
            ),
            F.zeroifnull(trips).alias("actual_trips"),
            "naive_trips",
            "forecast_trips",
        )
    )


def _forecast_weekly_slots(history: DataFrame) -> DataFrame:
    """Compute the naive and model forecasts per borough and hour-of-week `slot` from counts at negative hours."""
    weeks_ago = F.ceil(-F.col("hour") / HOURS_PER_WEEK)
    slot_spine = (
        history.select("pu_borough")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(-HOURS_PER_WEEK), F.lit(-1))))
    )
    # Weeks in the same round-robin cycle share a decay factor, so that the groups stay comparable.
    decay = F.pow(
        0.5,
        F.ceil(weeks_ago / _WEEK_GROUPS) * _WEEK_GROUPS / _SEASONALITY_HALF_LIFE_WEEKS,
    )
    group_sums = [
        sum_or_zero(F.col("trips") * decay, where=weeks_ago % _WEEK_GROUPS == n)
        for n in range(_WEEK_GROUPS)
    ]
    week_cols = [f"week_{n}" for n in range(1, _LEVEL_WEEKS + 1)]
    day_window = Window.partitionBy(
        "pu_borough", integer_divide(F.col("slot"), HOURS_PER_DAY)
    )
    slots = (
        union_all([history, slot_spine])
        .groupBy("pu_borough", F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sort_array(F.array(*group_sums))[_WEEK_GROUPS // 2].alias("weight"),
            sum_or_zero("trips").alias("trips"),
            *(
                sum_or_zero("trips", where=weeks_ago == n).alias(name)
                for n, name in enumerate(week_cols, start=1)
            ),
        )
        .withColumns(
            {
                f"city_{name}": F.sum(name).over(Window.partitionBy("slot"))
                for name in ("weight", "trips")
            }
        )
        .withColumn("last_weeks_day", F.sum(week_cols[0]).over(day_window))
    )

    borough_window = Window.partitionBy("pu_borough")
    # Fall back to unweighted shares when the history is so short or sparse that every median is zero.
    unweighted_share = F.col("city_trips") / F.sum("city_trips").over(borough_window)
    city_share = F.coalesce(
        F.try_divide("city_weight", F.sum("city_weight").over(borough_window)),
        unweighted_share,
    )
    seasonal_share = (F.col("weight") + _CITY_SEASONALITY_PRIOR_TRIPS * city_share) / (
        F.sum("weight").over(borough_window) + _CITY_SEASONALITY_PRIOR_TRIPS
    )
    return slots.select(
        "pu_borough",
        "slot",
        F.col(week_cols[0]).alias("naive_trips"),
        (_weekly_level(week_cols, borough_window) * seasonal_share).alias(
            "forecast_trips"
        ),
    )


def _weekly_level(week_cols: list[str], borough_window: WindowSpec) -> Column:
    """Return the trimmed mean of recent weeks, clamped to 7x last week's daily range to track level shifts."""
    totals = [F.sum(name).over(borough_window) for name in week_cols]
    trimmed_mean = (sum(totals) - F.greatest(*totals) - F.least(*totals)) / (
        len(totals) - 2
    )
    daily_min = F.min("last_weeks_day").over(borough_window)
    daily_max = F.max("last_weeks_day").over(borough_window)
    return F.greatest(7 * daily_min, F.least(trimmed_mean, 7 * daily_max))
