"""Fleet utilization over time: concurrent trips, occupancy, wait times and net flow per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup, materialize, union_all
from flagfall.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    integer_divide,
)
from flagfall.functions.measures import sum_or_zero, sum_columns

_MINUTES_PER_DAY = MICROS_PER_DAY // MICROS_PER_MINUTE

# A (zone, day) key is hot above this share of all events, which only happens with heavily duplicated records.
_HOT_KEY_SHARE = 0.01


def zone_net_flow(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups for every zone and hour of day, with a running total over the day."""

    def make_event(prefix: str, time_col: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_location_id").alias("location_id"),
            F.hour(time_col).alias("hour_of_day"),
            F.lit(prefix == "pu").alias("is_pickup"),
        )

    events = fact.select(
        F.inline(
            F.array(
                make_event("pu", "pickup_datetime"),
                make_event("do", "dropoff_datetime"),
            )
        )
    )
    zone_hour_grid = zones.select(
        "location_id",
        F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour_of_day"),
    )
    return (
        union_all([events, zone_hour_grid])
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "running_net",
            F.sum("net_inflow").over(
                Window.partitionBy("location_id").orderBy("hour_of_day")
            ),
        )
    )


def concurrent_trips_peak(fact: DataFrame) -> DataFrame:
    """Find each date's peak number of concurrent trips and the time it is first reached.

    Concurrency is a running sum of +1 at pickups and -1 at dropoffs. The first scan aggregates these per minute,
    so the date range bounds its output. That gives the concurrency at each minute's end and an upper bound within
    it: the starting concurrency plus its pickups. The second scan sorts events only for minutes whose upper bound
    reaches the day's highest known concurrency. The only unpartitioned window runs over one row per day.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    event_time = F.col("moment")
    minute = F.col("minute")
    delta = F.col("change")
    endpoints = F.array(
        F.struct(epoch_micros(pickup).alias("moment"), F.lit(1).alias("change")),
        F.struct(epoch_micros(dropoff).alias("moment"), F.lit(-1).alias("change")),
    )
    events = fact.filter(dropoff > pickup).select(F.inline(endpoints))
    events = events.withColumn("minute", integer_divide(event_time, MICROS_PER_MINUTE))

    running_window = (
        Window.partitionBy("day")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_minutes = materialize(
        events.groupBy("minute")
        .agg(*sum_columns("change"), F.count_if(delta > 0).alias("pickups"))
        .withColumn("day", integer_divide(minute, _MINUTES_PER_DAY))
        .withColumn("opening", F.sum(delta).over(running_window) - delta)
        .withColumns(
            {
                "best_known": F.max(F.col("opening") + delta).over(day_window),
                "day_change": F.sum(delta).over(day_window),
                "started_trips": F.sum("pickups").over(day_window),
            }
        )
        .filter(
            (F.col("opening") + F.col("pickups") >= F.col("best_known"))
            | (minute % _MINUTES_PER_DAY == 0)
        )
    )

    concurrency = F.col("opening") + F.sum(delta).over(
        Window.partitionBy("minute").orderBy(event_time)
    )
    peaks = (
        join_lookup(
            events, candidate_minutes.select("minute", "day", "opening"), ["minute"]
        )
        .groupBy("day", "minute", "opening", "moment")
        .agg(*sum_columns("change"))
        .withColumn(
            "peak",
            F.struct(concurrency.alias("level"), (-event_time).alias("earliness")),
        )
        .groupBy("day")
        .agg(F.max("peak").alias("peak"), F.min(event_time).alias("first_at"))
    )
    daily_stats = peaks.join(
        candidate_minutes.select("day", "day_change", "started_trips").distinct(), "day"
    )

    # `level` is relative to the carryover from earlier days, which applies from midnight until the day's first event.
    midnight = F.col("day") * MICROS_PER_DAY
    peak = F.col("peak")
    peaks_at_midnight = (F.col("first_at") > midnight) & (peak["level"] <= 0)
    carryover = F.sum("day_change").over(Window.orderBy("day")) - F.col("day_change")
    return daily_stats.select(
        from_epoch_micros(midnight).cast("date").alias("trip_date"),
        "started_trips",
        (carryover + F.when(peaks_at_midnight, 0).otherwise(peak["level"])).alias(
            "peak_trips"
        ),
        from_epoch_micros(
            F.when(peaks_at_midnight, midnight).otherwise(-peak["earliness"])
        ).alias("peak_at"),
    ).filter(F.col("started_trips") > 0)


def occupied_time_by_hour(fact: DataFrame) -> DataFrame:
    """Compute occupied hours and revenue per borough and hour of day, prorating each paid trip over its duration.

    A trip's overlap with each hour of day has a closed form, so even a multi-year trip explodes to only 24 rows.
    """
    start, end = F.col("start"), F.col("end")
    trips = fact.filter(
        (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & (F.col("total_amount") > 0)
    ).select(
        "pu_borough",
        "total_amount",
        epoch_micros(F.col("pickup_datetime")).alias("start"),
        epoch_micros(F.col("dropoff_datetime")).alias("end"),
    )
    first_hour = integer_divide(start, MICROS_PER_HOUR)
    last_hour = integer_divide(end - 1, MICROS_PER_HOUR)
    overlapping_hours = F.sequence(
        first_hour, F.least(last_hour, first_hour + (HOURS_PER_DAY - 1))
    )

    def cumulative_micros_in_hour(timestamp: Column) -> Column:
        """Return the microseconds between the epoch and `timestamp` that fall in this hour of day."""
        hour_offset = (
            timestamp % MICROS_PER_DAY - F.col("hour_of_day") * MICROS_PER_HOUR
        )
        prior_days_micros = integer_divide(timestamp, MICROS_PER_DAY) * MICROS_PER_HOUR
        return prior_days_micros + F.greatest(
            F.lit(0), F.least(hour_offset, F.lit(MICROS_PER_HOUR))
        )

    return (
        trips.withColumn("hour", F.explode(overlapping_hours))
        .withColumn("hour_of_day", (F.col("hour") % HOURS_PER_DAY).cast("int"))
        .withColumn(
            "micros", cumulative_micros_in_hour(end) - cumulative_micros_in_hour(start)
        )
        .groupBy("pu_borough", "hour_of_day")
        .agg(
            F.sum(F.col("micros") / MICROS_PER_HOUR).alias("occupied_hours"),
            F.sum(F.col("micros") / (end - start) * F.col("total_amount")).alias(
                "revenue"
            ),
        )
        .withColumn("revenue_per_hour", F.col("revenue") / F.col("occupied_hours"))
    )


def next_pickup_wait(
    fact: DataFrame, max_wait_seconds: int = 3600, slot_events: int = 100_000
) -> DataFrame:
    """Count each zone's dropoffs followed by a pickup there within `max_wait_seconds`, and compute the mean wait.

    This is an as-of join implemented with window functions. Events are partitioned by zone and time slot and
    scanned in reverse order. They are shuffled once, as an offset and a count. Only the few dropoffs after a
    slot's last pickup are shuffled again, to be matched with the first pickup of the next slot.

    An initial count per zone and day sets the slot length, between the maximum wait and one day, so that the
    largest slots hold about `slot_events` events. It also identifies hot keys, whose duplicate events are
    pre-aggregated before the shuffle.
    """
    max_wait = max_wait_seconds * MICROS_PER_SECOND
    day = integer_divide(F.col("moment"), MICROS_PER_DAY).alias("day")
    offset = F.col("offset")
    dropoffs = F.col("dropoffs")
    wait = F.col("wait")
    endpoints = [
        F.struct(
            F.col(zone).alias("location_id"),
            epoch_micros(F.col(ts)).alias("moment"),
            F.lit(n).alias("dropoffs"),
        )
        for zone, ts, n in (
            ("pu_location_id", "pickup_datetime", 0),
            ("do_location_id", "dropoff_datetime", 1),
        )
    ]
    events = fact.select(F.inline(F.array(*endpoints))).withColumn(
        "zone_day", F.xxhash64("location_id", day)
    )
    key_counts = materialize(events.groupBy("zone_day").count())
    total_events, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    slot_len = max(
        max_wait, MICROS_PER_DAY * slot_events // max(max_key_count or 0, slot_events)
    )
    events = events.withColumns(
        {
            "slot": integer_divide(F.col("moment"), slot_len),
            "offset": F.col("moment") % slot_len,
        }
    )
    if total_events and max_key_count > (
        threshold := max(slot_events, total_events * _HOT_KEY_SHARE)
    ):
        is_hot = F.col("zone_day").isin(
            [
                row.zone_day
                for row in key_counts.filter(F.col("count") > threshold).collect()
            ]
        )
        hot_agg = (
            events.filter(is_hot)
            .groupBy("location_id", "slot", "offset", dropoffs > 0)
            .agg(*sum_columns("dropoffs"))
        )
        events = union_all([events.filter(~is_hot), hot_agg])

    # Dropoffs sort first on timestamp ties, so they match only strictly later pickups.
    reverse_window = Window.partitionBy("location_id", "slot").orderBy(
        offset.desc(), dropoffs.desc()
    )
    is_pickup = dropoffs == 0
    next_pickup = F.min(F.when(is_pickup, offset)).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    may_match_next_slot = ~is_pickup & wait.isNull() & (slot_len - offset <= max_wait)
    is_early_pickup = is_pickup & (offset < max_wait)
    boundary_stats = (
        events.withColumn("wait", next_pickup - offset)
        .groupBy(
            "location_id",
            F.when(may_match_next_slot, F.col("slot") + 1)
            .when(is_early_pickup, F.col("slot"))
            .alias("border"),
            F.when(may_match_next_slot, slot_len - offset).alias("until_border"),
        )
        .agg(
            *_wait_aggregates(wait, max_wait),
            F.min(F.when(is_early_pickup, offset)).alias("after_border"),
        )
    )
    cross_slot_wait = F.col("until_border") + F.min("after_border").over(
        Window.partitionBy("location_id", "border")
    )
    totals = (
        boundary_stats.withColumn("wait", cross_slot_wait)
        .groupBy("location_id")
        .agg(
            *_wait_aggregates(wait, max_wait),
            F.sum("matched").alias("matched_inside"),
            F.sum("seconds").alias("inside"),
        )
        .withColumn("matched", F.col("matched") + F.col("matched_inside"))
        .filter(dropoffs > 0)
    )
    avg_wait = F.try_divide(F.col("seconds") + F.col("inside"), F.col("matched"))
    return totals.select(
        "location_id", "dropoffs", "matched", avg_wait.alias("avg_wait_seconds")
    )


def _wait_aggregates(wait: Column, max_wait: int) -> list[Column]:
    matched = F.when(wait <= max_wait, F.col("dropoffs"))
    seconds = matched * (wait / MICROS_PER_SECOND)
    return [
        *sum_columns("dropoffs"),
        sum_or_zero(matched).alias("matched"),
        sum_or_zero(seconds).alias("seconds"),
    ]
