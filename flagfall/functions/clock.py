"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`timestampdiff`, `date_trunc`, `unix_micros` and Python datetime literals all convert through the
session time zone and give incorrect results around DST transitions. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
HOURS_PER_DAY = 24
MICROS_PER_DAY = HOURS_PER_DAY * MICROS_PER_HOUR

EPOCH = date(1970, 1, 1)


def wall_clock_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", micros, wall_clock_literal(EPOCH))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds. Inverse of `from_epoch_micros`."""
    return elapsed_micros(wall_clock_literal(EPOCH), timestamp)


def elapsed_whole_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return exact elapsed microseconds. Whole and fractional seconds are converted separately to avoid overflow."""
    seconds = elapsed_whole_seconds(start, end)
    fraction = (end - start) - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def is_duration_between(
    start: Column, end: Column, min_duration: timedelta, max_duration: timedelta
) -> Column:
    """Check whether the elapsed time is between `min_duration` and `max_duration`, inclusive."""
    return (end - start).between(F.lit(min_duration), F.lit(max_duration))


def minute_boundaries_crossed(start: Column, end: Column) -> Column:
    """Count minute boundaries between two timestamps: 10:00:59 to 10:01:00 is 1, and 10:00:00 to 10:00:59 is 0."""

    def to_minute_index(timestamp: Column) -> Column:
        return integer_divide(
            elapsed_whole_seconds(wall_clock_literal(date.min), timestamp), 60
        )

    return to_minute_index(end) - to_minute_index(start)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic to avoid floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def month_of(timestamp: Column) -> Column:
    """Truncate a wall-clock timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(month: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(month) * 12 + F.month(month)
