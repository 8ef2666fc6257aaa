"""Validation rule for the timestamps of staged trips.

The rule uses three-valued logic: a null timestamp can make it evaluate to null, leaving the trip neither
valid nor quarantined. The not-null and split checks report those trips.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.clock import wall_clock_literal
from flagfall.functions.months import add_months

EARLIEST_PICKUP = date(2020, 1, 1)


def pickup_upper_bound(run_date: date) -> date:
    """Return the exclusive upper bound for valid pickup times: midnight one month after `run_date`."""
    return add_months(run_date, 1)


def validity_rule_sql(run_date: date) -> str:
    """Return the rule as a SQL predicate for view definitions, parenthesised so NOT negates the whole expression."""
    return (
        "(dropoff_datetime >= pickup_datetime"
        f" AND pickup_datetime >= TIMESTAMP_NTZ '{EARLIEST_PICKUP}'"
        f" AND pickup_datetime < TIMESTAMP_NTZ '{pickup_upper_bound(run_date)}')"
    )


def has_plausible_times(run_date: date) -> Column:
    """Return true for valid trips, false for trips to quarantine, and null if validity is unknown."""
    return F.expr(validity_rule_sql(run_date))


def verdict(run_date: date) -> Column:
    """Return the validation status: 'valid', 'quarantined' or 'undecided'."""
    is_valid = has_plausible_times(run_date)
    return (
        F.when(is_valid, "valid").when(~is_valid, "quarantined").otherwise("undecided")
    )


def quarantine_reason(run_date: date) -> Column:
    """Return the reason code for the first condition a trip fails, or null if it is not quarantined."""
    pickup = F.col("pickup_datetime")
    return (
        F.when(F.col("dropoff_datetime") < pickup, "reversed")
        .when(pickup < wall_clock_literal(EARLIEST_PICKUP), "too_old")
        .when(
            pickup >= wall_clock_literal(pickup_upper_bound(run_date)), "too_far_ahead"
        )
    )
