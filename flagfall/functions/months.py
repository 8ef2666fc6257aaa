"""The monthly publication schedule and conversions between months and file paths.

A month is always represented by its first day.
"""

import re
from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATASET = "yellow_tripdata"
LANDING_PREFIX = "raw"
FIRST_MONTH = date(2024, 1, 1)
PUBLICATION_LAG_MONTHS = 3

# Only the first "<dataset>_YYYY-MM" in a path is matched. The capture group is empty if MM is not a valid month.
_FILE_MONTH_PATTERN = DATASET + "_(?=[0-9]{4}-[0-9]{2})([0-9]{4}-(?:0[1-9]|1[0-2]))?"


def add_months(start_date: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    year, month_index = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(start_date.day, monthrange(year, month_index + 1)[1])
    )


def latest_due_month(run_date: date, lag_months: int = PUBLICATION_LAG_MONTHS) -> date:
    """Return the latest month that the publisher should have released by `run_date`."""
    return add_months(run_date.replace(day=1), -lag_months)


def due_months(
    first_month: date, run_date: date, lag_months: int = PUBLICATION_LAG_MONTHS
) -> list[date]:
    """Return all months from `first_month` onwards that should have been released by `run_date`."""
    first = first_month.replace(day=1)
    last = latest_due_month(run_date, lag_months)
    month_count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first, offset) for offset in range(month_count)]


def file_name(month: date) -> str:
    return f"{DATASET}_{month.year:04}-{month.month:02}.parquet"


def month_of_file(name: str) -> date | None:
    """Parse the month from a name generated by `file_name`. Returns None for any other name."""
    match = re.fullmatch(DATASET + r"_([1-9][0-9]{3})-(0[1-9]|1[0-2])\.parquet", name)
    return date(int(match[1]), int(match[2]), 1) if match else None


def month_of_landing_path(path: str) -> date | None:
    """Parse the month from a path generated by `landing_path`. Returns None for any other path."""
    month = month_of_file(path.rpartition("/")[2])
    return month if month and landing_path(month) == path else None


def landing_folder(month: date) -> str:
    """Return the month's directory relative to the landing root. Used by both the existence check and the copy."""
    return f"{LANDING_PREFIX}/{DATASET}/{month.year:04}/{month.month:02}/"


def landing_path(month: date) -> str:
    return landing_folder(month) + file_name(month)


def file_month_sql(path_column: str) -> str:
    """Return `file_month` as a SQL expression for use in view definitions."""
    return f"CAST(nullif(regexp_extract({path_column}, '{_FILE_MONTH_PATTERN}', 1), '') AS DATE)"


def file_month(path_column: str) -> Column:
    """Extract the month from a file path, or null if the path has no valid month."""
    return F.expr(file_month_sql(path_column))


def with_file_month(per_file: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Add `file_month` to rows already aggregated by path, dropping files with no valid month.

    A plain filter would be pushed down below the aggregation and parse the path for every trip. Exploding
    an array of at most one month parses it only once per group.
    """
    return per_file.withColumn(
        "file_month", F.explode(F.array_compact(F.array(file_month(path_column))))
    )
