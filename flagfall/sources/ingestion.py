"""Ingest monthly files from the publisher into the landing zone and find missing months."""

import logging
from collections.abc import Iterable
from datetime import date, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from flagfall.cluster import run_in_parallel, create_local_df
from flagfall.functions.months import (
    PUBLICATION_LAG_MONTHS,
    add_months,
    due_months,
    landing_path,
    with_file_month,
)
from flagfall.schemas import RAW_MONTH
from flagfall.sources.landing import LandingZone
from flagfall.sources.publisher import Publisher
from flagfall.sources.raw_table import RawTable

log = logging.getLogger(__name__)

# Exit code that tells the scheduler there is no new data, so it can skip downstream tasks.
NOTHING_NEW_EXIT_CODE = 99


class LandingStatus(StrEnum):
    LANDED = "landed"
    SKIPPED = "skipped"
    FAILED = "failed"

    @property
    def exit_code(self) -> int:
        return {"landed": 0, "skipped": NOTHING_NEW_EXIT_CODE, "failed": 1}[self]


def land_month(
    publisher: Publisher, landing: LandingZone, year: int, month: int
) -> LandingStatus:
    """Copy a released month to its landing directory, unless the directory already contains data.

    Rows are stored by file month, regardless of pickup time. The publisher is not accessed for skipped
    months. Returns FAILED if the month is unavailable; errors during the copy propagate.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, not {month}")
    first_day = date(year, month, 1)
    if landing.has_month(first_day):
        status = LandingStatus.SKIPPED
    elif publisher.offers(first_day):
        landing.land(publisher.read_month(first_day), landing_path(first_day))
        status = LandingStatus.LANDED
    else:
        status = LandingStatus.FAILED
    log.info("%s: %s", landing_path(first_day), status)
    return status


def land_months(
    publisher: Publisher, landing: LandingZone, months: Iterable[date]
) -> dict[date, LandingStatus]:
    """Land several months in parallel. An unavailable month doesn't stop the others."""
    months = sorted(set(months))
    copy_tasks = [
        partial(land_month, publisher, landing, month.year, month.month)
        for month in months
    ]
    return dict(zip(months, run_in_parallel(landing.spark, copy_tasks)))


def replace_months(
    publisher: Publisher,
    landing: LandingZone,
    raw: RawTable,
    months: Iterable[date],
    loaded_at: datetime | None = None,
) -> None:
    """Replace the loaded data for the given months with the publisher's current versions.

    The new versions are landed first, so a later replay of the landing zone doesn't revert them.
    """
    months = sorted(set(months))
    missing = [str(month) for month in months if not publisher.offers(month)]
    if missing:
        raise ValueError(f"The publisher doesn't offer {', '.join(missing)}")
    copy_tasks = [
        partial(landing.land, publisher.read_month(month), landing_path(month))
        for month in months
    ]
    run_in_parallel(landing.spark, copy_tasks)
    raw.reload_files(landing, [landing_path(month) for month in months], loaded_at)


def pending_months(
    raw_df: DataFrame,
    first_month: date,
    run_date: date,
    lag_months: int = PUBLICATION_LAG_MONTHS,
) -> DataFrame:
    """Return the due months with no file in the raw table, matching on file month rather than pickup time.

    `raw_df` may have one row per trip or per file. Paths are parsed only if the file month column is missing.
    """
    due_df = create_local_df(
        raw_df.sparkSession,
        [
            (month, add_months(month, lag_months), landing_path(month))
            for month in due_months(first_month, run_date, lag_months)
        ],
        "file_month date, due_date date, landing_path string",
    )
    if RAW_MONTH in raw_df.columns:
        loaded_df = raw_df.select(RAW_MONTH).distinct().toDF("file_month")
    else:
        loaded_df = with_file_month(
            raw_df.select("_source_file").distinct(), "_source_file"
        )
    return due_df.join(loaded_df, "file_month", "left_anti")
