"""The end-to-end jobs, from the publisher to the marts: the monthly run and the backfill."""

from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

from flagfall.functions.months import (
    PUBLICATION_LAG_MONTHS,
    due_months,
    landing_path,
    latest_due_month,
)
from flagfall.plans.warehouse import BuildReport, Warehouse
from flagfall.sources.ingestion import (
    LandingStatus,
    land_month,
    land_months,
    pending_months,
    replace_months,
)
from flagfall.sources.lookups import Lookups
from flagfall.sources.publisher import Publisher
from flagfall.sources.raw_table import read_rows_for_files


class RunStatus(StrEnum):
    BUILT = "built"
    SKIPPED = "skipped"
    UNAVAILABLE = "unavailable"
    FAILED = "failed"


class MonthStatus(StrEnum):
    PRESENT = "present"
    LOADED = "loaded"
    UNAVAILABLE = "unavailable"


@dataclass(frozen=True)
class RunReport:
    target_month: date
    status: RunStatus
    build: BuildReport | None = None


@dataclass(frozen=True)
class BackfillReport:
    months: dict[date, MonthStatus]
    build: BuildReport | None


def run_month(
    warehouse: Warehouse,
    publisher: Publisher,
    lookups: Lookups,
    run_date: date,
    loaded_at: datetime | None = None,
    lag_months: int = PUBLICATION_LAG_MONTHS,
    resume: bool = False,
) -> RunReport:
    """Land and load the latest due month, run the data quality checks, and rebuild the fact table and marts.

    A failed check leaves the loaded rows in place and the published marts untouched.

    A month that is already landed is skipped. With `resume`, an interrupted run is completed instead:
    each step derives its pending work from persisted state, and the run is skipped only if none remains.
    """
    month = latest_due_month(run_date, lag_months)
    if not (publisher.offers(month) or (resume and warehouse.landing.has_month(month))):
        return RunReport(month, RunStatus.UNAVAILABLE)
    if (
        land_month(publisher, warehouse.landing, month.year, month.month)
        is LandingStatus.SKIPPED
        and not resume
    ):
        return RunReport(month, RunStatus.SKIPPED)
    warehouse.raw.load_new_files(warehouse.landing, loaded_at)
    if not warehouse.has_unchecked_loads():
        # The last run may have been killed between publishing its tables and updating the catalog.
        warehouse.attach()
        return RunReport(month, RunStatus.SKIPPED)
    build_report = warehouse.build(lookups, run_date)
    return RunReport(
        month,
        RunStatus.FAILED if build_report.failed_checks else RunStatus.BUILT,
        build_report,
    )


def backfill(
    warehouse: Warehouse,
    publisher: Publisher,
    lookups: Lookups,
    first_month: date,
    run_date: date,
    loaded_at: datetime | None = None,
    gated: bool = True,
    lag_months: int = PUBLICATION_LAG_MONTHS,
) -> BackfillReport:
    """Land and load every due month missing from the raw table, then rebuild once if the marts are stale.

    A month counts as loaded only if its file contained rows. Months that were previously empty are fetched again.
    """
    raw, landing = warehouse.raw, warehouse.landing
    missing_months = [
        row.file_month
        for row in pending_months(
            raw.files(), first_month, run_date, lag_months
        ).collect()
    ]
    land_months(publisher, landing, missing_months)
    loaded_paths = raw.load_new_files(
        landing,
        loaded_at,
        among=set(landing.paths()) & set(map(landing_path, missing_months)),
    )

    # Loading an empty file writes no data files, so a file listing shows which months received rows.
    raw_tables = raw.tables()
    non_empty_paths = {
        path
        for path in loaded_paths
        if read_rows_for_files(raw_tables, [path]).inputFiles()
    }
    still_missing = [
        month for month in missing_months if landing_path(month) not in non_empty_paths
    ]
    newly_available = [
        month
        for month in filter(publisher.offers, still_missing)
        if not publisher.read_month(month).isEmpty()
    ]
    replace_months(publisher, landing, raw, newly_available, loaded_at)

    month_statuses = dict.fromkeys(
        due_months(first_month, run_date, lag_months), MonthStatus.PRESENT
    )
    month_statuses |= dict.fromkeys(missing_months, MonthStatus.LOADED)
    month_statuses |= dict.fromkeys(
        set(still_missing) - set(newly_available), MonthStatus.UNAVAILABLE
    )
    build_report = (
        warehouse.build(lookups, run_date, gated)
        if warehouse.marts_are_stale()
        else None
    )
    return BackfillReport(month_statuses, build_report)
