"""Staging and the validity split. All transformations are shuffle-free and support streaming DataFrames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.months import file_month_sql
from flagfall.functions.validity import has_plausible_times
from flagfall.schemas import RAW_MONTH, RAW_SCHEMA, TRIP_SCHEMA

# Maps raw column names to their analyst-facing staging names. Unlisted columns are not renamed.
STAGING_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
    "extra": "extra_charges",
    "_ingested_at": "ingested_at",
    "_source_file": "source_file",
}

# The columns of the source trip record, excluding ingestion metadata.
RECORD_COLUMNS = [STAGING_COLUMN_NAMES.get(name, name) for name in TRIP_SCHEMA.names]


def staging_columns_sql(raw_columns: Sequence[str]) -> list[str]:
    """Return the staging columns as SQL expressions, shared by `stage_trips` and the published view.

    The file month is stored at load time. It is parsed from the source path only when that column is absent.
    """
    month_expr = (
        RAW_MONTH if RAW_MONTH in raw_columns else file_month_sql("_source_file")
    )
    rename_exprs = [
        f"{name} AS {STAGING_COLUMN_NAMES.get(name, name)}" for name in RAW_SCHEMA.names
    ]
    return [
        *rename_exprs,
        f"{month_expr} AS file_start_date",
        f"add_months({month_expr}, 1) AS file_end_date",
    ]


def stage_trips(raw: DataFrame) -> DataFrame:
    """Rename raw columns to their staging names and add the source file's date range [start, end) to every row."""
    return raw.selectExpr(*staging_columns_sql(raw.columns))


def valid_trips(staged: DataFrame, run_date: date) -> DataFrame:
    """Return trips with plausible timestamps as of `run_date`. Fares, zones and the file month are not checked."""
    return staged.filter(has_plausible_times(run_date))


def quarantined_trips(staged: DataFrame, run_date: date) -> DataFrame:
    """Return trips with implausible timestamps as of `run_date`, which are retained for auditing."""
    return staged.filter(~has_plausible_times(run_date))
