"""Landing and load queries over a directory of exported tables. All writes go to scratch directories."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import (
    run_in_parallel,
    create_local_df,
    new_scratch_dir,
    union_all,
)
from flagfall.dataset import Dataset
from flagfall.functions.measures import sum_columns
from flagfall.functions.months import (
    FIRST_MONTH,
    add_months,
    landing_folder,
    landing_path,
)
from flagfall.sources import ingestion, versions
from flagfall.sources.conform import conform_trips
from flagfall.sources.inventory import landed_file_summary, loaded_file_summary
from flagfall.sources.landing import LandingZone
from flagfall.sources.raw_table import RawTable

# Lookback from the run date, used when no restore point is given.
DEFAULT_RESTORE_SPAN = timedelta(days=17)


def conform_drifting_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Conform trips from the old and new source schemas to the raw schema."""
    data = Dataset(spark, data_dir, run_date)
    source_dfs = (data.old_layout_source, data.new_layout_source)
    return union_all(conform_trips(df, keep=["file_month"]) for df in source_dfs)


def pending_months(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the months that are due but missing from the raw table."""
    data = Dataset(spark, data_dir, run_date)
    return ingestion.pending_months(data.raw, FIRST_MONTH, data.run_date)


def land_month(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Attempt to land all released months and the following month twice, and report each result."""
    publisher = Dataset(spark, data_dir, run_date).publisher
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    released_months = publisher.months()
    requested_months = released_months + [
        add_months(month, 1) for month in released_months[-1:]
    ]

    results, summary_dfs = [], []
    for attempt in (1, 2):
        results += [
            (
                landing_path(month),
                attempt,
                month,
                status.value,
                status.exit_code,
                landing_folder(month),
            )
            for month, status in ingestion.land_months(
                publisher, landing, requested_months
            ).items()
        ]
        summary_dfs.append(
            landed_file_summary(landing).withColumn("attempt", F.lit(attempt))
        )

    schema = "source_file string, attempt int, file_month date, status string, exit_code int, folder string"
    counts_df = union_all(summary_dfs).select(
        "source_file", "attempt", F.col("row_count").alias("landed_rows")
    )
    report_df = create_local_df(spark, results, schema).join(
        counts_df, ["source_file", "attempt"], "left"
    )
    return report_df.drop("source_file").fillna({"landed_rows": 0})


def load_new_files(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Land all released months, run incremental loads for two consecutive days, and summarise the raw table."""
    data = Dataset(spark, data_dir, run_date)
    raw_table = _existing_raw_table(data)
    # The first load needs the external data partitioned. That copy is independent of landing, so run both in parallel.
    landing, _ = run_in_parallel(
        spark, [partial(_land_all_months, data), raw_table.lay_out]
    )
    for loaded_at in (data.load_time, data.load_time + timedelta(days=1)):
        raw_table.load_new_files(landing, loaded_at)
    return loaded_file_summary(raw_table.rows())


def reload_all(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Fully refresh the raw table from the landing zone, run the next day's load, and summarise the result."""
    data = Dataset(spark, data_dir, run_date)
    landing = _land_all_months(data)
    raw_table = _existing_raw_table(data)
    raw_table.reload_all(landing, data.load_time)
    raw_table.load_new_files(landing, data.load_time + timedelta(days=1))
    return loaded_file_summary(raw_table.rows())


def replace_revised_months(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Upsert every released month into the raw table as a whole file, and report what changed per file."""
    data = Dataset(spark, data_dir, run_date)
    raw_table = RawTable(spark, new_scratch_dir(spark, "raw"))
    raw_table.adopt(data.path("raw_trips"))
    before_df = (
        raw_table.rows().groupBy("_source_file").agg(F.count("*").alias("rows_before"))
    )

    months = data.publisher.months()
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    ingestion.replace_months(data.publisher, landing, raw_table, months, data.load_time)

    after_df = (
        raw_table.rows()
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("rows_after"),
            F.max("_ingested_at").alias("last_ingested_at"),
            *sum_columns("total_amount")
        )
    )
    action = (
        F.when(
            ~F.col("_source_file").isin([landing_path(month) for month in months]),
            "kept",
        )
        .when(F.col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return after_df.join(before_df, "_source_file", "left").select(
        F.col("_source_file").alias("source_file"),
        action.alias("action"),
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        "last_ingested_at",
        "total_amount",
    )


def landing_retention(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    temporary_days: float = 1,
    superseded_days: float = 30,
) -> DataFrame:
    """Return object versions eligible for expiry at the start of the run date, excluding those needed for replay."""
    data = Dataset(spark, data_dir, run_date)
    now = datetime.combine(data.run_date, time.min)
    periods = map(timedelta, (temporary_days, superseded_days))
    return versions.expirable_versions(
        data.landing_inventory, data.inventory_loads, now, *periods
    )


def landing_restore_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    restore_point: datetime | None = None,
) -> DataFrame:
    """List landed files to restore or remove after a bad ingestion run, flagging any loaded from the wrong version."""
    data = Dataset(spark, data_dir, run_date)
    restore_point = (
        restore_point
        or datetime.combine(data.run_date, time.min) - DEFAULT_RESTORE_SPAN
    )
    return versions.restore_plan(
        data.landing_inventory, data.inventory_loads, restore_point
    )


def _land_all_months(data: Dataset) -> LandingZone:
    landing = LandingZone(data.spark, new_scratch_dir(data.spark, "landing"))
    ingestion.land_months(data.publisher, landing, data.publisher.months())
    return landing


def _existing_raw_table(data: Dataset) -> RawTable:
    raw_table = RawTable(data.spark, new_scratch_dir(data.spark, "raw"))
    raw_table.adopt(data.path("raw_trips"), data.path("load_history"))
    return raw_table
