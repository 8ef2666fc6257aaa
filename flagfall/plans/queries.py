"""Queries that run the warehouse layers and scheduled jobs on a directory of exported tables.

Each query publishes to its own scratch warehouse and reads its results from the published data.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import run_in_parallel, create_local_df, materialize, union_all
from flagfall.dataset import SCHEDULED_START, Dataset, open_dataset
from flagfall.functions.measures import row_count, sum_columns, total_revenue
from flagfall.functions.months import (
    FIRST_MONTH,
    PUBLICATION_LAG_MONTHS,
    add_months,
    landing_path,
    with_file_month,
)
from flagfall.operators import fact, marts, staging
from flagfall.plans.monthly import backfill, run_month
from flagfall.plans.tallies import stored_row_counts, with_totals
from flagfall.plans.warehouse import LAYER_OF, Warehouse
from flagfall.schemas import FACT_MONTH
from flagfall.sources.ingestion import land_months, replace_months
from flagfall.sources.inventory import pickup_range
from flagfall.sources.ledger import LoadHistory
from flagfall.sources.raw_table import TRIPS

_TRIP_VIEWS = ("stg_trips", "int_trips_valid", "int_trips_quarantined")

# Analyst-facing relations published by a build, mapped to their revenue column, if any.
_REVENUE_COLUMN = {
    "zone_lookup": None,
    "vendor_lookup": None,
    "stg_trips": "total_amount",
    "int_trips_valid": "total_amount",
    "int_trips_quarantined": "total_amount",
    "dim_zones": None,
    "dim_vendors": None,
    "fct_trips": "total_amount",
    "mart_revenue_by_borough_hour": "total_revenue",
    "mart_vendor_performance": None,
}


def stage_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the staging view: all raw trips with analyst-facing column names and their file's date range."""
    return _trip_view(Dataset(spark, data_dir, run_date), "stg_trips")


def valid_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the view of staged trips that pass timestamp validation."""
    return _trip_view(Dataset(spark, data_dir, run_date), "int_trips_valid")


def quarantined_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the view of staged trips that fail timestamp validation."""
    return _trip_view(Dataset(spark, data_dir, run_date), "int_trips_quarantined")


def fact_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish and return the fact table: valid trips with pickup and dropoff borough and zone names."""
    return Warehouse.scratch(spark).publish_table(
        "fct_trips", open_dataset(spark, data_dir, run_date).fact
    )


def revenue_by_borough_hour(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish and return the mart of trip counts and revenue, grouped and sorted by pickup borough and hour of day."""
    mart = marts.revenue_by_borough_hour(open_dataset(spark, data_dir, run_date).fact)
    published_df = Warehouse.scratch(spark).publish_table(
        "mart_revenue_by_borough_hour", mart
    )
    return published_df.orderBy(*marts.REVENUE_KEYS)


def vendor_performance(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish and return the mart of average trip minutes and tip percentage per vendor."""
    data = open_dataset(spark, data_dir, run_date)
    mart = marts.vendor_performance(data.fact, data.vendors)
    return Warehouse.scratch(spark).publish_table("mart_vendor_performance", mart)


def warehouse_build(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Build every layer, recording failed checks without stopping, and summarize the published relations."""
    data = Dataset(spark, data_dir, run_date)
    warehouse = _build_warehouse(data)
    warehouse.build(data.lookups, data.run_date, gated=False)
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("name"),
            F.lit(LAYER_OF[name]).alias("layer"),
            F.lit(warehouse.catalog.kind(LAYER_OF[name], name)).alias("kind"),
            row_count(),
            F.sum(revenue_col or F.lit(None).cast("double")).alias("total_amount"),
        )
        for name, revenue_col in _REVENUE_COLUMN.items()
    )


def monthly_run(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Replay the monthly schedule on an empty warehouse and report row counts and revenue after each run.

    Runs once per released month, on its due date, then repeats the last run and runs once more
    for the following month.
    """
    data = Dataset(spark, data_dir, run_date)
    schedule = [
        add_months(month, PUBLICATION_LAG_MONTHS) for month in data.publisher.months()
    ]
    schedule += [day for last in schedule[-1:] for day in (last, add_months(last, 1))]

    warehouse = Warehouse.scratch(spark)
    runs = []
    metric_dfs = [
        create_local_df(
            spark,
            [],
            "run_no int, raw_rows int, fact_rows int, vendor_rows int, total_revenue double",
        )
    ]
    for run_no, day in enumerate(schedule, start=1):
        report = run_month(
            warehouse,
            data.publisher,
            data.lookups,
            day,
            datetime.combine(day, SCHEDULED_START),
        )
        runs.append((run_no, day, report.target_month, report.status.value))
        metric_dfs += [
            df.withColumn("run_no", F.lit(run_no))
            for df in stored_row_counts(warehouse)
        ]

    runs = create_local_df(
        spark, runs, "run_no int, run_date date, target_month date, status string"
    )
    return with_totals(runs, union_all(metric_dfs), "run_no")


def backfill_months(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Backfill missing months and rebuild, rerun to exercise idempotency, and report on every due month."""
    data = Dataset(spark, data_dir, run_date)
    warehouse = _build_warehouse(data)
    first_report, _ = (
        backfill(
            warehouse,
            data.publisher,
            data.lookups,
            FIRST_MONTH,
            data.run_date,
            data.load_time,
            gated=False,
        )
        for _ in range(2)
    )

    raw_totals = (
        warehouse.read("stg_trips")
        .groupBy("source_file")
        .agg(F.count("*").alias("raw_rows"))
    )
    fact_totals = (
        warehouse.read("fct_trips")
        .groupBy("source_file")
        .agg(F.count("*").alias("fact_rows"), total_revenue())
    )
    file_totals = with_file_month(union_all([raw_totals, fact_totals])).drop(
        "source_file"
    )
    statuses = [(month, status.value) for month, status in first_report.months.items()]
    return with_totals(
        create_local_df(spark, statuses, "file_month date, status string"),
        file_totals,
        "file_month",
    )


def views_follow_loads(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish the three trip views once and summarize them initially and after a load, a revision and a reload."""
    data = Dataset(spark, data_dir, run_date)
    warehouse = Warehouse.scratch(spark)
    raw, landing = warehouse.raw, warehouse.landing
    raw.adopt(data.path("raw_trips"), data.path("load_history"))
    warehouse.publish_views(data.run_date)
    new_paths = LoadHistory(raw.tables()).unrecorded(data.offered_files)
    new_months = {
        month for month in data.publisher.months() if landing_path(month) in new_paths
    }

    def summarize_views(phase: str) -> DataFrame:
        measures = [
            row_count(),
            _file_count(),
            F.max("pickup_datetime").alias("max_pickup"),
            *sum_columns("total_amount"),
        ]
        totals = union_all(
            warehouse.read(name).agg(
                F.lit(phase).alias("phase"), F.lit(name).alias("view_name"), *measures
            )
            for name in _TRIP_VIEWS
        )
        return materialize(totals)

    reports = [summarize_views("start")]
    land_months(data.publisher, landing, new_months)
    raw.load_new_files(landing, data.load_time)
    reports.append(summarize_views("load"))
    replace_months(
        data.publisher,
        landing,
        raw,
        set(data.publisher.months()) - new_months,
        data.load_time,
    )
    reports.append(summarize_views("revise"))
    raw.reload_all(landing, data.load_time)
    return union_all([*reports, summarize_views("reload")])


def select_file_month(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Partition the raw and fact tables by file month and summarize each month, plus the empty month after the last."""
    data = Dataset(spark, data_dir, run_date)
    warehouse = _build_warehouse(data)
    raw_df = warehouse.raw.lay_out().read(TRIPS)
    warehouse.publish_table(
        "fct_trips", fact.fact_from_raw(raw_df, data.zones, data.run_date)
    )
    months = [
        month
        for (month,) in staging.stage_trips(raw_df)
        .select(FACT_MONTH)
        .distinct()
        .collect()
    ]
    months += [add_months(latest, 1) for latest in sorted(filter(None, months))[-1:]]

    def read_partition(table: str, month: date | None) -> DataFrame:
        trips = warehouse.file_month(TRIPS if table == "raw" else "fct_trips", month)
        projected_df = trips.withColumnsRenamed(staging.STAGING_COLUMN_NAMES)[
            "source_file", "pickup_datetime", "total_amount"
        ]
        return projected_df.withColumns(
            {"table_name": F.lit(table), "file_month": F.lit(month).cast("date")}
        )

    table_months = [(table, month) for table in ("raw", "fact") for month in months]
    partition_dfs = run_in_parallel(
        spark, [partial(read_partition, *table_month) for table_month in table_months]
    )
    # Add a placeholder row with a null source file per (table, month), so empty partitions are reported too.
    schema = "table_name string, file_month date, source_file string, pickup_datetime timestamp_ntz, total_amount double"
    placeholder_df = create_local_df(
        spark,
        [(*table_month, None, None, None) for table_month in table_months],
        schema,
    )
    return (
        union_all([placeholder_df, *partition_dfs])
        .groupBy("table_name", "file_month")
        .agg(
            F.count("source_file").alias("row_count"),
            _file_count(),
            *pickup_range(),
            *sum_columns("total_amount")
        )
    )


def _file_count() -> Column:
    return F.count_distinct("source_file").alias("file_count")


def _build_warehouse(data: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.raw.adopt(data.path("raw_trips"))
    return warehouse


def _trip_view(data: Dataset, name: str) -> DataFrame:
    warehouse = _build_warehouse(data)
    warehouse.publish_views(data.run_date)
    return warehouse.read(name)
