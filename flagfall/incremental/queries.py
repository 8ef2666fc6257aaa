"""Queries that run incremental updates against exported tables. All writes go to scratch space."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import materialize, new_scratch_dir, union_all
from flagfall.dataset import Dataset
from flagfall.functions.measures import pickup_month, total_revenue, trip_count
from flagfall.functions.months import add_months
from flagfall.incremental.refresh import (
    IncrementalFact,
    IncrementalRevenueMart,
    IncrementalTable,
    IncrementalVendorMart,
    refresh_warehouse,
)
from flagfall.incremental.split import StoredSplit
from flagfall.incremental.vendors import add_unlisted_vendors, vendor_activity
from flagfall.operators.fact import ROUTE, fact_from_raw
from flagfall.plans.warehouse import INCREMENTAL, Warehouse
from flagfall.sources.conform import as_raw_rows


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Initialise the fact table, ingest the new months twice, and report the trips added per pickup month."""
    data = Dataset(spark, data_dir, run_date)
    fact_table = IncrementalFact(spark, new_scratch_dir(spark, "fact"))
    fact_table.start(data.fact, data.load_history)
    before_df = (
        fact_table.read()
        .groupBy(pickup_month())
        .agg(F.count("*").alias("trips_before"))
    )

    new_paths = fact_table.uncovered(data.offered_files)
    for _ in range(2):
        _ingest_files(data, fact_table, new_paths)

    after_df = (
        fact_table.read().groupBy(pickup_month()).agg(trip_count(), total_revenue())
    )
    trips_added = (F.col("trip_count") - F.col("trips_before")).alias("trips_added")
    return (
        after_df.join(before_df, "pickup_month", "left")
        .fillna({"trips_before": 0})
        .select(
            "pickup_month", "trips_before", trips_added, "trip_count", "total_revenue"
        )
    )


def revenue_mart_merge(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Merge each new month into the revenue mart, replay the last one, and return the mart."""
    mart = IncrementalRevenueMart(spark, new_scratch_dir(spark, "revenue-mart"))
    _merge_month_by_month(Dataset(spark, data_dir, run_date), mart)
    return mart.read()


def vendor_mart_merge(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Merge each new month into the vendor mart, replay the last one, and return the mart."""
    data = Dataset(spark, data_dir, run_date)
    mart = IncrementalVendorMart(
        spark, new_scratch_dir(spark, "vendor-mart"), data.vendors
    )
    _merge_month_by_month(data, mart)
    return mart.read()


def vendor_lookup_upsert(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Upsert unlisted codes into the vendor dimension twice, and return it with each vendor's activity."""
    data = Dataset(spark, data_dir, run_date)
    warehouse = Warehouse.scratch(spark)
    existing_df = warehouse.publish_table("dim_vendors", data.vendors).select(
        "vendor_id", F.lit(False).alias("added")
    )
    activity_df = materialize(vendor_activity(data.fact))
    for _ in range(2):
        add_unlisted_vendors(warehouse, activity_df)
    return (
        warehouse.read("dim_vendors")
        .join(existing_df, "vendor_id", "left")
        .join(activity_df, "vendor_id", "left")
        .fillna({"added": True, "trip_count": 0})
    )


def requalify_quarantine(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    later_run_date: date | None = None,
) -> DataFrame:
    """Write the validity split, revalidate it as of a later run date, and return the trips released from quarantine.

    `later_run_date` defaults to the last day of the third month after `run_date`.
    """
    data = Dataset(spark, data_dir, run_date)
    split = StoredSplit(spark, new_scratch_dir(spark, "split"))
    split.start(data.staged, data.run_date)
    released_df = split.requalify(
        later_run_date or _end_of_month(data.run_date, months_ahead=3)
    )
    return released_df.select(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "total_amount"
    )


def warehouse_catch_up(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return snapshots of both marts after each of three refreshes that advance the run date and add a lookup zone.

    The second refresh runs two months after the first. The third runs at the end of the following month and is the
    only one whose lookup includes the highest zone ID.
    """
    data = Dataset(spark, data_dir, run_date)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(data.path("raw_trips"))
    max_zone_id = data.zone_lookup.agg(F.max("locationid")).first()[0]
    initial_lookups = data.lookups._replace(
        zones=data.zone_lookup.filter(F.col("locationid") != max_zone_id)
    )
    lookups_by_date = {
        data.run_date: initial_lookups,
        add_months(data.run_date, 2): initial_lookups,
        _end_of_month(data.run_date, months_ahead=3): data.lookups,
    }
    snapshots = []
    for day, lookups in lookups_by_date.items():
        refresh_warehouse(warehouse, lookups, day, data.load_time)
        for mart, table_name in (
            ("revenue", IncrementalRevenueMart.name),
            ("vendor", IncrementalVendorMart.name),
        ):
            mart_df = spark.table(warehouse.catalog.full_name(INCREMENTAL, table_name))
            snapshots.append(
                mart_df.withColumns({"run_date": F.lit(day), "mart": F.lit(mart)})
            )
    keys = ["run_date", "mart", "pu_borough", "pickup_hour", "vendor_id"]
    return union_all(snapshots).select(
        *keys, "trip_count", "total_revenue", "avg_trip_minutes", "avg_tip_percentage"
    )


def _end_of_month(day: date, months_ahead: int) -> date:
    return add_months(day.replace(day=1), months_ahead + 1) - timedelta(days=1)


def _ingest_files(data: Dataset, table: IncrementalTable, paths: Sequence[str]) -> None:
    if paths:
        raw_df = as_raw_rows(
            {path: data.offered_files[path] for path in paths}, data.load_time
        )
        table.add_files(
            fact_from_raw(raw_df, data.zones, data.run_date), paths, data.load_time
        )


def _merge_month_by_month(data: Dataset, mart: IncrementalTable) -> None:
    mart.start(data.fact, data.load_history)
    new_paths = mart.uncovered(data.offered_files)
    for path in new_paths + new_paths[-1:]:
        _ingest_files(data, mart, [path])
