"""Keep the vendor dimension in sync with the vendor IDs found in the trip data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize, union_all
from flagfall.functions.measures import total_revenue, trip_count
from flagfall.operators.marts import vendor_performance
from flagfall.plans.warehouse import Warehouse


def vendor_activity(fact: DataFrame) -> DataFrame:
    """Return the trip count, first and last pickup time, and revenue for each non-null vendor ID."""
    return (
        fact.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            trip_count(),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            total_revenue(),
        )
    )


def add_unlisted_vendors(warehouse: Warehouse, activity: DataFrame) -> int:
    """Insert vendor IDs from `vendor_activity` that are missing from the dimension, and return the number inserted.

    The lookup is maintained manually, and trips of unlisted vendors are dropped from the vendor mart. New rows
    get a null name to be filled in manually; existing rows are never updated.
    """
    vendors = warehouse.tables().read("dim_vendors")
    unlisted = activity.select("vendor_id").join(vendors, "vendor_id", "left_anti")
    inserted_count = unlisted.count()
    if inserted_count:
        warehouse.publish_table("dim_vendors", union_all([vendors, unlisted]))
    return inserted_count


def backfill_unlisted_vendors(warehouse: Warehouse) -> None:
    """Backfill unlisted vendors into the dimension and the vendor mart.

    Each build recreates the dimension from the lookup, so rerun this after every build until the lookup includes them.
    """
    fact = warehouse.tables().read("fct_trips")
    add_unlisted_vendors(warehouse, materialize(vendor_activity(fact)))
    warehouse.publish_table(
        "mart_vendor_performance",
        vendor_performance(fact, warehouse.tables().read("dim_vendors")),
    )
