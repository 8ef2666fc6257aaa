"""Build the zone and vendor dimensions and the trip fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup
from flagfall.operators.staging import stage_trips, valid_trips

# The pickup and dropoff column prefixes, and the ordered pair of zone columns that identifies a route.
TRIP_ENDS = ("pu", "do")
ROUTE = ["pu_location_id", "do_location_id"]


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    return zone_lookup.select(
        F.col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )


def dim_vendors(vendor_lookup: DataFrame) -> DataFrame:
    return vendor_lookup.select("vendor_id", "vendor_name")


def with_zone_attributes(
    trips: DataFrame, zones: DataFrame, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add `pu_<attribute>` and `do_<attribute>` from the zone dimension.

    The default inner join drops trips whose pickup or dropoff zone is null or unknown.
    """
    zones = zones.select("location_id", *attributes)
    output_cols = list(trips.columns)
    for prefix in TRIP_ENDS:
        join_key = f"{prefix}_location_id"
        attribute_cols = [f"{prefix}_{attribute}" for attribute in attributes]
        trips = join_lookup(
            trips, zones.toDF(join_key, *attribute_cols), [join_key], how
        )
        output_cols += attribute_cols
    return trips.select(*output_cols)


def with_vendor_name(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add `vendor_name`, dropping rows of null or unknown vendors.

    One vendor holds most trips, so callers aggregate by vendor first and join the result.
    """
    return join_lookup(df, vendors, ["vendor_id"])


def fact_trips(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich valid trips with pickup and dropoff borough and zone names. Placeholder zones join like any other."""
    return with_zone_attributes(valid, zones, ("borough", "zone"))


def fact_from_raw(raw: DataFrame, zones: DataFrame, run_date: date) -> DataFrame:
    """Stage, validate and enrich raw rows into fact rows. Supports batch and streaming input."""
    return fact_trips(valid_trips(stage_trips(raw), run_date), zones)
