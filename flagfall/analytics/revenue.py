"""Revenue, tip and fee reports.

Each report first aggregates the fact table once, by a few keys. Windows and name lookups run on that result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import month_number, wall_clock_literal
from flagfall.functions.measures import (
    is_measurable_trip,
    pickup_hour,
    pickup_month,
    sum_or_zero,
    sum_columns,
    tip_percentage,
    to_cents,
    total_revenue,
    trip_count,
    trip_minutes,
)
from flagfall.operators.fact import with_vendor_name, with_zone_attributes
from flagfall.schemas import AIRPORT_SERVICE, CONGESTION_FEE_START, CORE_SERVICE


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by month, borough and hour with all subtotals; a null dimension means "all".

    Pre-aggregating at the finest grain avoids expanding every trip into the cube's eight grouping sets.
    """
    base_agg = fact.groupBy(pickup_month(), "pu_borough", pickup_hour()).agg(
        trip_count(), total_revenue()
    )
    return base_agg.cube("pickup_month", "pu_borough", "pickup_hour").agg(
        *sum_columns("trip_count", "total_revenue")
    )


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Compute monthly revenue per borough, with month-over-month and year-over-year ratios and a YTD total."""
    monthly_totals = fact.groupBy("pu_borough", pickup_month()).agg(
        trip_count(), to_cents(sum_or_zero("total_amount")).alias("total_revenue")
    )
    month_window = Window.partitionBy("pu_borough").orderBy(
        month_number(F.col("pickup_month"))
    )
    ytd_window = Window.partitionBy("pu_borough", F.year("pickup_month")).orderBy(
        "pickup_month"
    )

    def revenue_ratio(months_back: int) -> Column:
        """Divide by an earlier month's revenue, using a range frame because `lag` would skip over missing months."""
        prior_revenue = F.max("total_revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return F.try_divide("total_revenue", prior_revenue)

    return monthly_totals.withColumns(
        {
            "month_ratio": revenue_ratio(1),
            "year_ratio": revenue_ratio(12),
            "year_to_date": to_cents(F.sum("total_revenue").over(ytd_window)),
        }
    )


def tips_by_payment_type(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate tips by known vendor and payment type. Unrecorded cash tips would bias an overall average down."""
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    has_tip_rate = (fare > 0) & tip.isNotNull()
    tip_stats = fact.groupBy("vendor_id", "payment_type").agg(
        trip_count(),
        F.count_if(tip > 0).alias("tipped_trips"),
        F.avg(tip_percentage()).alias("avg_tip_percentage"),
        (
            100 * F.sum(F.when(has_tip_rate, tip)) / F.sum(F.when(has_tip_rate, fare))
        ).alias("pooled_tip_percentage"),
    )
    vendor_trips = F.sum("trip_count").over(Window.partitionBy("vendor_id"))
    return with_vendor_name(tip_stats, vendors).select(
        "vendor_id",
        "payment_type",
        "vendor_name",
        "trip_count",
        (F.col("trip_count") / vendor_trips).alias("vendor_share"),
        "tipped_trips",
        "avg_tip_percentage",
        "pooled_tip_percentage",
    )


def airport_trips_by_hour(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and airport fees by airport, direction and hour of the airport pickup or dropoff."""

    def make_event(prefix: str, direction: str, time_col: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_location_id").alias("location_id"),
            F.lit(direction).alias("direction"),
            F.hour(time_col).alias("hour_of_day"),
            F.col(f"{prefix}_zone").alias("zone_name"),
            F.col(f"{prefix}_is_airport").alias("is_airport"),
        )

    zones = zones.withColumn("is_airport", F.col("service_zone") == AIRPORT_SERVICE)
    events = F.array(
        make_event("pu", "from", "pickup_datetime"),
        make_event("do", "to", "dropoff_datetime"),
    )
    return (
        with_zone_attributes(fact, zones, ["is_airport"])
        .filter(F.col("pu_is_airport") | F.col("do_is_airport"))
        .select(F.inline(events), "total_amount", "airport_fee")
        .filter("is_airport")
        .groupBy("location_id", "direction", "hour_of_day", "zone_name")
        .agg(trip_count(), total_revenue(), F.sum("airport_fee").alias("airport_fees"))
    )


def congestion_fee_impact(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare hourly trips, fees and speed in and outside core zones, before and after the congestion fee began."""
    zones = zones.withColumn("is_core", F.col("service_zone") == CORE_SERVICE)
    period = F.when(
        F.col("pickup_datetime") < wall_clock_literal(CONGESTION_FEE_START), "before"
    ).otherwise("after")
    trips = with_zone_attributes(fact, zones, ["is_core"]).withColumns(
        {
            "period": period,
            "touches_core": F.col("pu_is_core") | F.col("do_is_core"),
            "measured_minutes": F.when(is_measurable_trip(), trip_minutes()),
        }
    )
    measured_miles = F.when(
        F.col("measured_minutes").isNotNull(), F.col("trip_distance")
    )
    return trips.groupBy("period", "touches_core", pickup_hour()).agg(
        trip_count(),
        F.count_if(F.col("cbd_congestion_fee") > 0).alias("charged_trips"),
        to_cents(sum_or_zero("cbd_congestion_fee")).alias("fee_total"),
        (F.sum(measured_miles) / F.sum("measured_minutes") * 60).alias("avg_mph"),
    )
