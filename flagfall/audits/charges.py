"""Data quality audits for trip fares and charges."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import is_small, join_lookup, materialize
from flagfall.functions.clock import wall_clock_literal
from flagfall.functions.measures import pickup_month, sum_or_zero, trip_count
from flagfall.operators.fact import ROUTE, with_zone_attributes
from flagfall.operators.percentiles import exact_percentiles
from flagfall.schemas import AIRPORT_SERVICE, CASH_PAYMENT, CONGESTION_FEE_START

# Charge columns that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra_charges",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def fare_anomalies(staged: DataFrame) -> DataFrame:
    """Return trips with a negative fare, or with a nonzero fare and zero distance."""
    fare = F.col("fare_amount")
    is_negative_fare = fare < 0
    is_zero_distance_fare = (F.col("trip_distance") == 0) & (fare != 0)
    return staged.filter(is_negative_fare | is_zero_distance_fare).select(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "trip_distance",
        "fare_amount",
        "total_amount",
        is_negative_fare.eqNullSafe(True).alias("negative_fare"),
        is_zero_distance_fare.eqNullSafe(True).alias("zero_distance_fare"),
    )


def total_amount_reconciliation(staged: DataFrame) -> DataFrame:
    """Reconcile `total_amount` against the sum of the itemized charges, per vendor and payment type."""
    expected_total = reduce(add, (F.zeroifnull(name) for name in CHARGES))
    gap_cents = F.col("gap_cents")
    return (
        staged.filter(F.col("total_amount").isNotNull())
        .withColumn("gap_cents", F.rint((F.col("total_amount") - expected_total) * 100))
        .groupBy("vendor_id", "payment_type")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(gap_cents > 0).alias("over_rows"),
            F.count_if(gap_cents < 0).alias("under_rows"),
            (sum_or_zero(gap_cents, where=gap_cents > 0) / 100).alias("over_amount"),
            (sum_or_zero(-gap_cents, where=gap_cents < 0) / 100).alias("under_amount"),
        )
    )


def surcharge_rule_audit(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize charges that violate the data dictionary, per rule and vendor."""
    violation_amounts = {
        "airport_fee_elsewhere": F.when(
            F.col("pu_service_zone") != AIRPORT_SERVICE, F.col("airport_fee")
        ),
        "cbd_fee_too_early": F.when(
            F.col("pickup_datetime") < wall_clock_literal(CONGESTION_FEE_START),
            F.col("cbd_congestion_fee"),
        ),
        "cash_tip": F.when(F.col("payment_type") == CASH_PAYMENT, F.col("tip_amount")),
    }
    amount = F.col("amount")
    return (
        with_zone_attributes(fact, zones, ["service_zone"])
        .withColumns(violation_amounts)
        .unpivot("vendor_id", list(violation_amounts), "rule", "amount")
        .filter(amount != 0)
        .groupBy("rule", "vendor_id")
        .agg(
            trip_count(),
            sum_or_zero(amount, where=amount > 0).alias("charged"),
            sum_or_zero(-amount, where=amount < 0).alias("refunded"),
        )
    )


def fare_reversal_matching(staged: DataFrame) -> DataFrame:
    """Match reversals (negative totals) one-to-one with charges for the same trip, and summarize by pickup month.

    Equal charges are interchangeable, so a trip's match count is the minimum of its reversal and charge counts.
    Counting avoids a self-join, which would grow quadratically for heavily duplicated trips. If the reversal
    hashes are small enough to broadcast, a semi join drops unmatched charges before the shuffle.
    """
    trip_keys = ["vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE]
    total = F.col("total_amount")
    has_all_keys = reduce(
        lambda acc, name: acc & F.col(name).isNotNull(), trip_keys, F.lit(True)
    )
    candidates = staged.filter((total < 0) | ((total > 0) & has_all_keys))
    candidates = candidates.withColumn(
        "trip_hash", F.xxhash64(*trip_keys, F.abs(total))
    )
    reversal_hashes = materialize(
        candidates.filter(total < 0).select("trip_hash").distinct()
    )
    if is_small(reversal_hashes):
        candidates = candidates.join(
            F.broadcast(reversal_hashes), "trip_hash", "left_semi"
        )
    trips = (
        candidates.groupBy(*trip_keys, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total < 0).alias("reversals"),
            F.count_if(total > 0).alias("charges"),
        )
        .filter(F.col("reversals") > 0)
    )
    matched_count = F.least("reversals", "charges")
    unmatched_count = F.col("reversals") - matched_count
    return trips.groupBy(pickup_month()).agg(
        F.sum("reversals").alias("reversals"),
        F.sum(matched_count).alias("matched"),
        F.sum(unmatched_count).alias("unmatched"),
        F.sum(matched_count * F.col("amount")).alias("matched_amount"),
        F.sum(unmatched_count * F.col("amount")).alias("unmatched_amount"),
    )


def route_fare_outliers(
    fact: DataFrame, factor: float = 2, min_route_trips: int = 5
) -> DataFrame:
    """Return paid trips with a fare above `median * factor` or below `median / factor` for their route."""
    paid_trips = fact.filter(F.col("fare_amount") > 0)
    medians = materialize(
        exact_percentiles(paid_trips, ROUTE, "fare_amount", {"median_fare": 50})
        .withColumnRenamed("group_size", "route_trips")
        .filter(F.col("route_trips") >= min_route_trips)
    )
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    is_high = fare > median * factor
    is_low = fare < median / factor
    return (
        join_lookup(paid_trips, medians, ROUTE)
        .filter(is_high | is_low)
        .select(
            "vendor_id",
            "pickup_datetime",
            *ROUTE,
            "trip_distance",
            "fare_amount",
            "route_trips",
            "median_fare",
            F.when(is_high, "high").otherwise("low").alias("direction"),
        )
    )
