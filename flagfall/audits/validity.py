"""Audits of where and why trips are dropped between staging and the marts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup, create_local_df, materialize, union_all
from flagfall.functions.clock import MICROS_PER_HOUR
from flagfall.functions.fingerprints import fingerprint
from flagfall.functions.measures import (
    pickup_date,
    row_count,
    sum_or_zero,
    sum_columns,
    trip_micros,
)
from flagfall.functions.months import file_month
from flagfall.functions.validity import quarantine_reason, verdict
from flagfall.operators.fact import ROUTE, with_zone_attributes
from flagfall.operators.staging import RECORD_COLUMNS

# Pickups within this many days of the file month come from normal export batching and are not errors.
NEAR_MONTH_DAYS = 2

# Average speed range within which a repaired trip is considered plausible.
PLAUSIBLE_MPH_RANGE = (4, 40)


def quarantine_summary(staged: DataFrame, run_date: date) -> DataFrame:
    """Return the count and share of staged trips per quarantine reason, along with undecided and valid trips."""
    reason = F.coalesce(quarantine_reason(run_date), verdict(run_date)).alias("reason")
    counts = staged.groupBy(reason).agg(row_count())
    return counts.withColumn(
        "share", F.col("row_count") / counts.agg(F.sum("row_count")).scalar()
    )


def quarantine_sample(
    staged: DataFrame, run_date: date, per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of up to `per_reason` trips per quarantine reason, for manual review.

    Rows are ranked by a random sort key. Spark keeps only each task's top rows per reason before the
    shuffle, so skewed reasons don't increase the shuffle size.
    """
    quarantined = staged.withColumn("reason", quarantine_reason(run_date)).filter(
        F.col("reason").isNotNull()
    )
    reason_counts = quarantined.groupBy("reason").agg(F.count("*").alias("reason_rows"))
    sample_columns = [
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "total_amount",
    ]
    sampled = (
        quarantined.select("reason", *sample_columns, F.rand(seed).alias("ticket"))
        .withColumn(
            "sample_no",
            F.row_number().over(Window.partitionBy("reason").orderBy("ticket")),
        )
        .filter(F.col("sample_no") <= per_reason)
    )
    return sampled.join(reason_counts, "reason").select(
        "reason", "sample_no", "reason_rows", *sample_columns
    )


def reversed_trip_causes(staged: DataFrame) -> DataFrame:
    """Count negative-duration trips, which make up most of the quarantine, by file, vendor and likely cause.

    Two repairs are tested: adding an hour to the dropoff ('hour_behind', as after a DST change) and
    swapping the two timestamps ('swapped'). A repair matches if it gives a plausible average speed.
    """

    def has_plausible_speed(micros: Column) -> Column:
        return F.when(
            micros > 0, F.col("trip_distance") * MICROS_PER_HOUR / micros
        ).between(*PLAUSIBLE_MPH_RANGE)

    is_hour_behind = has_plausible_speed(trip_micros() + MICROS_PER_HOUR)
    is_swapped = has_plausible_speed(-trip_micros())
    cause = (
        F.when(is_hour_behind & is_swapped, "either")
        .when(is_hour_behind, "hour_behind")
        .when(is_swapped, "swapped")
        .otherwise("unexplained")
    )
    return (
        staged.filter(F.col("dropoff_datetime") < F.col("pickup_datetime"))
        .groupBy("source_file", "vendor_id", cause.alias("cause"))
        .agg(row_count(), *sum_columns("total_amount"))
    )


def split_row_audit(
    staged: DataFrame, valid: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Reconcile staged rows with the valid and quarantined outputs, counting lost and surplus rows per file.

    A duplicate can mask a lost row in the totals, so full rows are compared. To avoid shuffling every
    row, each file is sliced by pickup date, and the input and output of each slice are first compared
    by checksum (the sum of row fingerprints), which misses a difference with probability 2^-64.
    Only slices with mismatched checksums are compared row by row.
    """
    record_keys = [*RECORD_COLUMNS, "ingested_at", "source_file"]
    tables = {
        "staged_rows": staged,
        "valid_rows": valid,
        "quarantined_rows": quarantined,
    }
    tagged_rows = union_all(
        df.select(
            *record_keys,
            *(
                F.lit(int(name == count_column)).alias(count_column)
                for count_column in tables
            ),
        )
        for name, df in tables.items()
    ).withColumn(
        "slice", F.xxhash64("source_file", pickup_date(), F.isnull("dropoff_datetime"))
    )

    output_count = F.col("valid_rows") + F.col("quarantined_rows")
    count_diff = F.col("staged_rows") - output_count
    checksum_diff = F.sum(
        fingerprint(record_keys).cast("decimal(19,0)") * count_diff
    ).alias("imbalance")
    slices = materialize(
        tagged_rows.groupBy("source_file", "slice").agg(
            *sum_columns(*tables), checksum_diff
        )
    )

    # If a slice's input or output is empty (e.g. trips with a null timestamp), row counts alone are sufficient.
    needs_row_check = (
        (F.col("imbalance") != 0) & (F.col("staged_rows") > 0) & (output_count > 0)
    )
    count_dfs = [slices.filter(~needs_row_check)]
    slices_to_check = slices.filter(needs_row_check).select("source_file", "slice")
    if not slices_to_check.isEmpty():
        rows_to_check = join_lookup(
            tagged_rows, slices_to_check, slices_to_check.columns, "left_semi"
        )
        count_dfs.append(rows_to_check.groupBy(*record_keys).agg(*sum_columns(*tables)))
    return (
        union_all(count_dfs)
        .groupBy("source_file")
        .agg(
            *sum_columns(*tables),
            sum_or_zero(count_diff, where=count_diff > 0).alias("lost_rows"),
            sum_or_zero(-count_diff, where=count_diff < 0).alias("surplus_rows"),
        )
    )


def compare_with_file_month_rule(staged: DataFrame, run_date: date) -> DataFrame:
    """Aggregate row counts and revenue by validity verdict and by how far the pickup is from the file month.

    This shows why validation doesn't require the pickup to fall in the file month: that rule would drop
    valid trips reported slightly late and keep negative-duration trips.
    """
    daily_totals = staged.groupBy(
        "source_file", pickup_date(), verdict(run_date).alias("rule_verdict")
    ).agg(row_count(), *sum_columns("total_amount"))
    month = file_month("source_file")
    days_outside = F.greatest(
        F.datediff(month, "pickup_date"), F.datediff("pickup_date", F.last_day(month))
    )
    month_verdict = (
        F.when(F.col("days_outside").isNull(), "unknown")
        .when(F.col("days_outside") <= 0, "inside")
        .when(F.col("days_outside") <= NEAR_MONTH_DAYS, "near")
        .otherwise("far")
    )
    return (
        daily_totals.withColumn("days_outside", days_outside)
        .groupBy(month_verdict.alias("month_verdict"), "rule_verdict")
        .agg(*sum_columns("row_count", "total_amount"))
    )


def zone_join_loss(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Count valid trips dropped by the zone joins per unmatched pickup or dropoff ID, plus an 'either' total row."""
    routes = _with_zone_match_flags(
        valid.groupBy(*ROUTE).agg(F.count("*").alias("trips")), zones
    )
    pickup_unmatched = F.col("pu_known").isNull()
    dropoff_unmatched = F.col("do_known").isNull()
    causes = [
        ("pickup", F.col("pu_location_id"), pickup_unmatched),
        ("dropoff", F.col("do_location_id"), dropoff_unmatched),
        ("either", F.lit(None).cast("long"), pickup_unmatched | dropoff_unmatched),
        ("neither", F.lit(None).cast("long"), ~(pickup_unmatched | dropoff_unmatched)),
    ]
    cause_structs = [
        F.struct(
            F.lit(role).alias("role"),
            location_id.alias("location_id"),
            condition.alias("applies"),
        )
        for role, location_id, condition in causes
    ]
    counts = materialize(
        routes.select(F.inline(F.array(*cause_structs)), "trips")
        .filter("applies")
        .groupBy("role", "location_id")
        .agg(F.sum("trips").alias("lost_trips"))
    )

    is_total = F.col("role").isin("either", "neither")
    totals = {row.role: row.lost_trips for row in counts.filter(is_total).collect()}
    unmatched = totals.get("either", 0)
    matched = totals.get("neither", 0)
    return (
        counts.filter(~is_total)
        .unionByName(
            create_local_df(
                valid.sparkSession, [("either", None, unmatched)], counts.schema
            )
        )
        .withColumns(
            {
                "valid_rows": F.lit(unmatched + matched).cast("long"),
                "fact_rows": F.lit(matched).cast("long"),
            }
        )
    )


def file_quality_scorecard(
    staged: DataFrame, zones: DataFrame, vendors: DataFrame, run_date: date
) -> DataFrame:
    """Report the rows dropped at each step before the marts and the revenue reaching the fact table, per file."""
    known_vendors = vendors.select("vendor_id", F.lit(True).alias("vendor_known"))
    trips = join_lookup(
        _with_zone_match_flags(staged, zones), known_vendors, ["vendor_id"], "left"
    )
    status = (
        F.when(verdict(run_date) != "valid", verdict(run_date))
        .when(F.col("pu_known").isNull() | F.col("do_known").isNull(), "unknown_zone")
        .when(F.col("vendor_known").isNull(), "unknown_vendor")
        .otherwise("complete")
    )
    statuses = (
        "quarantined",
        "undecided",
        "unknown_zone",
        "unknown_vendor",
        "complete",
    )
    reaches_fact = F.col("fate").isin("unknown_vendor", "complete")
    return (
        trips.withColumn("fate", status)
        .groupBy("source_file")
        .agg(
            row_count(),
            *(
                F.count_if(F.col("fate") == name).alias(f"{name}_rows")
                for name in statuses
            ),
            sum_or_zero("total_amount").alias("raw_revenue"),
            sum_or_zero("total_amount", where=reaches_fact).alias("fact_revenue"),
        )
    )


def _with_zone_match_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pu_known` and `do_known`, which are null when the pickup or dropoff zone is missing from the dimension."""
    return with_zone_attributes(
        trips, zones.withColumn("known", F.lit(True)), ["known"], how="left"
    )
