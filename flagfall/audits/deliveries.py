"""Audits of loaded files: load reconciliation, delivery timeliness and late-arriving trips."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import union_all
from flagfall.functions.clock import month_number
from flagfall.functions.measures import (
    pickup_date,
    pickup_month,
    row_count,
    sum_or_zero,
    sum_columns,
    to_cents,
    trip_count,
)
from flagfall.functions.months import (
    LANDING_PREFIX,
    PUBLICATION_LAG_MONTHS,
    with_file_month,
)
from flagfall.functions.validity import has_plausible_times

# Days a monthly file may arrive past its due date before it is flagged for investigation.
GRACE_DAYS = 14


def file_month_mismatches(staged: DataFrame) -> DataFrame:
    """Count trips picked up before and after the file month, for each file with a month in its name."""
    monthly_counts = with_file_month(
        staged.groupBy("source_file", pickup_month()).agg(row_count())
    )
    return (
        monthly_counts.groupBy("source_file", "file_month")
        .agg(
            *sum_columns("row_count"),
            sum_or_zero(
                "row_count", where=F.col("pickup_month") < F.col("file_month")
            ).alias("before_month"),
            sum_or_zero(
                "row_count", where=F.col("pickup_month") > F.col("file_month")
            ).alias("after_month"),
        )
        .withColumn("mismatched_rows", F.col("before_month") + F.col("after_month"))
    )


def late_arrival_restatement(fact: DataFrame) -> DataFrame:
    """Compute running trip and revenue totals for each pickup month, ordered by file month."""
    per_file = fact.groupBy(pickup_month(), "source_file").agg(
        trip_count(), *sum_columns("total_amount")
    )
    arrivals = (
        with_file_month(per_file)
        .groupBy("pickup_month", "file_month")
        .agg(*sum_columns("trip_count", "total_amount"))
    )
    month_window = Window.partitionBy("pickup_month")
    running_window = month_window.orderBy("file_month")
    return arrivals.select(
        "pickup_month",
        "file_month",
        (month_number(F.col("file_month")) - month_number(F.col("pickup_month"))).alias(
            "lag_months"
        ),
        "trip_count",
        F.sum("trip_count").over(running_window).alias("trips_so_far"),
        to_cents(F.sum(F.zeroifnull("total_amount")).over(running_window)).alias(
            "revenue_so_far"
        ),
        (
            F.sum("trip_count").over(running_window)
            / F.sum("trip_count").over(month_window)
        ).alias("completeness"),
    )


def load_history_audit(
    landing_objects: DataFrame, history: DataFrame, raw: DataFrame
) -> DataFrame:
    """Reconcile the landing store, load history and raw table, reporting the first failed check for each path."""
    landed = landing_objects.filter(
        F.col("object_key").startswith(f"{LANDING_PREFIX}/")
    )
    path_records = union_all(
        [
            landed.select(
                F.col("object_key").alias("path"),
                F.lit(1).alias("versions"),
                "last_modified",
            ),
            history.select(
                F.col("source_file").alias("path"),
                F.lit(1).alias("history_entries"),
                "loaded_at",
            ),
            raw.groupBy(F.col("_source_file").alias("path")).agg(
                F.count("*").alias("raw_rows")
            ),
        ]
    )
    versions = F.col("versions")
    history_entries = F.col("history_entries")
    raw_rows = F.col("raw_rows")
    status = (
        F.when((history_entries == 0) & (raw_rows == 0), "not_loaded")
        .when(history_entries == 0, "unrecorded")
        .when(versions == 0, "not_landed")
        .when(raw_rows == 0, "empty")
        .when(history_entries > 1, "loaded_twice")
        .when(F.col("last_modified") > F.col("last_loaded_at"), "changed")
        .otherwise("ok")
    )
    return (
        path_records.groupBy("path")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("versions", "history_entries", "raw_rows")
            ),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("last_modified").alias("last_modified"),
        )
        .withColumn("status", status)
        .drop("last_modified")
    )


def delivery_timeliness(
    history: DataFrame,
    staged: DataFrame,
    run_date: date,
    lag_months: int = PUBLICATION_LAG_MONTHS,
) -> DataFrame:
    """Report days past due and the age of valid trips at first load, for each file with a month in its name.

    The load date comes from the earliest history entry, so revisions don't change it, and falls back to the
    earliest `ingested_at`. Files that are empty or have no valid trips are included with null ages.
    """
    pickup_epoch_day = F.when(has_plausible_times(run_date), F.unix_date(pickup_date()))
    file_stats = staged.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(pickup_epoch_day).alias("trip_count"),
        F.avg(pickup_epoch_day).alias("mean_day"),
        F.min(pickup_epoch_day).alias("first_day"),
    )
    files = (
        history.groupBy("source_file")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .join(file_stats, "source_file", "full")
        .withColumn("loaded_on", F.coalesce("loaded_at", "ingested_at").cast("date"))
    )
    due_date = F.add_months("file_month", lag_months)
    days_late = F.datediff("loaded_on", due_date)
    return with_file_month(files).select(
        "source_file",
        "file_month",
        due_date.alias("due_date"),
        "loaded_on",
        days_late.alias("days_late"),
        (days_late > GRACE_DAYS).alias("overdue"),
        F.zeroifnull("trip_count").alias("trip_count"),
        (F.unix_date("loaded_on") - F.col("mean_day")).alias("avg_age_days"),
        (F.unix_date("loaded_on") - F.col("first_day")).alias("max_age_days"),
    )
