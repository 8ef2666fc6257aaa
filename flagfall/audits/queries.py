"""Entry points for running audits against a warehouse or a directory of exported tables.

Incoming file audits accept `source`, the publisher's directory. If omitted, they audit the landed or exported copies.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.audits import charges, deliveries, incoming, profiles, repeats, validity
from flagfall.dataset import open_dataset


def quarantine_summary(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Count staged trips by quarantine reason, along with undecided and valid trips."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.quarantine_summary(dataset.staged, dataset.run_date)


def quarantine_audit_sample(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return a random sample of up to 20 quarantined trips per reason."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.quarantine_sample(dataset.staged, dataset.run_date)


def reversed_trip_causes(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Count negative-duration trips by likely cause: a one-hour clock offset or swapped timestamps."""
    return validity.reversed_trip_causes(open_dataset(spark, data_dir, run_date).staged)


def split_row_audit(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Reconcile the validity split at row level, counting lost and duplicated rows per file."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.split_row_audit(dataset.staged, dataset.valid, dataset.quarantined)


def validity_rule_comparison(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compare the validity rule with an alternative that checks pickups against the file month."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.compare_with_file_month_rule(dataset.staged, dataset.run_date)


def zone_join_loss(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Count valid trips dropped by the pickup and dropoff zone joins, per unmatched zone ID."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.zone_join_loss(dataset.valid, dataset.zones)


def file_quality_scorecard(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report each file's row counts and revenue across the pipeline layers."""
    dataset = open_dataset(spark, data_dir, run_date)
    return validity.file_quality_scorecard(
        dataset.staged, dataset.zones, dataset.vendors, dataset.run_date
    )


def file_month_mismatches(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Count each file's trips picked up outside the month in its name."""
    return deliveries.file_month_mismatches(
        open_dataset(spark, data_dir, run_date).staged
    )


def late_arrival_restatement(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report how late-arriving trips restated each pickup month's totals."""
    return deliveries.late_arrival_restatement(
        open_dataset(spark, data_dir, run_date).fact
    )


def load_history_audit(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Flag files that were never loaded, are missing from the load history, or can no longer be replayed."""
    dataset = open_dataset(spark, data_dir, run_date)
    return deliveries.load_history_audit(
        dataset.landing_objects, dataset.load_history, dataset.raw
    )


def delivery_timeliness(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report each monthly file's days past due and the age of its trips at load time."""
    dataset = open_dataset(spark, data_dir, run_date)
    return deliveries.delivery_timeliness(
        dataset.load_history, dataset.staged, dataset.run_date
    )


def layout_drift_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report schema drift per source file: fields that the load would fill with nulls, drop or cast."""
    return incoming.detect_schema_drift(
        spark, open_dataset(spark, data_dir, run_date, source).offered_files
    )


def epoch_unit_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report the inferred epoch units of the legacy schema's integer timestamps."""
    return incoming.epoch_unit_audit(
        open_dataset(spark, data_dir, run_date, source).offered_integer_times
    )


def epoch_repair_preview(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Preview corrected timestamps and verdicts for trips that use the wrong epoch unit."""
    dataset = open_dataset(spark, data_dir, run_date, source)
    return incoming.epoch_repair_preview(
        dataset.offered_integer_times, dataset.run_date
    )


def source_revision_diff(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Compare the loaded months with the current source files."""
    dataset = open_dataset(spark, data_dir, run_date, source)
    return incoming.source_revision_diff(dataset.raw, dataset.offered_files)


def revision_revenue_impact(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report how the revenue mart would change if every month were loaded from the current source files."""
    dataset = open_dataset(spark, data_dir, run_date, source)
    return incoming.revision_revenue_impact(
        dataset.raw, dataset.offered_files, dataset.zones, dataset.run_date
    )


def fare_anomalies(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return trips with a negative fare, or with a nonzero fare and zero distance."""
    return charges.fare_anomalies(open_dataset(spark, data_dir, run_date).staged)


def total_amount_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Reconcile `total_amount` against the sum of the itemized charges, per vendor and payment type."""
    return charges.total_amount_reconciliation(
        open_dataset(spark, data_dir, run_date).staged
    )


def surcharge_rule_audit(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report airport fees on non-airport pickups, congestion fees before their effective date, and cash tips."""
    dataset = open_dataset(spark, data_dir, run_date)
    return charges.surcharge_rule_audit(dataset.fact, dataset.zones)


def fare_reversal_matching(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Match reversals (negative totals) with their original charges, and summarize by pickup month."""
    return charges.fare_reversal_matching(
        open_dataset(spark, data_dir, run_date).staged
    )


def route_fare_outliers(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return trips charged more than twice or less than half of their route's median fare."""
    return charges.route_fare_outliers(open_dataset(spark, data_dir, run_date).fact)


def repeated_trips_audit(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report duplicate records within and across files, and the revenue they add."""
    return repeats.repeated_trips_audit(open_dataset(spark, data_dir, run_date).staged)


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Estimate distinct record and route counts, per file and overall."""
    return repeats.approx_distinct_trips(open_dataset(spark, data_dir, run_date).staged)


def code_domain_checks(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report code values that are not listed in the data dictionary."""
    return profiles.code_domain_checks(open_dataset(spark, data_dir, run_date).raw)


def column_profile(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute summary statistics for every measure in every loaded file."""
    return profiles.column_profile(open_dataset(spark, data_dir, run_date).raw)


def vendor_metric_profile(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Flag vendors whose duration or tip is zero on every trip."""
    return profiles.vendor_metric_profile(open_dataset(spark, data_dir, run_date).fact)


def fare_distribution_drift(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Measure fare distribution drift between successive file months."""
    return profiles.fare_distribution_drift(
        open_dataset(spark, data_dir, run_date).staged
    )
