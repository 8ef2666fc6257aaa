"""Data quality checks that gate a build: not-null checks and row count reconciliation of the validity split."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import run_in_parallel, union_all
from flagfall.functions.validity import has_plausible_times
from flagfall.operators.staging import RECORD_COLUMNS

REQUIRED_IN_STAGING = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
)
REQUIRED_IN_VALID = ("pickup_datetime", "dropoff_datetime")

CHECK_RESULT_SCHEMA = "check_name string, model string, column_name string, checked_rows long, failed_rows long, passed boolean"


class CheckResult(NamedTuple):
    check_name: str
    model: str
    column_name: str | None
    checked_rows: int
    failed_rows: int
    passed: bool

    def __str__(self) -> str:
        target = f"{self.model}.{self.column_name}" if self.column_name else self.model
        return f"{self.check_name} on {target} ({self.failed_rows} of {self.checked_rows} rows)"


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Return one not-null check result per column, computed in a single scan."""
    results = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("checked_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
        )
        for name in columns
    ]
    counts = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return counts.withColumn("passed", F.col("null_rows") == 0)


def not_null_checks(staged: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the results of the nine not-null checks. Failures are reported, not raised."""
    return null_counts(staged, "staging", REQUIRED_IN_STAGING).unionByName(
        null_counts(valid, "valid", REQUIRED_IN_VALID)
    )


def reconcile_split(
    staged: DataFrame, valid: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return one row of counts if valid plus quarantined rows differ from staged rows, and no rows otherwise.

    Counts come from the actual outputs, since deriving them from the validity rule would miss an incorrect filter.
    """
    outputs = {"staging": staged, "valid": valid, "quarantined": quarantined}
    tagged = union_all(
        df.select(F.lit(name).alias("output")) for name, df in outputs.items()
    )
    return (
        tagged.agg(
            *(
                F.count_if(F.col("output") == name).alias(f"{name}_rows")
                for name in outputs
            )
        )
        .withColumn("combined_rows", F.col("valid_rows") + F.col("quarantined_rows"))
        .filter(F.col("staging_rows") != F.col("combined_rows"))
    )


def failed_rows(staged: DataFrame, run_date: date) -> DataFrame:
    """Return one row per staged trip and failed check, including the trip's source file.

    A trip fails 'split' if it is neither valid nor quarantined. Valid trips always have both timestamps,
    so their not-null checks produce no rows.
    """
    violations = {f"not_null_{name}": F.isnull(name) for name in REQUIRED_IN_STAGING}
    violations["split"] = has_plausible_times(run_date).isNull()
    check_name = F.explode(
        F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in violations.items()))
        )
    )
    return staged.filter(F.greatest(*violations.values())).select(
        F.lit(run_date).alias("run_date"),
        check_name.alias("check_name"),
        "source_file",
        "ingested_at",
        *RECORD_COLUMNS,
    )


def run_checks(
    staged: DataFrame, valid: DataFrame, quarantined: DataFrame
) -> list[CheckResult]:
    """Run the not-null checks and the split reconciliation, scanning each of the three outputs once."""
    null_results, quarantined_count = run_in_parallel(
        staged.sparkSession, [not_null_checks(staged, valid).collect, quarantined.count]
    )
    row_counts = {result.model: result.checked_rows for result in null_results}
    count_diff = abs(row_counts["staging"] - row_counts["valid"] - quarantined_count)
    return [
        *(CheckResult("not_null", *result) for result in null_results),
        CheckResult(
            "split_adds_up",
            "split",
            None,
            row_counts["staging"],
            count_diff,
            count_diff == 0,
        ),
    ]
