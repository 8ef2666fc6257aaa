"""Queries that run the build's data quality checks on a warehouse or a directory of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.dataset import open_dataset
from flagfall.operators import checks
from flagfall.plans.warehouse import Warehouse


def not_null_checks(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the result of each not-null check on staged and valid trips."""
    dataset = open_dataset(spark, data_dir, run_date)
    return checks.not_null_checks(dataset.staged, dataset.valid)


def reconcile_split(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return one row of counts if the valid and quarantined counts don't sum to the staged count."""
    dataset = open_dataset(spark, data_dir, run_date)
    return checks.reconcile_split(dataset.staged, dataset.valid, dataset.quarantined)


def failed_check_rows(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Store and return the rows that fail a check, each with its check name and source file."""
    dataset = open_dataset(spark, data_dir, run_date)
    return Warehouse.scratch(spark).record_failed_rows(dataset.staged, dataset.run_date)
