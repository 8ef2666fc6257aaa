"""Point-in-time metrics for warehouse tables, used to report on a series of runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.measures import sum_or_zero
from flagfall.plans.warehouse import Warehouse


def stored_row_counts(warehouse: Warehouse) -> list[DataFrame]:
    """Return per-row metrics for the current tables. Published files are immutable, so summing can be deferred."""
    tables = warehouse.tables()
    metric_dfs = [warehouse.raw.rows().select(F.lit(1).alias("raw_rows"))]
    if "fct_trips" in tables:
        revenue = F.col("total_amount").alias("total_revenue")
        metric_dfs.append(
            tables.read("fct_trips").select(F.lit(1).alias("fact_rows"), revenue)
        )
        metric_dfs.append(
            tables.read("mart_vendor_performance").select(F.lit(1).alias("vendor_rows"))
        )
    return metric_dfs


def with_totals(
    report_df: DataFrame, metrics_df: DataFrame, join_key: str
) -> DataFrame:
    """Sum the metrics by `join_key` and left-join them to the report, filling missing totals with 0."""
    measures = [name for name in metrics_df.columns if name != join_key]
    totals = metrics_df.groupBy(join_key).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
    return report_df.join(totals, join_key, "left").fillna(0, measures)
