"""Per-file summaries of landed and loaded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df, union_all
from flagfall.functions.measures import row_count, sum_columns
from flagfall.operators.staging import stage_trips
from flagfall.schemas import TRIP_SCHEMA
from flagfall.sources.conform import conform_trips
from flagfall.sources.landing import LandingZone


def landed_file_summary(landing: LandingZone) -> DataFrame:
    """Return each landed file's row count, pickup range, revenue and whether it has the congestion fee column."""
    dfs_by_path = landing.open(landing.paths()) or {
        "": create_local_df(landing.spark, [], TRIP_SCHEMA)
    }
    trips = union_all(
        conform_trips(source_df).select(
            F.lit(path).alias("source_file"),
            F.col("tpep_pickup_datetime").alias("pickup_datetime"),
            "total_amount",
            F.lit("cbd_congestion_fee" in map(str.lower, source_df.columns)).alias(
                "has_cbd_fee_field"
            ),
        )
        for path, source_df in dfs_by_path.items()
    )
    return trips.groupBy("source_file").agg(
        row_count(),
        *pickup_range(),
        *sum_columns("total_amount"),
        F.max("has_cbd_fee_field").alias("has_cbd_fee_field")
    )


def loaded_file_summary(raw_df: DataFrame) -> DataFrame:
    """Compute control totals per file and load time for the columns most sensitive to schema drift."""
    return (
        stage_trips(raw_df)
        .groupBy("source_file", "ingested_at")
        .agg(
            row_count(),
            *pickup_range(),
            *sum_columns("passenger_count", "total_amount", "cbd_congestion_fee")
        )
    )


def pickup_range() -> list[Column]:
    return [
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
    ]
