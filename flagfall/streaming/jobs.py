"""Run all streaming queries over raw trips as a single job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.incremental.split import StoredSplit
from flagfall.operators.fact import dim_vendors, dim_zones
from flagfall.operators.staging import STAGING_COLUMN_NAMES, stage_trips
from flagfall.sources.lookups import Lookups, require_unique_key
from flagfall.streaming import live_tables
from flagfall.streaming.load import start_validity_split
from flagfall.streaming.runner import watch_files


def start_all(
    raw_stream: DataFrame,
    lookups: Lookups,
    run_date: date,
    root: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the five streaming queries, each with its own output directory and checkpoint under `root`.

    When the split is revalidated, the marts also ingest the trips released from quarantine, exactly once.
    Alerts validate each trip against the run date on which it arrived.
    """
    for lookup_df in lookups:
        require_unique_key(lookup_df)
    spark = raw_stream.sparkSession
    zones_df = dim_zones(lookups.zones)
    vendors_df = dim_vendors(lookups.vendors)

    def create_table(name: str) -> live_tables.LiveTable:
        return live_tables.LiveTable(spark, f"{root}/{name}", trigger_interval)

    split = StoredSplit(spark, f"{root}/split")
    released_stream = (
        watch_files(spark)
        .schema(stage_trips(raw_stream).schema)
        .parquet(split.released_files())
    )
    trip_stream = raw_stream.union(
        released_stream.select(
            [STAGING_COLUMN_NAMES.get(name, name) for name in raw_stream.columns]
        )
    )
    return [
        start_validity_split(raw_stream, split, run_date, trigger_interval),
        live_tables.start_revenue_mart(
            trip_stream, zones_df, run_date, create_table("revenue")
        ),
        live_tables.start_vendor_mart(
            trip_stream, zones_df, vendors_df, run_date, create_table("vendors")
        ),
        live_tables.start_demand_windows(
            trip_stream, zones_df, run_date, create_table("demand")
        ),
        live_tables.start_quarantine_alerts(
            raw_stream, run_date, create_table("alerts")
        ),
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and propagate its exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
