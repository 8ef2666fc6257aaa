"""Streaming marts and alerts, updated as raw trips arrive.

No watermark is used. Trips can arrive months late and meters can report dates years in the future, so any
watermark would drop valid rows. State still stays small because it is keyed by lookup values,
valid pickup time windows or source file, never by trip.

Each micro-batch writes running totals rather than deltas, so replaying it after a failure is idempotent.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.clock import month_of
from flagfall.functions.measures import row_count, total_revenue, trip_count
from flagfall.functions.validity import has_plausible_times
from flagfall.operators import marts
from flagfall.operators.fact import fact_from_raw
from flagfall.operators.staging import stage_trips
from flagfall.sources.tables import TableSet
from flagfall.streaming.runner import start_stream

ALERT_MIN_ROWS = 2
ALERT_PERCENT = 2

_CONTENT = "content"
_MONTH = "month"


class LiveTable:
    """A table under `root` maintained by a single streaming query. Each micro-batch is committed atomically.

    `every` (the trigger interval) and `state_partitions` are passed to `start_stream`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        state_partitions: int = 4,
    ):
        self.spark = spark
        self.root = root
        self.every = every
        self.state_partitions = state_partitions

    def read(self) -> DataFrame:
        return TableSet(self.spark, self.root).read(_CONTENT).drop(_MONTH)

    def replace_from(
        self,
        totals_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Overwrite the table with the transformed running totals on each micro-batch. For low-cardinality keys."""
        return self._start(
            totals_df,
            "complete",
            lambda tables, df: tables.replace(_CONTENT, transform(df)),
        )

    def upsert_from(
        self, totals_df: DataFrame, keys: Sequence[str], time_key: str
    ) -> StreamingQuery:
        """Upsert each micro-batch's updated totals, rewriting only the affected month partitions of `time_key`."""

        def upsert_batch(tables: TableSet, updates_df: DataFrame) -> None:
            # Cache the batch because it is used twice and each evaluation updates the state store.
            updates_df.persist()
            try:
                partitions = [
                    f"{_MONTH}={month}"
                    for (month,) in updates_df.select(_MONTH).distinct().collect()
                ]
                target_df = tables.read(_CONTENT, updates_df.schema, only=partitions)
                tables.swap(
                    _CONTENT,
                    _upsert(target_df, updates_df, keys).repartition(_MONTH),
                    [_MONTH],
                )
            finally:
                updates_df.unpersist()

        return self._start(
            totals_df.withColumn(_MONTH, month_of(F.col(time_key))),
            "update",
            upsert_batch,
        )

    def _start(
        self,
        totals_df: DataFrame,
        mode: str,
        write: Callable[[TableSet, DataFrame], object],
    ) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
            tables = TableSet(batch_df.sparkSession, self.root)
            write(tables, batch_df)
            tables.publish()

        return start_stream(
            totals_df, commit_batch, self.root, self.every, mode, self.state_partitions
        )


def start_revenue_mart(
    raw_stream: DataFrame, zones_df: DataFrame, run_date: date, table: LiveTable
) -> StreamingQuery:
    """Start a query that aggregates trip count and revenue by pickup borough and hour of day."""
    return table.replace_from(
        marts.revenue_by_borough_hour(fact_from_raw(raw_stream, zones_df, run_date))
    )


def start_vendor_mart(
    raw_stream: DataFrame,
    zones_df: DataFrame,
    vendors_df: DataFrame,
    run_date: date,
    table: LiveTable,
) -> StreamingQuery:
    """Start a query that computes each vendor's average trip duration in minutes and tip percentage."""
    totals_df = marts.vendor_totals(fact_from_raw(raw_stream, zones_df, run_date))
    return table.replace_from(
        totals_df, lambda df: marts.vendor_averages(df, vendors_df)
    )


def start_demand_windows(
    raw_stream: DataFrame, zones_df: DataFrame, run_date: date, table: LiveTable
) -> StreamingQuery:
    """Start a query for hourly trip count and revenue per borough. Late trips update their event-time window."""
    hourly_df = (
        fact_from_raw(raw_stream, zones_df, run_date)
        .groupBy("pu_borough", F.window("pickup_datetime", "1 hour"))
        .agg(trip_count(), total_revenue())
        .select(
            "pu_borough",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trip_count",
            "total_revenue",
        )
    )
    return table.upsert_from(
        hourly_df, ["pu_borough", "window_start"], time_key="window_start"
    )


def start_quarantine_alerts(
    raw_stream: DataFrame, run_date: date, table: LiveTable
) -> StreamingQuery:
    """Start a query that alerts on high quarantine rates per source file and vendor.

    An alert is cleared as soon as later rows bring the rate back within the threshold.
    """
    counts_df = (
        stage_trips(raw_stream)
        .groupBy("source_file", "vendor_id")
        .agg(
            row_count(),
            F.count_if(~has_plausible_times(run_date)).alias("quarantined_rows"),
        )
    )
    return table.replace_from(counts_df, _active_alerts)


def _active_alerts(counts: DataFrame) -> DataFrame:
    quarantined_rows = F.col("quarantined_rows")
    total_rows = F.col("row_count")
    exceeds_threshold = (quarantined_rows >= ALERT_MIN_ROWS) & (
        quarantined_rows * 100 > total_rows * ALERT_PERCENT
    )
    return counts.filter(exceeds_threshold).withColumn(
        "quarantine_share", quarantined_rows / total_rows
    )


def _upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge `updates_df` into `target_df` on `keys`, replacing matched rows and inserting new ones."""
    values = F.struct(*(name for name in target_df.columns if name not in keys))
    joined_df = target_df.select(*keys, values.alias("old")).join(
        updates_df.select(*keys, values.alias("new")), keys, "full"
    )
    return joined_df.select(*keys, F.coalesce("new", "old").alias("row")).select(
        *keys, "row.*"
    )
