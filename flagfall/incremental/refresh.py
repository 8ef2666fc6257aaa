"""Incrementally maintained fact table and marts that load new files without rereading earlier trips.

A full rebuild rewrites the entire history every month. These tables produce the same rows by processing only
the delta: new files, trips that become valid at a later run date, and trips in zones newly added to the lookup.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import run_in_parallel, materialize, union_all
from flagfall.functions.clock import wall_clock_literal
from flagfall.functions.validity import pickup_upper_bound
from flagfall.operators import marts
from flagfall.operators.fact import (
    dim_vendors,
    dim_zones,
    fact_from_raw,
    fact_trips,
    with_zone_attributes,
)
from flagfall.operators.staging import stage_trips, valid_trips
from flagfall.plans.warehouse import INCREMENTAL, Warehouse
from flagfall.schemas import FACT_MONTH, RAW_SCHEMA
from flagfall.sources.ledger import LOAD_HISTORY, LoadHistory
from flagfall.sources.lookups import Lookups, require_unique_key
from flagfall.sources.raw_table import TRIPS, get_restatement_count, read_rows_for_files
from flagfall.sources.tables import TableSet

# Snapshot of the zone dimension used to filter and enrich a table's trips.
_ZONES = "zones"


class IncrementalBatch(NamedTuple):
    """The fact rows and source files that advance a table from state `before` to state `after`.

    Tables with the same recorded state cover the same trips, so one batch applies to all of them.
    If `before` is None, the rows overwrite the table.
    """

    before: str | None
    after: str
    trips: DataFrame
    new_paths: list[str]


class IncrementalTable(ABC):
    """A table derived from fact rows, stored under `root` with the load history of its source files."""

    name: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def tables(self) -> TableSet:
        return TableSet(self.spark, self.root)

    def read(self) -> DataFrame:
        return self.tables().read(self.name)

    def uncovered(self, paths: Iterable[str]) -> list[str]:
        return LoadHistory(self.tables()).unrecorded(paths)

    def start(self, fact: DataFrame, load_history: DataFrame) -> None:
        """Build the table from scratch. `load_history` lists the source files of `fact`."""
        tables = self.tables()
        self._start(tables, fact, load_history)
        tables.publish(state=None)

    def add_files(
        self, fact: DataFrame, paths: Iterable[str], added_at: datetime
    ) -> list[str]:
        """Load the fact rows for any `paths` not yet in the load history, and return those paths."""
        tables = self.tables()
        new_paths = LoadHistory(tables).unrecorded(paths)
        if new_paths:
            self._add(
                tables,
                fact.filter(F.col("source_file").isin(new_paths)),
                new_paths,
                added_at,
            )
            tables.publish(state=None)
        return new_paths

    def catch_up(
        self,
        raw: TableSet,
        zones: DataFrame,
        run_date: date,
        added_at: datetime,
        upstream: IncrementalBatch | None = None,
    ) -> IncrementalBatch:
        """Incrementally update the table to match a full rebuild from `raw` for the given zones and run date.

        Falls back to a rebuild only if stored trips may need to be deleted or updated: loaded rows were restated,
        a zone was changed or removed, or the run date moved backward. Writes nothing if there are no changes.

        `upstream` is the batch that another table just applied with the same arguments. If it also applies to this
        table, it is reused instead of rereading `raw`. It does not apply to a table that has missed a refresh.
        """
        tables = self.tables()
        can_reuse = upstream is not None and upstream.before in (
            None,
            tables.notes.get("state"),
        )
        batch = (
            upstream if can_reuse else _compute_next_batch(tables, raw, zones, run_date)
        )
        if batch.before == batch.after and self._is_current(tables):
            return batch
        if batch.before is None:
            self._start(tables, batch.trips, LoadHistory(raw).entries())
        else:
            self._add(tables, batch.trips, batch.new_paths, added_at)
        tables.replace(_ZONES, zones)
        tables.publish(
            restatements=get_restatement_count(raw),
            run_date=run_date.isoformat(),
            state=(upstream or batch).after,
        )
        return batch

    def _start(
        self, tables: TableSet, fact: DataFrame, load_history: DataFrame
    ) -> None:
        writes = [
            partial(self._rebuild, tables, fact),
            partial(tables.replace, LOAD_HISTORY, load_history),
        ]
        run_in_parallel(self.spark, writes)

    def _add(
        self, tables: TableSet, fact: DataFrame, paths: list[str], added_at: datetime
    ) -> None:
        run_in_parallel(
            self.spark,
            [
                partial(self._absorb, tables, fact),
                partial(LoadHistory(tables).record, paths, added_at),
            ],
        )

    def _is_current(self, tables: TableSet) -> bool:
        """Return whether the write can be skipped when there are no new trips."""
        return True

    @abstractmethod
    def _rebuild(self, tables: TableSet, fact: DataFrame) -> None:
        """Overwrite the table using only the given fact rows."""

    @abstractmethod
    def _absorb(self, tables: TableSet, fact: DataFrame) -> None:
        """Merge new fact rows into the stored table."""


class IncrementalFact(IncrementalTable):
    """The trip fact table, partitioned by file month and `refresh_no` so late-arriving trips need no rewrites."""

    name = "fct_trips"
    _PARTITIONS = (FACT_MONTH, "refresh_no")

    def catch_up(
        self,
        raw: TableSet,
        zones: DataFrame,
        run_date: date,
        added_at: datetime,
        upstream: IncrementalBatch | None = None,
    ) -> IncrementalBatch:
        """Refresh the table and return a batch that reads the new partitions, so the marts need not rescan `raw`.

        After a rebuild, the batch still reads from `raw`. The full fact table has almost as many rows, and its
        different row order would change the floating-point rounding of the marts' sums.
        """
        existing_partitions = self.tables().folders(self.name)
        batch = super().catch_up(raw, zones, run_date, added_at, upstream)
        if batch.before is None:
            return batch
        tables = self.tables()
        new_partitions = [
            partition
            for partition in tables.folders(self.name)
            if partition not in existing_partitions
        ]
        return batch._replace(trips=tables.read(self.name, only=new_partitions))

    def _rebuild(self, tables: TableSet, fact: DataFrame) -> None:
        tables.replace(
            self.name, fact.withColumn("refresh_no", F.lit(0)), self._PARTITIONS
        )

    def _absorb(self, tables: TableSet, fact: DataFrame) -> None:
        tables.swap(
            self.name,
            fact.withColumn("refresh_no", F.lit(tables.version)),
            self._PARTITIONS,
        )


class IncrementalRevenueMart(IncrementalTable):
    """Trips and revenue by pickup borough and hour."""

    name = "mart_revenue_by_borough_hour"

    def _rebuild(self, tables: TableSet, fact: DataFrame) -> None:
        tables.replace(self.name, marts.revenue_by_borough_hour(fact))

    def _absorb(self, tables: TableSet, fact: DataFrame) -> None:
        new_totals = marts.revenue_by_borough_hour(fact)
        tables.replace(
            self.name,
            marts.merge_totals(tables.read(self.name), new_totals, marts.REVENUE_KEYS),
        )


class IncrementalVendorMart(IncrementalTable):
    """Vendor performance. Averages cannot be merged, so the underlying sums and counts are also stored.

    These totals include unknown vendors, so a vendor added to the lookup later has its full history.
    """

    name = "mart_vendor_performance"
    _TOTALS = "vendor_totals"

    def __init__(self, spark: SparkSession, root: str, vendors: DataFrame):
        super().__init__(spark, root)
        self._vendors = vendors

    def _rebuild(self, tables: TableSet, fact: DataFrame) -> None:
        self._store(tables, marts.vendor_totals(fact))

    def _absorb(self, tables: TableSet, fact: DataFrame) -> None:
        self._store(
            tables,
            marts.merge_totals(
                tables.read(self._TOTALS), marts.vendor_totals(fact), ["vendor_id"]
            ),
        )

    def _is_current(self, tables: TableSet) -> bool:
        columns = ["vendor_id", "vendor_name"]
        expected = marts.vendor_averages(
            tables.read(self._TOTALS), self._vendors
        ).select(columns)
        stored = tables.read(self.name).select(columns)
        return (
            expected.union(stored)
            .groupBy(columns)
            .count()
            .filter(F.col("count") == 1)
            .isEmpty()
        )

    def _store(self, tables: TableSet, totals: DataFrame) -> None:
        tables.replace(
            self.name,
            marts.vendor_averages(tables.replace(self._TOTALS, totals), self._vendors),
        )


def refresh_warehouse(
    warehouse: Warehouse, lookups: Lookups, run_date: date, added_at: datetime
) -> None:
    """Refresh the fact table and both marts in the `incremental` layer from a single version of the raw table.

    Unlike a build, a refresh runs no data quality checks on trips, so none can block publishing. The fact table is
    refreshed first, and its new trips are then merged into the marts.
    """
    for lookup in lookups:
        require_unique_key(lookup)
    spark = warehouse.spark
    root = f"{warehouse.root}/{INCREMENTAL}"
    raw = warehouse.raw.tables()
    fact = IncrementalFact(spark, f"{root}/fact")
    mart_tables = (
        IncrementalRevenueMart(spark, f"{root}/revenue"),
        IncrementalVendorMart(spark, f"{root}/vendors", dim_vendors(lookups.vendors)),
    )
    zones = dim_zones(lookups.zones)
    batch = fact.catch_up(raw, zones, run_date, added_at)
    run_in_parallel(
        spark,
        [
            partial(mart.catch_up, raw, zones, run_date, added_at, batch)
            for mart in mart_tables
        ],
    )
    for table in (fact, *mart_tables):
        warehouse.catalog.publish_table(INCREMENTAL, table.name, table.tables())


def _compute_next_batch(
    tables: TableSet, raw: TableSet, zones: DataFrame, run_date: date
) -> IncrementalBatch:
    """Compute the batch that brings the table in `tables` up to date. Its trips need at most one scan of `raw`."""
    last_run_date = date.fromisoformat(
        tables.notes.get("run_date", date.max.isoformat())
    )
    raw_trips = raw.read(TRIPS, RAW_SCHEMA)
    known_zones = tables.read(_ZONES, zones.schema)
    can_increment = last_run_date <= run_date and tables.notes[
        "restatements"
    ] == get_restatement_count(raw)
    if not (can_increment and known_zones.subtract(zones).isEmpty()):
        return IncrementalBatch(
            None, uuid4().hex, fact_from_raw(raw_trips, zones, run_date), []
        )

    new_files = (
        LoadHistory(raw)
        .entries()
        .select("source_file")
        .subtract(LoadHistory(tables).entries().select("source_file"))
    )
    new_paths = [path for (path,) in new_files.collect()]
    increments = (
        [fact_from_raw(read_rows_for_files(raw, new_paths), zones, run_date)]
        if new_paths
        else []
    )
    existing_trips = valid_trips(
        stage_trips(raw_trips.filter(~F.col("_source_file").isin(new_paths))), run_date
    )
    was_future = F.col("pickup_datetime") >= wall_clock_literal(
        pickup_upper_bound(last_run_date)
    )
    if not zones.subtract(known_zones).isEmpty():
        increments.append(
            fact_trips(
                _filter_trips_in_new_zones(
                    existing_trips, zones, known_zones, or_where=was_future
                ),
                zones,
            )
        )
    elif last_run_date < run_date:
        increments.append(fact_trips(existing_trips.filter(was_future), zones))

    state = tables.notes.get("state") or uuid4().hex
    empty_fact = fact_from_raw(raw_trips.limit(0), zones, run_date)
    return IncrementalBatch(
        state,
        uuid4().hex if increments else state,
        union_all([empty_fact, *increments]),
        new_paths,
    )


def _filter_trips_in_new_zones(
    trips: DataFrame, zones: DataFrame, known_zones: DataFrame, or_where: Column
) -> DataFrame:
    """Return trips within `zones` whose pickup or dropoff zone is not in `known_zones`, or that match `or_where`."""
    flagged_zones = zones.join(
        known_zones.select("location_id", F.lit(True).alias("was_known")),
        "location_id",
        "left",
    )
    flagged_trips = with_zone_attributes(
        trips, materialize(flagged_zones), ["was_known"]
    )
    return flagged_trips.filter(
        F.isnull("pu_was_known") | F.isnull("do_was_known") | or_where
    ).select(trips.columns)
