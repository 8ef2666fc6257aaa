"""The warehouse: landing zone, raw table, and the downstream layers built from them."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import run_in_parallel, create_local_df, new_scratch_dir
from flagfall.functions.months import file_month
from flagfall.functions.validity import validity_rule_sql
from flagfall.operators import fact, marts, staging
from flagfall.operators.checks import (
    CHECK_RESULT_SCHEMA,
    CheckResult,
    failed_rows,
    run_checks,
)
from flagfall.schemas import FACT_MONTH, RAW_MONTH
from flagfall.sources.catalog import Catalog
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.landing import LandingZone
from flagfall.sources.ledger import LOAD_HISTORY
from flagfall.sources.lookups import Lookups, require_unique_key
from flagfall.sources.raw_table import TRIPS, RawTable
from flagfall.sources.tables import TableSet

log = logging.getLogger(__name__)

LAYER_OF = {
    TRIPS: "raw",
    LOAD_HISTORY: "raw",
    "zone_lookup": "staging",
    "vendor_lookup": "staging",
    "stg_trips": "staging",
    "int_trips_valid": "intermediate",
    "int_trips_quarantined": "intermediate",
    "dim_zones": "marts",
    "dim_vendors": "marts",
    "fct_trips": "marts",
    "fct_trips_sample": "marts",
    "mart_revenue_by_borough_hour": "marts",
    "mart_vendor_performance": "marts",
    "mart_vendor_duration_estimates": "marts",
    "check_results": "audit",
    "failed_check_rows": "audit",
}

# Layer and directory name for tables that are updated incrementally per file instead of being rebuilt.
INCREMENTAL = "incremental"

# Tables derived from trips, which a gated build skips when a data quality check fails.
GATED_TABLES = ("fct_trips", "mart_revenue_by_borough_hour", "mart_vendor_performance")

_PARTITIONS = {"fct_trips": [FACT_MONTH]}


@dataclass(frozen=True)
class BuildReport:
    checks: list[CheckResult]
    skipped_tables: tuple[str, ...]

    @property
    def failed_checks(self) -> list[CheckResult]:
        return [check for check in self.checks if not check.passed]


class Warehouse:
    """A warehouse stored under `root` and exposed in the catalog as `<prefix><layer>.<relation>`.

    Storage is the source of truth and the catalog only references it, so `attach` can restore a lost catalog.
    Changes to the raw table propagate to the catalog, and therefore the trip views, without a build.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.root
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self.raw = RawTable(spark, f"{self.root}/raw", announce=self._register_raw)
        self.catalog = Catalog(spark, f"{self.root}/catalog", prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with a unique directory and catalog prefix."""
        return cls(
            spark,
            new_scratch_dir(spark, "warehouse"),
            prefix=f"scratch_{uuid4().hex[:12]}_",
        )

    def tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.root}/published")

    def full_name(self, relation: str) -> str:
        return self.catalog.full_name(LAYER_OF[relation], relation)

    def read(self, relation: str) -> DataFrame:
        """Read a view or table through the catalog."""
        return self.spark.table(self.full_name(relation))

    def file_month(self, table: str, month: date | None) -> DataFrame:
        """Read one file month of `trips` or `fct_trips` using partition pruning. `None` selects rows with no month."""
        df = self.read(table)
        partition_col = {TRIPS: RAW_MONTH, "fct_trips": FACT_MONTH}[table]
        # Raw data registered with `adopt` is unpartitioned until `lay_out` rewrites it.
        month_col = (
            F.col(partition_col)
            if partition_col in df.columns
            else file_month("_source_file")
        )
        return df.filter(month_col.isNull() if month is None else month_col == month)

    def build(
        self, lookups: Lookups, run_date: date, gated: bool = True
    ) -> BuildReport:
        """Validate the raw table, then rebuild the dimensions, fact table and marts and publish them together.

        If a check fails in a gated build, the fact table and marts stay at their last good version. The checks
        and fact table read the same snapshot of the raw table, regardless of concurrent loads.
        """
        raw, tables = self.raw.tables(), self.tables()
        if TRIPS not in raw:
            raise ValueError(f"Nothing has been loaded into {self.raw.root} yet.")
        staged = staging.stage_trips(raw.read(TRIPS))
        valid = staging.valid_trips(staged, run_date)

        checks, zones, vendors = run_in_parallel(
            self.spark,
            [
                partial(
                    run_checks,
                    staged,
                    valid,
                    staging.quarantined_trips(staged, run_date),
                ),
                partial(_store_zones, tables, lookups.zones),
                partial(_store_vendors, tables, lookups.vendors),
            ],
        )
        all_passed = all(check.passed for check in checks)
        skip_gated_tables = gated and not all_passed
        writes = [
            partial(_store_checks, tables, checks, run_date),
            partial(
                _store_failed_rows,
                tables,
                staged.limit(0) if all_passed else staged,
                run_date,
            ),
            partial(self.publish_views, run_date),
        ]
        if not skip_gated_tables:
            writes.append(partial(_store_fact_and_marts, tables, valid, zones, vendors))
        run_in_parallel(self.spark, writes)

        self._publish(
            tables,
            raw_version=raw.version,
            run_date=run_date.isoformat(),
            held_back=skip_gated_tables,
        )
        report = BuildReport(checks, GATED_TABLES if skip_gated_tables else ())
        if report.failed_checks:
            log.warning("Failed checks: %s", "; ".join(map(str, report.failed_checks)))
        return report

    def has_unchecked_loads(self) -> bool:
        """Return whether the raw table has changed since the last build, successful or not."""
        return self.tables().notes.get("raw_version", 0) != self.raw.tables().version

    def marts_are_stale(self) -> bool:
        """Return whether the raw table has changes not yet reflected in the fact table and marts."""
        return self.has_unchecked_loads() or self.tables().notes.get("held_back", False)

    def publish_views(self, run_date: date) -> None:
        """Create or replace the staged, valid and quarantined trip views. They are not materialized, so no rows are read."""
        self._register_raw(self.raw.tables(), redefine_view=True)
        staging_view = self.full_name("stg_trips")
        rule = validity_rule_sql(run_date)
        for name, condition in (
            ("int_trips_valid", rule),
            ("int_trips_quarantined", f"NOT {rule}"),
        ):
            self.catalog.publish_view(
                LAYER_OF[name], name, f"SELECT * FROM {staging_view} WHERE {condition}"
            )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table outside a build and return the published table."""
        tables = self.tables()
        tables.replace(name, df, _PARTITIONS.get(name, ()))
        self._publish(tables)
        return self.read(name).select(df.columns)

    def record_failed_rows(self, staged: DataFrame, run_date: date) -> DataFrame:
        """Publish trips that fail a check to the `run_date` partition, outside a build, and return them."""
        tables = self.tables()
        stored_df = _store_failed_rows(tables, staged, run_date)
        self._publish(tables)
        return stored_df

    def publish_lookups(
        self, zones: DataFrame | None = None, vendors: DataFrame | None = None
    ) -> None:
        """Overwrite the given lookup tables and their dimensions outside a build."""
        tables = self.tables()
        if zones is not None:
            _store_zones(tables, zones)
        if vendors is not None:
            _store_vendors(tables, vendors)
        self._publish(tables)

    def attach(self) -> None:
        """Register existing tables and views, for sessions without a persistent metastore."""
        if run_date := self.run_date():
            self.publish_views(run_date)
        else:
            self._register_raw(self.raw.tables())
        self._register(self.tables())
        for tables in self._kept_up():
            for name in GATED_TABLES:
                if name in tables:
                    self.catalog.publish_table(INCREMENTAL, name, tables)

    def run_date(self) -> date | None:
        """Return the run date of the last build, which was used to validate the published trips."""
        iso_date = self.tables().notes.get("run_date")
        return date.fromisoformat(iso_date) if iso_date else None

    def unused_paths(self) -> list[str]:
        """List paths orphaned by superseded or incomplete writes, excluding any the catalog still references."""
        relations = [
            *((layer, name) for name, layer in LAYER_OF.items()),
            *((INCREMENTAL, n) for n in GATED_TABLES),
        ]
        catalog_paths = [
            folder
            for relation in relations
            for folder in self.catalog.folders(*relation).values()
        ]
        table_sets = [self.raw.tables(), self.tables(), *self._kept_up()]
        return [
            path for tables in table_sets for path in tables.unused_paths(catalog_paths)
        ]

    def _kept_up(self) -> list[TableSet]:
        names = [entry.name for entry in self._files.entries(INCREMENTAL)]
        return [
            TableSet(self.spark, self._files.url(f"{INCREMENTAL}/{name}"))
            for name in names
        ]

    def _publish(self, tables: TableSet, **metadata) -> None:
        tables.publish(**metadata)
        self._register(tables)

    def _register(self, tables: TableSet) -> None:
        for name, layer in LAYER_OF.items():
            if name in tables:
                self.catalog.publish_table(layer, name, tables)

    def _register_raw(self, raw: TableSet, redefine_view: bool = False) -> None:
        """Register the raw tables' locations. The staging view references the table by name, so it is defined once."""
        for name in (TRIPS, LOAD_HISTORY):
            if name in raw:
                self.catalog.publish_table(LAYER_OF[name], name, raw)
        if TRIPS in raw and (
            redefine_view
            or not self.spark.catalog.tableExists(self.full_name("stg_trips"))
        ):
            columns = ", ".join(staging.staging_columns_sql(raw.schema(TRIPS).names))
            self.catalog.publish_view(
                "staging", "stg_trips", f"SELECT {columns} FROM {self.full_name(TRIPS)}"
            )


def _store_lookup(tables: TableSet, name: str, lookup: DataFrame) -> DataFrame:
    stored_df = tables.replace(name, lookup)
    require_unique_key(stored_df)
    return stored_df


def _store_zones(tables: TableSet, lookup: DataFrame) -> DataFrame:
    return tables.replace(
        "dim_zones", fact.dim_zones(_store_lookup(tables, "zone_lookup", lookup))
    )


def _store_vendors(tables: TableSet, lookup: DataFrame) -> DataFrame:
    return tables.replace(
        "dim_vendors", fact.dim_vendors(_store_lookup(tables, "vendor_lookup", lookup))
    )


def _store_checks(tables: TableSet, checks: list[CheckResult], run_date: date) -> None:
    results = create_local_df(tables.spark, checks, CHECK_RESULT_SCHEMA).withColumn(
        "run_date", F.lit(run_date)
    )
    tables.replace("check_results", results.coalesce(1))


def _store_failed_rows(
    tables: TableSet, staged: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the `run_date` partition of the failed rows table, leaving other partitions unchanged."""
    return tables.swap(
        "failed_check_rows",
        failed_rows(staged, run_date),
        ["run_date"],
        [f"run_date={run_date}"],
    )


def _store_fact_and_marts(
    tables: TableSet, valid: DataFrame, zones: DataFrame, vendors: DataFrame
) -> None:
    """Write the fact table and build both marts from it, so they stay consistent and the zone joins run once."""
    trips = tables.replace(
        "fct_trips", fact.fact_trips(valid, zones), _PARTITIONS["fct_trips"]
    )
    run_in_parallel(
        tables.spark,
        [
            partial(
                tables.replace,
                "mart_revenue_by_borough_hour",
                marts.revenue_by_borough_hour(trips),
            ),
            partial(
                tables.replace,
                "mart_vendor_performance",
                marts.vendor_performance(trips, vendors),
            ),
        ],
    )
