"""Query inputs, read from exported tables or a warehouse, and the layers derived from them."""

import os
from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from flagfall import schemas
from flagfall.cluster import create_local_df, union_all
from flagfall.functions.months import landing_path
from flagfall.operators.fact import dim_vendors, dim_zones, fact_trips
from flagfall.operators.staging import quarantined_trips, stage_trips, valid_trips
from flagfall.plans.warehouse import Warehouse
from flagfall.sources.filesystem import escape_glob
from flagfall.sources.lookups import Lookups
from flagfall.sources.publisher import (
    FolderPublisher,
    LandedPublisher,
    Publisher,
    TablePublisher,
)
from flagfall.sources.raw_table import TRIPS

# Validity depends on the run date. Schedulers and tests can set this variable for reproducible results.
RUN_DATE_ENV_VAR = "FLAGFALL_RUN_DATE"
SCHEDULED_START = time(6, 0)

_INTEGER_TIMES_SCHEMA = "vendorid long, tpep_pickup_datetime long, tpep_dropoff_datetime long, total_amount double"


def default_run_date() -> date:
    """Return the run date from `FLAGFALL_RUN_DATE`, or today if it is unset."""
    override = os.environ.get(RUN_DATE_ENV_VAR)
    return date.fromisoformat(override) if override else date.today()


class Dataset:
    """Lazily loaded `<name>.parquet` tables in `folder`, evaluated as of `run_date`.

    `source` is an optional directory of the publisher's monthly files that overrides the exported ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date | None = None,
        source: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date or default_run_date()
        self.source = source

    @property
    def load_time(self) -> datetime:
        """The load timestamp assigned to rows ingested on the run date."""
        return datetime.combine(self.run_date, SCHEDULED_START)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        return self._read("raw_trips", schemas.RAW_SCHEMA)

    @cached_property
    def load_history(self) -> DataFrame:
        return self._read("load_history", schemas.LOAD_HISTORY_SCHEMA)

    @cached_property
    def landing_objects(self) -> DataFrame:
        return self._read("landing_objects", schemas.LANDING_OBJECTS_SCHEMA)

    @cached_property
    def landing_inventory(self) -> DataFrame:
        return self._read("landing_inventory", schemas.LANDING_INVENTORY_SCHEMA)

    @cached_property
    def inventory_loads(self) -> DataFrame:
        return self._read("inventory_loads", schemas.LOAD_HISTORY_SCHEMA)

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return self._read("zone_lookup", schemas.ZONE_LOOKUP_SCHEMA)

    @cached_property
    def vendor_lookup(self) -> DataFrame:
        return self._read("vendor_lookup", schemas.VENDOR_LOOKUP_SCHEMA)

    @property
    def lookups(self) -> Lookups:
        return Lookups(self.zone_lookup, self.vendor_lookup)

    @cached_property
    def old_layout_source(self) -> DataFrame:
        return self._read("source_trips_old")

    @cached_property
    def new_layout_source(self) -> DataFrame:
        return self._read("source_trips_new")

    @cached_property
    def publisher(self) -> Publisher:
        return (
            FolderPublisher(self.spark, self.source)
            if self.source
            else self._own_publisher()
        )

    @cached_property
    def offered_files(self) -> dict[str, DataFrame]:
        """The publisher's monthly files in their original schemas, keyed by landing path, oldest first."""
        return {
            landing_path(month): self.publisher.read_month(month)
            for month in self.publisher.months()
        }

    @cached_property
    def offered_integer_times(self) -> DataFrame:
        """File month, vendor, pickup and dropoff times and total amount from source files with numeric timestamps."""
        target_schema = StructType.fromDDL(_INTEGER_TIMES_SCHEMA)
        dfs = [
            create_local_df(self.spark, [], f"file_month date, {_INTEGER_TIMES_SCHEMA}")
        ]
        for month, source_df in zip(
            self.publisher.months(), self.offered_files.values()
        ):
            source_types = {
                field.name.lower(): field.dataType for field in source_df.schema
            }
            if isinstance(source_types.get("tpep_pickup_datetime"), NumericType):
                dfs.append(
                    source_df.to(target_schema).withColumn("file_month", F.lit(month))
                )
        return union_all(dfs)

    @cached_property
    def staged(self) -> DataFrame:
        return stage_trips(self.raw)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_trips(self.staged, self.run_date)

    @cached_property
    def quarantined(self) -> DataFrame:
        return quarantined_trips(self.staged, self.run_date)

    @cached_property
    def zones(self) -> DataFrame:
        return dim_zones(self.zone_lookup)

    @cached_property
    def vendors(self) -> DataFrame:
        return dim_vendors(self.vendor_lookup)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_trips(self.valid, self.zones)

    def _own_publisher(self) -> Publisher:
        return TablePublisher([self.old_layout_source, self.new_layout_source])

    def _read(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(escape_glob(self.path(table_name)))


class WarehouseDataset(Dataset):
    """A dataset backed by the warehouse rooted at `folder`. Uses landed files as source files if `source` is unset."""

    @cached_property
    def raw(self) -> DataFrame:
        return self._warehouse.raw.tables().read(TRIPS, schemas.RAW_SCHEMA)

    @cached_property
    def landing_objects(self) -> DataFrame:
        return self._warehouse.landing.listing()

    @cached_property
    def load_history(self) -> DataFrame:
        return self._warehouse.raw.history()

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return self._warehouse.tables().read("zone_lookup")

    @cached_property
    def vendor_lookup(self) -> DataFrame:
        return self._warehouse.tables().read("vendor_lookup")

    @cached_property
    def fact(self) -> DataFrame:
        """The latest published fact table, which keeps reports consistent with the marts."""
        return self._warehouse.tables().read("fct_trips")

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _own_publisher(self) -> Publisher:
        return LandedPublisher(self._warehouse.landing)


def open_dataset(
    spark: SparkSession,
    folder: str,
    run_date: date | None = None,
    source: str | None = None,
) -> Dataset:
    """Open `folder` as a warehouse if it is a warehouse root, otherwise as a directory of exported tables.

    For a warehouse, `run_date` defaults to that of the last build, so reports are consistent with its tables.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.raw.tables().version or warehouse.landing.files.exists(""):
        return WarehouseDataset(spark, folder, run_date or warehouse.run_date(), source)
    return Dataset(spark, folder, run_date, source)
