"""Test that incremental refreshes match a full rebuild without reprocessing earlier loads."""

from datetime import date
from unittest.mock import patch

import pytest

from flagfall.functions.months import landing_path
from flagfall.incremental.refresh import (
    IncrementalRevenueMart,
    IncrementalVendorMart,
    refresh_warehouse,
)
from flagfall.incremental.split import QUARANTINED, VALID, StoredSplit
from flagfall.incremental.vendors import (
    add_unlisted_vendors,
    backfill_unlisted_vendors,
    vendor_activity,
)
from flagfall.operators import marts
from flagfall.operators.fact import fact_from_raw
from flagfall.operators.staging import quarantined_trips, valid_trips
from flagfall.plans.warehouse import GATED_TABLES, Warehouse
from flagfall.sources.tables import TableSet
from tests.compare import collect_rows
from tests.tables import (
    FEBRUARY,
    JANUARY,
    LOADED_AT,
    RUN_DATE,
    VENDORS,
    ZONES,
    fact_frame,
    lookups,
    raw_frame,
    to_raw_arrow_table,
    staged_frame,
    trip,
    write_file,
    zone_frame,
)

DECEMBER = date(2026, 12, 1)
NEXT_JANUARY = date(2027, 1, 31)
EXTENDED_ZONES = [*ZONES, (7, "Hills", "Newtown", "Outer")]


def make_warehouse_with_trips(spark, directory, trips):
    write_file(directory / "existing.parquet", to_raw_arrow_table(trips))
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(str(directory / "existing.parquet"))
    return warehouse


def load(warehouse, month, trips):
    warehouse.landing.land(raw_frame(warehouse.spark, trips), landing_path(month))
    warehouse.raw.load_new_files(warehouse.landing, LOADED_AT)


def assert_refresh_equals_rebuild(
    warehouse, run_date=RUN_DATE, zones=ZONES, vendors=VENDORS
):
    dimensions = lookups(warehouse.spark, zones, vendors)
    refresh_warehouse(warehouse, dimensions, run_date, LOADED_AT)
    fact_df = fact_from_raw(
        warehouse.raw.rows(), zone_frame(warehouse.spark, zones), run_date
    )
    rebuilt = [
        fact_df,
        marts.revenue_by_borough_hour(fact_df),
        marts.vendor_performance(fact_df, dimensions.vendors),
    ]
    tables = [
        warehouse.spark.table(warehouse.catalog.full_name("incremental", name))
        for name in GATED_TABLES
    ]
    for refreshed_df, expected_df in zip(tables, rebuilt, strict=True):
        assert collect_rows(refreshed_df, *expected_df.columns) == collect_rows(
            expected_df
        )
    return [set(table.inputFiles()) for table in tables]


def test_refresh_matches_rebuild_after_run_date_and_lookup_changes(spark):
    warehouse = Warehouse.scratch(spark)
    december = date(2026, 12, 1)
    january = date(2027, 1, 31)
    extended_zones = [*ZONES, (7, "Hills", "Newtown", "Outer")]
    trips = [
        trip(day, pu=pu, vendorid=pu)
        for day in ("2024-01-05", "2026-11-01", "2027-01-01")
        for pu in (1, 3, 7)
    ]
    load(warehouse, JANUARY, trips)
    initial_fact_files = assert_refresh_equals_rebuild(warehouse)[0]
    assert_refresh_equals_rebuild(warehouse, december)
    load(warehouse, FEBRUARY, trips)
    files = assert_refresh_equals_rebuild(warehouse, january, extended_zones)
    assert (
        initial_fact_files < files[0]
        and assert_refresh_equals_rebuild(warehouse, january, extended_zones) == files
    )

    assert_refresh_equals_rebuild(
        warehouse, january, extended_zones, [*VENDORS, (3, "Newcomer")]
    )
    assert_refresh_equals_rebuild(
        warehouse, january, [(1, "Hills", "Pier", "Core"), *extended_zones[1:]]
    )


def test_refresh_matches_rebuild_after_raw_table_changes(spark):
    warehouse = Warehouse.scratch(spark)
    load(warehouse, JANUARY, [trip(), trip(), trip(fare_amount=0.0)])
    assert_refresh_equals_rebuild(warehouse)
    load(
        warehouse,
        FEBRUARY,
        [
            trip(),
            trip("2024-02-02 23:00:00", pu=4, vendorid=2),
            trip(pu=6, total_amount=None),
        ],
    )
    assert_refresh_equals_rebuild(warehouse)
    assert_refresh_equals_rebuild(warehouse)
    warehouse.landing.land(raw_frame(spark, [trip(vendorid=7)]), landing_path(JANUARY))
    warehouse.raw.reload_files(warehouse.landing, [landing_path(JANUARY)], LOADED_AT)
    assert_refresh_equals_rebuild(warehouse)


def test_refresh_scans_raw_once_and_marts_read_only_new_fact_rows(
    spark, tmp_path, rows_read
):
    n_trips = 5000
    warehouse = make_warehouse_with_trips(
        spark,
        tmp_path,
        [trip()] * n_trips + [trip("2026-11-01"), trip("2027-01-01"), trip(do=7)],
    )
    scan_counts = []
    for run_date, zones in (
        (RUN_DATE, ZONES),
        (DECEMBER, ZONES),
        *[(NEXT_JANUARY, EXTENDED_ZONES)] * 2,
    ):
        refresh_warehouse(warehouse, lookups(spark, zones), run_date, LOADED_AT)
        scan_counts.append(rows_read() // n_trips)
    assert scan_counts == [3, 1, 1, 0]


def test_edge_case_trips_excluded_by_date_or_zone_are_backfilled_once(spark, tmp_path):
    days = ("2024-01-05", "2026-10-31 23:59:59", "2026-11-01", "2027-01-01")
    routes = ((1, 2), (7, 2), (1, 7), (7, 7), (7, 999), (None, 7))
    null_overrides = (
        {},
        {"vendorid": None},
        {"total_amount": None, "fare_amount": None},
        {"_source_file": None},
    )
    trips = [
        trip(day, pu=pu, do=do, **overrides)
        for day in days
        for pu, do in routes
        for overrides in null_overrides
    ]
    warehouse = make_warehouse_with_trips(
        spark,
        tmp_path,
        [*trips, *trips, trip(None, None, pu=7), trip("2026-11-02", -1, pu=7)],
    )
    assert_refresh_equals_rebuild(warehouse)
    assert_refresh_equals_rebuild(warehouse, DECEMBER, [*ZONES, (7, None, "", None)])


def test_mart_recovers_from_failed_refresh_and_resumes_incremental_updates(
    spark, tmp_path, rows_read
):
    n_trips = 5000
    future_trips = [trip(day) for day in ("2026-11-01", "2026-12-01", "2027-01-01")]
    warehouse = make_warehouse_with_trips(
        spark, tmp_path, [trip()] * n_trips + future_trips
    )
    refresh_warehouse(warehouse, lookups(spark), RUN_DATE, LOADED_AT)
    with patch.object(
        IncrementalRevenueMart, "_absorb", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        refresh_warehouse(warehouse, lookups(spark), date(2026, 11, 1), LOADED_AT)
    assert_refresh_equals_rebuild(warehouse, DECEMBER)

    rows_read()
    refresh_warehouse(warehouse, lookups(spark), NEXT_JANUARY, LOADED_AT)
    assert rows_read() // n_trips == 1


def test_refresh_does_not_double_count_file_added_directly_to_mart(spark):
    warehouse = Warehouse.scratch(spark)
    path = landing_path(FEBRUARY)
    load(warehouse, JANUARY, [trip()])
    refresh_warehouse(warehouse, lookups(spark), RUN_DATE, LOADED_AT)
    load(warehouse, FEBRUARY, [trip()])
    mart = IncrementalRevenueMart(spark, f"{warehouse.root}/incremental/revenue")
    assert mart.add_files(
        fact_frame(spark, [trip(_source_file=path)]), [path], LOADED_AT
    ) == [path]
    assert_refresh_equals_rebuild(warehouse)


def test_catch_up_does_not_read_earlier_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    mart = IncrementalRevenueMart(spark, str(tmp_path / "mart"))
    load(warehouse, JANUARY, [trip()])
    mart.catch_up(warehouse.raw.tables(), zone_frame(spark), RUN_DATE, LOADED_AT)
    # Corrupt the first load's files so that any attempt to read them fails.
    assert [
        part_file.write_text("ruined")
        for part_file in tmp_path.glob("raw/trips/**/*.parquet")
    ]

    load(warehouse, FEBRUARY, [trip()])
    mart.catch_up(warehouse.raw.tables(), zone_frame(spark), RUN_DATE, LOADED_AT)
    assert mart.read().collect() == [("Harbour", 10, 2, 24.0)]


def test_add_files_is_idempotent_across_retries(spark, tmp_path):
    mart = IncrementalVendorMart(spark, str(tmp_path), lookups(spark).vendors)
    mart.start(
        fact_frame(spark, [trip(dropoff=60)] * 3),
        Warehouse.scratch(spark).raw.history(),
    )
    batch_df = fact_frame(
        spark, [trip(dropoff=300, tip_amount=6.0, _source_file="new")]
    )

    with patch.object(TableSet, "publish", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        mart.add_files(batch_df, ["new"], LOADED_AT)
    assert [mart.add_files(batch_df, ["new"], LOADED_AT) for _ in range(2)] == [
        ["new"],
        [],
    ]
    assert mart.read().collect() == [(1, "Alpha Meters", 4, 2.0, 30.0)]


def test_requalify_matches_recomputed_split(spark, tmp_path):
    later_run_date = date(2027, 1, 31)
    future_trips = [trip("2026-11-01"), trip("2026-11-01"), trip("2027-02-27 23:59:59")]
    staged_df = staged_frame(
        spark,
        [
            trip(),
            *future_trips,
            trip("2027-02-28"),
            trip("2026-12-01", -1),
            trip("2026-12-01", None),
        ],
    )
    split = StoredSplit(spark, str(tmp_path))
    split.start(staged_df, RUN_DATE)
    initial_files = set(split.read(VALID).inputFiles())

    assert collect_rows(split.requalify(later_run_date)) == collect_rows(
        staged_frame(spark, future_trips)
    )
    assert split.requalify(later_run_date).isEmpty()
    assert collect_rows(split.read(VALID)) == collect_rows(
        valid_trips(staged_df, later_run_date)
    )
    assert collect_rows(split.read(QUARANTINED)) == collect_rows(
        quarantined_trips(staged_df, later_run_date)
    )
    assert initial_files < set(split.read(VALID).inputFiles())

    with pytest.raises(ValueError, match="cannot move back"):
        split.requalify(RUN_DATE)
    with pytest.raises(ValueError, match="requalify it"):
        split.appender(staged_df, RUN_DATE)


def test_unlisted_vendors_are_inserted_once(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_lookups(vendors=lookups(spark).vendors)
    activity_df = vendor_activity(
        fact_frame(spark, [trip(vendorid=vendor_id) for vendor_id in (1, 3, 3, None)])
    )

    assert [add_unlisted_vendors(warehouse, activity_df) for _ in range(2)] == [1, 0]
    assert collect_rows(warehouse.read("dim_vendors")) == dict.fromkeys(
        [*VENDORS, (3, None)], 1
    )


def test_backfill_adds_unlisted_vendor_trips_to_mart(spark):
    warehouse = Warehouse.scratch(spark)
    load(warehouse, JANUARY, [trip(), trip(vendorid=3)])
    warehouse.build(lookups(spark), RUN_DATE)
    backfill_unlisted_vendors(warehouse)
    assert sorted(warehouse.read("mart_vendor_performance").collect()) == [
        (1, "Alpha Meters", 10.0, 20.0),
        (3, None, 10.0, 20.0),
    ]
