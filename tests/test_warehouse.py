"""Tests for warehouse builds, the data quality gate, monthly runs and backfills."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from flagfall.audits.queries import quarantine_summary
from flagfall.dataset import RUN_DATE_ENV_VAR, open_dataset
from flagfall.functions.months import landing_path
from flagfall.plans.monthly import MonthStatus, RunStatus, backfill, run_month
from flagfall.plans.warehouse import GATED_TABLES, Warehouse
from flagfall.sources.catalog import Catalog
from flagfall.sources.publisher import FolderPublisher
from flagfall.sources.raw_table import RawTable
from flagfall.streaming.load import start_file_load
from tests.compare import collect_rows, collect_sorted_values
from tests.tables import (
    FEBRUARY,
    JANUARY,
    LOADED_AT,
    MARCH,
    RUN_DATE,
    VENDORS,
    lookups,
    new_layout,
    write_source_month,
    old_layout,
    raw_frame,
    to_raw_arrow_table,
    trip,
    write_file,
)

PASSING_MONTH_TRIPS = [
    trip(),
    trip(),
    trip(pu=4, vendorid=2),
    trip(dropoff=-5),
    trip(do=999),
]
APRIL, MAY, JUNE = (date(2024, month, 1) for month in (4, 5, 6))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def publisher(spark, tmp_path):
    write_source_month(tmp_path, JANUARY, old_layout(PASSING_MONTH_TRIPS))
    return FolderPublisher(spark, str(tmp_path))


def load(warehouse, month, trips):
    warehouse.landing.land(raw_frame(warehouse.spark, trips), landing_path(month))
    warehouse.raw.load_new_files(warehouse.landing, LOADED_AT)


def list_gated_table_files(warehouse):
    return [sorted(warehouse.read(name).inputFiles()) for name in GATED_TABLES]


def test_build_publishes_all_layers_to_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, JANUARY, PASSING_MONTH_TRIPS)
    expected = {
        "raw.trips": 5,
        "raw.load_history": 1,
        "staging.zone_lookup": 8,
        "staging.stg_trips": 5,
        "intermediate.int_trips_valid": 4,
        "intermediate.int_trips_quarantined": 1,
        "marts.dim_vendors": 4,
        "marts.fct_trips": 3,
        "marts.mart_revenue_by_borough_hour": 2,
        "marts.mart_vendor_performance": 2,
        "audit.check_results": 10,
    }
    for _ in range(2):
        assert warehouse.build(lookups(spark), RUN_DATE).failed_checks == []
        assert {
            name: spark.sql(f"SELECT * FROM {name}").count() for name in expected
        } == expected

    Warehouse(spark, str(tmp_path), prefix="restored_").attach()
    assert {
        name: spark.table(f"restored_{name}").count() for name in expected
    } == expected


def test_failed_check_blocks_only_fact_table_and_marts(spark, warehouse):
    load(warehouse, JANUARY, PASSING_MONTH_TRIPS)
    warehouse.build(lookups(spark), RUN_DATE)
    published_files = list_gated_table_files(warehouse)
    load(warehouse, FEBRUARY, [trip(fare_amount=None)])

    report = warehouse.build(
        lookups(spark, vendors=[*VENDORS, (11, "Newcomer")]), RUN_DATE
    )

    assert [
        (check.column_name, check.failed_rows) for check in report.failed_checks
    ] == [("fare_amount", 1)]
    assert (
        report.skipped_tables == GATED_TABLES
        and list_gated_table_files(warehouse) == published_files
    )
    assert 11 in collect_sorted_values(warehouse.read("dim_vendors"), "vendor_id")
    assert collect_sorted_values(
        warehouse.read("check_results").filter("NOT passed"), "column_name"
    ) == ["fare_amount"]

    ungated_report = warehouse.build(lookups(spark), RUN_DATE, gated=False)
    assert ungated_report.failed_checks and warehouse.read("fct_trips").count() == 4


def test_interrupted_build_publishes_nothing(spark, warehouse):
    load(warehouse, JANUARY, PASSING_MONTH_TRIPS)
    warehouse.build(lookups(spark), RUN_DATE)
    published_files = list_gated_table_files(warehouse)
    with patch(
        "flagfall.operators.marts.vendor_performance", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            warehouse.build(lookups(spark), RUN_DATE)
    warehouse.attach()
    assert list_gated_table_files(warehouse) == published_files


def test_build_raises_on_empty_warehouse(spark, warehouse):
    with pytest.raises(ValueError, match="Nothing has been loaded"):
        warehouse.build(lookups(spark), RUN_DATE)


def test_monthly_run_updates_marts_only_when_status_is_built(
    spark, warehouse, publisher, tmp_path
):
    def run(run_date):
        return run_month(
            warehouse, publisher, lookups(spark), run_date, LOADED_AT
        ).status

    assert run(APRIL) is RunStatus.BUILT
    published_files = list_gated_table_files(warehouse)
    assert (run(APRIL), run(MAY)) == (RunStatus.SKIPPED, RunStatus.UNAVAILABLE)

    write_source_month(
        tmp_path, FEBRUARY, new_layout([trip(vendorid=None), trip("2019-01-01")])
    )
    assert (run(MAY), run(MAY)) == (RunStatus.FAILED, RunStatus.SKIPPED)
    assert list_gated_table_files(warehouse) == published_files
    assert (
        warehouse.raw.rows().count() == 7
        and warehouse.read("int_trips_quarantined").count() == 2
    )


@pytest.mark.parametrize(
    ("owner", "step", "outcome"),
    [
        (RawTable, "load_new_files", RunStatus.BUILT),
        (Warehouse, "build", RunStatus.BUILT),
        (Warehouse, "_register", RunStatus.SKIPPED),
    ],
)
def test_interrupted_run_is_skipped_on_rerun_and_completed_on_resume(
    spark, warehouse, publisher, owner, step, outcome
):
    with patch.object(owner, step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        run_month(warehouse, publisher, lookups(spark), APRIL, LOADED_AT)
    assert (
        run_month(warehouse, publisher, lookups(spark), APRIL, LOADED_AT).status
        is RunStatus.SKIPPED
    )
    assert (
        run_month(
            warehouse, publisher, lookups(spark), APRIL, LOADED_AT, resume=True
        ).status
        is outcome
    )
    assert warehouse.read("fct_trips").count() == 3


def test_backfill_loads_available_missing_months_and_builds_once(
    spark, warehouse, publisher, tmp_path
):
    load(warehouse, MARCH, [trip()])
    for month in (MARCH, APRIL):
        write_source_month(tmp_path, month, new_layout(PASSING_MONTH_TRIPS))

    first = backfill(warehouse, publisher, lookups(spark), JANUARY, JUNE, LOADED_AT)
    assert first.months == {
        JANUARY: MonthStatus.LOADED,
        FEBRUARY: MonthStatus.UNAVAILABLE,
        MARCH: MonthStatus.PRESENT,
    }
    assert collect_rows(warehouse.read("fct_trips"), "file_start_date") == {
        (JANUARY,): 3,
        (MARCH,): 1,
    }

    second = backfill(warehouse, publisher, lookups(spark), JANUARY, JUNE, LOADED_AT)
    assert second.months[JANUARY] is MonthStatus.PRESENT and second.build is None
    assert (warehouse.raw.tables().version, warehouse.tables().version) == (2, 1)


def test_backfill_retries_month_with_initially_empty_source(
    spark, warehouse, publisher, tmp_path
):
    def backfill_february():
        return backfill(
            warehouse, publisher, lookups(spark), FEBRUARY, MAY, LOADED_AT
        ).months[FEBRUARY]

    write_source_month(tmp_path, FEBRUARY, new_layout([]))
    assert (
        backfill_february(),
        backfill_february(),
        warehouse.raw.tables().version,
    ) == (*[MonthStatus.UNAVAILABLE] * 2, 1)
    write_source_month(tmp_path, FEBRUARY, new_layout(PASSING_MONTH_TRIPS))
    assert (
        backfill_february() is MonthStatus.LOADED
        and warehouse.read("fct_trips").count() == 3
    )


def test_backfill_finds_missing_months_without_scanning_loaded_trips(
    spark, warehouse, publisher, tmp_path, rows_read
):
    n_trips = 1000
    load(warehouse, JANUARY, [trip()] * n_trips)
    write_source_month(tmp_path, FEBRUARY, new_layout([trip()] * n_trips))
    rows_read()
    with patch.object(Warehouse, "build"):
        first = backfill(warehouse, publisher, lookups(spark), JANUARY, JUNE, LOADED_AT)
        assert rows_read() // n_trips == len(["land", "load"])
        second = backfill(
            warehouse, publisher, lookups(spark), JANUARY, JUNE, LOADED_AT
        )
        assert rows_read() == 0
    assert list(first.months.values()) == ["present", "loaded", "unavailable"]
    assert list(second.months.values()) == ["present", "present", "unavailable"]


def test_backfill_parses_unusual_paths_consistently_before_and_after_partitioning(
    spark, warehouse, tmp_path
):
    # These paths are synthetic. Only the first parses to a month that is due for loading.
    paths = [
        "resent/yellow_tripdata_2024-02/yellow_tripdata_2024-03.parquet",
        "YELLOW_TRIPDATA_2024-01.parquet",
    ]
    paths += [
        "yellow_tripdata_2024-13.parquet",
        "yellow_tripdata_0000-01.parquet",
        "",
        None,
    ]
    write_file(
        tmp_path / "existing.parquet",
        to_raw_arrow_table([trip(None, None, _source_file=path) for path in paths] * 2),
    )
    warehouse.raw.adopt(str(tmp_path / "existing.parquet"))
    empty_publisher = FolderPublisher(spark, str(tmp_path / "source"))
    with patch.object(Warehouse, "build"):
        for _ in range(2):
            months = backfill(
                warehouse, empty_publisher, lookups(spark), JANUARY, JUNE, LOADED_AT
            ).months
            assert list(months.values()) == ["unavailable", "present", "unavailable"]
            warehouse.raw.lay_out()


def test_backfill_reloads_month_emptied_by_revision(spark, warehouse, publisher):
    load(warehouse, JANUARY, [trip()])
    warehouse.landing.land(raw_frame(spark, []), landing_path(JANUARY))
    warehouse.raw.reload_files(warehouse.landing, [landing_path(JANUARY)], LOADED_AT)
    report = backfill(warehouse, publisher, lookups(spark), JANUARY, APRIL, LOADED_AT)
    assert (
        report.months == {JANUARY: MonthStatus.LOADED}
        and warehouse.read("fct_trips").count() == 3
    )


def test_views_reflect_streaming_loads_and_their_files_are_not_listed_as_unused(
    spark, warehouse
):
    load(warehouse, JANUARY, PASSING_MONTH_TRIPS)
    warehouse.publish_views(RUN_DATE)
    warehouse.landing.land(raw_frame(spark, [trip()]), landing_path(FEBRUARY))
    start_file_load(warehouse.landing, warehouse.raw).awaitTermination()
    assert warehouse.read("int_trips_valid").count() == 5

    view_files = warehouse.read("stg_trips").inputFiles()

    def get_unused_flags():
        return [
            any(
                path.rpartition("/raw/")[2] in file for path in warehouse.unused_paths()
            )
            for file in view_files
        ]

    with patch.object(
        Catalog, "publish_table", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        warehouse.raw.reload_all(warehouse.landing)
    assert not any(get_unused_flags())
    warehouse.raw.load_new_files(warehouse.landing)
    assert all(get_unused_flags()) and set(view_files).isdisjoint(
        warehouse.read("stg_trips").inputFiles()
    )


def test_month_filter_prunes_other_partitions(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), prefix="by_month_")
    load(warehouse, JANUARY, PASSING_MONTH_TRIPS)
    load(warehouse, FEBRUARY, [trip()])
    warehouse.build(lookups(spark), RUN_DATE)
    # Deliberately corrupt January's files so that any attempt to read them fails.
    corrupted = [
        part_file.write_text("ruined")
        for part_file in tmp_path.glob(f"**/*={JANUARY}/**/*.parquet")
    ]
    assert len(corrupted) >= 2

    view_df = warehouse.read("stg_trips").filter(f"file_start_date = DATE '{FEBRUARY}'")
    for df in (
        warehouse.file_month("trips", FEBRUARY),
        warehouse.file_month("fct_trips", FEBRUARY),
        view_df,
    ):
        df.explain("formatted")
        assert len(df.collect()) == 1 and re.search(
            f"PartitionFilters: .*{FEBRUARY}", capsys.readouterr().out
        )


def test_failed_rows_record_source_file_and_persist_across_builds(spark, warehouse):
    def collect_failed_rows():
        return collect_rows(
            warehouse.read("failed_check_rows"), "run_date", "check_name", "source_file"
        )

    path = landing_path(JANUARY)
    load(warehouse, JANUARY, [trip(), trip(dropoff=None)])
    for run_date in (APRIL, MAY):
        assert warehouse.build(lookups(spark), run_date).skipped_tables
    failed_checks = ("not_null_dropoff_datetime", "split")
    assert collect_failed_rows() == {
        (day, check, path): 1 for day in (APRIL, MAY) for check in failed_checks
    }

    warehouse.landing.land(raw_frame(spark, [trip()]), path)
    warehouse.raw.reload_files(warehouse.landing, [path])
    warehouse.build(lookups(spark), MAY)
    assert {day for day, *_ in collect_failed_rows()} == {APRIL}


def test_reports_use_stored_run_date_or_default_to_today(spark, warehouse, monkeypatch):
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    load(warehouse, JANUARY, [trip("2090-01-15")])
    today = date.today()
    assert today <= open_dataset(spark, warehouse.root).run_date <= date.today()
    warehouse.build(lookups(spark), date(2090, 1, 1))
    assert collect_sorted_values(
        quarantine_summary(spark, warehouse.root), "reason"
    ) == ["valid"]
