"""Tests for exactly-once loading of landed files across schema variants and job interruptions."""

from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pyarrow as pa
import pytest

from flagfall.functions.months import landing_path
from flagfall.sources.ingestion import replace_months
from flagfall.sources.landing import LandingZone, UnreadableFileError
from flagfall.sources.ledger import LoadHistory
from flagfall.sources.publisher import FolderPublisher
from flagfall.sources.raw_table import RawTable
from flagfall.sources.tables import TableSet
from tests.compare import collect_rows, collect_sorted_values
from tests.tables import (
    FEBRUARY,
    JANUARY,
    LOADED_AT,
    MARCH,
    new_layout,
    write_source_month,
    old_layout,
    to_raw_arrow_table,
    trip,
    write_file,
)

# The first pickup falls in a DST gap in the session time zone.
TRIPS = [trip("2024-03-10 02:30:00.000001", cbd_congestion_fee=0.75)] * 2 + [
    trip(None, None, passenger_count=None)
]
NEXT_DAY = LOADED_AT + timedelta(days=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, str(tmp_path / "raw"))


@pytest.fixture
def land(tmp_path):
    return lambda path, table: write_file(tmp_path / "landing" / path, table)


def build_expected_rows(trips, path, **overrides):
    return Counter(
        tuple(
            (
                row | overrides | {"_ingested_at": LOADED_AT, "_source_file": path}
            ).values()
        )
        for row in trips
    )


def cast_column_types(table, type_mapping):
    return table.cast(
        pa.schema(
            field.with_type(type_mapping.get(field.type, field.type))
            for field in table.schema
        )
    )


def test_all_schema_variants_load_to_same_values(raw, landing, land):
    base_table = new_layout(TRIPS)
    upper_table = pa.table(
        {name.upper(): base_table[name] for name in reversed(base_table.column_names)}
    )
    utc_table = cast_column_types(
        base_table,
        {pa.timestamp("us"): pa.timestamp("us", "UTC"), pa.int64(): pa.int32()},
    )
    variants = {
        "raw/new.parquet": base_table,
        "raw/upper.parquet": upper_table,
        "raw/utc.parquet": utc_table,
    }
    for path, table in (variants | {"raw/old.parquet": old_layout(TRIPS)}).items():
        land(path, table)

    raw.load_new_files(landing, LOADED_AT)

    rows_without_fee = build_expected_rows(
        TRIPS, "raw/old.parquet", cbd_congestion_fee=None
    )
    assert collect_rows(raw.rows()) == sum(
        (build_expected_rows(TRIPS, path) for path in variants), rows_without_fee
    )


def test_loaded_path_is_skipped_even_if_content_changed(raw, landing, land):
    land("raw/a.parquet", new_layout(TRIPS))
    land("raw/empty.parquet", new_layout([]))
    assert raw.load_new_files(landing, LOADED_AT) == [
        "raw/a.parquet",
        "raw/empty.parquet",
    ]
    land("raw/a.parquet", new_layout(TRIPS * 2))

    assert raw.load_new_files(landing, NEXT_DAY) == []
    assert raw.tables().version == 1
    assert collect_rows(raw.rows()) == build_expected_rows(TRIPS, "raw/a.parquet")


# The corrupt file contents are synthetic.
@pytest.mark.parametrize("content", [b"these bytes are not Parquet", b""])
def test_one_unreadable_file_fails_entire_load(
    raw, landing, land, tmp_path, session_setting, content
):
    session_setting("spark.sql.files.ignoreCorruptFiles", "true")
    land("raw/a.parquet", new_layout(TRIPS))
    raw.load_new_files(landing, LOADED_AT)
    land("raw/b.parquet", new_layout(TRIPS))
    (tmp_path / "landing/raw/broken.parquet").write_bytes(content)

    with pytest.raises(UnreadableFileError, match="raw/broken.parquet"):
        raw.load_new_files(landing, LOADED_AT)
    assert collect_rows(raw.rows()) == build_expected_rows(TRIPS, "raw/a.parquet")
    assert collect_sorted_values(raw.history(), "source_file") == ["raw/a.parquet"]

    (tmp_path / "landing/raw/broken.parquet").unlink()
    assert raw.load_new_files(landing, LOADED_AT) == ["raw/b.parquet"]


def test_corrupt_page_with_valid_footer_fails_load(
    raw, landing, land, tmp_path, session_setting
):
    session_setting("spark.sql.files.ignoreCorruptFiles", "true")
    for path in ("raw/a.parquet", "raw/b.parquet"):
        land(path, new_layout(TRIPS))
    # Deliberately corrupt the first page header.
    corrupt_file = tmp_path / "landing/raw/b.parquet"
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 60 + corrupt_file.read_bytes()[64:])

    with pytest.raises(Exception, match="b.parquet"):
        raw.load_new_files(landing, LOADED_AT)
    assert raw.rows().isEmpty() and raw.history().isEmpty()


@pytest.mark.parametrize(
    "last_step",
    [(LoadHistory, "record"), (TableSet, "publish")],
    ids=["record", "publish"],
)
def test_interrupted_load_completes_on_retry(raw, landing, land, last_step):
    land("raw/a.parquet", new_layout(TRIPS))
    with patch.object(*last_step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        raw.load_new_files(landing, NEXT_DAY)
    assert raw.tables().unused_paths() and raw.rows().isEmpty()

    raw.load_new_files(landing, LOADED_AT)
    assert collect_rows(raw.rows()) == build_expected_rows(TRIPS, "raw/a.parquet")
    assert raw.history().collect() == [("raw/a.parquet", LOADED_AT)]


def test_full_reload_keeps_only_landing_zone_data(raw, landing, land, tmp_path):
    write_file(tmp_path / "existing.parquet", to_raw_arrow_table([trip()]))
    raw.adopt(str(tmp_path / "existing.parquet"))
    land("raw/a.parquet", new_layout([trip()]))
    raw.load_new_files(landing, NEXT_DAY)
    land("raw/a.parquet", new_layout(TRIPS))

    for _ in range(2):
        raw.reload_all(landing, LOADED_AT)
        assert collect_rows(raw.rows()) == build_expected_rows(TRIPS, "raw/a.parquet")
        assert raw.history().collect() == [("raw/a.parquet", LOADED_AT)]
    assert raw.load_new_files(landing, NEXT_DAY) == []
    assert (tmp_path / "existing.parquet").exists()


def test_adopt_raises_if_table_has_data(raw, landing, land, tmp_path):
    land("raw/a.parquet", new_layout(TRIPS))
    raw.load_new_files(landing, LOADED_AT)
    with pytest.raises(ValueError, match="already has content"):
        raw.adopt(str(tmp_path / "existing.parquet"))


def test_replace_months_is_idempotent_and_survives_full_reload(
    spark, raw, landing, land, tmp_path
):
    for month in (JANUARY, FEBRUARY):
        land(landing_path(month), new_layout(TRIPS))
    raw.load_new_files(landing, LOADED_AT)
    original_files = set(raw.rows().inputFiles())
    revision = [trip(total_amount=99.0)]
    for month in (FEBRUARY, MARCH):
        write_source_month(tmp_path / "source", month, new_layout(revision))
    publisher = FolderPublisher(spark, str(tmp_path / "source"))
    expected = build_expected_rows(TRIPS, landing_path(JANUARY))
    expected += build_expected_rows(
        revision, landing_path(FEBRUARY)
    ) + build_expected_rows(revision, landing_path(MARCH))

    for _ in range(2):
        replace_months(publisher, landing, raw, [FEBRUARY, MARCH], LOADED_AT)
        assert collect_rows(raw.rows()) == expected
    january_files = {
        path for path in original_files if f"_file_month={JANUARY}" in path
    }
    assert (
        january_files and original_files & set(raw.rows().inputFiles()) == january_files
    )

    raw.reload_all(landing, LOADED_AT)
    assert collect_rows(raw.rows()) == expected
    with pytest.raises(ValueError, match="2024-01-01"):
        replace_months(publisher, landing, raw, [JANUARY], LOADED_AT)


def test_reloading_emptied_file_deletes_its_rows(raw, landing, land):
    land("raw/a.parquet", new_layout(TRIPS))
    raw.load_new_files(landing, LOADED_AT)
    land("raw/a.parquet", new_layout([]))
    raw.reload_files(landing, ["raw/a.parquet"], NEXT_DAY)
    assert raw.rows().isEmpty() and raw.history().count() == 2


def test_path_with_quotes_can_be_reloaded(raw, landing, land):
    path = 'raw/it\'s "final" ${user.name}.parquet'
    land(path, new_layout(TRIPS))
    raw.load_new_files(landing, NEXT_DAY)
    raw.reload_files(landing, [path], LOADED_AT)
    assert collect_rows(raw.rows()) == build_expected_rows(TRIPS, path)
