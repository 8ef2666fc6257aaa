"""Test ingestion of monthly files from the publisher into the landing zone."""

from datetime import date
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagfall.functions.months import landing_path
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.ingestion import (
    LandingStatus,
    land_month,
    land_months,
    pending_months,
)
from flagfall.sources.inventory import landed_file_summary
from flagfall.sources.landing import LandingZone
from flagfall.sources.publisher import FolderPublisher
from tests.compare import collect_rows
from tests.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    new_layout,
    write_source_month,
    old_layout,
    raw_frame,
    trip,
    write_file,
)

SOURCE_TABLE = old_layout(
    [trip(), trip(), trip("2023-12-31 23:59:00", None, vendorid=None)]
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def publisher(spark, tmp_path):
    write_source_month(tmp_path / "source", JANUARY, SOURCE_TABLE)
    write_source_month(tmp_path / "source", MARCH, new_layout([trip()]))
    return FolderPublisher(spark, str(tmp_path / "source"))


def test_land_month_copies_data_unchanged_to_monthly_path(publisher, landing, tmp_path):
    assert not landing.has_month(JANUARY)
    assert land_month(publisher, landing, 2024, 1) is LandingStatus.LANDED
    assert landing.has_month(JANUARY)
    assert landing.paths() == [
        "raw/yellow_tripdata/2024/01/yellow_tripdata_2024-01.parquet"
    ]
    assert pq.read_table(tmp_path / "landing" / landing.paths()[0]).equals(SOURCE_TABLE)


def test_landed_month_is_skipped_without_calling_publisher(landing, tmp_path):
    write_file(
        tmp_path / "landing/raw/yellow_tripdata/2024/01/put_here_by_hand.parquet",
        SOURCE_TABLE,
    )
    publisher = Mock()
    assert land_month(publisher, landing, 2024, 1) is LandingStatus.SKIPPED
    assert publisher.mock_calls == []


def test_unpublished_month_fails_without_blocking_other_months(publisher, landing):
    statuses = land_months(publisher, landing, [MARCH, JANUARY, FEBRUARY, MARCH])
    assert {month: status.exit_code for month, status in statuses.items()} == {
        JANUARY: 0,
        FEBRUARY: 1,
        MARCH: 0,
    }
    assert landing.paths() == [landing_path(JANUARY), landing_path(MARCH)]


@pytest.mark.parametrize("month", [0, 13])
def test_out_of_range_months_are_rejected(publisher, landing, month):
    with pytest.raises(ValueError, match="between 1 and 12"):
        land_month(publisher, landing, 2024, month)


def test_interrupted_copy_is_not_treated_as_landed(spark, publisher, landing):
    failing_df = spark.range(0, 40, numPartitions=20).filter(
        F.assert_true(F.col("id") < 39, "link lost").isNull()
    )
    with pytest.raises(Exception, match="link lost"):
        land_month(Mock(read_month=lambda _: failing_df), landing, 2024, 1)
    assert not landing.has_month(JANUARY) and landing.paths() == []
    assert land_month(publisher, landing, 2024, 1) is LandingStatus.LANDED


def test_partially_renamed_directory_is_ignored(spark, publisher, landing):
    original_move = FileSystem.move_into_place

    def move_one_file_and_fail(fs, temp_path, target_path):
        part_file = next(fs.entries(temp_path)).name
        original_move(fs, f"{temp_path}/{part_file}", f"{target_path}/{part_file}")
        raise InterruptedError

    def simulate_partial_landing():
        with patch.object(
            FileSystem, "move_into_place", move_one_file_and_fail
        ), pytest.raises(InterruptedError):
            landing.land(spark.range(0, 40, numPartitions=4), landing_path(JANUARY))

    simulate_partial_landing()
    assert not landing.has_month(JANUARY) and landing.paths() == []
    assert land_month(publisher, landing, 2024, 1) is LandingStatus.LANDED
    simulate_partial_landing()
    assert collect_rows(landed_file_summary(landing), "source_file", "row_count") == {
        (landing_path(JANUARY), 3): 1
    }


def test_file_discovery_is_recursive_and_limited_to_prefix(landing, tmp_path):
    for path in (
        "raw/top.parquet",
        "raw/a/b/c/deep.parquet",
        "_tmp/left.parquet",
        "rawhide/x.parquet",
        "raw/_notes",
    ):
        write_file(tmp_path / "landing" / path, SOURCE_TABLE)
    for part_file in ("0", "1"):
        write_file(
            tmp_path / "landing/raw/süd [v2] 50%+.parquet" / part_file,
            new_layout([trip()]),
        )

    assert sorted(
        collect_rows(
            landed_file_summary(landing),
            "source_file",
            "row_count",
            "has_cbd_fee_field",
        )
    ) == [
        ("raw/a/b/c/deep.parquet", 3, False),
        ("raw/süd [v2] 50%+.parquet", 2, True),
        ("raw/top.parquet", 3, False),
    ]


def test_pending_months_use_source_file_month_and_cross_year_boundary(spark):
    raw_df = raw_frame(
        spark,
        [trip("2024-10-31 23:00:00", _source_file=landing_path(date(2024, 11, 1)))],
    )
    assert pending_months(raw_df, date(2024, 10, 1), date(2025, 2, 1)).collect() == [
        (date(2024, 10, 1), date(2025, 1, 1), landing_path(date(2024, 10, 1)))
    ]
