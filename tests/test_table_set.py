"""Tests for atomic multi-table commits with TableSet."""

import shutil
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from flagfall.sources.catalog import Catalog
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.tables import TableSet
from tests.compare import collect_sorted_values


@pytest.fixture
def reopen(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    tables.replace("numbers", spark.range(3))
    tables.publish()
    return lambda: TableSet(spark, str(tmp_path / "set"))


def test_publish_commits_changes_atomically(spark, reopen):
    tables = reopen()
    tables.replace("numbers", spark.range(5))
    tables.replace("others", spark.range(1))
    assert (
        collect_sorted_values(reopen().read("numbers"), "id"),
        "others" in reopen(),
        reopen().notes,
    ) == ([0, 1, 2], False, {})

    tables.publish(step=2)
    assert collect_sorted_values(reopen().read("numbers"), "id") == [0, 1, 2, 3, 4]
    assert "others" in reopen() and reopen().notes == {"step": 2}


def test_failed_replace_preserves_existing_data(spark, reopen):
    with pytest.raises(Exception, match="task dies"):
        reopen().replace(
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "task dies").isNull()),
        )
    assert collect_sorted_values(reopen().read("numbers"), "id") == [0, 1, 2]


def test_reader_has_snapshot_isolation(spark, reopen):
    snapshot_df = reopen().read("numbers")
    tables = reopen()
    tables.replace("numbers", spark.range(7, 8))
    tables.publish()
    assert collect_sorted_values(snapshot_df, "id") == [0, 1, 2]


def test_second_concurrent_writer_fails_to_publish(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    for tables in (first_writer, second_writer):
        tables.replace("numbers", spark.range(4))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert collect_sorted_values(reopen().read("numbers"), "id") == [0, 1, 2, 3]


def test_swap_overwrites_entire_partitions_in_storage_and_catalog(
    spark, reopen, tmp_path
):
    def make_numbers_df(*ids):
        partition_col = F.nullif(F.floor(F.col("id") / 10), F.lit(0))
        return (
            spark.range(50)
            .filter(F.col("id").isin(*ids))
            .select(partition_col.alias("tens"), "id")
        )

    tables = reopen()
    catalog = Catalog(spark, str(tmp_path))
    for df, dropped_partitions, expected in (
        (make_numbers_df(1, 2, 11, 21, 31), [], [1, 2, 11, 21, 31]),
        (make_numbers_df(3, 12, 41), ["tens=2"], [3, 12, 31, 41]),
        (make_numbers_df(-1), None, []),
    ):
        tables.swap(
            "divided",
            df,
            ["tens"],
            (
                tables.folders("divided")
                if dropped_partitions is None
                else dropped_partitions
            ),
        )
        tables.publish()
        catalog.publish_table("trial", "divided", tables)
        assert (
            collect_sorted_values(reopen().read("divided"), "id")
            == collect_sorted_values(spark.table("trial.divided"), "id")
            == expected
        )
        assert catalog.folders("trial", "divided") == tables.folders("divided")


def test_catalog_table_reflects_added_column(spark, reopen, tmp_path):
    tables = reopen()
    catalog = Catalog(spark, str(tmp_path))
    snapshot_df = reopen().read("numbers")
    catalog.publish_table("widened", "numbers", tables)
    tables.replace("numbers", spark.range(1).withColumn("note", F.lit("new")))
    catalog.publish_table("widened", "numbers", tables)
    assert (
        spark.table("widened.numbers").collect() == [(0, "new")]
        and snapshot_df.count() == 3
    )


def test_catalog_refuses_to_overwrite_non_warehouse_table(spark, reopen, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(2).write.saveAsTable("taken.numbers")
    with pytest.raises(ValueError, match="not published by a warehouse"):
        Catalog(spark, str(tmp_path)).publish_table("taken", "numbers", reopen())
    assert spark.table("taken.numbers").count() == 2


def test_superseded_and_uncommitted_writes_are_listed_as_unused(spark, reopen):
    uncommitted_tables, tables = reopen(), reopen()
    superseded_path = tables.folders("numbers")[""]
    uncommitted_tables.replace("numbers", spark.range(1))
    tables.replace("numbers", spark.range(2))
    tables.publish()
    manifest, *data_dirs = reopen().unused_paths()
    assert manifest.endswith("/01.json") and data_dirs == [
        superseded_path,
        uncommitted_tables.folders("numbers")[""],
    ]
    assert superseded_path not in reopen().unused_paths(also_in_use=[superseded_path])


def test_opening_table_set_does_not_list_full_version_history(reopen):
    tables = reopen()
    original_entries = FileSystem.entries

    def count_listed_entries(version):
        while tables.version < version:
            tables.publish()
        listed_entries = []

        def record_entries(fs, directory):
            listed_entries.extend(entries := list(original_entries(fs, directory)))
            return entries

        with patch.object(FileSystem, "entries", record_entries):
            assert reopen().version == version
        return len(listed_entries)

    assert (count_listed_entries(5), count_listed_entries(305)) == (8, 12)


def test_copied_table_set_reads_its_own_files(spark, tmp_path, reopen):
    copy_dir = shutil.copytree(tmp_path / "set", tmp_path / "copy [1]")
    df = TableSet(spark, str(copy_dir)).read("numbers")
    assert collect_sorted_values(df, "id") == [0, 1, 2]
    assert all("/copy" in path for path in df.inputFiles())
