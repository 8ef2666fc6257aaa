"""Tests for the physical plan properties that queries need to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from flagfall import cluster
from flagfall.cli import all_queries
from flagfall.dataset import Dataset
from flagfall.operators import marts
from tests.compare import collect_sorted_values

QUERIES = all_queries()


@pytest.fixture
def plan_of(session_setting, capsys):
    """Return a function that executes a DataFrame and returns the lines of its final physical plan, root first."""
    session_setting("spark.sql.maxMetadataStringLength", "5000")
    session_setting("spark.sql.debug.maxToStringFields", "500")

    def get_final_plan(df) -> list[str]:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0].splitlines()

    return get_final_plan


def find_plan_lines(plan, text):
    return [line for line in plan if text in line]


def test_fact_table_is_built_without_shuffling_trips(spark, small_dir, plan_of):
    plan = plan_of(Dataset(spark, small_dir).fact)
    assert len(find_plan_lines(plan, "BroadcastHashJoin")) == 2
    assert not find_plan_lines(plan, "- Exchange")


def test_revenue_mart_prunes_columns_and_pushes_down_date_filters(
    spark, small_dir, plan_of
):
    plan = plan_of(marts.revenue_by_borough_hour(Dataset(spark, small_dir).fact))
    [scan] = find_plan_lines(plan, "raw_trips.parquet")
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(tpep_pickup_datetime.*LessThan\(tpep_pickup_datetime",
        scan,
    )
    assert scan.split("ReadSchema: ")[1].count(":") == 5
    assert len(find_plan_lines(plan, "- Exchange")) == 1 and not find_plan_lines(
        plan, "regexp_extract"
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_trips",
        "column_profile",
        "concurrent_trips_peak",
        "demand_anomaly_days",
        "fare_reversal_matching",
        "fare_tariff_fit",
        "next_pickup_wait",
        "revenue_cube",
        "zone_net_flow",
    ],
)
def test_query_scans_trips_once_without_python_udfs_or_expensive_joins(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert len(find_plan_lines(plan, "raw_trips.parquet")) == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SortMergeJoin", "".join(plan)
    )


@pytest.mark.parametrize(
    "name", ["pending_months", "file_month_mismatches", "late_arrival_restatement"]
)
def test_paths_are_parsed_after_grouping(spark, small_dir, plan_of, name):
    pre_aggregation_plan = "".join(plan_of(QUERIES[name](spark, small_dir))).rsplit(
        "HashAggregate", 1
    )[1]
    assert "regexp_extract" not in pre_aggregation_plan


def test_quarantine_sample_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["quarantine_audit_sample"](spark, small_dir))
    assert any("Partial" in line for line in find_plan_lines(plan, "WindowGroupLimit"))


def test_duplicate_audit_shuffles_full_rows_only_for_candidates(
    spark, small_dir, plan_of
):
    plan = "".join(plan_of(QUERIES["repeated_trips_audit"](spark, small_dir)))
    assert re.search(
        "BroadcastHashJoin .*? LeftSemi",
        plan.rsplit("Exchange hashpartitioning(fingerprint", 1)[1],
    )


def test_reversal_matching_shuffles_only_candidate_charges(spark, small_dir, plan_of):
    plan = "".join(plan_of(QUERIES["fare_reversal_matching"](spark, small_dir)))
    assert re.search(
        "BroadcastHashJoin .*? LeftSemi",
        plan.rsplit("Exchange hashpartitioning(vendor_id", 1)[1],
    )


@pytest.fixture
def nothing_is_small(session_setting, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_join_lookup_mitigates_key_skew_without_broadcast(
    spark, nothing_is_small, session_setting
):
    session_setting("spark.sql.adaptive.enabled", "false")
    trips_df = spark.range(0, 3200, numPartitions=32).withColumn(
        "key", (F.col("id") < 10).cast("long")
    )
    joined_df = cluster.join_lookup(trips_df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 3200 / 3
