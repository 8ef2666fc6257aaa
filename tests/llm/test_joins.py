"""Test that a skewed join key is distributed across tasks when the lookup table cannot be broadcast."""

from pyspark.sql import functions as F

from flagfall.llm import joins
from tests.compare import collect_rows, collect_sorted_values


def test_salted_join_distributes_hot_key_and_matches_left_join(
    spark, session_setting, monkeypatch
):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "nullif(least(id, 9), 0) AS key"
    )
    lookup_df = spark.range(5, 20).selectExpr("id AS key", "-id AS value")

    joined_df = joins.join_skewed(skewed_df, lookup_df, "key", rows_per_salt=200)
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            collect_sorted_values(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 6400 / 3
    )
