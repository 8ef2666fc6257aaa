"""Skew-aware joins against lookup tables that grow with the corpus."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import broadcast_if_small, is_small, materialize


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run a left, inner or semi join on a skewed key, broadcasting `lookup` if its stored size allows.

    Otherwise, count the rows per key and use a salted join. Each key gets one salt per `rows_per_salt` rows, so hot
    keys are spread across tasks and only their lookup rows are replicated. The salt is derived from the input partition
    id, so a retried task sends its rows to the same shuffle partitions.
    """
    if is_small(lookup):
        return df.join(F.broadcast(lookup), key, how)
    n_salts_col = unique_column_name()
    salt_col = unique_column_name()
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias(n_salts_col)
    )
    hot_keys = broadcast_if_small(
        materialize(salt_counts.filter(F.col(n_salts_col) > 1))
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = (
        df.join(hot_keys, key, "left")
        .withColumn(salt_col, F.spark_partition_id() % n_salts)
        .drop(n_salts_col)
    )
    salted_lookup = (
        lookup.join(hot_keys, key, "left")
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop(n_salts_col)
    )
    return salted_df.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"key_{uuid4().hex}"
