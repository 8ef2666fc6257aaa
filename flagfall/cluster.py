"""Cluster execution helpers: shared scratch space, skew-safe joins and parallel actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from tempfile import TemporaryDirectory
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
JOIN_SALTS = 16
MAX_PARALLEL_ACTIONS = 8
MAX_OPEN_FILES = 128
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

T = TypeVar("T")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder that every executor can reach, below `spark.checkpoint.dir`.

    Only a local session may leave that setting unset; it then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _get_local_scratch_dir().name
    return f"{base_dir.rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared scratch space and read it back.

    This truncates the lineage, tolerates executor loss and gives Spark accurate size statistics.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, "intermediate")
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output writers so partitioned writes skip the sort, unless the config is already set.

    By default, each task first sorts all its rows uncompressed, which takes over ten times their Parquet size.
    Concurrent writers buffer only encoded rows. A task that reaches `MAX_OPEN_FILES` partitions falls back to sorting
    its remaining rows. The config is left set because streaming file sinks read it from this session on every batch.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's file-based size estimate is within the broadcast limit. Does not trigger a job."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. For joins with skewed keys, use `join_lookup` instead."""
    return F.broadcast(rows) if is_small(rows) else rows


def join_lookup(
    trips: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join trips to a smaller lookup table on potentially skewed keys. Supports inner, left and semi joins.

    A small lookup is broadcast. A larger one is replicated once per salt value, and each key's trips
    are distributed across the salts. Adaptive query execution alone is not enough: it detects skew
    from compressed sizes, and repeated rows compress well. The salt is derived from the input
    partition ID, so a retried task sends its rows to the same shuffle partitions.
    """
    if is_small(lookup_df):
        return trips.join(F.broadcast(lookup_df), list(join_keys), how)
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1)))
    )
    salted_trips_df = trips.withColumn("_salt", F.spark_partition_id() % JOIN_SALTS)
    return salted_trips_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in the order of `actions`. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
    # Spark reanalyses the full plan on every union, so build a balanced tree rather than a linear chain.
    return union_all([union_all(dfs[: len(dfs) // 2]), union_all(dfs[len(dfs) // 2 :])])


@cache
def _get_local_scratch_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="flagfall-", ignore_cleanup_errors=True)
