"""Test that long texts are passed to Python workers in size-limited batches."""

import numpy as np
from pyspark.sql import functions as F

from flagfall.llm.blocks import BATCH_BYTES_SETTING, BLOCK_BYTES, with_computed_columns


def largest_batch(spark):
    def measure_batch_bytes(batches):
        return ((np.full(len(texts), texts.nbytes),) for texts in batches)

    text = F.repeat(F.col("id").cast("string"), 30_000)
    sizes_df = with_computed_columns(
        spark.range(100, 500, numPartitions=1),
        text,
        measure_batch_bytes,
        "batch_bytes long",
    )
    n_rows, max_batch_bytes = sizes_df.agg(
        F.count("batch_bytes"), F.max("batch_bytes")
    ).first()
    assert n_rows == 400
    return max_batch_bytes


def test_batch_size_is_capped_at_block_size(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert BLOCK_BYTES / 2 < largest_batch(spark) <= BLOCK_BYTES


def test_respects_session_batch_size_limit(spark, session_setting):
    session_setting(BATCH_BYTES_SETTING, "1m")
    assert largest_batch(spark) < 2 << 20
