"""Collect a size-bounded sample of labelled documents for training the quality models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    add_features: Callable[[DataFrame], DataFrame],
    feature_cols: tuple,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and boolean labels for at most `max_rows` documents labelled 0 or 1.

    `labels` has doc_id and quality, and `add_features` adds `feature_cols`. Rows are sampled and ordered by a hash of
    doc_id, so the sample doesn't depend on partitioning. Null ids, null labels and ids with conflicting labels are
    excluded, and duplicate rows count once.
    """
    quality = F.col("quality").cast("int")
    id_hash = F.xxhash64("doc_id")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("good"))
    )
    valid_labels = materialize(
        mean_labels.filter("good IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    # Downsample first to keep the top-k input small, regardless of the number of partitions.
    downsampled = valid_labels.filter(
        F.pmod(id_hash, F.lit(max(valid_labels.count(), 1))) < 2 * max_rows
    )
    sampled_labels = downsampled.orderBy(id_hash, "doc_id").limit(max_rows)
    examples = add_features(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    rows = (
        examples.select("doc_id", "good", *feature_cols)
        .distinct()
        .orderBy(id_hash, *feature_cols)
        .limit(max_rows)
        .collect()
    )
    matrix = np.array([row[1:] for row in rows], float).reshape(
        -1, 1 + len(feature_cols)
    )
    return matrix[:, 1:], matrix[:, 0] == 1
