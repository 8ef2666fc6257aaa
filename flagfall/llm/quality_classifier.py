"""Score document quality with histogram-based gradient-boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents. Every tree is complete, so the forest is stored as three
flat arrays and a task evaluates a whole block against all trees level by level. Scoring is one scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.blocks import text_blocks, with_computed_columns
from flagfall.llm.labels import collect_labelled_sample
from flagfall.llm.profiles import PROFILE_FEATURES, compute_profiles
from flagfall.llm.text import null_to_empty

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `penalty` is the L2 penalty on leaf values; `min_leaf` is the minimum examples per leaf."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 256
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf: int = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, one row per tree. Node i has children 2i + 1 and 2i + 2; values above its threshold go right."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of the high-quality class for each row of feature values."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a forest on at most `max_examples` labelled documents (see `collect_labelled_sample`).

    If the sample has a single class, the model always predicts it. If it is empty, the model predicts high quality.
    """

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return (
            tuple(compute_profiles(texts).T)
            for texts in text_blocks(batches, _BLOCK_BYTES)
        )

    def with_features(df: DataFrame) -> DataFrame:
        return with_computed_columns(
            df,
            null_to_empty("text"),
            extract_features,
            ", ".join(f"{name} double" for name in PROFILE_FEATURES),
        )

    return fit_boosted_trees(
        *collect_labelled_sample(
            docs, labels, max_examples, with_features, PROFILE_FEATURES
        ),
        params,
    )


def with_quality_scores(
    docs: DataFrame, forest: Forest, threshold: float = 0.7
) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise.

    Scores depend only on the full text, so identical texts get identical scores; null is treated as empty. All rows,
    including duplicates, and all input columns are preserved. Existing columns with the same names are overwritten.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_blocks(batches, _BLOCK_BYTES):
            yield (forest.probability(compute_profiles(texts)),)

    scored = with_computed_columns(
        docs, null_to_empty("text"), score_batches, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_boosted_trees(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees sequentially to the gradient of the logistic loss, using Newton steps for the leaf values."""
    edges = np.stack([_bin_edges(column, params.n_bins) for column in values.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    positive_rate = np.clip(labels.mean() if len(labels) else 1, 1e-3, 1 - 1e-3)
    prior = float(np.log(positive_rate / (1 - positive_rate)))
    margin, trees = np.full(len(labels), prior), []
    for _ in range(params.n_trees):
        probs = _sigmoid(margin)
        features, split_bins, leaves, leaf_idx = _grow_tree(
            bins, probs - labels, probs * (1 - probs), params
        )
        margin += leaves[leaf_idx]
        trees.append((features, edges[features, split_bins], leaves))
    return Forest(prior, *map(np.stack, zip(*trees)))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values. Unused bins and the last bin end at infinity.

    Most edges are quantiles. The rest are placed in the widest relative gaps, which may separate a minority class.
    """
    distinct, counts = np.unique(values, return_counts=True)
    low, high = distinct[:-1], distinct[1:]
    gaps = np.arange(len(low))
    if len(distinct) > n_bins:
        widest = np.argsort((low - high) / (np.abs(low) + np.abs(high)), kind="stable")[
            : n_bins // 8
        ]
        ranks = np.linspace(0, len(values), n_bins - len(widest) + 1)[1:-1]
        gaps = np.union1d(
            widest, np.searchsorted(np.cumsum(counts), ranks).clip(max=len(low) - 1)
        )
    return np.concatenate(
        [(low[gaps] + high[gaps]) / 2, np.full(n_bins - len(gaps), np.inf)]
    )


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple:
    """Grow one tree level by level.

    Return each node's split feature and split bin (the last bin sent left), the leaf values, and each row's leaf index.
    """
    n_bins = params.n_bins
    rows = np.arange(bins.shape[1])
    node, features, split_bins = np.zeros(len(rows), np.intp), [], []

    def compute_split_sums(
        cells: np.ndarray, weights: np.ndarray | None, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the weights to the left and right of each bin's upper edge, indexed by node, feature and bin."""
        histograms = [
            np.bincount(cell, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for cell in cells
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def score_node(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + params.penalty)

    for level in range(params.depth):
        cells = bins + node * n_bins
        g, h, sizes = (
            compute_split_sums(cells, weights, 1 << level)
            for weights in (gradient, hessian, None)
        )
        gain = (
            score_node(g[0], h[0])
            + score_node(g[1], h[1])
            - score_node(g[0] + g[1], h[0] + h[1])
        )
        gain = np.where(np.minimum(*sizes) >= params.min_leaf, gain, 0).reshape(
            1 << level, -1
        )
        feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
        # If no split has positive gain, send all of the node's rows to the left child.
        split_bin[gain.max(axis=1) <= 1e-9] = n_bins - 1
        node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    g, h = (
        np.bincount(node, weights, 1 << params.depth) for weights in (gradient, hessian)
    )
    leaves = -params.learning_rate * g / (h + params.penalty)
    return np.concatenate(features), np.concatenate(split_bins), leaves, node


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
