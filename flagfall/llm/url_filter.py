"""Filter URLs by the likelihood ratio of two character n-gram models, trained on accepted and on rejected URLs.

Spark counts the character n-grams of all examples. The alphabet is fixed, so the counts and the derived table of
log-likelihood ratios have a constant size regardless of the corpus. Scoring is one scan without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.blocks import (
    expand_ranges,
    sizes_to_offsets,
    row_blocks,
    to_string_list,
    segment_sums,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.text import assign_fold, null_to_empty
from flagfall.llm.urls import ALLOW, BLOCK, UrlRule, with_rule_verdicts

# The maximum context length, in characters. With the alphabet below, a model has 40 ** 4 entries.
ORDER = 3

# The characters mapped to each symbol. Three more symbols represent a URL boundary, other ASCII, and non-ASCII.
_SYMBOLS = [
    *(letter + letter.upper() for letter in ascii_lowercase),
    digits,
    *"./-_?=&#:%",
]
_EDGE, _OTHER_ASCII, _NOT_ASCII, ALPHABET = range(len(_SYMBOLS), len(_SYMBOLS) + 4)

_BLOCK_BYTES = 1 << 20
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. `log_ratios[ngram]` is ln P(last symbol | context) for rejected URLs minus that for accepted.

    The log-odds of rejection are `slope` times a URL's mean log ratio, plus `intercept`.
    """

    log_ratios: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def train_url_model(examples: DataFrame, min_context_count: int = 3) -> UrlModel:
    """Train a model on `examples` (url, verdict), holding out one fifth of the URLs for calibration.

    Rows whose verdict is neither allow nor block are ignored, and duplicates are counted. A context seen fewer than
    `min_context_count` times backs off to a shorter one. If either class is missing, every URL gets probability 0.5.
    """
    labeled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    labeled = labeled.select(
        null_to_empty("url").alias("url"),
        (F.col("verdict") == BLOCK).cast("int").alias("rejected"),
    )
    is_holdout = assign_fold("url", _CALIBRATION_FOLDS) == 0
    accepted, rejected = _count_ngrams(labeled.filter(~is_holdout))
    if not (accepted.any() and rejected.any()):
        return UrlModel(np.zeros(len(accepted), np.float32))
    log_ratios = np.log(
        smooth_witten_bell(rejected, min_context_count)
        / smooth_witten_bell(accepted, min_context_count)
    )
    model = UrlModel(log_ratios.astype(np.float32))
    # Mean log ratios lie within a few dozen units of 0, so the collected histogram has a few thousand rows at most.
    scored = with_url_scores(labeled.filter(is_holdout), model)
    histogram = scored.groupBy(F.round("log_ratio", 2), "rejected").count().collect()
    return _calibrate(model, *np.array(sorted(histogram), float).reshape(-1, 3).T)


def with_url_scores(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add or replace `log_ratio`, averaged over the characters of `url` and its end marker, and `block_probability`."""
    log_ratios = model.log_ratios

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for urls in text_blocks(batches, _BLOCK_BYTES):
            ngrams, sizes = extract_ngrams(to_string_list(urls))
            yield (segment_sums(log_ratios[ngrams], sizes_to_offsets(sizes)) / sizes,)

    scored = with_computed_columns(
        pages, null_to_empty("url"), score_batches, "log_ratio double"
    )
    return scored.withColumn(
        "block_probability",
        1 / (1 + F.exp(-model.slope * F.col("log_ratio") - model.intercept)),
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns of `with_rule_verdicts` and `with_url_scores`, with a `verdict` for every row.

    If no rule matches, a URL is blocked when its probability is strictly above `threshold`. A null URL is scored as
    empty, and long URLs are not truncated. All rows and columns are preserved, including duplicate rows; existing
    columns with the same names are replaced.
    """
    scored = with_url_scores(with_rule_verdicts(pages, rules), model)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def extract_ngrams(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and URL end as a base-`ALPHABET` integer, and the count per URL."""
    symbol_lookup = np.array([_OTHER_ASCII] * 128 + [_NOT_ASCII])
    for symbol, chars in enumerate(_SYMBOLS):
        symbol_lookup[list(chars.encode())] = symbol
    sizes = np.array([len(url) + 1 for url in urls], np.int64)
    code_points = np.frombuffer(" ".join([*urls, ""]).encode("utf-32-le"), np.uint32)
    symbols = symbol_lookup.take(code_points, mode="clip")
    symbols[sizes_to_offsets(sizes)[1:] - 1] = _EDGE
    _, position = expand_ranges(np.zeros_like(sizes), sizes)
    terms = (
        np.where(position >= lag, np.roll(symbols, lag), _EDGE) * ALPHABET**lag
        for lag in range(ORDER + 1)
    )
    return sum(terms), sizes


def smooth_witten_bell(counts: np.ndarray, min_context_count: int) -> np.ndarray:
    """Compute Witten-Bell n-gram probabilities, interpolating each order with the next lower one, down to uniform."""
    probabilities = np.full((1, ALPHABET), 1 / ALPHABET)
    for context_length in range(ORDER + 1):
        observed = counts.reshape(-1, ALPHABET**context_length, ALPHABET).sum(axis=0)
        observed[observed.sum(axis=1) < min_context_count] = 0
        escapes = np.maximum(np.count_nonzero(observed, axis=1, keepdims=True), 1)
        lower_order = np.tile(probabilities, (len(observed) // len(probabilities), 1))
        probabilities = (observed + escapes * lower_order) / (
            observed.sum(axis=1, keepdims=True) + escapes
        )
    return probabilities.ravel()


def _count_ngrams(examples: DataFrame) -> np.ndarray:
    """Count every n-gram, separately for accepted and rejected URLs."""
    n_ngrams = ALPHABET ** (ORDER + 1)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches, _BLOCK_BYTES):
            ngrams, sizes = extract_ngrams(to_string_list(rows["text"]))
            keys = ngrams + n_ngrams * np.repeat(rows["rejected"].to_numpy(), sizes)
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "times"]
            )

    partial_counts = examples.withColumnRenamed("url", "text").mapInArrow(
        count_per_block, "key long, times long"
    )
    totals = partial_counts.groupBy("key").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(2 * n_ngrams)
    counts[totals["key"].to_numpy()] = totals["times"].to_numpy()
    return counts.reshape(2, n_ngrams)


def _calibrate(
    model: UrlModel, log_ratios: np.ndarray, rejected: np.ndarray, weights: np.ndarray
) -> UrlModel:
    """Apply Platt scaling: a logistic fit with label smoothing, which stays finite if the classes are separable."""
    n_rejected = weights @ rejected
    n_accepted = weights @ (1 - rejected)
    if not (n_rejected and n_accepted):
        return model
    target = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    design = np.stack([log_ratios, np.ones_like(log_ratios)])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, coefs @ design) - target * (coefs @ design))

    coefs = np.zeros(2)
    for _ in range(50):
        fitted = 0.5 * (1 + np.tanh(coefs @ design / 2))
        hessian = (design * weights * fitted * (1 - fitted)) @ design.T + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design @ (weights * (fitted - target)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=log_loss)
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))
