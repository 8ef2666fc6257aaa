"""Exact word counts of a corpus, and a smoothed unigram score used as a baseline for language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent words are
sent to the tasks. That scores most tokens, including all hot keys, during the scan; the remaining rare words are
joined to the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize
from flagfall.llm.blocks import (
    Words,
    map_batches,
    row_blocks,
    split_words,
    segment_sums,
)
from flagfall.llm.text import null_to_empty

SMOOTHING = 0.1

# Schema of the per-text output of `FrequentWords.settle`, which is the input to `finalize_scores`.
PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)

_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts. `table` has one row (word, times) per word. The empty string is the end-of-text token."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


@dataclass(frozen=True)
class FrequentWords:
    words: pa.Array
    times: np.ndarray
    n_texts: int

    def locate(self, words: pa.Array) -> np.ndarray:
        """Return the index in `self.words` of each of the distinct `words`, or `len(self.words)` for a rare word."""
        indices = np.full(len(words) + 1, len(self.words))
        indices[pc.index_in(self.words, words).fill_null(-1).to_numpy()] = np.arange(
            len(self.words)
        )
        return indices[:-1]

    def settle(self, words: Words, indices: np.ndarray) -> tuple:
        """Score each text's frequent words and end token, and list its rare words. `indices` comes from `locate`."""
        is_rare = (indices == len(self.words))[words.codes]
        log_counts = np.append(np.log10(self.times + SMOOTHING), 0)[indices]
        rare_positions = np.flatnonzero(is_rare)
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        n_words = np.diff(words.offsets).astype(np.int64)
        has_end_token = self.n_texts > 0
        return (
            n_words + 1,
            n_words - np.diff(rare_offsets) + has_end_token,
            segment_sums(log_counts[words.codes], words.offsets)
            + has_end_token * log10(self.n_texts + SMOOTHING),
            pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[rare_positions])
            ),
        )


def lower_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> WordCounts:
    """Count the ASCII-lowercased words of every full `text`, plus one end token per text. Null is treated as empty."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            words = lower_words(rows["text"])
            yield pa.record_batch(
                {"word": words.distinct, "times": np.bincount(words.codes)}
            )
            yield pa.record_batch({"word": [""], "times": [len(rows)]})

    partial_counts = map_batches(
        docs.select(null_to_empty("text").alias("text")),
        count_per_block,
        "word string, times long",
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    )
    totals = table.agg(
        F.sum("times"), F.count("*"), F.sum(F.when(F.col("word") == "", F.col("times")))
    ).first()
    return WordCounts(table, *(total or 0 for total in totals))


def get_frequent_words(counts: WordCounts, max_words: int) -> FrequentWords:
    """Return the most frequent words, up to `max_words` * 32 bytes. A histogram of counts avoids a global sort."""
    word_cost = F.greatest(F.octet_length("word") / _BYTES_PER_WORD, F.lit(1))
    frequency_bin = F.floor(8 * F.log2(1 + F.col("times") / word_cost))
    total_cost, cutoff_bin = 0, -1
    for bin_id, bin_cost in sorted(
        counts.table.groupBy(frequency_bin).agg(F.sum(word_cost)).collect(),
        reverse=True,
    ):
        total_cost += bin_cost
        if total_cost > max_words:
            cutoff_bin = bin_id
            break
    table = counts.table.filter(
        (frequency_bin > cutoff_bin) & (F.col("word") != "")
    ).toArrow()
    return FrequentWords(
        table["word"].combine_chunks(), table["times"].to_numpy(), counts.n_texts
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result, so that task retries cannot change the ids."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def finalize_scores(partial_scores: DataFrame, counts: WordCounts) -> DataFrame:
    """Look up rare words to complete the scores, returning row, n_tokens, n_known and `base_score`.

    `partial_scores` has the columns of `PARTIAL_SCORES_SCHEMA` and the ids from `with_row_ids`. The score is the sum
    over tokens of log10((c + 0.1) / (N + 0.1 (V + 1))), for token count c, corpus size N and vocabulary size V.
    """
    matches = partial_scores.select("row", F.explode("rare_words").alias("word")).join(
        counts.table.hint("merge"), "word"
    )
    matches = matches.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("times") + SMOOTHING)).alias("log_found"),
    )
    partial_scores = partial_scores.join(matches, "row", "left").fillna(
        0, ["n_found", "log_found"]
    )
    n_tokens = F.col("n_tokens")
    n_known = F.col("n_known") + F.col("n_found")
    log_counts = (
        F.col("log_counts")
        + F.col("log_found")
        + (n_tokens - n_known) * log10(SMOOTHING)
    )
    score = log_counts - n_tokens * log10(
        counts.n_tokens + SMOOTHING * (counts.n_distinct + 1)
    )
    return partial_scores.select(
        "row", "n_tokens", n_known.alias("n_known"), score.alias("base_score")
    )
