"""Train a causal self-attention model on a whole corpus, and score documents by their probability under it.

Training uses every document without truncation. Documents are hashed into a few portions of increasing size. For each
portion, every task trains a replica of the network on its own partition, and Spark averages the replicas weighted by
the tokens they processed (federated averaging; McMahan et al., 2017). Only weights are exchanged, and a failed task
recomputes only its own partition of one portion.
"""

from base64 import b64decode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from math import isqrt, log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.attention import Adam, Architecture, Network, Windows
from flagfall.llm.blocks import (
    Words,
    map_batches,
    sizes_to_offsets,
    concat_word_encodings,
    to_string_list,
    segment_sums,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.text import null_to_empty
from flagfall.llm.word_counts import (
    PARTIAL_SCORES_SCHEMA,
    SMOOTHING,
    WordCounts,
    count_words,
    finalize_scores,
    lower_words,
    get_frequent_words,
    with_row_ids,
)

_SCORING_BATCH_WINDOWS = 2080
_WEIGHTS_PER_ROW = 4096
# Encode long words 64 characters at a time to keep BPE merging linear in word length.
_WORD_PART_PATTERN = " ?[^ ]{1,64}"
# Frequency of the symbols that only pad the last classes: near zero, but with a finite logarithm.
_UNSEEN_FREQUENCY = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `portions` gives the relative sizes of the data splits; replicas are averaged after each one. The learning rate
    halves by step 3 * `decay_steps`.
    """

    portions: Sequence[int] = (1, 3, 12)
    epochs: int = 1
    batch_windows: int = 256
    learning_rate: float = 0.02
    decay_steps: int = 100


class SubwordVocabulary:
    """A public byte-level BPE vocabulary in the `.tiktoken` format, plus an end-of-text id."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.array(list(ranks.values()), np.uint32)
        self._encoding: tiktoken.Encoding | None = None
        self.end = max(ranks.values()) + 1
        self._opens_word = np.zeros(self.end, bool)
        self._opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def __getstate__(self) -> dict:
        """Exclude the encoder from pickling, since most tasks never tokenize and need not build it."""
        return vars(self) | {"_encoding": None}

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word with a leading space, and return the flat subword ids and the word offsets."""
        if self._encoding is None:
            ranks = dict(zip(to_string_list(self._tokens), self._ids.tolist()))
            self._encoding = tiktoken.Encoding(
                "words",
                pat_str=_WORD_PART_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        ids = self._encoding.encode_to_numpy(
            " ".join(["", *to_string_list(words)]), disallowed_special=()
        )
        return ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))

    def spellings(self, words: pa.Array) -> pa.ListArray:
        """Return the subword ids of each word. Words must be non-empty."""
        ids, offsets = self.spell(words)
        return pa.ListArray.from_arrays(
            offsets, ids.astype(np.min_scalar_type(self.end))
        )


@dataclass(frozen=True)
class SubwordModel:
    """The network and the mapping from subword ids to its symbols.

    Each id seen in training has its own symbol. Unseen ids share the remaining symbols and split each symbol's
    probability evenly, as recorded in `log_shares`. Every id maps to a symbol, so any text can be scored.
    """

    subwords: SubwordVocabulary
    symbols: np.ndarray
    log_shares: np.ndarray
    shape: Architecture
    weights: np.ndarray
    steps: float = 0

    def encode(
        self, words: Words, word_encodings: pa.ListArray
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the packed symbols and the summed log-shares (including end-of-text) of each text in a block."""
        ids = word_encodings.values.to_numpy()
        offsets = word_encodings.offsets.to_numpy()
        sequences = concat_word_encodings(
            words, pa.ListArray.from_arrays(offsets, self.symbols[ids])
        )
        buffers = (
            sequences.offsets.to_numpy() * self.symbols.itemsize,
            sequences.values.to_numpy(),
        )
        log_shares = segment_sums(
            segment_sums(self.log_shares[ids], offsets)[words.codes], words.offsets
        )
        packed = pa.Array.from_buffers(
            pa.binary(), len(sequences), [None, *map(pa.py_buffer, buffers)]
        )
        return packed, log_shares + self.log_shares[self.subwords.end]

    def windows(self, packed: pa.BinaryArray) -> Windows:
        sizes = pc.binary_length(packed).to_numpy() // self.symbols.itemsize
        symbols = np.frombuffer(b"".join(to_string_list(packed)), self.symbols.dtype)
        return Windows(
            symbols,
            sizes_to_offsets(sizes),
            self.symbols[self.subwords.end],
            self.shape,
        )

    def log_probabilities(self, packed: pa.BinaryArray) -> np.ndarray:
        """Return the log-probability of each text's symbols followed by the end-of-text symbol."""
        network = Network(self.shape, self.weights)
        windows = self.windows(packed)
        batches = (
            windows[start : start + _SCORING_BATCH_WINDOWS]
            for start in range(0, len(windows), _SCORING_BATCH_WINDOWS)
        )
        window_scores = np.concatenate(
            [
                network.log_probabilities(*batch).sum(axis=1, dtype=float)
                for batch in batches
            ]
        )
        return np.bincount(windows.text, window_scores)


@dataclass(frozen=True)
class LanguageModel:
    network: SubwordModel
    counts: WordCounts


def init_model(
    docs: DataFrame,
    subwords: SubwordVocabulary,
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Initialize an untrained model from the word and subword counts of the full `text` column.

    ASCII letters are lowercased and whitespace is normalized. Null texts are treated as empty, and duplicate rows are
    counted each time. Empty input gives a uniform distribution over subwords. `architecture.classes` is increased as
    needed to cover the observed subwords.
    """
    counts = count_words(docs)
    return LanguageModel(
        _init_subword_model(subwords, _subword_counts(counts, subwords), architecture),
        counts,
    )


def encode_documents(
    docs: DataFrame, model: LanguageModel, frequent_words: int = 500_000
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into shared storage, once for both `train` and `score`.

    The result keeps doc_id for filtering. `frequent_words` is the number of words whose counts and encodings each
    task holds in memory; scores are exact for any value. Other columns are ignored.
    """
    network = model.network
    frequent_vocab = get_frequent_words(model.counts, frequent_words)
    frequent_encodings = network.subwords.spellings(frequent_vocab.words)

    def encode_blocks(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for words in map(lower_words, text_blocks(batches)):
            indices = frequent_vocab.locate(words.distinct)
            is_rare = indices == len(frequent_encodings)
            encodings = pa.concat_arrays(
                [
                    frequent_encodings,
                    network.subwords.spellings(words.distinct.filter(is_rare)),
                ]
            )
            encodings = encodings.take(
                indices + is_rare * sizes_to_offsets(is_rare)[:-1]
            )
            yield *network.encode(words, encodings), *frequent_vocab.settle(
                words, indices
            )

    schema = f"symbols binary, log_shares double, {PARTIAL_SCORES_SCHEMA}"
    return with_row_ids(
        with_computed_columns(
            docs.select("doc_id", "text"), null_to_empty("text"), encode_blocks, schema
        ).drop("text")
    )


def train(
    model: LanguageModel,
    encoded_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on every token in the output of `encode_documents`. The weights depend slightly on partitioning."""
    network = model.network
    boundaries = sizes_to_offsets(config.portions).tolist()
    for epoch, (low, high) in product(range(config.epochs), pairwise(boundaries)):
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(boundaries[-1]))
        network = _train_portion(
            encoded_df.filter(bucket.between(low, high - 1)), network, config
        )
    return replace(model, network=network)


def score(model: LanguageModel, encoded_df: DataFrame) -> DataFrame:
    """Return doc_id, `n_tokens`, `n_known`, `base_score` and `score` for each row from `encode_documents`.

    `score` is the network's log10 probability of the whole text, including end-of-text. The other metrics treat the
    text as words plus one end-of-text token: the token count, the in-vocabulary count, and the unigram score (see
    `finalize_scores`).

    A null, empty or blank text is scored as end-of-text alone. Rows with null or duplicate ids and duplicate rows are
    each scored on their own text, and identical texts get the same score. Empty input gives an empty result.
    """
    network = model.network

    def predict(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((network.log_probabilities(packed),) for packed in text_blocks(batches))

    predictions_df = with_computed_columns(
        encoded_df, F.col("symbols"), predict, "log_symbols double"
    )
    score_col = ((F.col("log_symbols") + F.col("log_shares")) / log(10)).alias("score")
    scores_df = finalize_scores(encoded_df, model.counts).join(
        predictions_df.select("row", "doc_id", score_col), "row"
    )
    return scores_df.select("doc_id", "n_tokens", "n_known", "base_score", "score")


def _subword_counts(counts: WordCounts, subwords: SubwordVocabulary) -> np.ndarray:
    """Compute the corpus frequency of each subword id from the counts of distinct words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(subwords.end)
        for batch in batches:
            ids, offsets = subwords.spell(batch["word"])
            totals += np.bincount(
                ids,
                np.repeat(batch["times"].to_numpy(), np.diff(offsets)),
                subwords.end,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "times": totals[totals > 0]}
        )

    partial_counts_df = counts.table.filter(F.col("word") != "").mapInArrow(
        count_partition, "id long, times double"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    )
    return np.append(
        np.bincount(totals["id"].to_numpy(), totals["times"].to_numpy(), subwords.end),
        counts.n_texts,
    )


def _init_subword_model(
    subwords: SubwordVocabulary, counts: np.ndarray, architecture: Architecture
) -> SubwordModel:
    n_seen = int(np.count_nonzero(counts))
    frequencies = counts + SMOOTHING
    # Reserve at least one symbol for unseen ids.
    architecture = replace(
        architecture, classes=max(architecture.classes, isqrt(n_seen) + 1)
    )
    rank = np.argsort(np.argsort(-frequencies, kind="stable"))
    symbols = np.where(
        rank < n_seen,
        rank,
        n_seen + (rank - n_seen) % (architecture.n_symbols - n_seen),
    )
    symbol_frequencies = np.maximum(
        np.bincount(symbols, frequencies, architecture.n_symbols), _UNSEEN_FREQUENCY
    )
    log_shares = np.log(frequencies / symbol_frequencies[symbols])
    symbols = symbols.astype(np.min_scalar_type(architecture.n_symbols))
    return SubwordModel(
        subwords,
        symbols,
        log_shares,
        architecture,
        architecture.initial_weights(symbol_frequencies),
    )


def _train_portion(
    encoded_df: DataFrame, model: SubwordModel, config: TrainingConfig
) -> SubwordModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(model.shape, model.weights.copy())
        rng = np.random.default_rng(0)
        n_windows = 0
        optimizer = Adam(network.vector)
        for windows in map(
            model.windows, text_blocks(batch["symbols"] for batch in batches)
        ):
            for indices in np.array_split(
                rng.permutation(len(windows)), -(-len(windows) // config.batch_windows)
            ):
                learning_rate = (
                    config.learning_rate
                    / (1 + (model.steps + optimizer.steps) / config.decay_steps) ** 0.5
                )
                optimizer.step(network.gradient(*windows[indices]), learning_rate)
            n_windows += len(windows)
        if n_windows:
            # Average the step count with the weights so the next portion continues the learning rate schedule.
            state = np.append(network.vector, model.steps + optimizer.steps).astype(
                float
            )
            offsets = np.append(np.arange(0, len(state), _WEIGHTS_PER_ROW), len(state))
            values = pa.ListArray.from_arrays(offsets, state)
            yield pa.record_batch(
                {
                    "at": offsets[:-1],
                    "values": values,
                    "seen": np.full(len(values), n_windows),
                }
            )

    replicas_df = map_batches(
        encoded_df.select("symbols"),
        train_partition,
        "at long, values array<double>, seen long",
    )
    averaged_df = replicas_df.groupBy("at").applyInArrow(
        _average_weights, "at long, values array<double>"
    )
    state = (
        averaged_df.toArrow()
        .sort_by("at")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return (
        replace(model, weights=state[:-1].astype(np.float32), steps=float(state[-1]))
        if len(state)
        else model
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one row of weights across replicas, weighted by window count. Holds one batch in memory at a time."""
    weighted_sum, n_windows = 0, 0
    for batch in batches:
        window_counts = batch["seen"].to_numpy()
        weighted_sum += window_counts @ batch["values"].flatten().to_numpy().reshape(
            len(window_counts), -1
        )
        n_windows += window_counts.sum()
    yield pa.record_batch({"at": batch["at"][:1], "values": [weighted_sum / n_windows]})
