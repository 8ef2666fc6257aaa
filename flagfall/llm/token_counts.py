"""Count the byte-pair encoding (BPE) tokens in texts without materializing them.

A word starts as one symbol per byte. Its symbols form a linked list, and a heap holds the adjacent pairs by merge
rank. Each merge removes one symbol, so the count is the initial symbols minus the merges, in O(n log n) even for a
megabyte-long word. The job is a single scan without a shuffle, and each worker caches token counts per word.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flagfall.llm.blocks import (
    split_words,
    to_string_list,
    segment_sums,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.memory import WordCache, cache_per_worker
from flagfall.llm.text import null_to_empty

_CACHE_MAX_WORDS = 1 << 18
_CACHE_MAX_BYTES = 1 << 25

# The split pattern of tokenizers that drop all whitespace, so that no token spans it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The normalizers used with that pattern.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class MergeRules:
    """A byte-level BPE tokenizer. `splitter` only normalizes and pre-tokenizes texts; it never merges."""

    ranks: dict[tuple[str, str], int]
    word_end: str
    special_strings: tuple[str, ...]
    splitter: Tokenizer
    drops_white_space: bool

    @classmethod
    def load(cls, path: str) -> "MergeRules":
        """Read a `tokenizers` JSON file. Raises ValueError for options under which the counts would be wrong."""
        config = json.loads(Tokenizer.from_file(path).to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if (
            model["type"] != "BPE"
            or steps[-1].get("type") != "ByteLevel"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or (
                config["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return cls(
            ranks={tuple(pair): rank for rank, pair in enumerate(model["merges"])},
            word_end=model["end_of_word_suffix"] or "",
            special_strings=tuple(
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                )
            ),
            splitter=Tokenizer.from_str(
                json.dumps(
                    config
                    | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
                )
            ),
            drops_white_space=(
                steps[:-1] == [word_split]
                and not (steps[-1]["add_prefix_space"] or steps[-1]["use_regex"])
                and config["normalizer"]
                == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            ),
        )


def with_token_counts(docs: DataFrame, rules: MergeRules) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the full `text`, without adding BOS or EOS tokens.

    A special token inside a text counts as one. Null is treated as empty, and empty and blank texts get the tokenizer's
    own count. All rows and columns are preserved, including duplicate rows; an existing `n_tokens` is replaced.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: _CachedTokenCounter(rules)
    )

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((get_counter().count_block(texts),) for texts in text_blocks(batches))

    return with_computed_columns(
        docs, null_to_empty("text"), count_tokens, "n_tokens long"
    )


def count_bpe_tokens(
    word: str, word_end: str, ranks: dict[tuple[str, str], int]
) -> int:
    """Count the symbols left in a word after all BPE merges. Among equal pairs, the leftmost merges first."""
    # The trailing None is a sentinel both after the last symbol and, as index -1, before the first.
    symbols = [*word[:-1], word[-1] + word_end, None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 1))
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue  # Stale entry: an earlier merge consumed one of the two symbols.
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - n_merges


class _CachedTokenCounter:
    """A per-worker token counter that caches the counts of recently seen words."""

    def __init__(self, rules: MergeRules):
        self._special = regex.compile(
            "|".join(map(regex.escape, rules.special_strings)) or "(?!)"
        )
        self._ascii_words = (
            regex.compile(_WORD_PATTERN).findall if rules.drops_white_space else None
        )
        self._normalizer = rules.splitter.normalizer
        self._pre_tokenizer = rules.splitter.pre_tokenizer
        self._merged = lru_cache(_CACHE_MAX_WORDS)(
            lambda word: count_bpe_tokens(word, rules.word_end, rules.ranks)
        )
        self._memory = (
            WordCache(self._count_each, _CACHE_MAX_BYTES)
            if rules.drops_white_space
            else None
        )

    def count_block(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, by summing cached per-word counts if no token can span whitespace."""
        if self._memory is None:
            return self._count_each(texts)
        words = split_words(texts)
        return pa.array(
            segment_sums(
                self._memory.recall(words.distinct).to_numpy()[words.codes],
                words.offsets,
            )
        )

    def _count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter(map(self._count, to_string_list(texts)), np.int32))

    def _count(self, text: str) -> int:
        segments = self._special.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            n_tokens += sum(map(self._merged, self._words(segment)))
        return n_tokens

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize into words of one character per byte. Outside printable ASCII, use the tokenizer's Unicode tables."""
        if self._ascii_words and text.isascii() and text.isprintable():
            return [text.lower()] if text.isalpha() else self._ascii_words(text.lower())
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]
