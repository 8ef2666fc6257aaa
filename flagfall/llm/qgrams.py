"""Approximate string matching of benchmark passages against one block of texts.

By the q-gram lemma, a window of m characters that occurs with at most k edits shares at least m + 1 - (k + 1) q of
its q-grams with that occurrence, on at most k + 1 adjacent diagonals (text position minus window position).
Diagonal bands overlap by k, so a single band contains them all. Only bands that reach the bound are aligned.
See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from flagfall.llm.blocks import slice_by_size, expand_ranges, sizes_to_offsets

Q = 8  # The low bytes of eight characters fit in one machine word.

_BAND_STEP_BITS = 5
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 11
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = "\ud800"  # A lone surrogate never occurs in valid text.
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for detecting benchmark leaks. Lengths are in normalized characters (see `TextNormalizer`).

    Each item is split into sliding windows of `window` characters with step `stride`; a shorter item is one window.
    A window of m characters allows up to `error_rate * m` edits, capped below m / Q, beyond which the q-gram lemma
    gives no bound. Each word also starts an exact-match window for short quotes, spanning `quote_words` words or
    `quote_chars` characters, whichever is shorter. Items and quotes under `min_chars` never match, because they are
    too short to distinguish a leak from a chance match.
    """

    window: int = 96
    stride: int = 16
    error_rate: float = 0.1
    min_chars: int = 32
    quote_words: int = 13
    quote_chars: int = 64

    def __post_init__(self):
        if not (
            Q <= self.min_chars <= self.window
            and 0 < self.stride <= self.window
            and self.error_rate >= 0
        ):
            raise ValueError(
                f"Need {Q} <= min_chars <= window, 0 < stride <= window and error_rate >= 0."
            )
        if self.quote_words < 1 or self.quote_chars < 1:
            raise ValueError("Need quote_words >= 1 and quote_chars >= 1.")

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // Q - 1,
        )


class PassageMatch(NamedTuple):
    """A character span [`start`, `end`) of a text that matches a benchmark item.

    `coverage` is the fraction of the item's windows that match, and `edits` is their minimum edit distance.
    Both fall back to the short-quote windows only if no other window matches.
    """

    text: int
    item: int
    start: int
    end: int
    edits: int
    coverage: float


class NormalizedTexts(NamedTuple):
    """Texts as one code point array. `origins` and `text_starts` index the joined texts before normalization."""

    codes: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray


class TextNormalizer:
    """Lowercases texts and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        chars = codes.view("U1")
        self._table = np.where(np.strings.isalnum(chars), codes, _SPACE)
        for code in np.flatnonzero(
            np.strings.isupper(chars) & (self._table != _SPACE)
        ).tolist():
            self._table[code] = ord(chr(code).lower()[0])
        self._table[ord(_SEPARATOR)] = 0

    def fold(self, texts: list[str], padding: int) -> NormalizedTexts:
        """Normalize and concatenate the texts, appending `padding` zeros to each."""
        joined = (
            (_SEPARATOR * padding)
            .join([*texts, ""])
            .encode("utf-32-le", "surrogatepass")
        )
        codes = self._table.take(np.frombuffer(joined, np.uint32))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        origins = np.flatnonzero(keep_mask)
        return NormalizedTexts(
            codes.take(origins),
            origins,
            sizes_to_offsets([len(text) + padding for text in texts]),
        )


class PassageIndex:
    """The windows of a block of benchmark items, with an inverted index from q-gram hash to positions."""

    def __init__(self, items: list[str], thresholds: MatchThresholds):
        self._folder = TextNormalizer()
        self._window = thresholds.window
        self._most_edits = int(thresholds.edits(thresholds.window))
        self._step_bits = max(_BAND_STEP_BITS, self._most_edits.bit_length())

        self._codes = codes = self._folder.fold(items, 1).codes
        ends = np.flatnonzero(codes == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        starts = starts + (codes[starts] == _SPACE)
        ends = ends - (codes[ends - 1] == _SPACE)
        max_offset = np.maximum(ends - starts - thresholds.window, 0)
        self._windows_of_item = np.where(
            ends - starts >= thresholds.min_chars,
            -(-max_offset // thresholds.stride) + 1,
            0,
        )
        item_idx, window_idx = expand_ranges(
            np.zeros_like(starts), self._windows_of_item
        )
        start = starts[item_idx] + np.minimum(
            window_idx * thresholds.stride, max_offset[item_idx]
        )
        length = np.minimum(ends - starts, thresholds.window)[item_idx]
        windows = np.hstack(
            [
                [start, length, thresholds.edits(length), item_idx],
                _quote_windows(codes, ends, thresholds),
            ]
        )
        order = np.argsort(windows[0], kind="stable")
        self._start, self._length, self._budget, self._item = windows.take(
            order, axis=1
        )
        self._is_quote = order >= len(start)
        self._quotes_of_item = np.bincount(
            self._item[self._is_quote], minlength=len(items)
        )
        self._needed = self._length + 1 - (self._budget + 1) * Q
        self._last_gram = self._start + self._length - Q
        self._furthest_gram = np.maximum.accumulate(self._last_gram)

        min_hits_by_item = np.full(len(items), thresholds.window)
        np.minimum.at(min_hits_by_item, self._item, self._needed)
        gram_item_idx, positions = expand_ranges(
            starts, np.where(self._windows_of_item, ends - starts - Q + 1, 0)
        )
        self._needed_at = np.zeros(len(codes), np.int32)
        self._needed_at[positions] = min_hits_by_item[gram_item_idx]
        self._slot_bits = len(positions).bit_length() + 3
        slots = self._slots(codes)[positions]
        self._positions = positions[np.argsort(slots)]
        self._slot_edges = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._slot_used = np.diff(self._slot_edges) > 0

    def search(self, texts: list[str]) -> Iterator[PassageMatch]:
        """Yield every passage that matches a benchmark item, merging overlapping matches of the same item."""
        # Padding longer than the edit budget prevents a match from spanning two texts.
        normalized = self._folder.fold(texts, self._most_edits + 1)
        matches = []
        for bands, windows in self._candidates(normalized.codes):
            window, start, end, edits = self._align(normalized.codes, bands, windows)
            text_idx = (
                np.searchsorted(
                    normalized.text_starts,
                    normalized.origins[(start + end) // 2],
                    "right",
                )
                - 1
            )
            start, last = (
                normalized.origins.take([start, end - 1], mode="clip")
                - normalized.text_starts[text_idx]
            )
            matches += np.stack(
                [text_idx, self._item[window], start, last + 1, edits, window], axis=1
            ).tolist()
        for (text_idx, item_idx), group in groupby(
            sorted(matches), lambda match: match[:2]
        ):
            for start, end, edits in _merge_overlapping(match[2:] for match in group):
                yield PassageMatch(
                    text_idx,
                    item_idx,
                    max(start, 0),
                    min(end, len(texts[text_idx])),
                    *self._measure(item_idx, edits),
                )

    def _measure(
        self, item_idx: int, edits_by_window: dict[int, int]
    ) -> tuple[int, float]:
        """Compute a passage's minimum edit distance and coverage from its per-window edit distances."""
        if full_window_edits := [
            n for window, n in edits_by_window.items() if not self._is_quote[window]
        ]:
            return min(full_window_edits), len(full_window_edits) / int(
                self._windows_of_item[item_idx]
            )
        return 0, len(edits_by_window) / int(self._quotes_of_item[item_idx])

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add hits, so no match is missed."""
        low_bytes = np.concatenate([codes.astype(np.uint8), np.zeros(Q, np.uint8)])
        hashes = (
            np.ndarray(len(codes), np.uint64, low_bytes, strides=(1,))
            * _HASH_MULTIPLIER
        )
        hashes >>= np.uint64(64 - self._slot_bits)
        return hashes.view(np.int64)

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (band, window) pairs that reach the q-gram lemma's bound, in batches of bounded size."""
        slots = self._slots(codes)
        text_pos = np.flatnonzero(self._slot_used.take(slots))
        slots = slots.take(text_pos)
        slot_starts = self._slot_edges.take(slots)
        hit_counts = self._slot_edges.take(slots + 1) - slot_starts
        for batch in slice_by_size(hit_counts, _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so that every match is fully contained in one batch.
            batch = slice(
                batch.start,
                np.searchsorted(
                    text_pos, text_pos[batch.stop - 1] + self._window + self._most_edits
                ),
            )
            gram_idx, entry_idx = expand_ranges(slot_starts[batch], hit_counts[batch])
            bands, windows = self._filter(
                text_pos[batch].take(gram_idx), self._positions.take(entry_idx)
            )
            for start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                yield bands[start : start + _ALIGNMENT_BATCH_SIZE], windows[
                    start : start + _ALIGNMENT_BATCH_SIZE
                ]

    def _filter(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (band, window) pairs with enough q-gram hits.

        Each key packs the band into its high 32 bits and a position or window into its low 32 bits.
        """
        low_mask = (1 << 32) - 1
        diagonal = text_pos - item_pos
        keys = (diagonal >> self._step_bits << 32) | item_pos
        in_overlap = (diagonal & ((1 << self._step_bits) - 1)) < self._most_edits
        keys = np.concatenate([keys, keys[in_overlap] - (1 << 32)])
        keys.sort()

        # A qualifying window's first hit must be closely followed by enough others. This prunes nearly all hits.
        last_required = np.arange(len(keys)) + self._needed_at.take(keys & low_mask) - 1
        seeds = keys[keys.take(last_required, mode="clip") - keys <= self._window - Q]
        first_window = np.searchsorted(self._furthest_gram, seeds & low_mask)
        seed_idx, window = expand_ranges(
            first_window,
            np.searchsorted(self._start, seeds & low_mask, "right") - first_window,
        )
        pairs = np.unique((seeds[seed_idx] & ~low_mask) | window)
        band, window = pairs & ~low_mask, pairs & low_mask
        first_gram = band | self._start[window]
        last_gram = band | self._last_gram[window]
        hit_counts = keys.searchsorted(last_gram, "right") - keys.searchsorted(
            first_gram
        )
        is_candidate = hit_counts >= self._needed[window]
        return band[is_candidate] >> 32, window[is_candidate]

    def _align(
        self, codes: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run vectorized banded alignment. Return window, start, end and edits for matches within the edit budget."""
        width = (1 << self._step_bits) + self._most_edits
        starts = self._start[windows]
        lengths = self._length[windows]
        band_start = (bands << self._step_bits) + starts
        text_pos = band_start + np.arange(self._window + width)[:, None]
        text = np.where(text_pos >= 0, codes.take(text_pos, mode="clip"), 0)
        pattern = self._codes.take(
            starts + np.arange(self._window)[:, None], mode="clip"
        )

        # Each DP cell stores edits * width + its path's starting diagonal, so taking a minimum propagates the start.
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        insertion_costs = diagonals * width
        cells = np.repeat(diagonals, len(windows), axis=1)
        last_row = np.empty_like(cells)
        for row in range(lengths.max()):
            next_row = cells + (text[row : row + width] != pattern[row]) * edit_cost
            np.minimum(next_row[:-1], cells[1:] + edit_cost, out=next_row[:-1])
            cells = (
                np.minimum.accumulate(next_row - insertion_costs, axis=0)
                + insertion_costs
            )
            finished = np.flatnonzero(lengths == row + 1)
            last_row[:, finished] = cells[:, finished]
        edits, start_diagonal = np.divmod(last_row.min(axis=0), width)
        is_match = edits <= self._budget[windows]
        return (
            windows[is_match],
            (band_start + start_diagonal)[is_match],
            (band_start + lengths + last_row.argmin(axis=0))[is_match],
            edits[is_match],
        )


def _quote_windows(
    codes: np.ndarray, item_ends: np.ndarray, thresholds: MatchThresholds
) -> np.ndarray:
    """Return rows of start, length, allowed edits and item for the shortest qualifying quote starting at each word."""
    in_word = (codes != _SPACE) & (codes != 0)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    item_idx = np.searchsorted(item_ends, starts, "right")
    word_span = (
        np.append(ends, len(codes)).take(
            np.arange(len(ends)) + thresholds.quote_words - 1, mode="clip"
        )
        - starts
    )
    length = np.minimum(word_span, thresholds.quote_chars).clip(
        thresholds.min_chars, thresholds.window
    )
    return np.stack([starts, length, np.zeros_like(length), item_idx])[
        :, starts + length <= item_ends[item_idx]
    ]


def _merge_overlapping(
    matches: Iterator[list[int]],
) -> list[tuple[int, int, dict[int, int]]]:
    """Merge overlapping (start, end, edits, window) matches, sorted by start, into (start, end, min edits by window)."""
    merged = []
    for start, end, edits, window in matches:
        edits_by_window = {}
        if merged and start <= merged[-1][1]:
            start, prev_end, edits_by_window = merged.pop()
            end = max(end, prev_end)
        edits_by_window[window] = min(edits, edits_by_window.get(window, edits))
        merged.append((start, end, edits_by_window))
    return merged
