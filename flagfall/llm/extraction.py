"""Extract the main text of web pages by detecting content repeated across pages of the same host.

A suffix array over a host's concatenated token streams gives the page frequency (number of distinct pages) of each
long substring. A block covered by repeated substrings is boilerplate if it appears on a large share of the host's
pages, or if it sits in a template slot dominated by repeated content, such as rotating menus and adverts. Boilerplate
is removed, and the region around the unique content is kept, including passages that articles quote from each other.
Markup heuristics handle what repetition cannot detect, such as reader comments and menus on single-page hosts.

Pages are parsed during the scan and shuffled in compressed form. Large hosts are hash-partitioned into size-bounded
slices, and a task holds only one slice at a time. Substrings that occur only once in the host are filtered out first.
Page counts for the rest are aggregated across slices by 64-bit hash, followed by the per-slot counts. Each page is
therefore evaluated against host-wide statistics, regardless of slicing.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from flagfall.cluster import join_lookup, materialize
from flagfall.llm import pooling
from flagfall.llm.blocks import (
    expand_ranges,
    sizes_to_offsets,
    to_string_list,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.markup import DecompressedPage, ElementKind, Page, parse
from flagfall.llm.pooling import EMPTY_MESSAGES, MESSAGE_SCHEMA
from flagfall.llm.text import null_to_empty
from flagfall.llm.urls import extract_host

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_LINK_DENSITY_THRESHOLD = 0.7
# Minimum fraction of page weight for an element to qualify as the article, with and without a headline.
_WEIGHT_WITH_HEADLINE = 1 / 3
_WEIGHT_WITHOUT_HEADLINE = 0.8
# Fixed-point unit for weights, so that results do not depend on summation order.
_WEIGHT_UNIT = 2**-16
# Sentinel slot outside the checksum range. Every page uses it, so its count is the host's page count.
_ALL_PAGES_FREQUENCY = 2**32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Each substring takes several bytes of HTML, so this many cells keeps the collision rate to a few percent.
_CELLS_PER_BYTE = 4


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying repeated blocks as boilerplate.

    A repeat is a substring of at least `min_tokens` tokens that occurs on two or more pages. A block is boilerplate if
    at least `slot_share` of the blocks in its slot, and no fewer than `min_repeats`, are repeats, or if it occurs on
    at least `page_share` of the pages. Inside an article, the page threshold is `page_share_in_article`, with a minimum
    of `min_repeats` pages.
    """

    min_tokens: int = 6
    min_repeats: int = 5
    slot_share: float = 0.6
    page_share: float = 0.4
    page_share_in_article: float = 0.9


class _HostStats(NamedTuple):
    """Host-wide statistics: page count, slots dominated by repeats, and each slot's mean content weight per page."""

    n_pages: int
    template: set[int]
    usual_weight: dict[int, float]


def extract_main_text(
    pages: DataFrame,
    thresholds: RepetitionThresholds = RepetitionThresholds(),
    slice_pages: int = 128,
    slice_bytes: int = 8 << 20,
) -> DataFrame:
    """Return page_id, url, `text` and `boilerplate_chars` for each row of `pages` (page_id, url, html).

    `text` contains the article's blocks from the full HTML, joined by spaces in page order. `boilerplate_chars` counts
    the characters in blocks classified as boilerplate by repetition. Slices target `slice_pages` pages or
    `slice_bytes` bytes, whichever is smaller. Slicing bounds task memory and does not affect the result.

    Null or empty HTML yields empty text. Pages with a null or hostless URL are grouped as one host. Duplicate rows and
    copies of an article keep their text, because boilerplate must have a higher page frequency than the page's main
    block. Ties in element weight resolve to the first element. Other columns are ignored, and empty input yields
    empty output.
    """

    def emit_substring_prefixes(rows: pa.Table) -> pa.Table:
        if _is_whole_host(rows):
            return EMPTY_MESSAGES
        keys = np.sort(_Slice(rows, thresholds).tokens().substrings()[1])
        return pooling.pack_key_prefixes(
            rows,
            keys[_is_first(keys)],
            _CELLS_PER_BYTE * rows["host_bytes"][0].as_py() + 1,
        )

    def count_substrings(rows: pa.Table, shared_prefixes: pa.Table) -> pa.Table:
        if _is_whole_host(rows):
            return EMPTY_MESSAGES
        return pooling.pack_key_counts(
            rows, *_Slice(rows, thresholds).substring_counts(shared_prefixes)
        )

    def count_slots(rows: pa.Table, messages: pa.Table) -> pa.Table:
        if _is_whole_host(rows):
            return EMPTY_MESSAGES
        host_slice = _Slice(rows, thresholds)
        is_total = messages["is_total"]
        page_freqs = host_slice.pooled_spreads(
            messages.filter(pc.invert(is_total)), messages.filter(is_total)
        )
        return pa.concat_tables(
            [
                pooling.pack_key_counts(rows, *host_slice.slot_counts(page_freqs)),
                pooling.pack_passthrough(rows, page_freqs),
            ]
        )

    def extract_slice_text(rows: pa.Table, messages: pa.Table) -> pa.Table:
        host_slice = _Slice(rows, thresholds)
        page_freqs = (
            host_slice.own_spreads()
            if _is_whole_host(rows)
            else pooling.unpack_passthrough(rows, messages)
        )
        host_stats = host_slice.host(page_freqs, messages)
        texts, boilerplate_chars = zip(
            *(
                _extract_page_text(*page_args, host_stats, thresholds)
                for page_args in zip(host_slice.pages, host_slice.by_page(page_freqs))
            )
        )
        results = pa.table(
            {
                "text": pa.array(texts, pa.string()),
                "boilerplate_chars": boilerplate_chars,
            }
        ).take(host_slice.page_of_row)
        return results.add_column(0, "page_id", rows["page_id"]).add_column(
            1, "url", rows["url"]
        )

    sliced = _parse_pages(
        _flag_first_occurrences(assign_host_slices(pages, slice_pages, slice_bytes))
    )
    schema = (
        StructType()
        .add("page_id", sliced.schema["page_id"].dataType)
        .add("url", "string")
    )
    schema = schema.add("text", "string").add("boilerplate_chars", "long")
    # Keep all four passes in one query plan so they reuse the same shuffle of the pages.
    shared_prefixes = pooling.find_shared_prefixes(
        _group_by_slice(sliced).applyInArrow(emit_substring_prefixes, MESSAGE_SCHEMA)
    )
    substring_totals = pooling.aggregate_host_counts(
        _group_by_slice(sliced)
        .cogroup(_group_by_slice(shared_prefixes))
        .applyInArrow(count_substrings, MESSAGE_SCHEMA)
    )
    substring_messages = shared_prefixes.withColumn(
        "is_total", F.lit(False)
    ).unionByName(substring_totals.withColumn("is_total", F.lit(True)))
    slot_totals = pooling.aggregate_host_counts(
        _group_by_slice(sliced)
        .cogroup(_group_by_slice(substring_messages))
        .applyInArrow(count_slots, MESSAGE_SCHEMA)
    )
    return (
        _group_by_slice(sliced)
        .cogroup(_group_by_slice(slot_totals))
        .applyInArrow(extract_slice_text, schema)
    )


def assign_host_slices(
    pages: DataFrame, slice_pages: int, slice_bytes: int
) -> DataFrame:
    """Assign each page to a slice of its host, returning page_id, url, html, `host`, `n_slices` and `slice`.

    The slice is a hash of page_id, url and html together, so a hot key in any one of them does not cause skew.
    Multi-slice hosts also get `host_bytes`, the total size of their HTML.
    """
    df = pages.select(
        "page_id", F.col("url").cast("string"), null_to_empty("html").alias("html")
    )
    df = df.withColumn("host", extract_host(null_to_empty("url")))
    host_bytes = F.sum(F.octet_length("html"))
    n_slices = F.ceil(
        F.greatest(F.count("*") / slice_pages, host_bytes / slice_bytes)
    ).alias("n_slices")
    large_hosts = materialize(
        df.groupBy("host")
        .agg(n_slices, host_bytes.alias("host_bytes"))
        .filter("n_slices > 1")
    )
    df = join_lookup(df, large_hosts, ["host"], "left").withColumn(
        "n_slices", F.coalesce("n_slices", F.lit(1))
    )
    return df.withColumn(
        "slice", F.pmod(F.xxhash64("page_id", "url", "html"), "n_slices")
    )


def _flag_first_occurrences(sliced: DataFrame) -> DataFrame:
    """Add `digest` and `counted`, so duplicate HTML within a host is counted only in the first slice containing it."""
    df = sliced.withColumn("digest", F.unhex(F.md5("html")))
    slice_ranges = df.filter("n_slices > 1").groupBy("host", "digest")
    slice_ranges = slice_ranges.agg(
        F.min("slice").alias("first_slice"), F.max("slice").alias("last_slice")
    )
    duplicates = materialize(
        slice_ranges.filter("first_slice < last_slice").drop("last_slice")
    )
    df = join_lookup(df, duplicates, ["host", "digest"], "left")
    is_counted = F.coalesce("first_slice", "slice") == F.col("slice")
    return df.withColumn("counted", is_counted).drop("first_slice")


def _parse_pages(df: DataFrame) -> DataFrame:
    """Replace the `html` column with `page`, the serialized `Page`."""

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for block in text_blocks(batches):
            encoded = block.dictionary_encode()
            pages = pa.array(
                [parse(html).to_bytes() for html in to_string_list(encoded.dictionary)],
                pa.binary(),
            )
            yield (pages.take(encoded.indices),)

    return with_computed_columns(df, F.col("html"), parse_batches, "page binary").drop(
        "html"
    )


def _group_by_slice(df: DataFrame) -> GroupedData:
    """Group by host and slice, re-aliasing columns to avoid ambiguity when cogrouped DataFrames share lineage."""
    return df.select([F.col(name).alias(name) for name in df.columns]).groupBy(
        "host", "slice"
    )


def _is_whole_host(rows: pa.Table) -> bool:
    return rows["n_slices"][0].as_py() == 1


class _Tokens:
    """Concatenated 64-bit token hashes for a list of pages, and their substrings of `length` tokens."""

    def __init__(self, pages: list[DecompressedPage], length: int):
        streams, page_offsets = [], [0]
        for page_idx, page in enumerate(pages):
            streams += [b"<%d> %b </> " % block for block in page.slots_and_texts()]
            # A unique sentinel stops repeats from crossing page boundaries. Blocks never contain a no-break space.
            streams.append(f"\N{NO-BREAK SPACE}{page_idx} ".encode())
            page_offsets.append(len(streams))
        self.codes, ends = hash_tokens(b"".join(streams))
        self._offsets = ends.searchsorted(sizes_to_offsets(list(map(len, streams))))
        self._page_edges = np.array(page_offsets)
        self._length = length
        self.page_of = np.repeat(
            np.arange(len(pages)), np.diff(self._offsets[self._page_edges])
        )

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of substrings that do not cross a page boundary."""
        size = max(len(self.codes) - self._length, 0)
        hashes = np.zeros(size, np.uint64)
        for step in range(self._length):
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
            hashes += self.codes[step : step + size]
        starts = np.flatnonzero(self.page_of[:size] == self.page_of[self._length :])
        return starts, hashes[starts]

    def block_spreads(self, token_freqs: np.ndarray) -> np.ndarray:
        """Return each block's page frequency, the lower quartile over its tokens, in page order."""
        sizes = np.diff(self._offsets)
        sort_offsets = np.repeat(np.arange(len(sizes)) * (token_freqs.max() + 1), sizes)
        quartiles = (np.sort(token_freqs + sort_offsets) - sort_offsets)[
            self._offsets[:-1] + sizes // 4
        ]
        return np.delete(quartiles, self._page_edges[1:] - 1)


class _Slice:
    """The deduplicated pages of one slice, ordered identically in every pass. A block's spread is its page frequency.

    `shared_prefixes` and the totals arguments are this slice's output from `pooling.find_shared_prefixes` and
    `pooling.aggregate_host_counts`, respectively.
    """

    def __init__(self, rows: pa.Table, thresholds: RepetitionThresholds):
        self._rows, self._rules = rows, thresholds
        digests = rows["digest"].to_numpy()
        _, first_indices, self.page_of_row = np.unique(
            digests, return_index=True, return_inverse=True
        )
        self._inflated = [
            DecompressedPage(compressed)
            for compressed in to_string_list(rows["page"].take(first_indices))
        ]
        self._counted = rows["counted"].to_numpy()[first_indices]
        self._pages = None

    @property
    def pages(self) -> list[Page]:
        if self._pages is None:
            self._pages = [decompressed.page() for decompressed in self._inflated]
        return self._pages

    def tokens(self) -> _Tokens:
        return _Tokens(self._inflated, self._rules.min_tokens)

    def substring_counts(
        self, shared_prefixes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes of candidate repeats and the number of counted pages containing each."""
        tokens = self.tokens()
        length = self._rules.min_tokens
        starts, keys, key_indices = self._possible_repeats(tokens, shared_prefixes)
        key_idx_by_token = np.full(len(tokens.codes), -1)
        key_idx_by_token[starts] = key_indices
        # The suffix array only needs the tokens covered by candidate substrings.
        covered = np.flatnonzero(_max_covering_counts(key_idx_by_token >= 0, length))
        order, ranks = suffix_array(tokens.codes[covered], length)
        is_start = key_idx_by_token[covered[order]] >= 0
        order = covered[order[is_start]]
        ranks = ranks[is_start]
        should_count = self._counted[tokens.page_of[order]] & _is_new_page(
            ranks, tokens.page_of[order]
        )
        return keys, np.bincount(
            key_idx_by_token[order[should_count]], minlength=len(keys)
        )

    def pooled_spreads(
        self, shared_prefixes: pa.Table, substring_totals: pa.Table
    ) -> np.ndarray:
        """Compute each block's host-wide page frequency from counts aggregated across slices."""
        tokens = self.tokens()
        starts, keys, key_indices = self._possible_repeats(tokens, shared_prefixes)
        counts_by_start = np.ones_like(tokens.page_of)
        counts_by_start[starts] = pooling.unpack(self._rows, keys, substring_totals)[
            key_indices, 0
        ]
        return tokens.block_spreads(
            _max_covering_counts(counts_by_start, self._rules.min_tokens)
        )

    def own_spreads(self) -> np.ndarray:
        """Compute each block's page frequency locally, for a single-slice host."""
        tokens = self.tokens()
        return tokens.block_spreads(
            token_page_frequencies(tokens.codes, tokens.page_of, self._rules.min_tokens)
        )

    def by_page(self, page_freqs: np.ndarray) -> list[list[int]]:
        offsets = sizes_to_offsets([len(page.blocks) for page in self.pages])
        return [
            block_freqs.tolist() for block_freqs in np.split(page_freqs, offsets[1:-1])
        ]

    def slot_counts(self, page_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and each slot's page count, block count, repeat count and weight over counted pages."""
        slots = {_ALL_PAGES_FREQUENCY}
        page_counts = Counter()
        block_counts = Counter()
        repeat_counts = Counter()
        slot_weights = Counter()
        for page, block_freqs, is_counted in zip(
            self.pages, self.by_page(page_freqs), self._counted
        ):
            containers = page.holders()
            slots |= (
                page_slots := {
                    _ALL_PAGES_FREQUENCY,
                    *(container.slot for container in containers),
                }
            )
            if is_counted:
                page_counts.update(page_slots)
                for container, freq, weight in zip(
                    containers, block_freqs, _score_blocks(page, block_freqs)
                ):
                    block_counts[container.slot] += 1
                    repeat_counts[container.slot] += (
                        freq > 1 and container.tag not in _HEADINGS
                    )
                    slot_weights[container.slot] += ceil(weight / _WEIGHT_UNIT)
        keys = sorted(slots)
        counts = [
            [
                page_counts[slot],
                block_counts[slot],
                repeat_counts[slot],
                slot_weights[slot],
            ]
            for slot in keys
        ]
        return np.array(keys, np.uint64), np.array(counts, np.int64)

    def host(self, page_freqs: np.ndarray, slot_totals: pa.Table) -> _HostStats:
        """Return host-wide statistics for the slots in this slice."""
        if _is_whole_host(self._rows):
            slots, counts = self.slot_counts(page_freqs)
        else:
            used_slots = {
                container.slot for page in self.pages for container in page.holders()
            }
            slots = np.array(sorted(used_slots | {_ALL_PAGES_FREQUENCY}), np.uint64)
            counts = pooling.unpack(self._rows, slots, slot_totals, n_counts=4)
        page_counts, block_counts, repeat_counts, slot_weights = counts.T
        required_repeats = np.maximum(
            self._rules.min_repeats, self._rules.slot_share * block_counts
        )
        return _HostStats(
            n_pages=page_counts[slots == _ALL_PAGES_FREQUENCY].item(),
            template=set(slots[repeat_counts >= required_repeats].tolist()),
            usual_weight=dict(
                zip(
                    slots.tolist(), (slot_weights * _WEIGHT_UNIT / page_counts).tolist()
                )
            ),
        )

    def _possible_repeats(
        self, tokens: _Tokens, shared_prefixes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find substrings that may occur more than once in the host.

        Returns their start offsets, their distinct hashes, and each occurrence's index into those hashes.
        """
        starts, hashes = tokens.substrings()
        order = np.argsort(hashes)
        first_indices = np.flatnonzero(_is_first(hashes[order]))
        keys = hashes[order[first_indices]]
        counts = np.diff(first_indices, append=len(order))
        is_candidate = pooling.unpack_shared(self._rows, keys, shared_prefixes) | (
            counts > 1
        )
        key_indices, positions = expand_ranges(
            first_indices[is_candidate], counts[is_candidate]
        )
        return starts[order[positions]], keys[is_candidate], key_indices


def hash_tokens(stream: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and end offset of each token. Every token must be followed by exactly one space.

    Tokens of up to 16 bytes are read as two 64-bit integers so that hashing can be vectorized.
    """
    ends = np.flatnonzero(np.frombuffer(stream, np.uint8) == ord(" "))
    sizes = np.diff(ends, prepend=-1) - 1
    starts = ends - sizes
    uint64_view = np.ndarray(len(stream), "<u8", stream + bytes(8), strides=1)
    hashes = _mix_bits(
        uint64_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    )
    hashes += sizes.view(np.uint64)
    over_8_bytes = np.flatnonzero(sizes > 8)
    tails = uint64_view[starts[over_8_bytes] + 8] & _BYTE_PREFIX_MASKS.take(
        sizes[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = _mix_bits(_mix_bits(hashes[over_8_bytes]) ^ tails)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxh3_64_intdigest(stream[start:end]) for start, end in spans), np.uint64
    )
    return hashes, ends


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to 64-bit values in place."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling.

    Returns start offsets in sorted order, with ties broken by position, and ranks that are equal for equal prefixes.
    Deeper sorting is unnecessary, since a longer repeat is a chain of repeats of `depth` tokens.
    """
    ranks = np.unique(tokens, return_inverse=True)[1]
    length = 1
    while length < depth:
        step = min(length, depth - length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
        length = length + step
    sorted_ranks, starts = np.divmod(
        np.sort(ranks * len(ranks) + np.arange(len(ranks))), max(len(ranks), 1)
    )
    return starts, sorted_ranks


def token_page_frequencies(
    tokens: np.ndarray, page_indices: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, for each token, the maximum page frequency of any `min_tokens`-long substring covering it.

    Each page's tokens must be contiguous.
    """
    starts, ranks = suffix_array(tokens, min_tokens)
    counts_by_start = np.empty_like(starts)
    counts_by_start[starts] = np.bincount(
        ranks[_is_new_page(ranks, page_indices[starts])]
    )[ranks]
    return _max_covering_counts(counts_by_start, min_tokens)


def _is_first(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value in a sorted array."""
    return sorted_values != np.concatenate([~sorted_values[:1], sorted_values[:-1]])


def _is_new_page(ranks: np.ndarray, page_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the first sorted suffix for each (prefix rank, page) pair."""
    return (np.diff(ranks, prepend=-1) != 0) | (np.diff(page_indices, prepend=-1) != 0)


def _max_covering_counts(counts_by_start: np.ndarray, min_tokens: int) -> np.ndarray:
    """Return the maximum count among the substrings covering each token, given counts by start offset."""
    max_counts = counts_by_start.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts


def _score_blocks(page: Page, page_freqs: list[int]) -> list[float]:
    """Score each block as article content: one plus its non-link character count, divided by its page frequency."""
    return [
        (1 + len(block.text) * (1 - block.link_share)) / freq
        for block, freq in zip(page.blocks, page_freqs)
    ]


def _extract_page_text(
    page: Page,
    page_freqs: list[int],
    host_stats: _HostStats,
    thresholds: RepetitionThresholds,
) -> tuple[str, int]:
    blocks, containers, weights, (n_pages, template_slots, mean_weights) = (
        page.blocks,
        page.holders(),
        _score_blocks(page, page_freqs),
        host_stats,
    )
    is_boilerplate_element = _flag_boilerplate_elements(page, weights, page_freqs)
    candidates = [
        i for i, block in enumerate(blocks) if not is_boilerplate_element[block.element]
    ]
    if not candidates:
        return "", 0

    def count_chars(block_indices: Iterable[int]) -> int:
        return sum(len(blocks[i].text) for i in block_indices)

    # Duplicate articles also repeat the main block, so boilerplate must be in another slot or on more pages.
    paragraphs = [
        i for i in candidates if containers[i].tag not in _HEADINGS
    ] or candidates
    main_idx = max(
        paragraphs, key=lambda i: (containers[i].slot not in template_slots, weights[i])
    )
    freq_threshold = max(page_freqs[main_idx] + 1, thresholds.page_share * n_pages)
    template_blocks = {
        i
        for i, container in enumerate(containers)
        if container.slot in template_slots
        and container.slot != containers[main_idx].slot
    }
    boilerplate = template_blocks | {
        i for i, freq in enumerate(page_freqs) if freq >= freq_threshold
    }

    # Scale each slot to its host-wide mean weight, so short articles are located in the same slots as long ones.
    slot_weights = Counter()
    for container, weight in zip(containers, weights):
        slot_weights[container.slot] += weight
    scaled_weights = [
        weight * mean_weights[container.slot] / slot_weights[container.slot]
        for container, weight in zip(containers, weights)
    ]
    article_idx = _find_article_element(
        page, {i: scaled_weights[i] for i in candidates if i not in boilerplate}
    )
    in_article = _propagate_to_descendants(
        page, [position == article_idx for position in range(len(page.elements))]
    )
    article_blocks = [i for i in candidates if in_article[blocks[i].element]]
    is_explicit_article = page.elements[article_idx].kind is ElementKind.ARTICLE
    if is_explicit_article or not all(in_article[block.element] for block in blocks):
        # The article has a dedicated element, so treat text shared with only some other pages as quotation.
        strict_threshold = max(
            freq_threshold,
            thresholds.page_share_in_article * n_pages,
            thresholds.min_repeats,
        )
        sitewide_blocks = {
            i for i in article_blocks if page_freqs[i] >= strict_threshold
        } - template_blocks
        template_notices = {
            i for i in template_blocks if page_freqs[i] > page_freqs[main_idx]
        }
        boilerplate = (
            (boilerplate - set(article_blocks))
            | template_notices
            | (
                sitewide_blocks
                if 2 * count_chars(sitewide_blocks) < count_chars(article_blocks)
                else set()
            )
        )

    link_lists = {
        i
        for i in article_blocks
        if blocks[i].link_share >= _LINK_DENSITY_THRESHOLD and containers[i].tag != "h1"
    }
    excluded_blocks = boilerplate if is_explicit_article else boilerplate | link_lists
    return " ".join(
        blocks[i].text for i in article_blocks if i not in excluded_blocks
    ), count_chars(boilerplate)


def _flag_boilerplate_elements(
    page: Page, weights: list[float], page_freqs: list[int]
) -> list[bool]:
    """Flag elements that markup identifies as non-article content, along with their descendants."""
    min_freq = min(page_freqs, default=1)
    page_headlines = {
        i: 1 for i in _find_headline_blocks(page) if page_freqs[i] == min_freq
    }
    subtree_weights = _subtree_sums(page, dict(enumerate(weights)))
    headline_counts = _subtree_sums(page, page_headlines)
    in_content = _propagate_to_descendants(
        page,
        [
            element.kind in (ElementKind.ARTICLE, ElementKind.MAIN)
            for element in page.elements
        ],
    )
    flags = []
    for position, element in enumerate(page.elements):
        wraps_article = headline_counts[position] and (
            element.tag == "article"
            or subtree_weights[position] > subtree_weights[0] / 2
        )
        is_likely_boilerplate = element.kind is ElementKind.SUSPECT or (
            element.kind is ElementKind.HEADER and not in_content[position]
        )
        flags.append(
            element.kind is ElementKind.FURNITURE
            or (is_likely_boilerplate and not wraps_article)
        )
    return _propagate_to_descendants(page, flags)


def _find_article_element(page: Page, weights: dict[int, float]) -> int:
    """Return the index of the element containing the article, given the weights of the candidate blocks."""
    subtree_weights = _subtree_sums(page, weights)
    n_blocks = _subtree_sums(page, dict.fromkeys(weights, 1))
    headlines = [i for i in _find_headline_blocks(page) if i in weights]
    headline_counts = _subtree_sums(page, dict.fromkeys(headlines, 1))
    explicit_articles = [
        position
        for position, element in enumerate(page.elements)
        if element.kind is ElementKind.ARTICLE
        and (
            headline_counts[position]
            or subtree_weights[position] > _WEIGHT_WITH_HEADLINE * subtree_weights[0]
        )
    ]
    if explicit_articles:
        return max(
            explicit_articles,
            key=lambda position: (
                headline_counts[position] > 0,
                subtree_weights[position],
            ),
        )
    position = page.blocks[max(headlines or weights, key=weights.get)].element
    min_weight = subtree_weights[0] * (
        _WEIGHT_WITH_HEADLINE if headlines else _WEIGHT_WITHOUT_HEADLINE
    )
    while position and page.elements[position].kind is not ElementKind.MAIN:
        if subtree_weights[position] >= min_weight and n_blocks[position] > 1:
            break
        position = page.elements[position].parent
    return position


def _find_headline_blocks(page: Page) -> list[int]:
    return [i for i, container in enumerate(page.holders()) if container.tag == "h1"]


def _subtree_sums(page: Page, block_values: dict[int, float]) -> list[float]:
    """Sum the block values in each element's subtree."""
    totals = [0.0] * len(page.elements)
    for block_idx, value in block_values.items():
        totals[page.blocks[block_idx].element] += value
    for position in range(len(totals) - 1, 0, -1):
        totals[page.elements[position].parent] += totals[position]
    return totals


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate each set flag to the element's descendants in place, and return `flags`."""
    for position, element in enumerate(page.elements):
        flags[position] = flags[position] or flags[element.parent]
    return flags
