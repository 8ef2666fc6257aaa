"""Group near-duplicate documents by SimHash.

Texts are read once, and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated first, so a group
of exact duplicates costs one row. The bits are split into `max_distance + 2` bands; near-duplicate fingerprints match
on at least two, and so share the bucket for that pair of bands (Manku, Jain and Das Sarma, 2007). A very large bucket
is split again by `max_distance + 1` stripes of bits, of which near duplicates match on at least one. A bucket that is
still oversized is split into tiles of bounded size that cover every pair of its members. Tasks use bit-sliced
comparisons and emit only a spanning forest.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.cluster import materialize
from flagfall.llm.bit_slices import find_component_roots
from flagfall.llm.blocks import (
    expand_ranges,
    sizes_to_offsets,
    to_string_list,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.components import connected_components
from flagfall.llm.joins import join_skewed
from flagfall.llm.selection import select_one_per_key, exclude_by_key
from flagfall.llm.text import null_to_empty

SEED = 42

_HASH_BLOCK_BYTES = 1 << 19
_MAX_BUCKET_SPLITS = 2
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id and `fingerprint`, a long in which a bit is set if it is set in over half of the shingle hashes.

    Shingles are taken from the full ASCII-lowercased text, duplicates included, and hashed by XXH64 with seed 42.
    A text shorter than `shingle_words` words is one shingle. A null, empty or blank text has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_blocks(batches, _HASH_BLOCK_BYTES):
            hashes = [
                _shingle_hashes(text, shingle_words) for text in to_string_list(texts)
            ]
            yield (
                _majority_bits(
                    np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)
                ),
            )

    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    return with_computed_columns(
        texts, F.col("text"), fingerprint_batches, "fingerprint long"
    ).drop("text")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 8192,
) -> DataFrame:
    """Return doc_id, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest doc_id in the
    connected component. `tile_size`, the number of fingerprints a task compares pairwise, does not affect recall.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row
    with a null doc_id is matched too, but `component_id` is null only if all ids in the component are. Other columns
    are ignored; empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    doc_roots = join_skewed(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = doc_roots.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    labeled = join_skewed(
        doc_roots, materialize(groups.filter("members > 1").drop("members")), "root"
    )
    return labeled.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row of each group of `near_duplicate_groups`, with all its columns.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by a hash of the text, and any
    remaining ties arbitrarily.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    groups = near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = exclude_by_key(docs, row_key, duplicate_keys.select("doc_id"))
    tied_keys = duplicate_keys.filter("stays").select("doc_id")
    return (
        unique_docs
        if tied_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, row_key, tied_keys))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 8192
) -> DataFrame:
    """Return `fingerprint` edges (a, b) with the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance <= 62 or tile_size < 2:
        raise ValueError("Need 0 <= max_distance <= 62 and tile_size >= 2.")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = _band_pair_masks(max_distance)
    entries = _split_buckets(distinct.withColumn("bucket", F.lit(0)), masks)
    split_masks = [
        _stripe_masks(max_distance, rotation) for rotation in range(_MAX_BUCKET_SPLITS)
    ]
    tiled, n_copies = _assign_tiles(entries, split_masks, tile_size)

    def find_batch_edges(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("tile", "ascending"), ("fingerprint", "ascending")])
        values = batch["fingerprint"].to_numpy()
        tiles = batch["tile"].to_numpy()
        roots = values[
            find_component_roots(
                values.view(np.uint64),
                np.searchsorted(tiles, tiles, "right"),
                max_distance,
            )
        ]
        return pa.table({"a": roots[roots != values], "b": values[roots != values]})

    # Most tiles are tiny, so they are processed in batches of about `tile_size` rows.
    n_batches = (distinct.count() * len(masks) + n_copies) // tile_size + 1
    batches = tiled.withColumn("batch", F.pmod("tile", F.lit(n_batches))).groupBy(
        "batch"
    )
    return batches.applyInArrow(find_batch_edges, "a long, b long")


def _split_buckets(entries: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Replicate each entry (fingerprint, bucket) once per mask, into a sub-bucket keyed by the masked bits."""
    buckets = (
        F.xxhash64("bucket", F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in masks
    )
    return entries.select("fingerprint", F.explode(F.array(*buckets)).alias("bucket"))


def _assign_tiles(
    entries: DataFrame, split_masks: Sequence[Sequence[int]], tile_size: int
) -> tuple[DataFrame, int]:
    """Assign entries to tiles. Returns rows (fingerprint, tile) and the number of rows added by replication.

    Tiling copies an entry once per chunk of its bucket, and splitting once per mask, so large buckets are split first.
    """
    size, chunks = F.col("count"), F.col("chunks")
    oversized = entries.groupBy("bucket").count().filter(size > tile_size)
    oversized = materialize(
        oversized.withColumn("chunks", F.ceil(2 * size / tile_size))
    )
    masks = split_masks[0] if split_masks else ()
    should_split = F.zeroifnull(chunks) > 2 * len(masks) if masks else F.lit(False)
    split_rows = F.when(should_split, size)
    tile_copies = F.when(~should_split, size * (chunks - 2))
    n_split, n_copies = oversized.agg(
        F.zeroifnull(F.sum(split_rows)), F.zeroifnull(F.sum(tile_copies))
    ).first()

    entries = join_skewed(entries, oversized.drop("count"), "bucket")
    tiled = entries.filter(~should_split).select(
        "fingerprint", F.explode(_tile_ids()).alias("tile")
    )
    if not n_split:
        return tiled, n_copies
    child_tiles, n_child_copies = _assign_tiles(
        materialize(_split_buckets(entries.filter(should_split), masks)),
        split_masks[1:],
        tile_size,
    )
    return (
        tiled.union(child_tiles),
        n_copies + n_split * (len(masks) - 1) + n_child_copies,
    )


def _tile_ids() -> Column:
    """Return an entry's tile ids: its bucket or, if that is oversized, one per pair of its chunk with another."""
    chunk = F.pmod(F.xxhash64("fingerprint"), "chunks")
    other_chunks = F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), chunk)
    pair_ids = F.transform(
        other_chunks,
        lambda other: F.xxhash64(
            "bucket", F.least(chunk, other), F.greatest(chunk, other)
        ),
    )
    return F.when(F.isnull("chunks"), F.array("bucket")).otherwise(pair_ids)


def _band_pair_masks(max_distance: int) -> list[int]:
    """Return the bitmask of every pair of bands, as signed longs."""
    boundaries = [64 * band // (max_distance + 2) for band in range(max_distance + 3)]
    bands = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return _to_signed_longs([a | b for a, b in combinations(bands, 2)])


def _stripe_masks(max_distance: int, rotation: int) -> list[int]:
    """Assign bits round-robin to `max_distance + 1` masks. Each spans all bands and the next rotation's stripes."""
    n_stripes = max_distance + 1
    stripes = [0] * n_stripes
    for bit in range(64):
        stripes[(bit + rotation * (bit // n_stripes)) % n_stripes] |= 1 << bit
    return _to_signed_longs(stripes)


def _to_signed_longs(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash every shingle of `shingle_words` words. On UTF-8 bytes, `lower` and `split` only affect ASCII."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each segment of hashes. Eight bits are counted at once, one per byte lane."""
    # A byte counter overflows past 255, so longer segments are summed in chunks.
    segment, chunk = expand_ranges(np.zeros_like(sizes), -(-sizes // 255))
    starts = sizes_to_offsets(sizes)[segment] + 255 * chunk
    packed = [
        np.add.reduceat(hashes >> shift & _LOWEST_BIT_OF_EACH_BYTE, starts)
        for shift in range(8)
    ]
    counts = np.stack(
        [sums.astype("<u8").view(np.uint8) for sums in packed], axis=1
    ).reshape(-1, 64)
    votes = np.zeros((len(sizes), 64), np.int64)
    votes[sizes > 0] = np.add.reduceat(
        counts, np.flatnonzero(chunk == 0), dtype=np.int64
    )
    return (
        np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
