"""Assign documents to size-balanced shards with Karmarkar-Karp differencing, co-locating identical texts.

Groups of identical texts are hash-partitioned into cells of bounded size, and each task partitions one cell. A group
too large to be balanced within its cell is heavy. Heavy groups are assigned first, recursively, and every cell then
starts from a proportional share of their loads, so the cells jointly offset the imbalance. Only ids, sizes and hashes
are shuffled.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import broadcast_if_small, materialize, union_all
from flagfall.llm.text import null_to_empty

RECORD_OVERHEAD_BYTES = 8

# A group is heavy if it exceeds 1 / _HEAVY_FRACTION of the average bytes per shard in a cell.
_HEAVY_FRACTION = 4


def assign_shards(docs: DataFrame, n_shards: int, cell_groups: int = 4096) -> DataFrame:
    """Return doc_id, `size`, `text_crc32`, `shard` and `slot` for each row of `docs` (doc_id, text).

    `size` is the text's UTF-8 byte length plus 8. Identical texts get consecutive slots in the same shard; slots are
    contiguous from 0. A group larger than the average shard is not split, and the rest is balanced across the other
    shards. A task partitions about `cell_groups` groups at a time (at least 16 per shard).

    A null text is treated as empty, with checksum 0. Null ids, duplicate ids and duplicate rows each get their own
    slot. Ties are broken by hashes of the data, so the result doesn't depend on how the input is partitioned. With
    fewer groups than shards, some shards stay empty. Other columns are ignored; empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("Need at least one shard.")
    text_bytes = null_to_empty("text").cast("binary")
    size = F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES
    rows = materialize(
        docs.select(
            "doc_id",
            size.alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.xxhash64(text_bytes).alias("group"),
        )
    )
    # Salt against skew. About sqrt(n) salts keep both the rows per slice (group, salt) and the slices per group small.
    rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(isqrt(rows.count()) + 1))
    )
    slices = materialize(
        rows.groupBy("group", "salt").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    groups = materialize(
        slices.groupBy("group").agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
        )
    )
    assignments = union_all(
        _assign_groups_to_shards(
            groups, n_shards, max(cell_groups, 4 * _HEAVY_FRACTION * n_shards), tier=0
        )
    )

    # A slot is the sum of four offsets: cell in shard, group in cell, slice in group, and row in slice.
    cells = assignments.groupBy("shard", "tier", "cell").agg(
        F.sum("rows").alias("rows")
    )
    cells = materialize(
        _with_row_offsets(cells, ["shard"], ["tier", "cell"], "cell_start")
    )
    group_starts = assignments.join(
        broadcast_if_small(cells), ["shard", "tier", "cell"]
    ).select(
        "group",
        "shard",
        (F.col("cell_start") + F.col("group_start")).alias("group_start"),
    )
    slice_starts = _with_row_offsets(slices, ["group"], ["salt"], "slice_start").join(
        group_starts, "group"
    )
    row_offset = (
        F.row_number().over(
            Window.partitionBy("group", "salt").orderBy("doc_id", "text_crc32")
        )
        - 1
    )
    slot = (F.col("group_start") + F.col("slice_start") + row_offset).alias("slot")
    return rows.join(slice_starts, ["group", "salt"]).select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write doc_id, text and slot as Parquet to the new directory `path`, partitioned by shard (`shard=N`).

    Rows are range-partitioned by shard and slot, so many tasks can write one shard, and its file names sort in slot
    order.
    """
    join_key = F.struct("doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"))
    assignments = assign_shards(docs.select(join_key.alias("doc_id"), "text"), n_shards)
    assignments = assignments.select(F.col("doc_id").alias("key"), "shard", "slot")
    texts = docs.select(join_key.alias("key"), "doc_id", "text").dropDuplicates(["key"])
    sorted_docs = assignments.join(texts, "key").drop("key").orderBy("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def karmarkar_karp(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the index of the subset assigned to each item, given the subsets' initial `loads`.

    Every item starts as its own partial partition, and the loads form one more. The two with the largest spread are
    merged in opposite order, the largest subset of one with the smallest of the other, until one is left.
    """
    n_subsets = len(loads)
    # Nodes 0 to n_subsets - 1 are the initial loads and the rest are items. A subset's root is its lowest node.
    parents = list(range(n_subsets + len(sizes)))

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple:
        """Build the heap entry for a partial partition, which lists only the subsets in use, largest first."""
        subsets.sort(reverse=True)
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == n_subsets else 0)
        return -spread, subsets[0][1], subsets

    heap = [
        make_heap_entry([(size, node)]) for node, size in enumerate(sizes, n_subsets)
    ]
    heap.append(make_heap_entry([(load, node) for node, load in enumerate(loads)]))
    heapify(heap)
    while len(heap) > 1:
        left, right = heappop(heap)[2], heappop(heap)[2]
        overlap = max(len(left) + len(right) - n_subsets, 0)
        for i in range(len(left) - overlap, len(left)):
            (load, node), (other_load, other_node) = left[i], right.pop()
            parents[max(node, other_node)] = min(node, other_node)
            left[i] = load + other_load, min(node, other_node)
        heappush(heap, make_heap_entry(left + right))
    for node, parent in enumerate(parents):
        parents[node] = parents[parent]
    return parents[n_subsets:]


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, cell_groups: int, tier: int
) -> list[DataFrame]:
    """Assign each group a shard. Returns one DataFrame per tier, each at most about a quarter of the previous one."""
    n_groups, total_bytes = groups.agg(F.count("*"), F.sum("bytes")).first()
    n_cells = n_groups // cell_groups + 1
    loads, heavy_tiers = [0.0] * n_shards, []
    if n_cells > 1:
        is_heavy = F.col("bytes") > total_bytes / (n_cells * n_shards * _HEAVY_FRACTION)
        heavy_tiers = _assign_groups_to_shards(
            groups.filter(is_heavy), n_shards, cell_groups, tier + 1
        )
        for shard, load in (
            union_all(heavy_tiers).groupBy("shard").sum("bytes").collect()
        ):
            loads[shard] = load
        groups = groups.filter(~is_heavy)
    light_bytes = (total_bytes or 0) - sum(loads)

    def partition_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("group")
        sizes = cell["bytes"].to_numpy()
        row_counts = cell["rows"].to_numpy()
        # Rotate the shard ids per cell so that tie-breaking doesn't always put the remainder on the same shards.
        subset_to_shard = np.roll(
            np.arange(n_shards, dtype=np.int32), cell["cell"][0].as_py()
        )
        initial_loads = np.take(loads, subset_to_shard) * (sizes.sum() / light_bytes)
        shards = subset_to_shard[karmarkar_karp(sizes.tolist(), initial_loads.tolist())]
        order = np.argsort(shards, kind="stable")
        shards = shards[order]
        offsets = np.cumsum(row_counts[order]) - row_counts[order]
        starts = offsets - offsets[np.searchsorted(shards, shards)]
        return (
            cell.take(order)
            .append_column("shard", [shards])
            .append_column("group_start", [starts])
        )

    cells = groups.select(
        "group", "bytes", "rows", F.pmod("group", F.lit(n_cells)).alias("cell")
    ).groupBy("cell")
    assignments = cells.applyInArrow(
        partition_cell,
        "group long, bytes long, rows long, cell long, shard int, group_start long",
    )
    return [*heavy_tiers, materialize(assignments.withColumn("tier", F.lit(tier)))]


def _with_row_offsets(
    df: DataFrame, partition_cols: list[str], order_cols: list[str], output_col: str
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.select(
        *partition_cols,
        *order_cols,
        (F.sum("rows").over(window) - F.col("rows")).alias(output_col)
    )
