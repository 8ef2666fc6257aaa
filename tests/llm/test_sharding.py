"""Test that shards are balanced, co-locate identical texts, and have contiguous slot numbers."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from flagfall.llm import queries
from flagfall.llm.sharding import assign_shards, karmarkar_karp, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)


def check_shard_loads(assignments, rows, n_shards):
    """Assert the sharding invariants and return the shard sizes in bytes, in ascending order."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded_rows
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = [0] * n_shards
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads)


def test_karmarkar_karp_matches_hand_computed_examples():
    # Differencing steps: 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2. Largest-first greedy gives an imbalance of 4.
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(karmarkar_karp(sizes, [0, 0]), sizes)) == [14, 16]
    assert karmarkar_karp([5, 3], [0, 5, 2]) == [0, 2]
    assert karmarkar_karp([], [0, 0]) == [] and karmarkar_karp([1, 1], [0]) == [0, 0]


def test_karmarkar_karp_balances_better_than_greedy():
    rng = random.Random(9)
    sizes = [rng.randrange(10**5, 10**6) for _ in range(500)]
    greedy_loads = np.zeros(6)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(karmarkar_karp(sizes, [0] * 6), sizes))
        < np.ptp(greedy_loads) / 10
    )


def test_cells_compensate_for_skewed_groups(spark):
    rng = random.Random(10)
    short_texts = [f"{n}" + "x" * rng.randrange(300) for n in range(1000)]
    rows = list(enumerate(short_texts + ["copy" * 5] * 500 + ["y" * 30_000]))
    assignments = assign_shards(
        make_documents(spark, rows), 4, cell_groups=100
    ).collect()
    loads = check_shard_loads(assignments, rows, 4)
    assert loads[-1] < 1.005 * loads[0]
    assert sorted(
        assign_shards(
            make_documents(spark, rows[::-1]).repartition(3), 4, 100
        ).collect()
    ) == sorted(assignments)


def test_assign_shards_handles_edge_case_rows_and_oversized_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (1, "b"),
        *[(99, "z" * 100_000)] * 3,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "shard", "slot", "group", "salt"
    )
    assert (
        check_shard_loads(assign_shards(docs, 24).collect(), rows, 24)[-1]
        == 3 * 100_008
    )
    assert assign_shards(docs.limit(0), 24).collect() == []


def test_write_shards_writes_every_row_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a"), (1, "b")]
    write_shards(make_documents(spark, rows), 2, str(tmp_path / "out"))
    shards = [pq.read_table(tmp_path / f"out/shard={n}").to_pylist() for n in range(2)]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert Counter(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == Counter(rows)


def test_shard_assignments_query_is_complete_and_balanced(spark, medium_dir):
    assignments = queries.shard_assignments(spark, medium_dir).collect()
    loads = check_shard_loads(
        assignments,
        [
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(medium_dir, "documents")
        ],
        24,
    )
    assert loads[-1] < 1.001 * loads[0]
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
