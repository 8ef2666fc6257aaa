"""Test SimHash fingerprints, near-duplicate edges and groups against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flagfall import cluster
from flagfall.cluster import create_local_df
from flagfall.llm import queries
from flagfall.llm.bit_slices import find_pairs_within_radius
from flagfall.llm.components import connected_components
from flagfall.llm.simhash import (
    _stripe_masks,
    _assign_tiles,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)


def reference_simhash(text):
    tokens = words(text, lower=True)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in sorted(
            reference_components(fingerprints, edges).items()
        )
    ]


def random_nearby_fingerprints(count, seed):
    """Generate fingerprints by repeatedly flipping up to five bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_pairs_within_radius_match_brute_force_per_group(radius):
    fingerprints = random_nearby_fingerprints(400, radius)
    group_sizes = [1, 63, 64, 2, 129, 1, 140]
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    actual = [
        pair
        for left, right in find_pairs_within_radius(fingerprints, group_ends, radius)
        for pair in zip(left, right)
    ]
    pairs = ((i, j) for i in range(400) for j in range(i + 1, group_ends[i]))
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("tile_size", [8192, 16])
def test_skewed_buckets_preserve_connected_components(spark, tile_size):
    fingerprints = random_nearby_fingerprints(400, 7).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        tile_size=tile_size,
    ).collect()
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_oversized_bucket_is_split_to_avoid_all_pairs_comparison(spark):
    rng = random.Random(3)
    originals = [rng.getrandbits(38) for _ in range(1500)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(38), 3)))
        for value in originals
    ]
    entries_df = create_local_df(
        spark,
        [(value, 0) for pair in pairs for value in pair],
        "fingerprint long, bucket long",
    )
    tiled_df, n_copies = _assign_tiles(
        entries_df, [_stripe_masks(3, 0), _stripe_masks(3, 1)], tile_size=32
    )

    rows = tiled_df.collect()
    tiles_by_fingerprint = defaultdict(set)
    for value, tile in rows:
        tiles_by_fingerprint[value].add(tile)
    # Tiling without splitting the bucket would replicate each of the 3,000 entries 187 times.
    assert len(rows) == 3000 + n_copies == 4 * 3000
    assert all(tiles_by_fingerprint[a] & tiles_by_fingerprint[b] for a, b in pairs)


@pytest.mark.parametrize("radius", [0, 3, 9, 62])
@pytest.mark.parametrize("slant", [0, 1])
def test_stripe_masks_partition_all_64_bits(radius, slant):
    masks = [mask % 2**64 for mask in _stripe_masks(radius, slant)]
    assert len(masks) == radius + 1 and all(masks)
    assert sum(masks) == 2**64 - 1 and sum(map(int.bit_count, masks)) == 64


def test_long_chain_and_star_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    roots = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert len(roots) == 363 and len(set(roots.values())) == 3
    assert reference_components(roots, roots.items()) == reference_components(
        roots, edges[:-1]
    )


def test_near_duplicate_groups_match_reference_on_edge_case_texts(spark):
    long_text = random_text(8, 20_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        long_text.upper() + " coda",
        "same " * 700,
        "a tie of two",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "hashes", "root", "component_id"
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual) == expected_groups(dict(enumerate(texts)))


def test_drop_near_duplicates_keeps_one_row_per_group_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    a, b, c, d = (random_text(seed) for seed in range(4))
    expected = [(1, a.upper()), (3, b), (None, c), (2, d), (4, None)]
    docs = make_documents(spark, [(2, a), (None, a), (3, b), (None, c), *expected])
    assert collect_rows(drop_near_duplicates(docs)) == dict.fromkeys(expected, 1)
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_simhash_groups_query_matches_reference_for_every_document(spark, medium_dir):
    expected = expected_groups(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")}
    )
    actual = sorted(queries.simhash_groups(spark, medium_dir).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
