"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into blocks of 64: word `planes[b, block]` holds bit b of each, one per lane. A few bitwise
operations then add two bit positions to 64 distance counters. A lane is deactivated when its distance exceeds the
radius, and a block is pruned once it has no active lanes.
"""

from collections.abc import Iterator

import numpy as np

from flagfall.llm.blocks import slice_by_size, expand_ranges

LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14


def find_component_roots(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Two fingerprints are connected if they are in the same group and differ in at most `radius` bits.
    Groups are contiguous, and `group_ends[i]` is the exclusive end index of the group containing fingerprint i.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(fingerprints, group_ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j in the same group whose fingerprints differ in at most `radius` bits."""
    planes = _bit_planes(fingerprints)
    next_idx = np.arange(1, len(fingerprints) + 1)
    first_block = next_idx // LANES
    n_blocks = np.where(
        next_idx < group_ends, (group_ends - 1) // LANES - first_block + 1, 0
    )
    for batch in slice_by_size(n_blocks, _BLOCKS_PER_BATCH):
        query, block = expand_ranges(first_block[batch], n_blocks[batch])
        query += batch.start
        lanes = _lane_masks_from(query + 1 - block * LANES) & ~_lane_masks_from(
            group_ends[query] - block * LANES
        )
        query, block, lanes = _compare_to_blocks(
            fingerprints, planes, query, block, lanes, radius
        )
        pair, lane = np.nonzero(_unpack_bits(lanes))
        yield query[pair], block[pair] * LANES + lane


def _compare_to_blocks(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each query with one block, and return the pairs with a match within `radius` and their lane masks."""
    # Initialize the counters so that mismatch number `radius` + 1 overflows the most significant bit.
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counter = [
        np.full_like(active, _ALL_LANES_MASK if initial_count >> digit & 1 else 0)
        for digit in range(n_digits)
    ]
    for byte in range(8):
        values = fingerprints[query]
        for bit in range(8 * byte, 8 * byte + 8, 2):
            low, high = (
                planes[b].take(block) ^ -(values >> b & 1) for b in (bit, bit + 1)
            )
            # A carry-save adder sums both planes and the lowest counter bit, producing a single carry.
            half_sum = low ^ high
            counter[0], carry = counter[0] ^ half_sum, (low & high) | (
                half_sum & counter[0]
            )
            for digit in range(1, n_digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            active = active & ~carry
        keep = np.flatnonzero(active)
        query, block, active, counter = (
            query[keep],
            block[keep],
            active[keep],
            [digit[keep] for digit in counter],
        )
        if not len(keep):
            break
    return query, block, active


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)]
    )
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_masks_from(start: np.ndarray) -> np.ndarray:
    """Return bitmasks selecting all lanes at or after `start`."""
    return np.where(
        start < LANES,
        _ALL_LANES_MASK << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )
