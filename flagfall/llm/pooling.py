"""Aggregate counts by key across all slices of a host, and return to each slice the totals for its own keys.

A host's keys are partitioned into buckets. The bucket count scales with the slice count, so no task aggregates an
entire large host. Each slice sends one packed row per bucket, and the totals come back in the same order, without keys.

When most keys are unique, a prefix filter runs first (Sanders, Schlag and Müller, 2013). Equal keys have equal
leading bits, so a key with a unique prefix can skip aggregation. Prefix collisions are resolved later on the full key.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.blocks import sizes_to_offsets, to_string_list

MESSAGE_SCHEMA = "host string, slice long, bucket long, keys binary, counts binary"
EMPTY_MESSAGES = pa.schema(
    {
        "host": pa.string(),
        "slice": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
).empty_table()

_REPLY_SCHEMA = "host string, slice long, bucket long, answer binary"
_SLICES_PER_BUCKET = 4
# Header fields: the number of encoded values and the Rice parameter (low bits per value).
_HEADER_FORMAT = "<IB"


def pack_key_prefixes(host_slice: pa.Table, keys: np.ndarray, n_cells: int) -> pa.Table:
    """Build messages for `find_shared_prefixes`, quantizing sorted uint64 keys to `n_cells` values over all buckets."""
    cell_width = np.uint64(min(2**64 * _n_buckets(host_slice) // n_cells + 1, 2**63))
    groups = _group_by_bucket(host_slice, keys).items()
    return _build_messages(
        host_slice,
        (
            (bucket, _encode_sorted(keys[idx] // cell_width), None)
            for bucket, idx in groups
        ),
    )


def find_shared_prefixes(messages: DataFrame) -> DataFrame:
    """Return one response per message, with the indices of its prefixes that occur more than once in the host."""

    def find_shared(bucket: pa.Table) -> pa.Table:
        parts = [_decode_sorted(packed) for packed in to_string_list(bucket["keys"])]
        prefixes = np.concatenate(parts)
        order = np.argsort(prefixes)
        is_shared = np.zeros(len(prefixes), bool)
        ties = np.flatnonzero(np.diff(prefixes[order]) == 0)
        is_shared[order[ties]] = is_shared[order[ties + 1]] = True
        return _build_responses(
            bucket,
            (
                _encode_sorted(np.flatnonzero(part))
                for part in _split_like(is_shared, parts)
            ),
        )

    return messages.groupBy("host", "bucket").applyInArrow(find_shared, _REPLY_SCHEMA)


def unpack_shared(
    host_slice: pa.Table, keys: np.ndarray, responses: pa.Table
) -> np.ndarray:
    """Flag the keys passed to `pack_key_prefixes` that may occur in another slice. There are no false negatives."""
    groups = _group_by_bucket(host_slice, keys)
    is_shared = np.zeros(len(keys), bool)
    for bucket, payload in _responses_by_bucket(responses).items():
        is_shared[groups[bucket][_decode_sorted(payload)]] = True
    return is_shared


def pack_key_counts(
    host_slice: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build messages for a slice (host, slice, n_slices). Each sorted uint64 key has a count or a row of counts."""
    local_keys = keys // _n_buckets(host_slice)
    groups = _group_by_bucket(host_slice, keys).items()
    return _build_messages(
        host_slice,
        (
            (bucket, _encode_sorted(local_keys[idx]), encode(counts[idx]))
            for bucket, idx in groups
        ),
    )


def pack_passthrough(host_slice: pa.Table, values: np.ndarray) -> pa.Table:
    """Build a message, in its own bucket, that `aggregate_host_counts` returns unchanged to avoid recomputation."""
    return _build_messages(
        host_slice, [(_local_bucket_id(host_slice), None, encode(values))]
    )


def aggregate_host_counts(messages: DataFrame) -> DataFrame:
    """Return one response per message: host, slice, bucket, and the host-level totals for its keys in `answer`."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        if bucket["keys"].null_count:
            return _build_responses(bucket, to_string_list(bucket["counts"]))
        parts = [_decode_sorted(packed) for packed in to_string_list(bucket["keys"])]
        keys, key_idx = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.concatenate(
            [decode(packed) for packed in to_string_list(bucket["counts"])]
        ).reshape(len(key_idx), -1)
        totals = np.zeros((len(keys), counts.shape[1]), counts.dtype)
        np.add.at(totals, key_idx, counts)
        return _build_responses(
            bucket, (encode(totals[idx]) for idx in _split_like(key_idx, parts))
        )

    return messages.groupBy("host", "bucket").applyInArrow(sum_counts, _REPLY_SCHEMA)


def unpack(
    host_slice: pa.Table, keys: np.ndarray, responses: pa.Table, n_counts: int = 1
) -> np.ndarray:
    """Return a row of `n_counts` totals for each key that the slice passed to `pack_key_counts`."""
    payloads = _responses_by_bucket(responses)
    totals = np.empty((len(keys), n_counts), np.int64)
    for bucket, idx in _group_by_bucket(host_slice, keys).items():
        totals[idx] = decode(payloads[bucket]).reshape(len(idx), n_counts)
    return totals


def unpack_passthrough(host_slice: pa.Table, responses: pa.Table) -> np.ndarray:
    return decode(_responses_by_bucket(responses)[_local_bucket_id(host_slice)])


def encode(values: np.ndarray) -> bytes:
    """Rice-encode unsigned integers: raw low bits, then quotients in unary. Shuffles compress the raw values poorly."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    width = (int(values.mean()) // 2).bit_length() if len(values) else 0
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    ends = sizes_to_offsets((values >> width) + 1)
    high = np.zeros(ends[-1], np.uint8)
    high[ends[1:] - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), width)
        + np.packbits(np.concatenate([low.ravel(), high])).tobytes()
    )


def decode(packed: bytes) -> np.ndarray:
    size, width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_dtype = np.min_scalar_type(2**width - 1).newbyteorder("<")
    low = np.zeros((size, 8 * low_dtype.itemsize), np.uint8)
    low[:, :width] = bits[: size * width].reshape(size, width)
    high = np.diff(np.flatnonzero(bits[size * width :].view(bool)), prepend=-1) - 1
    return high.astype(np.uint64) << width | np.packbits(low, bitorder="little").view(
        low_dtype
    )


def _encode_sorted(values: np.ndarray) -> bytes:
    return encode(np.diff(values, prepend=values.dtype.type(0)))


def _decode_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(decode(packed))


def _n_buckets(host_slice: pa.Table) -> int:
    return -(-host_slice["n_slices"][0].as_py() // _SLICES_PER_BUCKET)


def _local_bucket_id(host_slice: pa.Table) -> int:
    return -1 - host_slice["slice"][0].as_py()


def _group_by_bucket(host_slice: pa.Table, keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each non-empty bucket to the indices of its keys."""
    n_buckets = _n_buckets(host_slice)
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    groups = np.split(
        np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets))
    )
    return {bucket: idx for bucket, idx in enumerate(groups) if len(idx)}


def _build_messages(
    host_slice: pa.Table, payloads: Iterable[tuple[int, bytes | None, bytes | None]]
) -> pa.Table:
    sender = {name: host_slice[name][0].as_py() for name in ("host", "slice")}
    messages = [
        sender | {"bucket": bucket, "keys": keys, "counts": counts}
        for bucket, keys, counts in payloads
    ]
    return pa.Table.from_pylist(messages, EMPTY_MESSAGES.schema)


def _build_responses(bucket: pa.Table, payloads: Iterable[bytes]) -> pa.Table:
    return bucket.select(["host", "slice", "bucket"]).append_column(
        "answer", pa.array(list(payloads), pa.binary())
    )


def _responses_by_bucket(responses: pa.Table) -> dict[int, bytes]:
    return dict(zip(responses["bucket"].to_pylist(), responses["answer"].to_pylist()))


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, sizes_to_offsets([len(part) for part in parts])[1:-1])
