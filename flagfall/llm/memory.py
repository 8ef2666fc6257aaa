"""Per-worker caches that persist across blocks and tasks, so each Python worker processes a common word only once.

Only results of pure functions are cached, so starting or losing a worker costs time but never changes results.
"""

from collections import deque
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from flagfall.llm.blocks import release_freed_memory

T = TypeVar("T")

_OFFSET_BYTES = 4
_MERGED_SEGMENT_BYTES = 2 << 20


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker rather than once per task."""
    # A worker keeps its own copy of a broadcast value while its tasks use it, and then releases it.
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


class WordCache:
    """An LRU cache of per-word `compute` results, holding at most `max_bytes` of words.

    Entries are stored in segments, newest first. Segments are rewritten one at a time to avoid holding two full
    copies of the cache in memory.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        empty_words = pa.array([], pa.string())
        self._segments = deque(
            [pa.record_batch({"word": empty_words, "result": compute(empty_words)})]
        )

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses. `words` must be distinct."""
        results, is_hit = self._look_up(words)

        # Put this block's words first, then fill the remaining capacity with older entries.
        free_bytes = self._max_bytes - _word_byte_sizes(words).sum()
        if free_bytes >= 0:
            old_segments, self._segments = self._segments, deque(
                [pa.record_batch({"word": words, "result": results})]
            )
            while old_segments and free_bytes > 0:
                segment = old_segments.popleft()
                is_unused = ~is_hit[: len(segment)]
                is_hit = is_hit[len(segment) :]
                sizes = _word_byte_sizes(segment["word"]) * is_unused
                self._append(
                    segment.filter(is_unused & (np.cumsum(sizes) <= free_bytes))
                )
                free_bytes -= sizes.sum()
                release_freed_memory()
        return results

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for `words` and a mask of the cache entries that were hit."""
        cached = pa.Table.from_batches(self._segments)
        indices = pc.index_in(cached["word"], words)
        is_hit = indices.is_valid()
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        release_freed_memory()
        results = pa.concat_arrays(
            [
                *cached["result"].filter(is_hit).chunks,
                self._compute(words.filter(is_miss)),
            ]
        )
        return (
            results.take(
                np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
            ),
            is_hit.to_numpy(),
        )

    def _append(self, segment: pa.RecordBatch) -> None:
        """Append a segment, merging small adjacent ones because segments shrink as hits move to the front."""
        if self._segments[-1].nbytes + segment.nbytes <= _MERGED_SEGMENT_BYTES:
            segment = pa.concat_batches([self._segments.pop(), segment])
        self._segments.append(segment)


def _word_byte_sizes(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() + _OFFSET_BYTES
