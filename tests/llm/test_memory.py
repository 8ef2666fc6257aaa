"""Test that the word cache avoids recomputation, respects its size limit and does not change results."""

import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from uuid import uuid4

import pyarrow as pa
import pytest

from flagfall.llm.memory import WordCache, cache_per_worker


def make_recording_cache(max_bytes):
    misses = []

    def encode(words):
        misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes)
    return lambda *words: cache.recall(pa.array(words, pa.string())).to_pylist(), misses


@pytest.mark.parametrize("max_bytes", [0, 60, 10_000])
def test_results_are_independent_of_cache_contents(max_bytes):
    rng, (lookup, _) = random.Random(1), make_recording_cache(max_bytes)
    vocabulary = ["", "é", "long" * 50, *map(str, range(30))]
    for _ in range(100):
        words = rng.sample(vocabulary, rng.randint(0, 12))
        assert lookup(*words) == [list(word.encode()) for word in words]


def test_evicts_least_recently_used_word_first():
    lookup, misses = make_recording_cache(15)
    for batch in ("ab", "bc", "a", "d", "abd", "c"):
        lookup(*batch)
    assert "".join(misses) == "abcdc"


def test_oversized_word_does_not_evict_entries():
    lookup, misses = make_recording_cache(15)
    for word in ("a", "x" * 20, "a", "x" * 20):
        lookup(word)
    assert misses == ["a", "x" * 20, "x" * 20]


def long_words(word_ids):
    """Return words that each count as 1,000 bytes toward the cache size limit."""
    return pa.array([f"{word_id:0996}" for word_id in word_ids], pa.string())


def test_large_cache_retains_exactly_the_most_recently_used_words():
    rng, misses, cached_ids = random.Random(2), [], []

    def record_misses(words):
        misses[:] = map(int, words.to_pylist())
        return words

    cache = WordCache(record_misses, 5_000_000)
    for _ in range(40):
        word_ids = rng.sample(range(12_000), rng.choice([0, 3, 700, 2000]))
        assert cache.recall(long_words(word_ids)) == long_words(word_ids)
        assert sorted(misses) == sorted(set(word_ids) - set(cached_ids))
        cached_ids = list(dict.fromkeys(word_ids + cached_ids))[:5000]


def held_and_peak_bytes():
    cache = WordCache(lambda words: words, 16_000_000)
    for start in range(0, 20_000, 500):
        cache.recall(long_words(range(start, start + 500)))
    return pa.total_allocated_bytes(), pa.default_memory_pool().max_memory()


def test_cache_is_not_duplicated_in_memory():
    # Arrow reports peak memory for the whole process, so measure it in a fresh one.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        allocated_bytes, peak_bytes = pool.submit(held_and_peak_bytes).result()
    assert peak_bytes < 1.5 * allocated_bytes


def test_tasks_on_same_worker_share_cached_value(spark):
    get_instance_id = cache_per_worker(spark, lambda: uuid4().hex)
    n_tasks = 8 * spark.sparkContext.defaultParallelism

    def emit_instance_id(batches):
        for _ in batches:
            yield pa.record_batch({"built": [get_instance_id()]})

    instance_ids = (
        spark.range(n_tasks, numPartitions=n_tasks)
        .mapInArrow(emit_instance_id, "built string")
        .collect()
    )
    assert len(set(instance_ids)) < len(instance_ids) == n_tasks
