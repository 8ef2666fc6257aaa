"""Helpers for running Python in Spark tasks via Arrow, processing text in size-bounded blocks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Larger blocks benefit more from word deduplication; smaller blocks use less memory.
BLOCK_BYTES = 12 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch only after a row exceeds the limit, so leave headroom for that row.
_BATCH_BYTES = BLOCK_BYTES - 512 * 1024


class Words(NamedTuple):
    """Dictionary-encoded words for a block of texts. Text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[Iterator[pa.Array]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `input_col` is serialized to Python.

    `compute_fn` is called once per task. It takes batches of `input_col` and yields tuples of output columns,
    preserving row count and order.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute_fn(batches):
            yield pa.StructArray.from_arrays(columns, arrow_type.names).cast(arrow_type)

    result = compute_udf(input_col)
    return df.withColumns({name: result[name] for name in output_schema.names})


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a byte limit on batches, for rows that may be large."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block unless already configured. Both the JVM and the worker buffer a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_freed_memory() -> None:
    """Release unused Arrow and C allocator memory to the OS, so a reused worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_blocks(
    batches: Iterator[pa.Array], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into blocks of at most `max_bytes`. An oversized text gets its own block."""
    for texts in batches:
        for block_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[block_slice]


def row_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the size of their `text` column, as in `text_blocks`."""
    for batch in batches:
        for block_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[block_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Only single-item slices can exceed `limit` in total size."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words, so each distinct word is processed once."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
    )


def concat_word_encodings(words: Words, encodings: pa.ListArray) -> pa.ListArray:
    """Concatenate the word encodings of each text, given one encoding per distinct word."""
    encoded_words = encodings.take(words.codes)
    return pa.ListArray.from_arrays(
        encoded_words.offsets.take(words.offsets), encoded_words.values
    )


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values; empty ones sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + size)` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )
