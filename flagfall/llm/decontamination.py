"""Detect benchmark contamination in documents, tolerating case changes, punctuation changes and minor edits.

The benchmark is sent to tasks in size-bounded blocks, and each block requires one corpus scan. Corpus text is never
shuffled, so neither very common passages nor hot sources cause task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.cluster import materialize, union_all
from flagfall.llm.blocks import (
    map_batches,
    row_blocks,
    to_string_list,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.joins import unique_column_name
from flagfall.llm.qgrams import PassageIndex, MatchThresholds
from flagfall.llm.selection import exclude_by_key
from flagfall.llm.text import null_to_empty

_SEARCH_BLOCK_BYTES = 1 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return one row per passage in `docs` (doc_id, text) that matches an item in `benchmark` (item_id, text).

    Output columns are doc_id, item_id, `start` and exclusive `end` (zero-based code point offsets), `edits` (edit
    distance of the best window) and `coverage` (fraction of the item's windows found in the passage). Texts are
    searched in full, and every match under `MatchThresholds` is found. Each benchmark block holds up to `block_chars`
    characters, or a single oversized item.

    Null and empty texts never match, and the result is empty if either input is. Null ids are passed through.
    Duplicate documents are each reported, while benchmark items are deduplicated. Ties between alignments in a band
    resolve to the leftmost. Other columns are ignored.
    """
    schema = _leak_schema(docs, benchmark)
    leak_dfs = [
        _find_block_leaks(docs, block, thresholds, schema)
        for block in _iter_benchmark_blocks(benchmark, thresholds, block_chars)
    ]
    return (
        union_all(leak_dfs)
        if leak_dfs
        else docs.sparkSession.createDataFrame([], schema)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Drop documents whose text has a `find_leaks` match, regardless of id. All columns are preserved.

    The first benchmark block is applied as a filter during the scan, so a single-block benchmark needs no join no
    matter how many documents are contaminated. Matches from the remaining blocks are excluded by text digest.
    """
    blocks = _iter_benchmark_blocks(benchmark, thresholds, block_chars)
    if (first_block := next(blocks, None)) is None:
        return docs
    digest = F.md5(null_to_empty("text"))
    keyed_docs = docs.select(digest.alias("doc_id"), "text")
    if leak_dfs := [
        _find_block_leaks(
            keyed_docs, block, thresholds, _leak_schema(keyed_docs, benchmark)
        )
        for block in blocks
    ]:
        docs = exclude_by_key(docs, digest, union_all(leak_dfs).select("doc_id"))
    return _filter_uncontaminated(docs, [item.text for item in first_block], thresholds)


def _leak_schema(docs: DataFrame, benchmark: DataFrame) -> StructType:
    schema = StructType().add("doc_id", docs.select("doc_id").schema[0].dataType)
    schema = schema.add("item_id", benchmark.select("item_id").schema[0].dataType)
    return (
        schema.add("start", "long")
        .add("end", "long")
        .add("edits", "integer")
        .add("coverage", "double")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, thresholds: MatchThresholds, block_chars: int
) -> Iterator[list[Row]]:
    items = benchmark.select("item_id", null_to_empty("text").alias("text"))
    block, n_chars = [], 0
    for item in (
        items.where(F.length("text") >= thresholds.min_chars)
        .distinct()
        .toLocalIterator()
    ):
        if block and n_chars + len(item.text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text)
    if block:
        yield block


def _find_block_leaks(
    docs: DataFrame, items: list[Row], thresholds: MatchThresholds, schema: StructType
) -> DataFrame:
    """Find passages matching one benchmark block. Results are materialized eagerly so the block can be freed."""
    item_ids, item_texts = map(list, zip(*items))
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(item_texts, thresholds)
        for batch in row_blocks(batches, _SEARCH_BLOCK_BYTES):
            if passages := list(index.search(to_string_list(batch["text"]))):
                row_indices, item_indices, *match_columns = map(list, zip(*passages))
                yield pa.record_batch(
                    [
                        batch.column(0).take(row_indices),
                        [item_ids[i] for i in item_indices],
                        *match_columns,
                    ],
                    arrow_schema,
                )

    return materialize(
        map_batches(
            docs.select("doc_id", null_to_empty("text").alias("text")),
            search_batches,
            schema,
        )
    )


def _filter_uncontaminated(
    docs: DataFrame, item_texts: list[str], thresholds: MatchThresholds
) -> DataFrame:
    def flag_clean_texts(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        index = PassageIndex(item_texts, thresholds)
        for texts in text_blocks(batches, _SEARCH_BLOCK_BYTES):
            is_clean = np.ones(len(texts), bool)
            for passage in index.search(to_string_list(texts)):
                is_clean[passage.text] = False
            yield (is_clean,)

    clean_col = unique_column_name()
    return (
        with_computed_columns(
            docs, null_to_empty("text"), flag_clean_texts, f"{clean_col} boolean"
        )
        .where(clean_col)
        .drop(clean_col)
    )
