"""Test the pipeline stages in order, using stored documents and injected test cases."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from flagfall.cluster import materialize, union_all
from flagfall.llm.inputs import PIECE_MODEL, read_table, tokenizer_file
from tests.llm.corpus import make_documents, read_table_rows, with_conflicting_columns


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    items = [item["text"] for item in read_table_rows(medium_dir, "benchmark")]
    high_quality_texts = [
        texts[label["doc_id"]]
        for label in read_table_rows(medium_dir, "labels")
        if label["quality"]
    ]
    # Deduplicate by prefix so that no text is a copy of another.
    clean_texts = list(
        {
            text[:10]: text
            for text in high_quality_texts
            if len(text) > 3000 and not any(i in text for i in items)
        }.values()
    )
    dropped_by_stage = {
        "quality_rules": [
            (-1, None),
            (-2, ""),
            (-3, clean_texts[0].replace(" ", "### ")),
            (-4, "again and " * 500),
        ],
        "simhash_near_dedup": [
            (100, clean_texts[1]),
            (101, clean_texts[2].replace(" ", "  ")),
            (3, clean_texts[3]),
        ],
        "benchmark_decontamination": [(-5, f"{clean_texts[9]} {items[0]}")],
    }
    expected_rows = Counter(
        [
            *enumerate(clean_texts[:6]),
            (None, clean_texts[6]),
            *(row for cases in dropped_by_stage.values() for row in cases),
        ]
    )
    conflicting_columns = [
        "kept",
        "score",
        "n_words",
        "document",
        "component_id",
        "item_id",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, expected_rows.elements()), *conflicting_columns
    )
    docs = union_all([read_table(spark, medium_dir, "documents").limit(0), docs])
    input_columns = docs.columns

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, medium_dir))
        expected_rows -= Counter(dropped_by_stage.get(name, []))
        actual_rows = docs.collect()
        assert (
            Counter((row.doc_id, row.text) for row in actual_rows) == expected_rows
        ), name
        assert all(
            row[column] == "decoy"
            for row in actual_rows
            for column in conflicting_columns
        )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_returns_empty_output_for_empty_input(spark, small_dir, name, stage):
    assert (
        stage(
            spark,
            materialize(read_table(spark, small_dir, "documents").limit(0)),
            small_dir,
        ).collect()
        == []
    )


def test_full_pipeline_retains_and_encodes_most_documents(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = [row.text for row in rows]
    assert (
        len(set(texts))
        == len(texts)
        > 0.6 * len(read_table_rows(small_dir, "documents"))
    )
    assert not any(
        item["text"] in text
        for item in read_table_rows(small_dir, "benchmark")
        for text in texts
    )
    assert [row.piece_ids for row in rows] == SentencePieceProcessor(
        tokenizer_file(PIECE_MODEL)
    ).encode(texts)
