"""Test that shared-prefix search produces the same token IDs as SentencePiece and that decoding round-trips."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from flagfall.cluster import create_local_df
from flagfall.llm import pieces, queries
from flagfall.llm.inputs import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def test_encodes_edge_case_long_and_duplicate_texts(spark, model, library):
    rng = random.Random(2)
    fragments = [piece.replace(pieces.SPACE_MARKER, " ") for piece in model.ids]
    texts = EDGE_CASE_TEXTS * 2 + [
        "ab" * 30_000,
        random_text(2, 30_000),
        f"a{pieces.SPACE_MARKER}b {pieces.SPACE_MARKER}",
    ]
    texts += [
        char * n + suffix
        for char in " =a"
        for n in range(1, 40)
        for suffix in ("", "the")
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(2000)]

    rows = sorted(
        pieces.encode(
            with_conflicting_columns(
                make_documents(spark, texts), "piece_ids", "round_trip"
            ),
            model,
        ).collect()
    )
    assert [row.piece_ids for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert [row.round_trip for row in rows] == [
        pieces.SPACE_MARKER not in (text or "") for text in texts
    ]


def test_large_batch_is_encoded_in_chunks(spark, model, library):
    def mark_with_size_limit(texts):
        if sum(map(len, texts)) > 1 << 20:
            raise MemoryError("Over a megabyte of text is expanded at once.")
        return model.mark(texts)

    texts = [
        text
        for seed in range(40)
        for text in (random_text(seed, 10_000), "", f"word{seed} ")
    ]
    assert sum(map(len, texts)) > 1 << 20

    rows = sorted(
        pieces.encode(
            make_documents(spark, texts).coalesce(1),
            replace(model, mark=mark_with_size_limit),
        ).collect()
    )
    assert [row.piece_ids for row in rows] == library.encode(texts)
    assert all(row.round_trip for row in rows)


def test_encodes_empty_texts_around_text_exceeding_chunk_size(spark, model, library):
    texts = ["", random_text(5, 200_000), None, ""]
    rows = sorted(
        pieces.encode(make_documents(spark, texts).coalesce(1), model).collect()
    )
    assert [row.piece_ids for row in rows] == library.encode(
        [text or "" for text in texts]
    )


def test_handles_empty_and_all_null_input(spark, model):
    assert (
        pieces.decode(pieces.encode(make_documents(spark, []), model), model).collect()
        == []
    )
    assert pieces.encode(make_documents(spark, [(None, None)]), model).collect() == [
        (None, None, [], True)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    id_sequences = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(6))]
        for _ in range(2000)
    ]
    cases = [(ids, library.decode(ids) if ids else "") for ids in id_sequences]
    cases += [
        (None, ""),
        ([None, model.ids["▁the"]], "the"),
        ([-1, 32_000], library.decode([0, 0])),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, cases, "piece_ids array<int>, expected string"), "text"
    )
    assert pieces.decode(df, model).filter("NOT text <=> expected").collect() == []


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(4)
    vocabulary = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40))}
    )
    scores = {piece: -rng.uniform(1, 6) for piece in vocabulary}
    model = pieces.PieceModel(
        {piece: i for i, piece in enumerate(vocabulary)},
        scores,
        [],
        [],
        -1,
        False,
        list,
    )

    def list_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    words = list(
        dict.fromkeys(
            "".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(300)
        )
    )
    *encodings, unknown_ids = (
        pieces.SharedPrefixSearch(model).encode(pa.array([*words, "z"])).to_pylist()
    )
    assert unknown_ids == [-1]
    for word, ids in zip(words, encodings, strict=True):
        segmentation = [vocabulary[i] for i in ids]
        best_score = max(
            sum(map(scores.get, candidate)) for candidate in list_segmentations(word)
        )
        assert "".join(segmentation) == word and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score)


def test_piece_encodings_query_encodes_every_document(spark, medium_dir, library):
    rows_by_id = collect_by_id(queries.piece_encodings(spark, medium_dir))
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    }
    assert rows_by_id == {
        doc_id: (doc_id, ids, len(ids), True) for doc_id, ids in expected.items()
    }
