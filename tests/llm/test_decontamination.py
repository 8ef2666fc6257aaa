"""Test that the q-gram filter has no false negatives or false positives relative to a full alignment."""

import random

import numpy as np
import pytest

from flagfall.cluster import create_local_df
from flagfall.llm import qgrams, queries
from flagfall.llm.decontamination import drop_contaminated, find_leaks
from flagfall.llm.qgrams import PassageIndex, MatchThresholds
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEM = random_text("item", 50)
OTHER_ITEM = random_text("other item", 12)


def make_benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using the full DP table."""
    chars = np.array(list(text))
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (chars != char))]
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def apply_random_edits(text, n_edits, rng):
    """Apply random single-character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "a"), (1, ""), (1, "e")]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 19, 300])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    thresholds = MatchThresholds()

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    items = [random_string(length) for length in (32, 40, 63, 80, 96)]
    texts = [
        random_string(rng.choice([0, 70]))
        + apply_random_edits(item, rng.randrange(len(item) // 6), rng)
        + random_string(rng.randrange(40))
        for item in items * 25
    ]
    distances = {
        (t, i): substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= thresholds.edits(len(items[pair[1]]))
    }

    assert 50 < len(expected) < len(texts)
    assert {
        (p.text, p.item): p.edits for p in PassageIndex(items, thresholds).search(texts)
    } == expected


def test_detects_reformatted_and_partial_leaks_but_ignores_short_phrases():
    texts = [
        f"Ünïcode 😀 first. {ITEM.upper().replace(' ', ',\n ')} and more",
        f"{random_text(1)} {ITEM[70:190]} {random_text(2)}",
        f"{random_text(3)} {ITEM[70:130]} {random_text(4)}",
        OTHER_ITEM[:35],
        OTHER_ITEM[35:],
    ]
    full_match, partial_match = PassageIndex(
        ["", "too short", "!" * 40, ITEM, OTHER_ITEM], MatchThresholds()
    ).search(texts)
    assert full_match == (0, 3, 17, len(texts[0]) - 9, 0, 1.0)
    assert (partial_match.text, partial_match.item) == (
        1,
        3,
    ) and partial_match.coverage < 0.5


@pytest.mark.parametrize("word_chars", [2, 4, 8])
def test_minimum_quote_length_is_13_words_or_64_characters(word_chars):
    words = [word[:word_chars] for word in ITEM.split()]
    quotes = [
        " ".join(words[start : start + n])
        for n in (6, 10, 12, 13)
        for start in range(len(words) - n + 1)
    ]
    expected = [
        i
        for i, quote in enumerate(quotes)
        if len(quote.split()) >= 13 or len(quote) >= 64
    ]
    index = PassageIndex([OTHER_ITEM, "", "?", " ".join(words)], MatchThresholds())
    matches = index.search([f"0000 0000 0000: {quote.upper()}" for quote in quotes])
    assert [(passage.text, passage.item) for passage in matches] == [
        (i, 3) for i in expected
    ]


def test_drops_document_with_short_quote_and_keeps_clean_documents(spark):
    words = ITEM.split()
    clean_texts = [
        random_text(9),
        " ".join([random_text(10), *words[20:27]]),
        " ".join([*words[-7:], *OTHER_ITEM.split()[:6]]),
    ]
    docs = make_documents(
        spark,
        [*clean_texts, " ".join([random_text(11), *words[20:33], random_text(12)])],
    )
    result_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, ITEM), (2, OTHER_ITEM)])
    )
    assert collect_rows(result_df) == collect_rows(make_documents(spark, clean_texts))


@pytest.mark.parametrize("block_chars", [1_000_000, 10])
def test_handles_edge_case_long_and_duplicate_rows(spark, block_chars):
    long_prefix = random_text(6, 250_000) + " "
    rows = [
        *EDGE_CASE_TEXTS,
        (50, ITEM),
        (50, ITEM),
        (None, OTHER_ITEM),
        (51, long_prefix + ITEM),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "item_id", "start", "edits"
    )
    items = with_conflicting_columns(
        make_benchmark(
            spark, [(1, ITEM), (1, ITEM), (None, OTHER_ITEM), (2, None), (3, "one")]
        ),
        "doc_id",
    )
    assert collect_rows(
        find_leaks(docs, items, block_chars=block_chars),
        "doc_id",
        "item_id",
        "start",
        "end",
    ) == {
        (50, 1, 0, len(ITEM)): 2,
        (None, None, 0, len(OTHER_ITEM)): 1,
        (51, 1, len(long_prefix), len(long_prefix + ITEM)): 1,
    }


def test_drops_documents_by_text_not_by_id(spark):
    docs = make_documents(
        spark, [(1, ITEM), (1, "clean"), (None, ITEM), (None, None), (None, None)]
    )
    items = make_benchmark(spark, [(1, ITEM)])
    assert collect_rows(drop_contaminated(docs, items)) == {
        (1, "clean"): 1,
        (None, None): 2,
    }
    assert collect_rows(drop_contaminated(docs, items.limit(0))) == collect_rows(docs)
    assert drop_contaminated(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("block_chars", [1_000_000, 10])
def test_drops_leaks_for_all_blocks_and_skips_join_for_single_block(spark, block_chars):
    clean_docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, random_text(7), random_text(7)]
    )
    docs = clean_docs.union(
        make_documents(
            spark, [f"{random_text(8)} {ITEM}", OTHER_ITEM, f"{ITEM} {OTHER_ITEM}"]
        )
    )
    result_df = drop_contaminated(
        docs,
        make_benchmark(spark, [(1, ITEM), (2, OTHER_ITEM)]),
        block_chars=block_chars,
    )
    assert collect_rows(result_df) == collect_rows(clean_docs)
    assert ("Join" in result_df._jdf.queryExecution().executedPlan().toString()) == (
        block_chars == 10
    )


def test_benchmark_leaks_query_finds_quoted_items(spark, medium_dir):
    items = [
        (item["item_id"], item["text"].casefold())
        for item in read_table_rows(medium_dir, "benchmark")
    ]
    texts = [
        (doc["doc_id"], doc["text"].casefold())
        for doc in read_table_rows(medium_dir, "documents")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and collect_rows(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_id"
        ).keys()
        == expected
    )
