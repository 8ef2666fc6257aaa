"""Test that token counts match the encoding lengths from the `tokenizers` library."""

import json
import random

import pytest
from tokenizers import Tokenizer

from flagfall.llm import queries
from flagfall.llm.inputs import WORD_TOKENIZER, tokenizer_file
from flagfall.llm.token_counts import MergeRules, count_bpe_tokens, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_token_counts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_on_edge_case_texts(spark, name):
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        "<|endoftext|>",
        "'s",
        "'RE",
        "the",
        "  ",
    ]
    texts = EDGE_CASE_TEXTS * 2 + ["ab" * 50_000, random_text(1, 30_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    docs = with_conflicting_columns(make_documents(spark, texts), "n_tokens", "other")
    rules = MergeRules.load(tokenizer_file(name))

    result_df = with_token_counts(docs, rules)
    assert result_df.columns == docs.columns
    assert [
        row.n_tokens for row in sorted(result_df.collect())
    ] == reference_token_counts(name, texts)
    assert with_token_counts(docs.limit(0), rules).collect() == []


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_bpe_tokens("abc", "", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    )
    assert count_bpe_tokens("aaa", "", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", "", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("ab", "</w>", {("a", "b"): 0}) == 2


def test_unsupported_tokenizer_config_is_rejected(tmp_path):
    config = json.loads(Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)).to_str())
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        MergeRules.load(str(tmp_path / "other.json"))


def test_token_counts_query_matches_reference_for_every_document(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    counts = reference_token_counts(WORD_TOKENIZER, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert sorted(queries.token_counts(spark, medium_dir).collect()) == sorted(expected)
