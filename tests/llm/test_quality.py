"""Test document statistics against a brute-force reference, and both quality models on held-out labels."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df
from flagfall.llm import queries
from flagfall.llm.inputs import read_table
from flagfall.llm.labels import collect_labelled_sample
from flagfall.llm.profiles import PROFILE_FEATURES, compute_profiles
from flagfall.llm.quality_classifier import (
    fit_boosted_trees,
    train_classifier,
    with_quality_scores,
)
from flagfall.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from flagfall.llm.statistics import COUNTS, FEATURES, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)


def reference_base_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_examples(seed, count, noise=0.0):
    """Generate random features, labelled bad by a single-feature threshold or a two-feature interaction."""
    rng = np.random.default_rng(seed)
    features = rng.random((count, len(FEATURES)))
    is_bad = (features[:, 2] > 0.9) | ((features[:, 0] > 0.6) & (features[:, 1] <= 0.3))
    return features, is_bad ^ (rng.random(count) < noise)


def test_statistics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(11)
    passage = random_text(1, 15)
    texts = EDGE_CASE_TEXTS * 2 + [
        "a " * 8,
        "a " * 9,
        random_text(2, 19),
        random_text(2, 20),
        random_text(3, 60_000) + " b" * 60_000,
    ]
    texts += [
        f"{passage} {random_text(4, n_filler)} {passage}" for n_filler in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b\n", "a\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts),
        "n_words",
        "kept",
        "symbol_share",
        "words",
        "lines",
    )
    result_df = apply_rules(docs, DecisionList())

    rows = sorted(
        result_df.select("doc_id", *COUNTS, "base_failed", "kept", "words").collect()
    )
    assert [row[1:7] for row in rows] == [
        reference_base_statistics(text) for text in texts
    ]
    assert all(row.kept != row.base_failed and row.words == "decoy" for row in rows)
    assert apply_rules(docs.limit(0), DecisionList()).collect() == []


def test_first_matching_rule_rejects_and_threshold_value_counts_as_below(spark):
    above = Condition("n_words", True, 30)
    below = Condition("n_words", False, 40)
    docs = make_documents(spark, [random_text(5, n) for n in (30, 40, 41)])
    result_df = apply_rules(docs, DecisionList(((above, below), (above,))))
    assert [(row.kept, row.rejected_by) for row in sorted(result_df.collect())] == [
        (True, None),
        (False, "n_words > 30 AND n_words <= 40"),
        (False, "n_words > 30"),
    ]


def test_decision_list_recovers_true_rules_despite_label_noise(spark):
    model = fit_decision_list(*make_examples(1, 4000, noise=0.03))
    features, is_bad = make_examples(2, 2000)
    features_df = create_local_df(
        spark, features.tolist(), ", ".join(f"{name} double" for name in FEATURES)
    )
    rejected = [
        row[0] is not None for row in features_df.select(model.first_match()).collect()
    ]
    assert np.mean(rejected == is_bad) > 0.98 and len(model.rules) <= 4


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features, is_bad = make_examples(3, 4000, noise=0.03)
    model = fit_boosted_trees(features, ~is_bad)
    features, is_bad = make_examples(4, 2000)
    scores = model.probability(features)
    assert np.mean((scores < 0.5) == is_bad) > 0.98

    def traverse(row, tree, node=0):
        if node >= 15:
            return model.leaves[tree, node - 15]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            model.prior + sum(traverse(row, tree) for tree in range(60))
            for row in features[:20]
        ]
    )
    assert scores[:20] == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("count", [0, 50])
def test_models_reject_nothing_without_bad_examples(count):
    features, _ = make_examples(5, count)
    assert fit_decision_list(features, np.zeros(count, bool)) == DecisionList()
    assert (
        fit_boosted_trees(features, np.ones(count, bool))
        .probability(make_examples(6, 9)[0])
        .min()
        > 0.99
    )


def test_labelled_sample_respects_limit_and_skips_null_or_conflicting_labels(spark):
    rows = [*((n, "w " * n) for n in range(9)), (1, "w "), (None, "w")]
    docs = with_conflicting_columns(make_documents(spark, rows), "good", "quality")
    label_rows = [
        (0, 0),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (None, 1),
        (77, 0),
    ]
    labels = with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id long, quality int"), "text"
    )
    features, is_good = collect_labelled_sample(
        docs, labels, 10, with_statistics, FEATURES
    )
    assert sorted(zip(features[:, FEATURES.index("n_words")], is_good)) == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert (
        len(collect_labelled_sample(docs, labels, 2, with_statistics, FEATURES)[1]) == 2
    )
    assert (
        with_quality_scores(docs, train_classifier(docs, labels.limit(0)))
        .filter("predicted = 0")
        .isEmpty()
    )


def test_word_profiles_match_brute_force():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d " * 9,
        "a b",
        "c d a b c d a b",
        random_text(7, 5000),
    ]
    for text, row in zip(texts, compute_profiles(pa.array(texts)), strict=True):
        tokens, profile = words(text), dict(zip(PROFILE_FEATURES, row, strict=True))
        assert (
            profile["words"] == len(tokens)
            and row.tolist() == compute_profiles(pa.array([text]))[0].tolist()
        )
        assert profile["commonest_word"] * len(tokens) == pytest.approx(
            max(Counter(tokens).values(), default=0)
        )
        for name, n in (
            ("distinct_words", 1),
            ("distinct_pairs", 2),
            ("distinct_fours", 4),
        ):
            ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
            assert (1 - profile[name]) * len(tokens) == pytest.approx(
                len(ngrams) - len(set(ngrams))
            )


def test_quality_scores_handle_edge_case_texts(spark):
    features, is_bad = make_examples(7, 300)
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, random_text(6, 50_000)] * 2),
        "score",
        "predicted",
        "n_words",
    )
    rows = sorted(
        with_quality_scores(docs, fit_boosted_trees(features, ~is_bad)).collect()
    )
    scores = [row.score for row in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        scores[: len(rows) // 2] == scores[len(rows) // 2 :] and scores[0] == scores[1]
    )
    assert (
        with_quality_scores(
            docs.limit(0), fit_boosted_trees(features, ~is_bad)
        ).collect()
        == []
    )


def test_learned_rules_generalize_and_need_no_python_udf_or_shuffle(
    spark, medium_dir, capsys
):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result_df = apply_rules(docs, learn_rules(docs, labels.filter("doc_id % 4 != 0")))
    is_correct = F.isnull("rejected_by").cast("int") == F.col("quality")
    assert (
        result_df.join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.95
    )

    result_df.filter("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Exchange", plan) and plan.count("array_remove") == 1


def test_quality_verdicts_query_matches_reference_for_every_document(spark, medium_dir):
    actual = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    expected = {
        doc["doc_id"]: reference_base_statistics(doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, medium_dir):
    actual = collect_by_id(queries.quality_scores(spark, medium_dir))
    folds = {
        doc["doc_id"]: crc32(str(doc["doc_id"]).encode()) % 4
        for doc in read_table_rows(medium_dir, "documents")
    }
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        doc_id: fold == 2 for doc_id, fold in folds.items()
    }
    held_out = [
        label
        for label in read_table_rows(medium_dir, "labels")
        if folds[label["doc_id"]] == 2
    ]
    assert (
        np.mean(
            [
                actual[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )
