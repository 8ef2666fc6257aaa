"""Test URL rules on hand-written cases, and the character n-gram models against their formula and held-out URLs.

All URLs are synthetic.
"""

import random
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest

from flagfall.cluster import create_local_df
from flagfall.llm import queries
from flagfall.llm.url_filter import (
    ALPHABET,
    ORDER,
    extract_ngrams,
    classify_urls,
    smooth_witten_bell,
    train_url_model,
)
from flagfall.llm.urls import ALLOW, BLOCK, UrlRule, with_rule_verdicts
from tests.compare import collect_rows
from tests.llm.corpus import collect_by_id, read_table_rows, with_conflicting_columns

CASES = [
    (
        "https://Example.NET/en/a?x=/b#c",
        "example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://a.b.example.net/EN/", "a.b.example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("x://net/", "net", "/", "net/", BLOCK),
    ("http://example.net", "example.net", "", None, ALLOW),
    ("http://example.net?q=/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    (
        "http://É.example.com/de/\nx://org/fr/",
        "É.example.com",
        "/de/\nx://org/fr/",
        "example.com/de/",
        BLOCK,
    ),
    (
        "://example.org/fr/" + "x" * 200_000,
        "example.org",
        "/fr/" + "x" * 200_000,
        "org/fr/",
        ALLOW,
    ),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def labelled_urls(spark, seed, count):
    """Generate labelled URLs, about 25% of them built from spam terms, with 10% label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_bad = rng.random() < 0.25
        terms = (
            ["winz", "jackpot", "xx7", "bonus"]
            if is_bad
            else ["garden", "history", "recipe", "library"]
        )
        url = f"https://{'-'.join(rng.choices(terms, k=2))}.example/{rng.randrange(10**6)}"
        rows.append((url, BLOCK if is_bad != (rng.random() < 0.1) else ALLOW, is_bad))
    return create_local_df(spark, rows, "url string, verdict string, is_bad boolean")


def test_rules_classify_edge_case_urls_with_uninformative_model(spark):
    pages = with_conflicting_columns(
        create_local_df(spark, [case[:1] for case in CASES] * 2, "url string"),
        "host",
        "rule",
        "verdict",
    )
    result_df = classify_urls(
        pages, queries.URL_POLICY, model := train_url_model(pages)
    )
    assert collect_rows(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        CASES * 2
    )
    assert collect_rows(result_df, "block_probability").keys() == {(0.5,)}
    assert classify_urls(pages.limit(0), [], model).collect() == []


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    pages = create_local_df(spark, [("http://a.example/bc",)], "url string")
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "example", "/bc")]
    assert with_rule_verdicts(pages, rules).first().verdict == BLOCK


def test_witten_bell_smoothing_matches_recursive_formula():
    urls = ["abab.ab", "abc/ab", "b", "abab"]
    ngrams = [
        (("^^^" + url)[i : i + ORDER], char)
        for url in urls
        for i, char in enumerate(url + "^")
    ]

    def reference_probability(char, context):
        backoff = reference_probability(char, context[1:]) if context else 1 / ALPHABET
        next_chars = [
            next_char for history, next_char in ngrams if history.endswith(context)
        ]
        n_distinct = len(set(next_chars))
        return (
            (next_chars.count(char) + n_distinct * backoff)
            / (len(next_chars) + n_distinct)
            if len(next_chars) >= 2
            else backoff
        )

    probabilities = smooth_witten_bell(
        np.bincount(extract_ngrams(urls)[0], minlength=ALPHABET ** (ORDER + 1)),
        min_context_count=2,
    )
    expected = [
        reference_probability(char, "^^^ababz.c"[i : i + ORDER])
        for i, char in enumerate("ababz.c^")
    ]
    assert probabilities[extract_ngrams(["ABabz.c"])[0]] == pytest.approx(expected)
    assert np.allclose(probabilities.reshape(-1, ALPHABET).sum(axis=1), 1)


def test_model_is_accurate_and_calibrated_on_held_out_urls(spark):
    rows = classify_urls(
        labelled_urls(spark, 2, 500), [], train_url_model(labelled_urls(spark, 1, 6000))
    ).collect()
    assert np.mean([(row.verdict == BLOCK) == row.is_bad for row in rows]) > 0.98
    for is_bad, rate in ((True, 0.9), (False, 0.1)):
        assert np.mean(
            [row.block_probability for row in rows if row.is_bad == is_bad]
        ) == pytest.approx(rate, abs=0.05)


def test_url_verdicts_query_classifies_every_page(spark, medium_dir):
    actual = collect_by_id(queries.url_verdicts(spark, medium_dir))
    expected = {
        page["page_id"]: urlsplit(page["url"])[1:3]
        for page in read_table_rows(medium_dir, "pages")
    }
    assert {
        page_id: (row.host, row.path) for page_id, row in actual.items()
    } == expected
    assert {row.verdict for row in actual.values() if row.rule is None} == {
        ALLOW,
        BLOCK,
    }
