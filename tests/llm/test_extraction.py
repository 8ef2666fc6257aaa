"""Test repeat detection against brute force, and extracted page text against the source articles.

All pages and URLs are synthetic.
"""

import html
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flagfall.cluster import create_local_df
from flagfall.llm import pooling, queries
from flagfall.llm.extraction import (
    extract_main_text,
    hash_tokens,
    assign_host_slices,
    suffix_array,
    token_page_frequencies,
)
from flagfall.llm.markup import DecompressedPage, parse
from tests.compare import collect_rows
from tests.llm.corpus import (
    collect_by_id,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

BOILERPLATE = "Sign up today to get every new story in your inbox"


def extract_texts(spark, pages, **options):
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for page_id, (host, page) in enumerate(pages)
    ]
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return [row.text for row in sorted(extract_main_text(df, **options).collect())]


@pytest.mark.parametrize("depth", [1, 2, 5, 6])
def test_suffix_array_and_page_frequencies_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    tokens = rng.integers(0, 3, 600)
    page_ids = np.sort(rng.integers(0, 9, 600))
    ngrams = [tuple(tokens[start : start + depth]) for start in range(600)]
    assert suffix_array(tokens, depth)[0].tolist() == sorted(
        range(600), key=ngrams.__getitem__
    )

    pages_by_ngram = defaultdict(set)
    for ngram, page_id in zip(ngrams, page_ids):
        pages_by_ngram[ngram].add(page_id)
    expected = [
        max(
            len(pages_by_ngram[gram])
            for gram in ngrams[max(pos - depth + 1, 0) : pos + 1]
        )
        for pos in range(600)
    ]
    assert token_page_frequencies(tokens, page_ids, depth).tolist() == expected


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>in<b>li</b>ne<br>next<P>second", ["inline next", "second"]),
        (
            "<p> a \n\t b&nbsp;&amp;amp; &lt;p&gt; &#233;&#x41; R&D </p>",
            ["a b &amp; <p> éA R&D"],
        ),
        ("<script>s = '</p><p>no'</SCRIPT>a<!-- <p>no -->b<style>p {}</style>", ["ab"]),
        ("<div title='1 > 0'>1 < 2</span></div>tail<a href=", ["1 < 2", "tail"]),
        (
            "<p>read <button>Like</button><span hidden>no</span>on<script>never closed",
            ["read on"],
        ),
        ("&#" + "9" * 5000 + ";&#0000000065;", ["\ufffdA"]),
        ("<div><i>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html_into_blocks(markup, blocks):
    assert [block.text for block in parse(markup).blocks] == blocks


def test_removes_repeated_boilerplate_without_markup_hints(spark):
    articles = [[random_text(f"{n} {k}", 40) for k in range(3)] for n in range(60)]
    articles += articles[:2]
    pages = [
        (
            "large",
            f"<div>{random_text('menu', 200)}</div><div>{a}</div><div>{BOILERPLATE}</div><div>{b}</div><div>{c}</div>"
            f"<div>{random_text('legal', 30)} Page {n}</div>",
        )
        for n, (a, b, c) in enumerate(articles)
    ]
    other_host_pages = [("other", f"<div>{BOILERPLATE}</div>")]
    assert extract_texts(spark, pages + other_host_pages, slice_pages=16) == [
        *map(" ".join, articles),
        BOILERPLATE,
    ]


def test_pages_with_same_url_and_null_ids_are_balanced_across_slices(spark):
    rows = [(None, "https://front.example/", f"<p>edition {n}") for n in range(2000)]
    pages = create_local_df(spark, rows, "page_id long, url string, html string")
    slice_sizes = collect_rows(
        assign_host_slices(pages, slice_pages=50, slice_bytes=1 << 20), "slice"
    )
    assert sum(slice_sizes.values()) == 2000 and max(slice_sizes.values()) < 2 * 50


def test_detects_rotating_ads_by_repetition_in_same_slot(spark):
    articles = [
        [
            random_text(f"title {n}", 5),
            random_text(n),
            random_text(99 + n if n % 3 else "quote"),
        ]
        for n in range(30)
    ]
    pages = [
        (
            "news",
            f"<p>{BOILERPLATE}<div><h1>{title}</h1><p>{a}<p class=x7>{random_text(f'advert {n % 10}', 12)}<p>{b}</div>",
        )
        for n, (title, a, b) in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == list(map(" ".join, articles))


def test_removes_ads_repeated_only_across_slices(spark):
    articles = [
        [random_text(f"title {n}", 5), random_text(n, 40), random_text(-n - 999, 40)]
        for n in range(900)
    ]
    pages = [
        (
            "news",
            f"<article><h1>{title}</h1><p>{a}<p class=x7>{random_text(f'advert {n % 450}', 12)}<p>{b}</article>",
        )
        for n, (title, a, b) in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == list(map(" ".join, articles))


def test_result_is_independent_of_slice_size(spark):
    def make_page(n, advert):
        body = f"<p>{random_text(n, 40)}<p class=x7>{random_text(f'advert {advert}', 12)}<p>{random_text(n + 99)}"
        return f"<p>{BOILERPLATE * (n % 2)}<div>{body}</div>"

    pages_by_host = {
        "rotating": [*(make_page(n, n % 20) for n in range(40)), "", "<p>tiny", None],
        "copied": [make_page(n, n) for n in range(10)] * 4,
        "short": [f"<p>{n}<p class=x7>the very end" for n in range(20)],
    }
    rows = [
        (n, f"https://{host}.example/", markup)
        for host, host_pages in pages_by_host.items()
        for n, markup in enumerate(host_pages)
    ]
    pages = create_local_df(spark, rows, "page_id long, url string, html string")
    expected = collect_rows(extract_main_text(pages))
    for options in ({"slice_pages": 1}, {"slice_pages": 7}, {"slice_bytes": 20_000}):
        assert collect_rows(extract_main_text(pages, **options)) == expected


def test_pages_are_parsed_once_before_shuffle(spark, tmp_path, capsys):
    rows = [
        (n, "https://news.example/", f"<p>{BOILERPLATE}<p>{random_text(n)}")
        for n in range(20)
    ]
    create_local_df(spark, rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages")
    )
    result_df = extract_main_text(
        spark.read.parquet(str(tmp_path / "pages")), slice_pages=4
    )
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert not re.search("GroupsInArrow.*html#", plan)
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "markup",
    ["", "bare", '<nav><a href=/>é\n"x"</a> y</nav><é\u2028b><x"y><p>a\0b<p>𝔘 \\n'],
)
def test_page_serialization_round_trip(markup):
    assert DecompressedPage(parse(markup).to_bytes()).page() == parse(markup)


@pytest.mark.parametrize(
    "numbers",
    [[], [0], [1] * 9, [2**64 - 1] * 2, [0] * 99 + [2**63], list(range(0, 70_000, 7))],
)
def test_integer_encoding_round_trip(numbers):
    assert (
        pooling.decode(pooling.encode(np.array(numbers, np.uint64))).tolist() == numbers
    )


def test_token_hashes_match_only_for_equal_tokens():
    tokens = [
        b"a" * left + marker + b"a" * right
        for left in range(20)
        for right in range(20)
        for marker in (b"b", b"\0")
    ]
    hashes, _ = hash_tokens(b" ".join([*tokens, *reversed(tokens), b""]))
    assert hashes.tolist() == hashes[::-1].tolist() and len(
        set(hashes.tolist())
    ) == len(tokens)


def test_prefix_filter_finds_all_shared_keys_using_under_two_bytes_per_key(spark):
    keys = np.random.default_rng(5).integers(0, 2**64, 45_000, np.uint64)
    keys_by_slice = [
        np.sort(keys[start : start + 5100]) for start in range(0, len(keys), 5000)
    ]
    slices = [
        pa.table({"host": ["news"], "slice": [n], "n_slices": [9]}) for n in range(9)
    ]
    packed_prefixes = pa.concat_tables(
        pooling.pack_key_prefixes(*pair, 32 * len(keys))
        for pair in zip(slices, keys_by_slice)
    )
    assert packed_prefixes["keys"].nbytes < 2 * len(keys)

    shared_prefixes = pooling.find_shared_prefixes(
        spark.createDataFrame(packed_prefixes)
    ).toArrow()
    unique_keys, counts = np.unique(np.concatenate(keys_by_slice), return_counts=True)
    for n, slice_keys in enumerate(keys_by_slice):
        is_candidate = pooling.unpack_shared(
            slices[n],
            slice_keys,
            shared_prefixes.filter(shared_prefixes["slice"].to_numpy() == n),
        )
        is_shared = np.isin(slice_keys, unique_keys[counts > 1])
        assert is_candidate[is_shared].all() and is_candidate[~is_shared].mean() < 0.05


def test_removes_non_repeating_boilerplate_using_markup_hints(spark):
    title = random_text(1, 5)
    first = random_text(2, 60)
    second = random_text(3, 60)
    noise = random_text(4, 30)
    body = f"<h1>{title}</h1><p>{first}<div class='top-ad'>{noise}</div><p>{second}</p>"
    pages = [
        f"<header><h1>Site</h1></header><nav>{noise}</nav><article>{body}<footer>{noise}</footer></article><p>{noise}",
        f"<main><article><header><h1>{title}</h1></header><p>{first}<ul><li>{second}</ul><form>{noise}</form>"
        f"<section id=readerComments><article>{noise * 9}</article></section></article><aside>{noise}</aside></main>",
        f"<form><div class='has-sidebar'><div>{body}</div><div class=sidebar>{noise}</div></div></form>",
        f"<my-app class=nav-open><div class=post-header><h1>{title}</h1></div><p>{first}<p>{second}</my-app>",
        f"<article class=has-comments>{body}</article><div class=comments>{noise * 9}</div>",
        f"<table><tr><td><a href=/>{noise}</a><td>{body}<td>{noise}</table>",
        f"<div><div><h1>{title}</h1></div><div><p>{first}<p class=notice>{noise}<p>{second}</div></div><p>{noise}",
    ]
    assert extract_texts(spark, enumerate(pages)) == [
        f"{title} {first} {second}"
    ] * len(pages)


def test_keeps_quoted_text_but_removes_sitewide_boilerplate(spark):
    articles = [
        [random_text(n), random_text("quote", 60) if n % 2 else random_text(-n - 50)]
        for n in range(10)
    ]
    pages = [
        ("news", f"<article><p>{a}<p>{BOILERPLATE}<p>{b}</article>")
        for a, b in articles
    ]
    mirror_pages = [
        (
            "mirror",
            f"<article><p>{random_text(1)}<p>{random_text(n + 20, 20)}</article>",
        )
        for n in range(10)
    ]
    articles += [[random_text(1), random_text(n + 20, 20)] for n in range(10)]
    assert extract_texts(spark, pages + mirror_pages) == list(map(" ".join, articles))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = random_text(5, 100_000)
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "no host", "bare text", "bare text"),
    ]
    cases += [
        (3, "http://a.example", "<nav>only a menu</nav>", ""),
        *[(4, "http://b.example", f"<p>{long_text}", long_text)] * 2,
    ]
    pages = create_local_df(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    pages = with_conflicting_columns(pages, "text", "host", "slice", "n_slices")
    assert collect_rows(extract_main_text(pages), "page_id", "url", "text") == Counter(
        (*c[:2], c[3]) for c in cases
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_returns_every_article(spark, medium_dir):
    rows_by_id = collect_by_id(queries.page_texts(spark, medium_dir))
    pages = read_table_rows(medium_dir, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id[page["page_id"]][1:4] == (page["url"], text, len(text))
