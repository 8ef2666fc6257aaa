"""Test the network against per-token attention and numerical gradients, and corpus scores against brute force."""

import pickle
import tracemalloc
from collections import Counter
from math import log10
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import attention, language_model, queries
from flagfall.llm.attention import Adam, Architecture, Network, Windows
from flagfall.llm.blocks import sizes_to_offsets
from flagfall.llm.inputs import SUBWORD_RANKS, tokenizer_file
from flagfall.llm.language_model import (
    SubwordVocabulary,
    TrainingConfig,
    encode_documents,
    score,
    init_model,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)

ARCHITECTURE = Architecture(width=4, classes=3, stride=4, overlap=3)
END_TOKEN_ID = 0


@pytest.fixture(scope="module")
def subwords():
    return SubwordVocabulary(tokenizer_file(SUBWORD_RANKS))


@pytest.fixture
def network():
    return Network(
        ARCHITECTURE,
        np.random.default_rng(1).normal(
            0, 0.7, len(ARCHITECTURE.initial_weights(np.ones(9)))
        ),
    )


def train_language_model(docs, subwords, training=TrainingConfig()):
    model = init_model(docs, subwords)
    return train(model, encode_documents(docs, model), training)


def score_documents(docs, model, **options):
    return score(model, encode_documents(docs, model, **options))


def make_windows(texts):
    return Windows(
        np.concatenate(texts),
        sizes_to_offsets([len(text) for text in texts]),
        END_TOKEN_ID,
        ARCHITECTURE,
    )


def random_texts():
    return [
        np.random.default_rng(size).integers(1, 9, size) for size in (0, 1, 3, 4, 5, 23)
    ]


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def unigram_scorer(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)

    def score_unigrams(text):
        frequencies = [counts[token] for token in [*words(text, lower=True), None]]
        return (
            len(frequencies),
            np.count_nonzero(frequencies),
            pytest.approx(sum(log10((n + 0.1) / denominator) for n in frequencies)),
        )

    return score_unigrams, counts.total()


def test_windowed_scores_match_per_token_causal_attention(network):
    weights = ARCHITECTURE.unpack(network.vector)
    expected = []
    for text in random_texts():
        padded = [END_TOKEN_ID] * 4 + [*text, END_TOKEN_ID]
        for pos in range(4, len(padded)):
            reversed_context = weights.embedding[padded[pos - 4 : pos][::-1]]
            last_embedding = reversed_context[0]
            attended = (
                softmax(
                    reversed_context @ (last_embedding @ weights.query)
                    + weights.position
                )
                @ reversed_context
            )
            hidden = np.append(
                last_embedding
                + np.tanh(last_embedding @ weights.own + attended @ weights.attended),
                1,
            )
            class_id, member_id = divmod(padded[pos], 3)
            expected.append(
                softmax(weights.class_out @ hidden)[class_id]
                * softmax(weights.member_out[class_id] @ hidden)[member_id]
            )

    inputs, targets = make_windows(random_texts())[:]
    assert np.exp(
        network.log_probabilities(inputs, targets)[targets >= 0]
    ) == pytest.approx(expected)


def test_scores_are_finite_with_extreme_weights(network):
    scaled_network = Network(ARCHITECTURE, (300 * network.vector).astype(np.float32))
    ARCHITECTURE.unpack(scaled_network.vector).position[:] = 0
    assert np.isfinite(
        scaled_network.log_probabilities(*make_windows(random_texts())[:])
    ).all()


def test_gradient_matches_finite_differences(network, monkeypatch):
    monkeypatch.setattr(attention, "_WINDOWS_AT_ONCE", 5)
    monkeypatch.setattr(attention, "_TARGETS_AT_ONCE", 16)
    inputs, targets = make_windows(random_texts())[:]

    def loss(weights):
        return (
            -Network(ARCHITECTURE, weights).log_probabilities(inputs, targets).sum()
            / (targets >= 0).sum()
        )

    steps = 1e-6 * np.eye(len(network.vector))
    numerical_gradient = [
        (loss(network.vector + step) - loss(network.vector - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(inputs, targets) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_training_step_reuses_buffers():
    arch = Architecture()
    network = Network(arch, arch.initial_weights(np.ones(arch.n_symbols)))
    symbols = np.random.default_rng(3).integers(1, arch.n_symbols, 4095)
    batch = Windows(symbols, sizes_to_offsets([len(symbols)]), END_TOKEN_ID, arch)[:]
    optimizer = Adam(network.vector)
    optimizer.step(network.gradient(*batch), 0.02)
    tracemalloc.start()
    optimizer.step(network.gradient(*batch), 0.02)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1 << 20


def test_batch_result_is_independent_of_previous_batches(network):
    windows = make_windows(random_texts())
    for batch_slice in (slice(2), slice(None), slice(5, 8)):
        for method in (Network.gradient, Network.log_probabilities):
            expected = method(
                Network(ARCHITECTURE, network.vector), *windows[batch_slice]
            )
            assert method(network, *windows[batch_slice]) == pytest.approx(
                expected, abs=1e-12
            )


def test_matmul_calls_are_batched_across_rare_classes():
    def count_matmul_calls(n_classes):
        arch = Architecture(classes=n_classes)
        batch = Windows(
            np.arange(1, arch.n_symbols, n_classes),
            sizes_to_offsets([n_classes]),
            END_TOKEN_ID,
            arch,
        )[:]
        network = Network(arch, arch.initial_weights(np.ones(arch.n_symbols)))
        with patch.object(np, "matmul", wraps=np.matmul) as matmul:
            network.gradient(*batch)
        return matmul.call_count

    assert count_matmul_calls(100) == count_matmul_calls(10)


@pytest.mark.parametrize("commonest", [0, 800, 1599])
def test_batched_results_match_per_window_results_for_skewed_classes(commonest):
    arch = Architecture(classes=40)
    rng = np.random.default_rng(5)
    network = Network(
        arch, rng.normal(0, 0.3, len(arch.initial_weights(np.ones(arch.n_symbols))))
    )
    windows = Windows(
        (commonest + rng.zipf(1.3, 3000) - 1) % arch.n_symbols,
        sizes_to_offsets([5, 2995]),
        END_TOKEN_ID,
        arch,
    )
    single_windows = [windows[i : i + 1] for i in range(len(windows))]
    scores = np.concatenate(
        [network.log_probabilities(*window) for window in single_windows]
    )
    gradient = (
        sum(
            network.gradient(inputs, targets) * (targets >= 0).sum()
            for inputs, targets in single_windows
        )
        / 3002
    )
    np.testing.assert_allclose(
        network.log_probabilities(*windows[:]), scores, atol=1e-12
    )
    np.testing.assert_allclose(network.gradient(*windows[:]), gradient, atol=1e-12)


def test_encoder_is_built_lazily_after_unpickling(subwords):
    sample_words = pa.array(["the", "naïve", "x" * 100])
    ids, _ = subwords.spell(sample_words)
    unpickled = pickle.loads(pickle.dumps(subwords))
    assert unpickled._encoding is None
    assert unpickled.spell(sample_words)[0].tolist() == ids.tolist()


def test_replica_average_is_weighted_by_window_count():
    replicas = pa.record_batch(
        {
            "at": [8, 8, 8],
            "values": [[1.0, 0.0], [2.0, 8.0], [7.0, 0.0]],
            "seen": [1, 3, 4],
        }
    )
    [mean] = language_model._average_weights(iter([replicas[:2], replicas[2:]]))
    assert mean.to_pylist() == [{"at": 8, "values": [35 / 8, 3.0]}]


@pytest.mark.parametrize("frequent_words", [0, 50, 500_000])
def test_encoding_is_independent_of_frequent_word_limit(
    spark, subwords, frequent_words
):
    texts = [*EDGE_CASE_TEXTS, random_text(5, 2000), random_text(6, 2000)]
    model = init_model(make_documents(spark, texts[:-1]), subwords)
    rows_by_id = collect_by_id(
        encode_documents(make_documents(spark, texts), model, frequent_words)
    )
    for doc_id, text in enumerate(texts):
        ids, _ = subwords.spell(pa.array(words(text, lower=True), pa.string()))
        assert rows_by_id[doc_id].symbols == model.network.symbols[ids].tobytes()


def test_adam_matches_reference_update_rule():
    weights = np.zeros(5)
    expected = np.zeros(5)
    first_moment = 0
    second_moment = 0
    optimizer = Adam(weights)
    for step, gradient in enumerate(
        np.random.default_rng(4).normal(size=(20, 5)), start=1
    ):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.02
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step))
        )
        optimizer.step(gradient, 0.02)
    assert weights == pytest.approx(expected)


def test_attention_learns_dependencies_beyond_previous_token(spark, subwords):
    rng = np.random.default_rng(2)
    colors = ["red", "blue", "green", "black"]

    def make_text(is_consistent):
        pairs = [
            (colors[n], colors[n if is_consistent else n - 1])
            for n in rng.integers(0, 4, 60)
        ]
        return " ".join(f"if {first} then {second} and" for first, second in pairs)

    docs = make_documents(spark, [make_text(True) for _ in range(300)]).coalesce(2)
    model = train_language_model(
        docs, subwords, training=TrainingConfig(batch_windows=8)
    )
    consistent, inconsistent = sorted(
        score_documents(
            make_documents(spark, [make_text(True), make_text(False)]), model
        ).collect()
    )
    assert (
        consistent.score > 1.3 * 60 * log10(1 / 4)
        and inconsistent.score < 2 * consistent.score
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, subwords):
    training_texts = [*EDGE_CASE_TEXTS[:8], random_text(1, 3000), "x" * 50_000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(2, 50_000), "x" * 50_000]),
        *[(99, random_text(1, 30))] * 2,
        (None, random_text(3, 30)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score", "row", "n_tokens", "word"
    )
    model = train_language_model(
        make_documents(spark, training_texts).coalesce(1), subwords
    )
    score_unigrams, _ = unigram_scorer(training_texts)

    scored_rows = score_documents(docs.coalesce(2), model, frequent_words=50).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        row[1:4] == score_unigrams(dict(rows)[row.doc_id]) and -np.inf < row.score < 0
        for row in scored_rows
    )
    assert np.ptp([row.score for row in scored_rows if row.n_tokens == 1]) < 1e-5
    assert score_documents(docs.limit(0), model).collect() == []


def test_each_training_subword_has_unique_symbol(spark, subwords):
    text = random_text(4, 30_000)
    seen_ids = np.unique(subwords.spell(pa.array(text.split()))[0])
    model = init_model(make_documents(spark, [text]), subwords).network
    assert len(seen_ids) > Architecture().n_symbols
    assert (
        np.bincount(model.symbols)[model.symbols[seen_ids]] == 1
    ).all() and not model.log_shares[seen_ids].any()


def test_symbol_table_scales_to_full_vocabulary(subwords):
    model = language_model._init_subword_model(
        subwords, np.arange(subwords.end + 1) + 1.0, Architecture()
    )
    assert len(np.unique(model.symbols)) == subwords.end + 1
    inputs, targets = model.windows(pa.array([model.symbols[:-1].tobytes()]))[:]
    probabilities = np.exp(
        Network(model.shape, model.weights).log_probabilities(inputs, targets)[
            targets >= 0
        ]
    )
    assert probabilities.all() and probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_untrained_model_predicts_uniform_distribution(spark, subwords):
    model = train_language_model(make_documents(spark, []), subwords)
    [row] = score_documents(make_documents(spark, ["the"]), model).collect()
    assert row[1:] == (
        2,
        0,
        pytest.approx(0),
        pytest.approx(-2 * log10(subwords.end + 1)),
    )


def test_scores_query_trains_on_90_percent_and_scores_all_documents(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    score_unigrams, train_tokens = unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows_by_id = collect_by_id(queries.language_model_scores(spark, medium_dir))

    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        assert (row.n_tokens, row.n_known, row.base_score) == score_unigrams(
            texts[doc_id]
        )
        assert (row.held_out, row.train_tokens) == (doc_id in held_out, train_tokens)
    # The network scores every subword of an out-of-vocabulary word, while the unigram model applies only a fixed penalty.
    assert sum(rows_by_id[doc_id].score for doc_id in held_out) > 1.2 * sum(
        rows_by_id[doc_id].base_score for doc_id in held_out
    )
