from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lendmill.llm import gru, queries
from lendmill.llm.language import (
    UNDETERMINED,
    LanguageModel,
    _sample_windows,
    fit_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    to_row_counter,
    make_corpus_df,
    make_docs,
    read_sample_column,
)

# The first two synthetic languages share an alphabet, so only an order-sensitive model can distinguish them.
SYLLABLES = {
    "up": ["abc", "bcd", "cde"],
    "down": ["cba", "dcb", "edc"],
    "greek": ["κα", "λο", "με"],
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[lang], k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    langs = ["up"] * 8 + ["down", "greek"]
    docs = [
        Doc(seed, generate_language_text(langs[seed % 10], seed, 40), langs[seed % 10])
        for seed in range(400)
    ]
    invalid_docs = [Doc(None, None, "xx"), Doc(1, "1234", "xx"), Doc(2, "no label")]
    return fit_language_model(
        make_corpus_df(spark, docs + invalid_docs), sample_documents=160, steps=120
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(97, 101, (6, 5))
    labels = rng.integers(3, size=5)
    weights = rng.random((6, 5))

    def compute_loss() -> float:
        return -(
            weights
            * np.log(gru.probabilities(network, windows)[:, labels, np.arange(5)])
        ).sum()

    for param, gradient in zip(
        network, gru.compute_gradient(network, windows, labels, weights)
    ):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        param += perturbation
        loss_plus = compute_loss()
        param -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        param += perturbation


def test_distinguishes_languages_differing_only_in_letter_order(spark, model):
    docs = [
        Doc(seed, generate_language_text(lang, seed, 12).upper(), lang)
        for seed in range(500, 510)
        for lang in ("up", "down")
    ]
    assert model.languages == ["down", "greek", "up"]
    assert to_row_counter(
        model.predict(make_corpus_df(spark, docs)), "lang", "lang_pred"
    ) == {("up", "up"): 10, ("down", "down"): 10}


def test_spans_and_pooled_score_cover_entire_text(spark, model):
    text = f"{generate_language_text('up', 1, 5_000)} {generate_language_text('down', 2, 15_000)}"
    row = model.label_spans(
        model.predict(make_corpus_df(spark, make_docs([text])))
    ).first()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.05))
    assert [span.start for span in row.lang_spans] + [len(text)] == [0] + [
        span.end for span in row.lang_spans
    ]
    assert sum(
        span.end - span.start for span in row.lang_spans if span.lang == "up"
    ) == pytest.approx(20_000, rel=0.05)


def compute_reference_probabilities(network: gru.Network, text: str) -> np.ndarray:
    """Run the bidirectional GRU over the full text byte by byte and average the probabilities at letter positions."""
    text_bytes = text.encode().lower()
    logits = np.tile(network.bias.T.astype(float), (len(text_bytes), 1))
    for direction, positions in enumerate(
        [range(len(text_bytes)), reversed(range(len(text_bytes)))]
    ):
        state = np.zeros(network.inputs.shape[2])
        for position in positions:
            input_proj = network.inputs[:, 256 * direction + text_bytes[position]]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    probabilities = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    return probabilities[
        [byte >= 0x80 or chr(byte).isalpha() for byte in text_bytes]
    ].mean(axis=0)


@pytest.mark.parametrize(
    "context_bytes, tolerance", [(LanguageModel.context_bytes, 0.02), (2_000, 1e-4)]
)
def test_windowed_inference_matches_full_text_reference(
    spark, model, context_bytes, tolerance
):
    mixed_texts = [
        f"{generate_language_text('up', n, 20 * n)}, 7 {generate_language_text('greek', n, 61)}. {generate_language_text('down', n, 45)}"
        for n in range(1, 9)
    ]
    rows = (
        replace(model, context_bytes=context_bytes)
        .predict(make_corpus_df(spark, make_docs(["A", *mixed_texts])))
        .collect()
    )
    for row in rows:
        probabilities = compute_reference_probabilities(model.network, row.text)
        assert row.lang_pred == model.languages[probabilities.argmax()]
        assert row.score == pytest.approx(probabilities.max(), abs=tolerance)


def test_ties_are_broken_alphabetically_by_language(spark, model):
    uniform_network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    row = (
        replace(model, network=uniform_network)
        .predict(make_corpus_df(spark, make_docs(["abc"])))
        .first()
    )
    assert (row.lang_pred, row.score) == ("down", pytest.approx(1 / 3))


def test_training_windows_are_sampled_uniformly_across_long_text(spark):
    text = "".join(letter * 40_000 for letter in "abcdefghij")
    windows = _sample_windows(
        make_corpus_df(spark, [Doc(1, text, "long")] * 2),
        documents=5,
        windows=2_000,
        seed=0,
    )["window"]
    counts = Counter(window[0] for window in windows.to_pylist())
    assert sorted(counts.values()) == pytest.approx([200] * 10, abs=50)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = model.label_spans(
        model.predict(make_corpus_df(spark, EDGE_CASE_DOCS))
    ).collect()
    expected = Counter(
        (doc.doc_id, not any(map(str.isalpha, doc.text or "")))
        for doc in EDGE_CASE_DOCS
    )
    assert (
        Counter((row.doc_id, row.lang_pred == UNDETERMINED) for row in rows) == expected
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    untrained_model = fit_language_model(make_corpus_df(spark, []))
    assert untrained_model.predict(make_corpus_df(spark, [])).collect() == []
    assert (
        untrained_model.predict(make_corpus_df(spark, make_docs(["some words"])))
        .first()
        .lang_pred
        == UNDETERMINED
    )


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = read_sample_column(sample_dir, "documents", "lang")
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.95
    )
