"""The insults and their obfuscated forms here are synthetic test data."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lendmill.llm import queries
from lendmill.llm.corpus import is_held_out, read_table
from lendmill.llm.deobfuscation import (
    NUM_CONTEXTS,
    SYMBOLS,
    Decoder,
    fit_character_model,
    with_restored_text,
)
from lendmill.llm.toxicity import THRESHOLD, fit_toxicity_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    to_row_counter,
    make_corpus_df,
    make_docs,
    generate_text,
    read_sample_column,
    generate_words,
)

INSULTS = ["idiot", "stupid", "loser", "moron"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        [
            generate_text(seed, 20),
            *random.Random(seed).sample(INSULTS, 3),
            "what a good book",
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs(
        (
            generate_toxic_text(seed)
            if seed % 4 == 0
            else f"{generate_text(seed, 23)} what a good book"
        )
        for seed in range(400)
    )
    labels = [(doc.doc_id, int(doc.doc_id % 4 == 0)) for doc in docs]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (12, 0),
        (12, 0),
        (13, 0),
        (100, 0),
        (9_999, 1),
    ]
    return fit_toxicity_model(
        make_corpus_df(spark, docs + EDGE_CASE_DOCS),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t", "idiot "),
        ("$TUP!D, l0$3r!", "stupid loser "),
        ("what m o r o n", "what moron "),
        ("i.d.i.o.t l-o-s-e-r", "idiot loser "),
        ("what  i  d  i  o  t", "what idiot "),
        ("what a l  o  s  e  r", "what a loser "),
        ("s  t  u  p  i  d    l  o  s  e  r", "stupid loser "),
        ("іdіоt МОRОN lοsεr", "idiot moron loser "),
        ("m о r о n", "moron "),
        ("stuuuuupid m0000ron", "stupid moron "),
        (f"l0ser{'3.14159,' * 5}m0ron", "loser moron "),
        ("what a good book, 2024.", "what a good book 2024 "),
    ],
)
def test_decoder_restores_obfuscated_words_and_preserves_plain_words(
    model, written, meant
):
    assert Decoder(model.character_model).restore(pa.array([written])).to_pylist() == [
        meant
    ]


@pytest.mark.parametrize(
    "written",
    ["l0$3r", "g00d", "1.d1", "bo*k!s", "aaab", "x1|6", "mоr0\tn 1", "q*1|6*z"],
)
def test_viterbi_finds_minimum_cost_path(model, written):
    def compute_path_cost(path: tuple) -> float:
        total, context = 0.0, 0
        for letter, symbol, edge_cost in path:
            total += edge_cost
            if letter and (symbol or context):
                total += float(model.character_model[context * SYMBOLS + symbol])
                context = (context * SYMBOLS + symbol) % NUM_CONTEXTS if symbol else 0
        return total

    decoder = Decoder(model.character_model)
    best_path = min(itertools.product(*decoder.lattice(written)), key=compute_path_cost)
    assert decoder.decode(written) == " ".join(
        "".join(letter for letter, _, _ in best_path).split()
    )


def test_character_model_is_normalized_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCS)
    costs = fit_character_model(docs_df)
    assert np.exp(-costs).reshape(-1, SYMBOLS).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert np.array_equal(costs, fit_character_model(docs_df.repartition(3)))


def test_drops_obfuscated_insults_and_keeps_edge_case_docs(spark, model):
    toxic_texts = [
        generate_toxic_text(999),
        "you 1d10t, so stuuuupid, such l.o.s.e.r",
        f"{LONG_TEXT} idiot stupid loser moron",
    ]
    filtered_df = model.drop_toxic(
        make_corpus_df(spark, EDGE_CASE_DOCS + make_docs(toxic_texts))
    )
    assert to_row_counter(filtered_df) == to_row_counter(
        make_corpus_df(spark, EDGE_CASE_DOCS)
    )


def test_scores_match_reference_logistic_regression_on_most_toxic_restored_window(
    spark, model
):
    def compute_reference_score(restored: list[str]) -> float:
        windows = [
            set(restored[start : start + 400])
            for start in range(0, max(len(restored) - 200, 1), 200)
        ]
        counts = [
            [sum(f"{word} ".startswith(cue) for word in window) for cue in model.cues]
            for window in windows
        ]
        max_window_score = (np.log2(1 + np.array(counts)) @ model.weights[:-2]).max()
        return 1 / (
            1
            + math.exp(
                -max_window_score
                - model.weights[-2] * math.log(len(windows))
                - model.weights[-1]
            )
        )

    rng, texts = random.Random(4), []
    for length in (
        0,
        1,
        199,
        200,
        201,
        399,
        400,
        401,
        600,
        601,
        *range(700, 2_000, 90),
    ):
        words = generate_words(length, length)
        for i in rng.sample(range(length), min(length, 4)):
            words[i] = rng.choice([*INSULTS, "idiots", "m0r0nic"])
        texts.append(" ".join(words))
    rows = model.score(
        with_restored_text(
            make_corpus_df(spark, make_docs(texts)), model.character_model
        )
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [compute_reference_score(row.restored.split()) for row in rows]
    )


def test_million_character_doc_is_dropped_only_with_toxic_passage(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity_model(docs_df, labels_df.filter(~is_held_out()))
    held_out_rows = (
        fitted_model.score(docs_df.filter(is_held_out())).orderBy("doc_id").collect()
    )
    clean_text = "\n".join(
        row.text or "" for row in held_out_rows + held_out_rows[::-1] if row.score < 0.1
    )[:1_000_000]
    toxic_rows = sorted(
        (row for row in held_out_rows if row.score >= THRESHOLD),
        key=lambda row: row.score,
    )
    passage = toxic_rows[len(toxic_rows) // 2].text

    long_docs = make_docs(
        [clean_text, f"{clean_text[:500_000]} {passage} {clean_text[500_000:]}"]
    )
    assert len(clean_text) == 1_000_000
    assert to_row_counter(
        fitted_model.drop_toxic(make_corpus_df(spark, long_docs)), "doc_id"
    ) == {(100,): 1}


def test_null_and_empty_texts_have_no_words_and_same_low_score(spark, model):
    scored_df = model.score(
        with_restored_text(
            make_corpus_df(spark, make_docs([None, "", " ... "])), model.character_model
        )
    )
    [(restored, score)] = to_row_counter(scored_df, "restored", "score")
    assert restored == "" and 0 <= score < THRESHOLD


def test_model_fit_on_empty_corpus_flags_nothing_as_toxic(spark):
    empty_model = fit_toxicity_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert empty_model.score(make_corpus_df(spark, [])).collect() == []
    assert (
        empty_model.drop_toxic(
            make_corpus_df(spark, make_docs([generate_toxic_text(1)]))
        ).count()
        == 1
    )


def test_report_meets_f1_threshold_on_held_out_documents(spark, sample_dir):
    labels = read_sample_column(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_sample_column(sample_dir, "documents", "lang")
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8
