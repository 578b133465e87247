"""All names, addresses, card numbers and keys here are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from lendmill.llm import queries, weak_supervision
from lendmill.llm.pii import (
    find_candidate_spans,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from lendmill.llm.pii_rules import DETECTORS, KINDS
from lendmill.workspace import materialize
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    to_row_counter,
    make_corpus_df,
    make_corpus_table,
    make_docs,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *" .-@+()\n_x1é🙂٣",
    *[
        "a@b.co",
        "b.c",
        "10.0.0.1",
        "255.",
        "256.",
        "007.",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+44 20 7946",
    ],
]


def test_certain_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=14)) for seed in range(500)
    ]
    texts += [
        f"{LONG_TEXT} last@example.org",
        "1 " * 20_000,
        "a@" + "b." * 20_000 + "c",
        "a@b.co_x@c.de",
    ]
    docs = EDGE_CASE_DOCS + make_docs(texts) + make_docs(texts[:20])
    pq.write_table(make_corpus_table(docs), tmp_path / "documents.parquet")

    expected = Counter()
    for doc in docs:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, doc.text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected[
            doc.doc_id,
            *map(len, spans),
            hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
        ] += 1

    assert (
        to_row_counter(
            queries.personal_data(spark, str(tmp_path)).drop("spans", "n_spans")
        )
        == expected
    )
    assert all(sum(row[kind] for row in expected) > 20 for kind in (1, 2, 3, 4))


def test_all_spans_match_reference_detection_scoring_and_overlap_resolution(spark):
    phrases = [
        "Dear Maria Lindqvist",
        "Software Foundation",
        "ship to 12 Acacia Avenue",
        "call 555-867-5309",
        "order",
    ]
    phrases += [
        "+1",
        "(434) 555-2368",
        "ssn 123-45-6789",
        "token = ghp_0a1b2c3d4e5f6a7b8c9d0e",
        "bob [at] example.com",
    ]
    phrases += [
        "email ann@example.org",
        "host 10.2.3.4",
        "card 4111 1111 1111 1111",
        "version 300.1.1.1",
        "🙂",
        "and",
    ]
    docs = make_docs(
        " ".join(random.Random(seed).choices(phrases, k=12)) for seed in range(300)
    )
    candidates_df = materialize(find_candidate_spans(make_corpus_df(spark, docs)))
    weights = fit_span_classifier(candidates_df).weights
    rows = candidates_df.where("kind is not null").collect()

    def overlaps_any(span, others) -> bool:
        return any(
            span.start < other.end and other.start < span.end for other in others
        )

    def is_likely_pii(row) -> bool:
        features = row.asDict() | {"constant": 1, f"is_{row.kind}": 1}
        return (
            sum(weight * features.get(name, 0) for name, weight in weights.items()) >= 0
        )

    expected = {}
    for doc in docs:
        doc_spans = [row for row in rows if row.key.doc_id == doc.doc_id]
        doc_spans.sort(key=lambda row: (row.start, -row.end, row.kind))
        patterns = [
            (detector.kind, detector.pattern.replace(r"\w", "A-Za-z0-9_"))
            for detector in DETECTORS
        ]
        matches = [
            (kind, *m.span())
            for kind, pattern in patterns
            for m in regex.finditer(pattern, doc.text)
        ]
        assert sorted((row.kind, row.start, row.end) for row in doc_spans) == sorted(
            matches
        )
        certain = [row for row in doc_spans if row.certain]
        likely = [
            row
            for row in doc_spans
            if is_likely_pii(row) and not overlaps_any(row, certain)
        ]
        selected_spans = certain + [
            row for i, row in enumerate(likely) if not overlaps_any(row, likely[:i])
        ]
        expected[doc.doc_id] = sorted(
            (KINDS.index(row.kind), row.start, row.end) for row in selected_spans
        )

    actual = find_personal_data(make_corpus_df(spark, docs)).collect()
    assert {
        row.doc_id: [(KINDS.index(s.kind), s.start, s.end) for s in row.spans]
        for row in actual
    } == expected
    assert {span[0] for spans in expected.values() for span in spans} == set(
        range(len(KINDS))
    )


def test_redacts_certain_and_weakly_supervised_spans(spark):
    redacted = {
        "🙂 Write to ann@example.org or call 555-867-5309.": "🙂 Write to [email] or call [phone].",
        "Dear Maria Lindqvist, we ship to 12 Acacia Avenue today.": "Dear [name], we ship to [address] today.",
        "ssn 123-45-6789, token = ghp_0a1b2c3d4e5f6a7b8c9d0e": "ssn [national_id], token = [secret]",
        "contact: bob [at] example [dot] com": "contact: [email]",
        "on +1 (434) 555-2368 or from 10.2.3.4": "on [phone] or from [ip]",
    }
    non_pii_texts = [
        "the Apache Software Foundation",
        "commit " + "a1" * 20,
        "order 000-12-3456",
        "version 300.1.1.1",
    ]
    docs = EDGE_CASE_DOCS + make_docs([*redacted, *non_pii_texts])
    docs_df = make_corpus_df(spark, docs)

    result = redact(docs_df, find_personal_data(docs_df))

    assert result.columns == docs_df.columns
    assert to_row_counter(result, "doc_id", "text") == Counter(
        (doc.doc_id, redacted.get(doc.text, doc.text)) for doc in docs
    )


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.65])
    labels = np.where(rng.random((50_000, 1)) < weak_supervision.PRIOR_SHARE, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert weak_supervision.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_learns_weighted_positive_rates():
    features = np.array([[1, 0], [1, 0], [1, 1], [1, 1]], float)
    targets = np.array([0, 1, 0, 1])
    weights = weak_supervision.fit_classifier(
        features, targets, np.array([900, 100, 200, 800.0]), np.zeros(2)
    )
    assert weak_supervision.logistic(features[1:3] @ weights) == pytest.approx(
        [0.1, 0.8], abs=0.02
    )


def test_span_detection_uses_no_python_udfs(spark, capsys):
    find_candidate_spans(
        make_corpus_df(spark, make_docs(["text"])).repartition(2)
    ).explain()
    assert not re.findall("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_corpus_has_no_spans(spark):
    assert find_personal_data(make_corpus_df(spark, [])).collect() == []
