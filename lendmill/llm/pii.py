"""PII detection with weak supervision, using only Spark SQL.

A single pass over the text extracts candidate spans, which regex, gazetteer and context labeling functions vote on (see
``pii_rules``). Expectation-maximization estimates each function's accuracy from their agreement across the corpus. The
weighted votes then provide training labels for a logistic regression that also uses kind and shape features, so it can
classify candidates on which every labeling function abstains.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.llm import weak_supervision
from lendmill.llm.corpus import document_key, pack_documents, sanitize_text
from lendmill.llm.pii_rules import (
    HIGH_CONFIDENCE_DETECTORS,
    DETECTORS,
    KINDS,
    build_labeling_functions,
)
from lendmill.workspace import materialize

CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated labeling function ``accuracies`` and the final classifier's feature ``weights``."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate span is PII."""
        terms = (
            feature * self.weights[name] for name, feature in _build_features().items()
        )
        return 1 / (1 + F.exp(-functools.reduce(operator.add, terms)))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and PII ``spans``, with the spans sorted by kind and start.

    A span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the classifier's ``score``, and a
    ``certain`` flag. Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    ``certain`` and always kept. Other spans must score at least ``threshold`` and are dropped if they overlap a
    ``certain`` or earlier span. Null or empty text has no spans, and duplicate rows each get the same spans.
    """
    candidates = materialize(find_candidate_spans(docs))
    scored = candidates.withColumn(
        "score", fit_span_classifier(candidates).probability()
    )
    accepted = scored.filter(
        F.col("kind").isNull() | F.col("certain") | (F.col("score") >= threshold)
    )
    span = F.struct("kind", "start", "end", "score", "certain")
    ranked = F.struct(
        F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank"),
        span.alias("span"),
    )
    spans = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), ranked)))[
        "span"
    ]
    spans_by_row = (
        _resolve_overlaps(accepted).groupBy("row", "key").agg(spans.alias("spans"))
    )
    return spans_by_row.select("key", "key.doc_id", "spans")


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a ``[kind]`` placeholder, merging overlapping spans."""
    text = F.col("row.text")
    sorted_spans = F.expr(
        "sort_array(transform(spans, span -> (span.start, span.end, span.kind)))"
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["upto"] + 1, span["start"] - acc["upto"])
        with_placeholder = F.format_string("%s%s[%s]", acc["text"], gap, span["kind"])
        redacted_prefix = F.when(
            span["start"] >= acc["upto"], with_placeholder
        ).otherwise(acc["text"])
        return F.struct(
            redacted_prefix.alias("text"),
            F.greatest(acc["upto"], span["end"]).alias("upto"),
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["upto"] + 1))

    redacted = F.aggregate(
        sorted_spans,
        F.expr("struct('' as text, 0 as upto)"),
        redact_span,
        append_remaining_text,
    )
    joined = pack_documents(docs).join(
        detections.filter("size(spans) > 0").select("key", "spans").distinct(),
        "key",
        "left",
    )
    return joined.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every detector match with its offsets and features, keyed by input ``row``.

    Each input row also gets a sentinel record with a null ``kind``. The text between matches provides their context,
    and a running sum of lengths gives their offsets.
    """
    text = F.col("text")
    detector_ids = range(len(DETECTORS))
    prefilter_columns = {
        pattern: f"has_{i}"
        for i, pattern in enumerate(sorted({detector.needs for detector in DETECTORS}))
    }
    matches, gaps = {}, {}
    for i, detector in enumerate(DETECTORS):
        extracted = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        matches[f"matches_{i}"] = F.when(
            F.col(prefilter_columns[detector.needs]), extracted
        ).otherwise(F.array())
        gaps[f"gaps_{i}"] = F.when(
            F.size(f"matches_{i}") > 0, F.split(text, detector.pattern)
        )
    match_structs_sql = ", ".join(
        f"""transform(matches_{i}, (value, place) -> named_struct(
            'finder', {i}, 'place', place, 'value', value, 'gap', length(gaps_{i}[place]),
            'before', right(gaps_{i}[place], {CONTEXT_CHARACTERS}), 'after', left(gaps_{i}[place + 1], 2)))"""
        for i in detector_ids
    )

    def select_by_detector(expressions: list[str]) -> Column:
        return F.expr(
            f"case finder {' '.join(f'when {i} then {expressions[i]}' for i in detector_ids)} end"
        )

    matched = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key(),
            sanitize_text().alias("text"),
        )
        .withColumns(
            {name: text.rlike(pattern) for pattern, name in prefilter_columns.items()}
        )
        .withColumns(matches)
        .withColumns(gaps)
        .selectExpr("row", "key", f"inline(concat(array(null), {match_structs_sql}))")
        .withColumn(
            "kind", select_by_detector([repr(detector.kind) for detector in DETECTORS])
        )
        .withColumn(
            "passes", select_by_detector([detector.check for detector in DETECTORS])
        )
        .withColumn(
            "certain",
            (F.col("finder") < len(HIGH_CONFIDENCE_DETECTORS)) & F.col("passes"),
        )
        .withColumns(
            build_labeling_functions()
            | _build_shape_features()
            | {"length": F.length("value")}
        )
    )
    end_offset = F.expr(
        "int(sum(gap + length) over (partition by row, finder order by place))"
    )
    return matched.withColumn("end", end_offset).selectExpr(
        "row",
        "key",
        "kind",
        "end - length as start",
        "end",
        "certain",
        *build_labeling_functions(),
        *_build_shape_features(),
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train the classifier on all spans from ``find_candidate_spans`` that received at least one vote.

    Only distinct feature vectors are collected to the driver. The number of kinds, labeling functions and shape
    features keeps these below 16,000.
    """
    vote_columns = list(build_labeling_functions())
    features = _build_features()
    with_votes = candidates.filter(
        F.col("kind").isNotNull() & (F.greatest(*map(F.abs, vote_columns)) > 0)
    )
    feature_counts = (
        with_votes.select(*(feature.alias(name) for name, feature in features.items()))
        .groupBy(*features)
        .count()
    )
    training_data = np.array(sorted(feature_counts.collect()), float).reshape(
        -1, len(features) + 1
    )
    inputs = training_data[:, :-1]
    votes = training_data[:, 1 : 1 + len(vote_columns)]
    counts = training_data[:, -1]

    accuracies = weak_supervision.estimate_accuracies(votes, counts)
    vote_weights = weak_supervision.log_odds(
        [weak_supervision.PRIOR_SHARE, *accuracies]
    )
    posteriors = weak_supervision.compute_posteriors(votes, accuracies)
    prior = np.pad(vote_weights, (0, len(features) - len(vote_weights)))
    weights = weak_supervision.fit_classifier(
        inputs, posteriors > 0.5, counts * np.abs(2 * posteriors - 1), prior
    )
    return SpanClassifier(
        dict(zip(vote_columns, accuracies.tolist())),
        dict(zip(features, weights.tolist())),
    )


def _build_shape_features() -> dict[str, Column]:
    return {
        "is_assigned": F.col("before").rlike(r"""[=:]\s*["']?\z"""),
        "is_long": F.length("value") >= 12,
        "is_grouped": F.col("value").rlike(r"[0-9][ .-][0-9]"),
    }


def _build_features() -> dict[str, Column]:
    """Build the classifier's features, in order: intercept, labeling function votes, shape features, one-hot kind."""
    precomputed = {
        name: F.col(name).cast("int")
        for name in (*build_labeling_functions(), *_build_shape_features())
    }
    return (
        {"constant": F.lit(1)}
        | precomputed
        | {f"is_{kind}": (F.col("kind") == kind).cast("int") for kind in KINDS}
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    def build_preceding_window(*order_by: Column) -> Window:
        return (
            Window.partitionBy("row")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    certain = F.col("certain")
    start = F.col("start")
    end = F.col("end")
    ascending_window = build_preceding_window(
        start, certain.desc(), end.desc(), F.col("kind")
    )
    overlaps_previous_certain = (
        F.max(F.when(certain, end)).over(ascending_window) > start
    )
    overlaps_next_certain = (
        F.min(F.when(certain, start)).over(build_preceding_window(start.desc())) < end
    )
    for overlaps in (
        overlaps_previous_certain | overlaps_next_certain,
        F.max(end).over(ascending_window) > start,
    ):
        spans = spans.withColumn(
            "gives_way", (overlaps & ~certain).eqNullSafe(True)
        ).filter("not gives_way")
    return spans
