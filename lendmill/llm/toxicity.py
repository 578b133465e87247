"""Toxicity scoring for deobfuscated text (see ``deobfuscation``).

The classifier is a logistic regression on *cues*: word and word-prefix features that indicate toxic documents. Cue
weights are non-negative, so benign text around an insult cannot cancel it out. Cues are summed within overlapping
windows that cover the whole text, and the score comes from the highest-scoring window, corrected for the window count.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.adam import Adam
from lendmill.llm.arrays import (
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from lendmill.llm.corpus import sampling_hash, pack_documents
from lendmill.llm.deobfuscation import Decoder, fit_character_model, with_restored_text
from lendmill.llm.near_dedup import drop_near_duplicates
from lendmill.llm.tasks import apply_text_udf, cache_per_worker
from lendmill.operators.relational import first_per_key
from lendmill.workspace import materialize

THRESHOLD = 0.7

# Prefix lengths used to derive cues from a word plus its trailing space. The last length captures whole words.
CUE_LENGTHS = (4, 5, 6, 7, 8, 9, 32)

# Maximum false discovery rate for cue selection. The regression would use spurious cues to overfit label noise, and a
# long enough text contains all of them.
FALSE_CUE_SHARE = 0.25

# L1 and L2 regularization strength, dropout rate for a document's cue words, and number of training steps.
# Dropout keeps the regression from relying on several insults occurring together.
PENALTY = 0.02
HIDDEN_SHARE = 0.3
TRAINING_STEPS = 400

# Sliding window size in words. The stride is half a window.
WINDOW_WORDS = 400

# The odds are divided by the window count to at most this power, so a long document cannot mask one toxic passage.
MAX_LENGTH_ALLOWANCE = 0.5

FEATURES_SCHEMA = "windows long, found array<struct<window long, cue long, words long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A ``character_model`` for deobfuscation, plus ``weights`` for the ``cues``, the length and the intercept."""

    character_model: np.ndarray
    cues: list[str]
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the document is toxic.

        The score depends only on the text, so duplicates score the same. Null or empty text scores as having no cues.
        """
        get_decoder = cache_per_worker(docs.sparkSession, Decoder, self.character_model)
        get_matcher = cache_per_worker(docs.sparkSession, _CueMatcher, self.cues)
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            features = _FeatureMatrix(
                get_matcher().evidence(get_decoder().restore(texts))
            )
            return pa.array(
                features.probabilities(
                    weights, features.strengths(features.counts, weights)
                )
            )

        return docs.withColumn("score", apply_text_udf(score_texts, "double"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input columns."""
        scored = self.score(pack_documents(docs).select("row", "row.text"))
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 12_000, max_cues: int = 2_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, conflicting labels resolve to
    toxic, and both duplicate ids and near-duplicate texts are deduplicated. Without a toxic example, all scores are low.
    At most ``max_cues`` cues are selected, ranked by significance with ties broken alphabetically.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.filter("toxic is not null").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_key = sampling_hash("doc_id")
    sampled_labels = (
        doc_labels.filter(sample_key * doc_labels.count() < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    texts = first_per_key(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    restored = materialize(
        with_restored_text(texts, character_model).selectExpr(
            "doc_id", "toxic", "restored as text"
        )
    )
    sample = materialize(drop_near_duplicates(restored), replaces=restored)

    cues = _select_discriminative_cues(sample, max_cues)
    get_matcher = cache_per_worker(docs.sparkSession, _CueMatcher, cues)
    features = apply_text_udf(
        lambda chunk: get_matcher().evidence(chunk), FEATURES_SCHEMA
    )
    examples = (
        sample.select("doc_id", "toxic", features.alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = _fit_weights(
        _FeatureMatrix(examples["evidence"].combine_chunks()),
        examples["toxic"].to_numpy(),
        len(cues),
    )
    return ToxicityModel(character_model, cues, weights)


def _select_discriminative_cues(sample: DataFrame, max_cues: int) -> list[str]:
    """Select the cues most strongly associated with toxicity, among those found in at least two toxic documents.

    Each cue gets a likelihood ratio test over the matching words, counted once per document. The significance level is
    derived from the number of tests and ``FALSE_CUE_SHARE`` (Benjamini and Hochberg, 1995).
    """
    vocabulary = materialize(
        sample.filter("text != ''")
        .selectExpr(
            "if(toxic, doc_id, null) as offender",
            "explode(array_distinct(split(rtrim(text), ' '))) as word",
        )
        .groupBy("word")
        .agg(
            *map(
                F.expr,
                [
                    "count(offender) hits",
                    "count(*) uses",
                    "min(offender) earliest",
                    "max(offender) latest",
                ],
            )
        )
    )
    base_rate, num_tests = vocabulary.selectExpr(
        "zeroifnull(sum(hits) / sum(uses))", "count(*)"
    ).first()
    prefixes_sql = ", ".join(f"left(word || ' ', {length})" for length in CUE_LENGTHS)
    log_ratio_sql = f"hits * ln(rate / {base_rate}D) + if(rate = 1, 0, (uses - hits) * ln((1 - rate) / (1 - {base_rate}D)))"
    top_cues = (
        vocabulary.selectExpr(
            "*", f"explode(array_distinct(array({prefixes_sql}))) as cue"
        )
        .groupBy("cue")
        .agg(
            *map(
                F.expr,
                [
                    "sum(hits) hits",
                    "sum(uses) uses",
                    "min(earliest) < max(latest) is_shared",
                ],
            )
        )
        .withColumn("rate", F.expr("hits / uses"))
        .filter(f"is_shared and rate > {base_rate}D")
        .selectExpr("cue", f"{log_ratio_sql} as surprise")
        .orderBy(F.desc("surprise"), "cue")
        .take(max_cues)
    )
    expected_false_positives = [num_tests * np.exp(-row.surprise) for row in top_cues]
    cutoff = max(
        (
            rank
            for rank, count in enumerate(expected_false_positives, 1)
            if count <= FALSE_CUE_SHARE * rank
        ),
        default=0,
    )
    return [row.cue for row in top_cues[:cutoff]]


class _CueMatcher:
    def __init__(self, cues: list[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for cue_id, cue in enumerate(cues):
            self._automaton.add_word(f" {cue}", (cue_id, len(cue)))
        self._automaton.make_automaton()

    def evidence(self, restored_texts: pa.Array) -> pa.StructArray:
        """Extract each restored text's window count and its number of distinct matching words per window and cue."""
        texts = restored_texts.to_pylist()
        window_counts = [
            max((text.count(" ") - 1) // (WINDOW_WORDS // 2), 1) for text in texts
        ]
        cue_counts = [
            self._tally(f" {text}", count) if self._automaton else []
            for text, count in zip(texts, window_counts)
        ]
        window, cue, words = (
            np.array([entry for entries in cue_counts for entry in entries], np.int64)
            .reshape(-1, 3)
            .T
        )
        matches = to_list_array(
            to_struct_array(window=window, cue=cue, words=words),
            lengths_to_offsets([len(entries) for entries in cue_counts]),
        )
        return to_struct_array(windows=np.array(window_counts, np.int64), found=matches)

    def _tally(self, text: str, num_windows: int) -> list[tuple[int, int, int]]:
        matches, start, word_index = set(), 0, 0
        for end, (cue_id, length) in self._automaton.iter(text):
            word_index = word_index + text.count(" ", start, end - length)
            start = end - length
            stride_index = word_index // (WINDOW_WORDS // 2)
            word = text[start : text.index(" ", end)]
            matches |= {
                (max(stride_index - 1, 0), cue_id, word),
                (min(stride_index, num_windows - 1), cue_id, word),
            }
        return [
            (*key, count)
            for key, count in sorted(Counter(match[:2] for match in matches).items())
        ]


class _FeatureMatrix:
    """Regression features for a batch of documents, with per-window cue counts stored as a sparse matrix."""

    def __init__(self, features: pa.StructArray) -> None:
        window_counts, matches = features.flatten()
        self.documents = np.repeat(
            np.arange(len(matches)), matches.value_lengths().to_numpy()
        )
        window_ids, self.cues, self.counts = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        self.lengths = np.log(window_counts.to_numpy())
        self._begins_window = is_run_start(self.documents) | is_run_start(window_ids)

    def strengths(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return log-scaled cue counts in each document's highest-scoring window (first on ties), and 0 elsewhere."""
        log_counts = np.log2(1 + counts)
        window_ids = np.cumsum(self._begins_window) - 1
        doc_indices = self.documents[self._begins_window]
        order = np.lexsort(
            [-np.bincount(window_ids, weights[self.cues] * log_counts), doc_indices]
        )
        is_top_window = np.zeros(len(doc_indices), bool)
        is_top_window[order] = is_run_start(doc_indices)
        return log_counts * is_top_window[window_ids]

    def probabilities(self, weights: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        cue_logits = np.bincount(
            self.documents, weights[self.cues] * strengths, len(self.lengths)
        )
        return 0.5 + 0.5 * np.tanh(
            (cue_logits + weights[-2] * self.lengths + weights[-1]) / 2
        )


def _fit_weights(
    features: _FeatureMatrix, labels: np.ndarray, num_cues: int
) -> np.ndarray:
    """Fit the logistic regression with Adam, using a weak prior to keep the intercept low.

    The length weight is constrained to be non-positive, since more windows raise the maximum score by chance.
    """
    rng = np.random.default_rng(0)
    prior = np.append(np.zeros(num_cues + 1), -3.0)
    weights = prior.copy()
    optimizer = Adam([weights], TRAINING_STEPS, rate=0.2)
    for _ in range(TRAINING_STEPS):
        strengths = features.strengths(
            rng.binomial(features.counts, 1 - HIDDEN_SHARE), weights
        )
        errors = features.probabilities(weights, strengths) - labels
        cue_grads = (
            np.bincount(features.cues, errors[features.documents] * strengths, num_cues)
            + PENALTY
        )
        optimizer.step(
            [
                np.append(cue_grads, [errors @ features.lengths, errors.sum()])
                + PENALTY * (weights - prior)
            ]
        )
        weights[:num_cues], weights[-2] = np.maximum(weights[:num_cues], 0), np.clip(
            weights[-2], -MAX_LENGTH_ALLOWANCE, 0
        )
    return weights
