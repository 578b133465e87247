"""Language identification with a byte-level bidirectional GRU (see ``gru``).

The network is trained on windows drawn from any position in a bounded sample of documents. At inference it labels
every byte of every text. Texts are split into windows so that texts of any length can be batched together, and each
direction's hidden state is initialized from the adjacent context bytes. A document's probabilities are averaged over
its letters, so for a multilingual document they reflect the proportion of each language.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm import gru
from lendmill.llm.arrays import (
    is_run_start,
    to_flat_bytes,
    to_list_array,
    spans,
    to_struct_array,
)
from lendmill.llm.corpus import sampling_hash, sanitize_text
from lendmill.llm.tasks import apply_text_udf
from lendmill.operators.relational import broadcast_if_small
from lendmill.workspace import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Inference window length and batch size, chosen so that one time step fits in the CPU cache.
WINDOW_BYTES, WINDOWS_AT_ONCE = 256, 512

# Training batch size (new windows per step) and window length.
TRAINING_WINDOWS, TRAINING_WINDOW_BYTES = 128, 48


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and the ``languages`` that correspond to its classes.

    Each window's initial hidden state is computed from ``context_bytes`` on either side, which is well beyond the
    longest dependency that the network sees in training.
    """

    languages: list[str]
    network: gru.Network
    context_bytes: int = 2 * TRAINING_WINDOW_BYTES

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

        A text that is null or has no letters gets ``und`` with score 0. Only the text is used, so duplicate rows get
        the same prediction. Ties are broken alphabetically. Existing columns with these names are replaced.
        """
        predictions = docs.withColumn(
            "lang_pred", apply_text_udf(self._pool, "lang string, score double")
        )
        return predictions.withColumns(
            {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
        )

    def label_spans(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_spans``: the byte ranges [``start``, ``end``) with the same predicted ``lang``."""
        return docs.withColumn(
            "lang_spans",
            apply_text_udf(
                self._runs, "array<struct<start long, end long, lang string>>"
            ),
        )

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split the texts into windows and yield (windows, text indices, class probabilities) for each batch."""
        data, offsets = to_flat_bytes(pc.ascii_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        window_starts = offsets[text_idx] + spans(0, window_counts) * WINDOW_BYTES
        for batch_start in range(0, len(window_starts), WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + WINDOWS_AT_ONCE)
            text_starts = offsets[text_idx[batch]]
            text_ends = offsets[text_idx[batch] + 1]
            context = self.context_bytes
            byte_indices = (
                window_starts[batch]
                + np.arange(-context, WINDOW_BYTES + context)[:, None]
            )
            windows_with_context = _gather_padded_bytes(
                data, byte_indices, text_starts, text_ends
            )
            left_context, windows, right_context = np.split(
                windows_with_context, [context, context + WINDOW_BYTES]
            )
            state = gru.compute_context_state(self.network, left_context, right_context)
            yield windows, text_idx[batch], gru.probabilities(
                self.network, windows, state
            )

    def _pool(self, texts: pa.Array) -> pa.StructArray:
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for windows, text_idx, probs in self._read(texts):
            np.add.at(
                prob_sums,
                text_idx,
                (probs * _is_letter_byte(windows)[:, None]).sum(axis=0).T,
            )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return to_struct_array(
            lang=pc.if_else(
                has_letter,
                pa.array(self.languages).take(prob_sums.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=np.divide(
                prob_sums.max(axis=1),
                prob_sums.sum(axis=1),
                out=np.zeros(len(texts)),
                where=has_letter,
            ),
        )

    def _runs(self, texts: pa.Array) -> pa.ListArray:
        _, offsets = to_flat_bytes(texts)
        batch_labels = [
            probs.argmax(axis=1).T[windows.T != gru.PADDING]
            for windows, _, probs in self._read(texts)
        ]
        labels = np.concatenate([*batch_labels, [-1]])
        is_start = is_run_start(labels)
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        run_offsets = np.searchsorted(bounds, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
        langs = pa.array(self.languages).take(labels[bounds[:-1]])
        return to_list_array(
            to_struct_array(
                start=bounds[:-1] - text_starts,
                end=bounds[1:] - text_starts,
                lang=langs,
            ),
            run_offsets,
        )


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 20_000,
    hidden_size: int = 12,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_documents`` rows, sampled evenly across languages.

    Rows with no language or no letters are skipped. If none remain, the model predicts ``und`` for every text.
    Inference time per byte is roughly linear in ``hidden_size``; many languages need more hidden units and more steps.
    """
    sample = _sample_windows(
        docs, sample_documents, max(steps, 1) * TRAINING_WINDOWS, seed
    )
    languages = sorted(sample["lang"].unique().to_pylist()) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), hidden_size, rng)
    if len(languages) > 1:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        gru.train(
            network,
            _iter_training_batches(sample["window"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageModel(languages, network)


def _sample_windows(
    docs: DataFrame, documents: int, windows: int, seed: int
) -> pa.Table:
    """Sample at least ``windows`` byte windows, with their ``lang``, uniformly from at most ``documents`` full texts.

    Windows are extracted during the scan, so no text is shuffled and no language's rows are collected in one place.
    """
    labeled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    labeled = labeled.select(
        "lang", sampling_hash("text", seed), sanitize_text().alias("text")
    )
    lang_counts = materialize(labeled.groupBy("lang").count())
    quota = documents / max(lang_counts.count(), 1)
    downsampled = labeled.join(broadcast_if_small(lang_counts), "lang").filter(
        F.col("ticket") * F.col("count") < quota
    )
    distinct_keys = (
        downsampled.filter(F.col("text").rlike(LETTER_PATTERN))
        .select("lang", "ticket")
        .distinct()
    )
    sampled_keys = materialize(
        distinct_keys.orderBy(F.xxhash64("ticket"), "lang").limit(documents)
    )

    windows_per_doc = -(-windows // max(sampled_keys.count(), 1))
    start = f"1 + int(pmod(xxhash64(ticket, number), greatest(length(text) - {TRAINING_WINDOW_BYTES} + 1, 1)))"
    sampled_windows = (
        labeled.join(F.broadcast(sampled_keys), ["lang", "ticket"])
        .selectExpr("lang", "ticket", "binary(text) as text")
        .selectExpr(
            "lang",
            "ticket",
            f"posexplode(transform(sequence(1, {windows_per_doc}), number -> substr(text, {start}, {TRAINING_WINDOW_BYTES})))",
        )
        .selectExpr("lang", "xxhash64(lang, ticket, pos) as turn", "col as window")
    )
    return sampled_windows.distinct().toArrow().sort_by("turn")


def _iter_training_batches(
    windows: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cycle through the windows, yielding batches with per-position labels and loss weights.

    About half are truncated to simulate short texts. About half are spliced with another window's bytes, so that the
    network learns to detect language switches instead of always predicting the first language it sees.
    """
    data, offsets = to_flat_bytes(windows)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    for batch_start in itertools.count(0, TRAINING_WINDOWS):
        window_idx = np.arange(batch_start, batch_start + TRAINING_WINDOWS) % len(
            windows
        )
        starts = offsets[window_idx]
        ends = np.minimum(
            offsets[window_idx + 1],
            starts + rng.integers(2, 2 * TRAINING_WINDOW_BYTES, TRAINING_WINDOWS),
        )
        positions = np.arange(TRAINING_WINDOW_BYTES)[:, None]
        source_idx = np.arange(TRAINING_WINDOWS) - (
            positions >= rng.integers(2 * TRAINING_WINDOW_BYTES, size=len(window_idx))
        )
        batch = _gather_padded_bytes(
            data, starts[source_idx] + positions, starts[source_idx], ends[source_idx]
        )
        yield batch, labels[window_idx[source_idx]], _is_letter_byte(batch) / batch.size


def _gather_padded_bytes(
    data: np.ndarray, indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Gather the bytes at ``indices``, padding where an index falls outside its column's [start, end) range."""
    return np.where(
        (starts <= indices) & (indices < ends),
        data.take(indices, mode="clip"),
        np.uint8(gru.PADDING),
    )


def _is_letter_byte(windows: np.ndarray) -> np.ndarray:
    """Mark the bytes of lowercased text that can be part of a letter. Digits and punctuation carry little signal."""
    return ((windows >= ord("a")) & (windows <= ord("z"))) | (
        (windows >= 0x80) & (windows != gru.PADDING)
    )
