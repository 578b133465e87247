"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Both positives and negatives are found by a columnar branch-and-bound scan (BOND: de Vries, Mamoulis, Nes and Kersten,
2002). A block of candidates is stored as one column per dimension, scanned in descending order of the anchor's
component magnitudes. The minimum and maximum of each remaining column bound its contribution to the score. Every few
columns, candidates that can no longer reach the top k of any requested score *window* are pruned from a bitmap, and
later columns are read only for the rest. The candidates remaining at the end have exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.vectors import BLOCK_ROWS, to_exact_matrices, search_in_blocks
from lendmill.operators.relational import top_n_per_key
from lendmill.workspace import materialize

DIMENSIONS_PER_STEP = 8

# Inclusive lower and upper score bounds.
ScoreWindow = tuple[float, float]
UNBOUNDED_SCORE_WINDOW = (-math.inf, math.inf)

POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "positive_score"], pa.int64())
)
NEGATIVES_SCHEMA = pa.schema(
    dict.fromkeys(
        [*POSITIVES_SCHEMA.names, "negative_id", "negative_score"], pa.int64()
    )
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of same-label rows to select per anchor.
        negatives: Number of different-label rows to select per positive.
        least_percent: Percentage of the positive's score below which a negative is too easy.
        most_percent: Percentage above which a negative is likely a mislabeled true match.
        block_rows: Number of anchors, and of candidates, that a task holds in memory at once.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.block_rows) < 1
            or self.least_percent > self.most_percent
        ):
            raise ValueError(f"A setting is out of range: {self}")

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the integer score range for a positive's negatives. A positive scoring below 0 has no negatives."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top negatives by inner product within the score window of each anchor-positive pair.

    Both inputs come from ``quantize_embeddings`` and have a ``label`` of any type. An anchor never matches its own id.
    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties are broken by the smaller id. An anchor without positives, a positive without negatives,
    or an empty input produces no rows.
    """
    by_label = (df.withColumn("group", F.col("label")) for df in (anchors, candidates))
    matches = search_in_blocks(
        *by_label,
        lambda *tile: _search_positives(*tile, config),
        POSITIVES_SCHEMA,
        config.block_rows,
    )
    positives = (
        top_n_per_key(
            matches,
            ["anchor_id"],
            [F.desc("positive_score"), "positive_id"],
            config.positives,
        )
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.expr("collect_list(array(positive_id, positive_score)) as positives"))
    )
    anchors = materialize(anchors.join(positives, "vec_id"))
    across_labels = (
        df.withColumn("group", F.isnotnull("label")) for df in (anchors, candidates)
    )
    matches = search_in_blocks(
        *across_labels,
        lambda *tile: _search_negatives(*tile, config),
        NEGATIVES_SCHEMA,
        config.block_rows,
    )
    order = [F.desc("negative_score"), "negative_id"]
    return top_n_per_key(
        matches, ["anchor_id", "positive_id"], order, config.negatives, "rank"
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class ColumnBlock:
    """Candidate vectors in columnar layout, with per-dimension min and max. The dtype must represent sums exactly."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._columns = np.ascontiguousarray(vectors.T)
        self._extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])

    def first_in_windows(
        self,
        anchor: np.ndarray,
        eligible_mask: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return (index, score) for the top ``k`` eligible candidates per window, breaking ties by lower index."""
        bitmap, scores = self.scan(anchor, eligible_mask, windows, k)
        order = np.argsort(-scores, kind="stable")
        indices, scores = np.flatnonzero(bitmap)[order], scores[order]
        top_k_per_window = (
            np.flatnonzero(_between(scores, *window))[:k] for window in windows
        )
        return [
            [(int(indices[i]), int(scores[i])) for i in top_k]
            for top_k in top_k_per_window
        ]

    def scan(
        self,
        anchor: np.ndarray,
        eligible_mask: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmap of the candidates that were not pruned, and their exact scores."""
        dimensions = np.argsort(-np.abs(anchor))[: np.count_nonzero(anchor)]
        contribution_bounds = np.sort(
            self._extremes[:, dimensions] * anchor[dimensions], axis=0
        )
        remaining_bounds = np.cumsum(contribution_bounds[:, ::-1], axis=1)[:, ::-1]
        bitmap = eligible_mask.copy()
        partial_scores = np.zeros(np.count_nonzero(eligible_mask), anchor.dtype)
        for start in range(0, len(dimensions), DIMENSIONS_PER_STEP):
            keep_mask = _top_k_candidate_mask(
                partial_scores, *map(int, remaining_bounds[:, start]), windows, k
            )
            if not keep_mask.all():
                bitmap[bitmap], partial_scores = keep_mask, partial_scores[keep_mask]
            step_dimensions = dimensions[start : start + DIMENSIONS_PER_STEP]
            partial_scores += anchor[step_dimensions] @ self._columns[
                step_dimensions
            ].compress(bitmap, axis=1)
        return bitmap, partial_scores


def _between(scores: np.ndarray, low: float, high: float) -> np.ndarray:
    return (scores >= low) & (scores <= high)


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Mark the candidates that can still reach the top ``k`` of any window, given bounds on the remaining score.

    If at least ``k`` candidates are guaranteed to end inside a window, its lower bound is raised to the worst-case
    final score of the k-th best of them.
    """
    keep_mask = np.zeros(len(partial_scores), bool)
    for low, high in windows:
        if max_remaining - min_remaining <= high - low:
            guaranteed = partial_scores[
                _between(partial_scores, low - min_remaining, high - max_remaining)
            ]
            if len(guaranteed) >= k:
                low = int(np.partition(guaranteed, -k)[-k]) + min_remaining
        if low <= high:
            keep_mask |= _between(
                partial_scores, low - max_remaining, high - min_remaining
            )
    return keep_mask


def _search_positives(
    anchors: pa.Table, candidates: pa.Table, config: MiningConfig
) -> pa.Table:
    anchor_vectors, candidate_vectors = to_exact_matrices(anchors, candidates)
    block = ColumnBlock(candidate_vectors)
    ids = candidates["vec_id"].to_numpy()
    matches = []
    for anchor, anchor_id in zip(anchor_vectors, anchors["vec_id"].to_pylist()):
        (top_k,) = block.first_in_windows(
            anchor, ids != anchor_id, [UNBOUNDED_SCORE_WINDOW], config.positives
        )
        matches += [(anchor_id, ids[index], score) for index, score in top_k]
    return _to_arrow_table(matches, POSITIVES_SCHEMA)


def _search_negatives(
    anchors: pa.Table, candidates: pa.Table, config: MiningConfig
) -> pa.Table:
    anchor_vectors, candidate_vectors = to_exact_matrices(anchors, candidates)
    block = ColumnBlock(candidate_vectors)
    ids = candidates["vec_id"].to_numpy()
    matches = []
    all_labels = pa.concat_arrays(
        [*anchors["label"].chunks, *candidates["label"].chunks]
    )
    anchor_labels, labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    anchor_rows = zip(
        anchor_vectors,
        anchor_labels,
        anchors["vec_id"].to_pylist(),
        anchors["positives"].to_pylist(),
    )
    for anchor, label, anchor_id, positives in anchor_rows:
        windows = [config.window(score) for _, score in positives]
        top_k_per_window = block.first_in_windows(
            anchor, (labels != label) & (ids != anchor_id), windows, config.negatives
        )
        for positive, top_k in zip(positives, top_k_per_window):
            matches += [
                (anchor_id, *positive, ids[index], score) for index, score in top_k
            ]
    return _to_arrow_table(matches, NEGATIVES_SCHEMA)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(schema)).T), schema=schema
    )
