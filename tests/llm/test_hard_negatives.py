from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from lendmill.llm.hard_negatives import (
    UNBOUNDED_SCORE_WINDOW,
    ColumnBlock,
    MiningConfig,
    mine_hard_negatives,
)
from lendmill.llm.vectors import quantize_embeddings
from tests.llm.corpora import to_row_counter
from tests.llm.embeddings import (
    EDGE_CASE_EMBEDDINGS,
    Embedding,
    generate_embeddings_with_ties,
    make_embeddings_df,
    rank_neighbors,
    quantize_valid_embeddings,
)


def mine_by_brute_force(embeddings: list[Embedding]) -> Counter:
    rows = quantize_valid_embeddings(row for row in embeddings if row.label is not None)
    triplets = Counter()
    for anchor in (row for row in rows.values() if row.vec_id % 5 == 0):
        ranked = rank_neighbors(anchor, rows)
        for positive_score, positive in [
            pair for pair in ranked if pair[1].label == anchor.label
        ][:5]:
            negatives = (pair for pair in ranked if pair[1].label != anchor.label)
            hard_negatives = [
                pair
                for pair in negatives
                if 50 * positive_score <= 100 * pair[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative) in enumerate(hard_negatives[:3], 1):
                triplets[
                    anchor.vec_id,
                    positive.vec_id,
                    rank,
                    negative.vec_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


def mine_with_spark(spark, embeddings: list[Embedding]) -> Counter:
    quantized_df = quantize_embeddings(make_embeddings_df(spark, embeddings), "label")
    return to_row_counter(
        mine_hard_negatives(
            quantized_df.filter("vec_id % 5 = 0"),
            quantized_df,
            MiningConfig(block_rows=50),
        )
    )


@pytest.mark.parametrize(
    "dimensions, size", [(3, 1.0), (30, 1.0), (12, 1e3), (12, 2e6)]
)
def test_mining_matches_brute_force_with_ties_label_skew_edge_cases_and_large_scores(
    spark, as_on_a_cluster, dimensions, size
):
    embeddings = (
        generate_embeddings_with_ties(dimensions, 400, dimensions, size)
        + EDGE_CASE_EMBEDDINGS
    )
    expected = mine_by_brute_force(embeddings)
    assert expected and mine_with_spark(spark, embeddings) == expected


def test_score_window_is_inclusive_and_positive_scoring_below_zero_has_no_negatives(
    spark,
):
    positives = [
        Embedding(vec_id, [score / 256])
        for vec_id, score in {0: 1, 1: 100, 2: 0, 3: -100}.items()
    ]
    negative_scores = {11: 96, 12: 95, 13: 50, 14: 49, 16: 0, 17: -60}
    assert sorted(
        mine_with_spark(
            spark,
            positives
            + [
                Embedding(vec_id, [score / 256], 1)
                for vec_id, score in negative_scores.items()
            ],
        )
    ) == [
        (0, 1, 1, 12, 100, 95),
        (0, 1, 2, 13, 100, 50),
        (0, 2, 1, 16, 0, 0),
    ]


@pytest.mark.parametrize(
    "windows", [[UNBOUNDED_SCORE_WINDOW], [(20_000, 38_000), (5_000, 9_500)]]
)
def test_scan_prunes_candidates_before_reading_all_columns(windows):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5_000, 64)).astype(float)
    anchor = np.ceil(rng.permutation(200 * 0.85 ** np.arange(64))) * rng.choice(
        [-1, 1], 64
    )
    block = ColumnBlock(vectors)
    candidate_mask = np.arange(5_000) % 10 > 0
    scores = vectors @ anchor

    ranked = [
        (i, scores[i]) for i in np.argsort(-scores, kind="stable") if candidate_mask[i]
    ]
    expected = [
        [hit for hit in ranked if low <= hit[1] <= high][:3] for low, high in windows
    ]
    assert block.first_in_windows(anchor, candidate_mask, windows, 3) == expected
    assert block.scan(anchor, candidate_mask, windows, 3)[0].sum() < 500


def test_empty_or_single_label_input_returns_no_negatives(spark):
    assert (
        mine_with_spark(spark, [])
        == mine_with_spark(spark, [Embedding(n, [1.0, n]) for n in range(9)])
        == Counter()
    )
