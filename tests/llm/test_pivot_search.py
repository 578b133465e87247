from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from lendmill.llm import queries
from lendmill.llm.pivot_search import (
    build_pivot_index,
    load_pivot_index,
    compute_score_upper_bounds,
    score_in_bound_order,
)
from lendmill.llm.vectors import (
    to_exact_matrices,
    to_padded_matrices,
    quantize_embeddings,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import to_row_counter, run_reference_sql
from tests.llm.embeddings import (
    EDGE_CASE_EMBEDDINGS,
    Embedding,
    generate_embeddings_with_ties,
    make_embeddings_df,
    rank_neighbors,
    quantize_valid_embeddings,
)


def find_top_k_by_brute_force(embeddings: list[Embedding], k: int) -> Counter:
    rows = quantize_valid_embeddings(embeddings)
    return Counter(
        (query.vec_id, rank, row.vec_id, score)
        for query in rows.values()
        if query.vec_id % 5 == 0
        for rank, (score, row) in enumerate(rank_neighbors(query, rows)[:k], 1)
    )


def top_k(spark, embeddings: list[Embedding], k: int, block_rows: int = 40) -> Counter:
    vectors = quantize_embeddings(make_embeddings_df(spark, embeddings))
    index = build_pivot_index(vectors, pivots=6, sample_rows=100)
    return to_row_counter(index.top_k(vectors.filter("vec_id % 5 = 0"), k, block_rows))


@pytest.mark.parametrize("dimensions, size", [(3, 1.0), (20, 1.0), (4, 1e3), (4, 4e6)])
def test_search_matches_brute_force_with_ties_duplicates_edge_cases_and_large_scores(
    spark, as_on_a_cluster, dimensions, size
):
    embeddings = (
        generate_embeddings_with_ties(dimensions, 400, dimensions, size)
        + EDGE_CASE_EMBEDDINGS
    )
    assert top_k(spark, embeddings, 5) == find_top_k_by_brute_force(embeddings, 5)


def test_search_handles_fewer_than_k_or_no_candidates(spark):
    assert top_k(spark, EDGE_CASE_EMBEDDINGS, 50) == find_top_k_by_brute_force(
        EDGE_CASE_EMBEDDINGS, 50
    )
    assert top_k(spark, [Embedding(0, [1.0])], 5) == top_k(spark, [], 5) == Counter()


@pytest.mark.parametrize("at_first", [0, 120])
def test_saved_index_upserts_vectors(spark, tmp_path, at_first):
    initial = generate_embeddings_with_ties(1, at_first, 6)
    updates = generate_embeddings_with_ties(2, 200, 6)[100:] + EDGE_CASE_EMBEDDINGS
    build_pivot_index(
        quantize_embeddings(make_embeddings_df(spark, initial)), pivots=6
    ).save(tmp_path / "index")
    index = load_pivot_index(spark, tmp_path / "index").extended(
        quantize_embeddings(make_embeddings_df(spark, updates))
    )
    actual = index.top_k(index.rows.filter("vec_id % 5 = 0"), 3)
    assert to_row_counter(actual) == find_top_k_by_brute_force(
        initial[:100] + updates, 3
    )


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensional_subspace(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 3)) @ rng.normal(size=(3, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = quantize_embeddings(
        make_embeddings_df(
            spark, (Embedding(*row) for row in enumerate(points.tolist()))
        )
    )
    rows = build_pivot_index(vectors).rows.toArrow()
    query_matrix, index_matrix = to_exact_matrices(rows[:50], rows)

    upper_bounds = compute_score_upper_bounds(
        rows[:50],
        to_padded_matrices(rows["distances"])[0].T,
        rows["squared_length"].to_numpy(),
    )
    top_scores = np.full((50, 5), -np.inf)
    num_scored = sum(
        indices.size
        for _, indices, _ in score_in_bound_order(
            query_matrix, index_matrix, upper_bounds, top_scores
        )
    )

    assert (upper_bounds >= query_matrix @ index_matrix.T).all()
    assert np.array_equal(
        np.sort(top_scores), np.sort(query_matrix @ index_matrix.T)[:, -5:]
    )
    assert num_scored < 0.05 * upper_bounds.size


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", sample_dir, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
