"""Exact maximum inner product search with pivot-based pruning (Mico, Oncina and Vidal, 1994).

The index stores each vector's distance to a set of *pivots*. By the triangle inequality, the difference between two
vectors' distances to any pivot is a lower bound on the distance between them. The tightest of these gives an upper
bound on their inner product, since ``x . y = (|x|^2 + |y|^2 - |x - y|^2) / 2``. A query scores candidates in descending
order of upper bound, and stops at the first bound below its current k-th best score.

Each vector is assigned to the Voronoi *cell* of its nearest pivot. A query searches its own cell first. Its k-th best
score there prunes entire cells before any rows are shuffled to them, and is the initial threshold for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    spans,
    to_struct_array,
)
from lendmill.llm.corpus import sampling_hash
from lendmill.llm.vectors import (
    BLOCK_ROWS,
    to_exact_matrices,
    to_padded_matrices,
    search_in_blocks,
)
from lendmill.operators.relational import top_n_per_key
from lendmill.workspace import materialize

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Distances are stored as float32. Bounds are relaxed by this relative tolerance, which exceeds the rounding error.
ROUNDING_TOLERANCE = 2.0**-21

# Queries are processed in batches, sized to cover this many candidate vector components in total.
MAX_BATCH_COMPONENTS = 2**23

# Size of the first candidate batch. Later batches grow to half the number of candidates scored so far.
INITIAL_BATCH_SIZE = 16


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and the indexed ``rows``: every vector with its pivot ``distances`` and its cell (``group``)."""

    pivots: pa.Array
    rows: DataFrame

    def top_k(
        self, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries are rows from ``quantize_embeddings`` and need not be indexed. A query never matches its own id, and
        ties go to the smaller id. The result is empty if there are no queries or no candidates.
        """
        if k < 1:
            raise ValueError("At least one result must be asked for")

        def search(routed_queries: DataFrame) -> DataFrame:
            return search_in_blocks(
                routed_queries,
                self.rows,
                lambda *blocks: _search_block(*blocks, k),
                HITS_SCHEMA,
                block_rows,
            )

        def select_top_k(hits: DataFrame) -> DataFrame:
            return top_n_per_key(
                hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )

        queries = materialize(_with_pivot_distances(queries, self.pivots))
        own_cell_hits = materialize(
            select_top_k(search(queries.selectExpr("*", "bigint(null) as to_beat")))
        )
        thresholds = own_cell_hits.filter(f"rank = {k}").selectExpr(
            "query_id as vec_id", "score as to_beat"
        )
        other_cell_hits = search(
            self._to_other_cells(queries.join(thresholds, "vec_id", "left"))
        )
        return select_top_k(own_cell_hits.drop("rank").union(other_cell_hits)).select(
            "query_id", "rank", "vec_id", "score"
        )

    def extended(self, vectors: DataFrame) -> PivotIndex:
        """Return a new index with the quantized ``vectors`` upserted by id. Existing distances are not recomputed."""
        new_rows = materialize(_with_pivot_distances(vectors, self.pivots))
        return PivotIndex(
            self.pivots,
            materialize(
                self.rows.join(new_rows, "vec_id", "left_anti").unionByName(new_rows)
            ),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, for ``load_pivot_index``.

        The pivots are written last so that a partially written index cannot be loaded.
        """
        self.rows.write.parquet(f"{path}/rows")
        pivots = pa.table({"place": np.arange(len(self.pivots)), "vector": self.pivots})
        self.rows.sparkSession.createDataFrame(pivots).coalesce(1).write.parquet(
            f"{path}/pivots"
        )

    def _to_other_cells(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every other cell, pruning cells whose score upper bound is below ``to_beat``."""
        cell_stats = (
            self.rows.selectExpr(
                "group", "squared_length", "posexplode(distances) as (pivot, distance)"
            )
            .groupBy("group", "pivot")
            .agg(
                *map(
                    F.expr,
                    [
                        "min(distance) nearest",
                        "max(distance) farthest",
                        "max(squared_length) longest",
                    ],
                )
            )
            .toArrow()
            .sort_by([("group", "ascending"), ("pivot", "ascending")])
        )
        cells, _, min_distances, max_distances, max_squared_lengths = (
            column.to_numpy().reshape(-1, len(self.pivots)) for column in cell_stats
        )

        def find_candidate_cells(
            distances: pa.Array, squared_lengths: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            (query_distances,) = to_padded_matrices(distances)
            lower_bounds = np.zeros((len(query_distances), len(cells)), np.float32)
            for distance, low, high in zip(
                query_distances.T[:, :, None], min_distances.T, max_distances.T
            ):
                lower_bounds = np.maximum(
                    lower_bounds, np.maximum(low - distance, distance - high)
                )
            upper_bounds = _distance_to_score_bounds(
                lower_bounds,
                query_distances,
                squared_lengths.to_numpy(),
                max_squared_lengths[:, 0],
            )
            is_candidate = ~(
                upper_bounds < thresholds.to_numpy(zero_copy_only=False)[:, None]
            )
            return to_list_array(
                cells[np.nonzero(is_candidate)[1], 0],
                lengths_to_offsets(is_candidate.sum(axis=1)),
            )

        candidate_cells = F.arrow_udf(find_candidate_cells, "array<int>")(
            "distances", "squared_length", "to_beat"
        )
        routed = materialize(queries.withColumn("cells", candidate_cells))
        return routed.withColumn(
            "group", F.expr("explode(array_remove(cells, group))")
        ).drop("cells")


def build_pivot_index(
    vectors: DataFrame, pivots: int = 32, sample_rows: int = 4_096
) -> PivotIndex:
    """Index all quantized ``vectors``, selecting pivots by farthest-first traversal of at most ``sample_rows`` rows.

    The choice of pivots affects pruning efficiency but never the search results.
    """
    sample_key = sampling_hash("vec_id")
    sample_table = (
        vectors.filter(sample_key * vectors.count() < sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    sample = (
        sample_table["vector"].combine_chunks()
        if len(sample_table)
        else pa.array([[0]])
    )
    (points,) = to_padded_matrices(sample)
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < max(pivots, 1) and min_distances.max() > 0:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances_to_pivot(points, points[pivot_indices[-1]])
        )
    pivot_vectors = sample.take(pivot_indices)
    return PivotIndex(
        pivot_vectors, materialize(_with_pivot_distances(vectors, pivot_vectors))
    )


def load_pivot_index(spark: SparkSession, path: str) -> PivotIndex:
    """Load an index saved to ``path`` by this or an earlier Spark application."""
    pivots = spark.read.parquet(f"{path}/pivots").toArrow().sort_by("place")
    return PivotIndex(
        pivots["vector"].combine_chunks(), spark.read.parquet(f"{path}/rows")
    )


def compute_score_upper_bounds(
    queries: pa.Table, pivot_distances: np.ndarray, squared_lengths: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query-candidate score. ``pivot_distances`` has shape (pivots, candidates)."""
    (query_distances,) = to_padded_matrices(queries["distances"])
    lower_bounds, differences = np.zeros(
        (2, len(query_distances), pivot_distances.shape[1]), np.float32
    )
    for distance, candidate_distances in zip(
        query_distances.T[:, :, None], pivot_distances
    ):
        np.subtract(distance, candidate_distances, out=differences)
        np.maximum(lower_bounds, np.abs(differences, out=differences), out=lower_bounds)
    return _distance_to_score_bounds(
        lower_bounds,
        query_distances,
        queries["squared_length"].to_numpy(),
        squared_lengths,
    )


def score_in_bound_order(
    query_matrix: np.ndarray,
    candidate_matrix: np.ndarray,
    upper_bounds: np.ndarray,
    top_scores: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score candidates in batches, yielding the active query indices and each query's candidate indices and scores.

    ``top_scores`` has one row per query with its best scores so far, minimum first, and is updated in place. A query
    stops once its next upper bound is below that minimum. Candidates with a NaN upper bound score ``-inf``.
    """
    order = np.argsort(-upper_bounds, axis=1)
    active_queries = np.arange(len(query_matrix))
    start = 0
    while start < len(candidate_matrix):
        active_queries = active_queries[
            upper_bounds[active_queries, order[active_queries, start]]
            >= top_scores[active_queries, 0].astype(float)
        ]
        if not len(active_queries):
            return
        batch_indices = order[
            active_queries, start : start + max(INITIAL_BATCH_SIZE, start // 2)
        ]
        scores = (
            candidate_matrix.take(batch_indices, axis=0)
            @ query_matrix[active_queries, :, None]
        )[:, :, 0]
        scores[np.isnan(upper_bounds[active_queries[:, None], batch_indices])] = -np.inf
        k = top_scores.shape[1]
        top_scores[active_queries] = np.partition(
            np.hstack([top_scores[active_queries], scores]), -k, axis=1
        )[:, -k:]
        yield active_queries, batch_indices, scores
        start += batch_indices.shape[1]


def _distances_to_pivot(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - pivot.astype(float), axis=1)


def _with_pivot_distances(vectors: DataFrame, pivots: pa.Array) -> DataFrame:
    """Return each ``vec_id`` and ``vector`` with its ``squared_length``, pivot ``distances`` and cell (``group``)."""

    def compute_distances(column: pa.Array) -> pa.Array:
        points, pivot_matrix = to_padded_matrices(column, pivots)
        distances = np.stack(
            [_distances_to_pivot(points, pivot) for pivot in pivot_matrix], axis=1
        ).astype(np.float32)
        return to_struct_array(
            squared_length=np.square(points, dtype=float).sum(axis=1),
            distances=to_list_array(
                distances.ravel(), np.arange(len(distances) + 1) * len(pivot_matrix)
            ),
            group=distances.argmin(axis=1).astype(np.int32),
        )

    distance_struct = F.arrow_udf(
        compute_distances, "squared_length double, distances array<float>, group int"
    )("vector")
    return vectors.select("vec_id", "vector", distance_struct.alias("measures")).select(
        "vec_id", "vector", "measures.*"
    )


def _distance_to_score_bounds(
    lower_bounds: np.ndarray,
    query_distances: np.ndarray,
    query_squared_lengths: np.ndarray,
    squared_lengths: np.ndarray,
) -> np.ndarray:
    """Convert lower bounds on query-candidate distances to upper bounds on scores, using the squared lengths."""
    relaxed_bounds = np.maximum(
        lower_bounds.astype(float) * (1 - ROUNDING_TOLERANCE)
        - ROUNDING_TOLERANCE * query_distances.max(axis=1, keepdims=True),
        0,
    )
    return (
        (query_squared_lengths[:, None] + squared_lengths) * (1 + ROUNDING_TOLERANCE)
        - relaxed_bounds**2
    ) / 2


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates among those that score at least its ``to_beat`` threshold."""
    query_matrix, candidate_matrix = to_exact_matrices(queries, candidates)
    pivot_distances = np.ascontiguousarray(
        to_padded_matrices(candidates["distances"])[0].T
    )
    candidate_ids = candidates["vec_id"].to_numpy()
    squared_lengths = candidates["squared_length"].to_numpy()
    batch_size = max(
        MAX_BATCH_COMPONENTS // max(candidate_matrix.size, pivot_distances.size), 1
    )
    hits = [HITS_SCHEMA.empty_table()]
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids = query_batch["vec_id"].to_numpy()
        upper_bounds = compute_score_upper_bounds(
            query_batch, pivot_distances, squared_lengths
        )
        upper_bounds[query_ids[:, None] == candidate_ids] = np.nan
        thresholds = [
            [-np.inf if threshold is None else threshold] * k
            for threshold in query_batch["to_beat"].to_pylist()
        ]
        top_scores = np.array(thresholds, np.result_type(candidate_matrix.dtype, float))
        scored_batches = list(
            score_in_bound_order(
                query_matrix[start : start + batch_size],
                candidate_matrix,
                upper_bounds,
                top_scores,
            )
        )
        if scored_batches:
            query_indices, candidate_indices, scores = _select_top_hits(
                scored_batches, top_scores
            )
            hits.append(
                pa.table(
                    [
                        query_ids[query_indices],
                        candidate_ids[candidate_indices],
                        scores,
                    ],
                    schema=HITS_SCHEMA,
                )
            )
    return pa.concat_tables(hits)


def _select_top_hits(
    scored_batches: list[tuple[np.ndarray, ...]], top_scores: np.ndarray
) -> list[np.ndarray]:
    """Return the query index, candidate index and score of each hit in the final ``top_scores``.

    Ties go to the lower candidate index.
    """
    batch_hits = []
    for active_queries, batch_indices, scores in scored_batches:
        rows, columns = np.nonzero(
            (scores >= top_scores[active_queries, :1]) & (scores > -np.inf)
        )
        batch_hits.append(
            (
                active_queries[rows],
                batch_indices[rows, columns],
                scores[rows, columns].astype(np.int64),
            )
        )
    query_indices, candidate_indices, scores = map(np.concatenate, zip(*batch_hits))
    order = np.lexsort([candidate_indices, -scores, query_indices])[
        spans(0, np.bincount(query_indices)) < top_scores.shape[1]
    ]
    return [query_indices[order], candidate_indices[order], scores[order]]
