"""Helpers for building small embedding tables and scoring them in pure Python. All vectors are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Added to every table to catch name collisions with the vector searches' intermediate and output columns.
CLASHING_COLUMNS = "vector group score rank distances to_beat query_id anchor_id positives dotted.name".split()


class Embedding(NamedTuple):
    vec_id: int | None
    embedding: list[float | None] | None
    label: int | None = 0


EDGE_CASE_EMBEDDINGS = [
    Embedding(-50, None),
    Embedding(-51, [0.5, None, 0.5]),
    Embedding(-52, [0.5, math.nan, 0.5]),
    Embedding(-53, [math.inf, 0.5, 0.5]),
    Embedding(-54, [-math.inf, 0.5, 0.5]),
    Embedding(-55, []),
    Embedding(-60, [0.0, 0.0, 0.0], 1),
    Embedding(-65, [0.75] * 40, 1),
    Embedding(-70, [0.5, 0.5, 0.5], None),
    Embedding(None, [1.0, 1.0, 1.0]),
    *[Embedding(-75, [0.25, -0.001, 0.5], 2)] * 2,
    Embedding(-80, [1.0, 0.5]),
    Embedding(-80, [0.5, 1.0], 1),
]


def generate_embeddings_with_ties(
    seed: int, count: int, dimensions: int, scale: float = 1.0
) -> list[Embedding]:
    """Generate embeddings with few distinct component values to force tied scores.

    A third of the rows share the same vector, and labels are skewed toward one value.
    """
    rng = random.Random(seed)
    vectors = [
        [scale * rng.randint(-4, 4) / 4 + 1 / 256 for _ in range(dimensions)]
        for _ in range(count)
    ]
    return [
        Embedding(n, vectors[n if n % 3 else 0], rng.choice([0, 0, 0, 1, 2, n]))
        for n in range(count)
    ]


def make_embeddings_df(spark: SparkSession, rows: Iterable[Embedding]) -> DataFrame:
    base_fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    schema = pa.schema(base_fields | dict.fromkeys(CLASHING_COLUMNS, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in rows], schema)
    )


def quantize_valid_embeddings(rows: Iterable[Embedding]) -> dict[int, Embedding]:
    """Return the valid rows keyed by ``vec_id``, with their vectors quantized to integers."""
    quantized = [
        row._replace(embedding=[math.floor(256 * x) for x in row.embedding])
        for row in rows
        if None not in row[:2]
        and all(x is not None and math.isfinite(x) for x in row.embedding)
    ]
    return {
        row.vec_id: row
        for row in sorted(quantized, key=lambda row: row.embedding, reverse=True)
    }


def rank_neighbors(
    query: Embedding, rows: dict[int, Embedding]
) -> list[tuple[int, Embedding]]:
    """Return ``(score, row)`` for every row except the query, ordered by descending dot product."""
    candidates = (row for row in rows.values() if row.vec_id != query.vec_id)
    scored = [
        (sum(map(int.__mul__, query.embedding, row.embedding)), row)
        for row in candidates
    ]
    return sorted(scored, key=lambda pair: (-pair[0], pair[1].vec_id))
