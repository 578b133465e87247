"""Integer quantization of embeddings, and blockwise vector search with bounded memory.

Integer inner products are exact, so rankings and ties are deterministic across machines and partitionings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendmill.operators.relational import (
    broadcast_if_small,
    first_per_key,
    partition_evenly,
)
from lendmill.workspace import materialize

QUANTIZATION_SCALE = 256

# Target rows per query or candidate block held by a task. Rows are assigned by hash, so sizes vary by a few percent.
BLOCK_ROWS = 8_192

_TILE_KEY = ["group", "query_block", "candidate_block"]


def quantize_embeddings(
    embeddings: DataFrame, *columns: str, scale: float = QUANTIZATION_SCALE
) -> DataFrame:
    """Quantize ``embedding`` to ``vector`` as ``floor(scale * x)``, and materialize it with ``vec_id`` and ``columns``.

    Rows are dropped if the id, the embedding or any of ``columns`` is null, or if a component is null or non-finite.
    The rest are deduplicated by id, keeping the smallest vector. Vectors may differ in length; missing components are
    treated as 0. All other columns are ignored, regardless of name.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    quantized = embeddings.where(is_finite).select(
        F.col("vec_id").cast("long"), *columns, vector.alias("vector")
    )
    return materialize(
        first_per_key(
            quantized.dropna(subset=["vec_id", *columns]),
            ["vec_id"],
            ["vector", *columns],
        )
    )


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``search`` to every pair of query and candidate blocks within the same ``group``.

    Both inputs need a ``vec_id`` that is unique within a group; candidate blocks are sorted by it. A group of any size
    is spread over as many tasks as it has block pairs, and vectors are never broadcast or collected to the driver.
    """
    tagged = queries.selectExpr("group", "true as asks").union(
        candidates.selectExpr("group", "false")
    )
    block_counts = tagged.groupBy("group").agg(
        F.expr(f"ceil(count_if(asks) / {block_rows}) as query_blocks"),
        F.expr(f"ceil(count_if(not asks) / {block_rows}) as candidate_blocks"),
    )
    large_groups = broadcast_if_small(
        materialize(block_counts.where("greatest(query_blocks, candidate_blocks) > 1"))
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = (
            df.join(large_groups, "group", "left")
            .where(f"{other_side}_blocks is distinct from 0")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), coalesce({side}_blocks, 1)) as {side}_block",
                f"explode(sequence(0L, coalesce({other_side}_blocks, 1) - 1)) as {other_side}_block",
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return partition_evenly(tiled.toDF(*tiled.columns), _TILE_KEY)

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return (
            search(query_block, candidate_block.sort_by("vec_id"))
            if len(query_block) and len(candidate_block)
            else schema.empty_table()
        )

    query_tiles = assign_tiles(queries, "query", "candidate")
    candidate_tiles = assign_tiles(candidates, "candidate", "query")
    return (
        query_tiles.groupBy(*_TILE_KEY)
        .cogroup(candidate_tiles.groupBy(*_TILE_KEY))
        .applyInArrow(search_tile, from_arrow_schema(schema))
    )


def to_padded_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max(initial=0) for row_lengths in lengths)
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(row_lengths), width), values.dtype))
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    return matrices


def to_exact_matrices(left: pa.Table, right: pa.Table) -> list[np.ndarray]:
    """Return the ``vector`` matrices of two blocks in the fastest dtype that keeps their inner products exact."""
    matrices = to_padded_matrices(left["vector"], right["vector"])
    max_dot_product = matrices[0].shape[1]
    for matrix in matrices:
        max_dot_product *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    dtype = (
        np.float32
        if max_dot_product < 2**24
        else np.float64 if max_dot_product < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
