"""General-purpose relational operators for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendmill.operators.kernels import count_equal_rows

BROADCAST_ROW_LIMIT = 500_000

# Bloom filter size in 64-bit words, which caps the broadcast size. The false positive rate is 10% at 50 million keys.
BLOOM_FILTER_WORDS = 2**22


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_column``.

    Spark applies the limit before and after the shuffle, so even a hot key shuffles only ``n`` rows per task.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus Bloom filter false positives, without shuffling ``rows``."""
    return _join_bloom_filter(rows, lookup, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(rows, lookup, keys, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"({key_hash} & {BLOOM_FILTER_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = lookup.groupBy(F.expr(f"{word_index} as _word")).agg(
        F.expr(f"bit_or({bitmask}) as _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word and (({bitmask}) & ~_bits) = 0"),
        how,
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse nearby duplicate rows into a single row with a ``copies`` count, without shuffling.

    Unlike aggregations, streaming deduplication and joins have no map-side combine, so a large burst of duplicates
    would otherwise be shuffled to a single task.
    """
    return rows.mapInArrow(
        count_equal_rows,
        StructType([*rows.schema.toNullable(), StructField("copies", LongType())]),
    )


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, repartitioning first to distribute the collapsed rows across all tasks."""
    return (
        partition_evenly(rows, [])
        .withColumn("copies", F.expr("explode(sequence(1, copies))"))
        .drop("copies")
    )


def partition_evenly(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the full shuffle partition count, so AQE does not coalesce small partitions that grow later."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sort_before_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions to cluster similar rows in the shuffle or write that follows a broadcast join.

    Spark eliminates a sort separated from a join only by projections. The no-op ``explode`` prevents that optimization.
    """
    return (
        rows.sortWithinPartitions(*keys)
        .withColumn("_once", F.expr("explode(array(0))"))
        .drop("_once")
    )


def broadcast_if_small(
    rows: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``row_limit``; otherwise fall back to a shuffle join.

    Use this for DataFrames that are cheap to count but whose size the planner overestimates. By the time runtime
    statistics corrected the estimate, the large side of the join would already have been shuffled.
    """
    return F.broadcast(rows) if rows.count() <= row_limit else rows
