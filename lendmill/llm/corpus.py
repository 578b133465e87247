"""Helpers for document tables, whose schema must include an integer ``doc_id`` and a string ``text``.

Both columns may contain nulls and duplicates. Other columns are ignored or passed through, regardless of name. All
operators process texts of any length without truncation, and return an empty result with the usual schema for empty
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.relational import first_per_key


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> Column:
    """Build the ``key`` column used to join results back to their source rows.

    Struct comparison is null-safe, and the text hash distinguishes rows with duplicate or null IDs.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def pack_documents(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        document_key() if key is None else key, F.struct("*").alias("row")
    )


def deduplicate_by_key(packed_docs: DataFrame) -> DataFrame:
    """Deterministically keep one ``pack_documents`` row per key. Duplicates are pruned before the shuffle."""
    metadata = F.col("row").withField("text", F.lit(""))
    return first_per_key(packed_docs, ["key"], [F.xxhash64(metadata.cast("string"))])


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout set for supervised training. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sampling_hash(column: str, seed: int = 0) -> Column:
    """Hash a column to a ``ticket`` value in [0, 1), so that sampling is deterministic across task retries.

    Filtering on ``ticket < sample_size / count`` keeps about ``sample_size`` rows during the scan, without a sort.
    """
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) / 2**53).alias(
        "ticket"
    )
