"""Exact deduplication against a persistent digest index, using only Spark SQL.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct digests, a sort-merge
anti-join finds the new ones, and these are appended. The index, which quickly grows much larger than any batch, is
read bucket by bucket and never shuffled. Document text is never shuffled either.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.files import StoragePath
from lendmill.llm.corpus import sanitize_text
from lendmill.workspace import materialize

# Targets a file size of about 128 MB.
DIGESTS_PER_BUCKET = 3_000_000


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased text. Null text is treated as empty."""
    return F.unhex(
        F.sha2(
            F.translate(
                sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
            ),
            256,
        )
    )


class DigestIndex:
    """Maps the ``digest`` of every text seen so far to the ``keep_id`` of its canonical document.

    The index is stored in ``folder`` and needs no metastore, so any later session can reopen it. The number of
    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions; use
    ``compacted_into`` to rebucket a grown index into a new folder. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        root = StoragePath(spark, folder)
        stored = [int(path.name.rpartition("-")[2]) for path in root.glob("buckets-*")]
        if stored and buckets not in (None, stored[0]):
            raise ValueError(
                f"The index in {folder} has {stored[0]} buckets, not {buckets}"
            )
        self.spark = spark
        self.buckets = (
            stored[0]
            if stored
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        file_system, path = (root / f"buckets-{self.buckets}").hadoop()
        file_system.mkdirs(path)
        location = file_system.makeQualified(path).toString()
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}""",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index. The input should not be skewed on ``digest``."""
        return self._merged_with(digests, "left_anti")

    def add(self, docs: DataFrame, appends: int = 1) -> DataFrame:
        """Index a batch and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

        An already indexed text retains its canonical document. Among new duplicates the largest id is kept, and a null
        id only if there is no other. ``group_size`` counts the batch's rows with that text. Duplicate rows are all
        counted and get the same result. Re-adding a batch, or adding an empty one, leaves the index unchanged.

        A large batch can be committed in several ``appends``, largest ids first, each deduplicated against the previous
        ones. The results are the same, and a retry after an interruption writes only the missing entries.
        """
        doc_digests = materialize(
            docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
        )
        for chunk in _split_by_id_descending(doc_digests, appends):
            # Materialize first, or Spark would join a small index to all duplicates before aggregating them.
            distinct_digests = materialize(
                chunk.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
            )
            self.unseen(distinct_digests).write.insertInto(self.table)

        # Materialize so that later appends do not affect the result and Spark can split the join on a skewed digest.
        groups = materialize(
            self._merged_with(
                doc_digests.groupBy("digest").agg(F.expr("count(*) as group_size")),
                "inner",
            )
        )
        return doc_digests.join(groups, "digest").selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "digest"
        )

    def compacted_into(
        self, folder: str, digests_per_bucket: int = DIGESTS_PER_BUCKET
    ) -> DigestIndex:
        """Copy the index to ``folder``, rebucketed for its size, one sorted file per bucket. The source is unchanged.

        Every append adds a file to each bucket, and a multi-file bucket must be sorted for each join. The copy avoids
        that sort if ``spark.sql.legacy.bucketedTableScan.outputOrdering`` is enabled. Retries are idempotent.
        """
        entries = self.entries()
        compacted = DigestIndex(
            self.spark, folder, max(math.ceil(entries.count() / digests_per_bucket), 1)
        )
        compacted.unseen(entries).write.insertInto(compacted.table)
        return compacted

    def _merged_with(self, digests: DataFrame, how: str) -> DataFrame:
        """Repartition the rows to match the index's buckets and sort-merge join them with the index."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def _split_by_id_descending(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the rows into at most ``num_splits`` descending ``doc_id`` ranges of similar size. Null ids go last."""
    quantiles = [i / num_splits for i in range(num_splits - 1, 0, -1)]
    bounds = df.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    predicates = [
        F.lit(False),
        *((F.col("doc_id") > bound).eqNullSafe(True) for bound in bounds),
        F.lit(True),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_upper, above_lower in itertools.pairwise(predicates)
    ]
