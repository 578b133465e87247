"""Salted joins for skewed data, where a single key may account for most rows on one side.

Adaptive query execution splits skewed partitions only by byte size, and only when both sides come directly from a
shuffle. Here, hot keys are split into *salt buckets* based on row count, and the other side is replicated to each one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it needs more than one salt bucket. There are therefore at most this many hot keys per shuffle
# partition, which bounds the size of the hot key broadcast.
SALT_BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_SALT_BUCKET = 64


class HotKeySalter:
    """Assigns salt buckets to the hot keys in ``rows``. The input is scanned twice, so it should be materialized.

    Salt one side with ``deal`` and replicate the other with ``repeat``, then join on the keys and the ``_lane`` salt.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        num_buckets = SALT_BUCKETS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_bucket = max(rows.count() // num_buckets, MIN_ROWS_PER_SALT_BUCKET)
        bucket_counts = rows.groupBy(*keys).agg(
            F.expr(f"ceil(count(*) / {rows_per_bucket}) as _lanes")
        )
        self._hot = F.broadcast(bucket_counts.filter("_lanes > 1"))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a ``_lane`` salt from each row's hash, so it is stable on task retry. Pre-aggregate duplicates first."""
        salt = F.pmod(F.xxhash64(*rows.columns), F.expr("coalesce(_lanes, 1)"))
        return rows.join(self._hot, self.keys, "left").select(
            *rows.columns, salt.alias("_lane")
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``_lane`` salt value of its key, and flag hot keys with ``_is_hot``."""
        salt_exprs = (
            "_lanes is not null as _is_hot",
            "explode(sequence(0L, coalesce(_lanes, 1) - 1)) as _lane",
        )
        return rows.join(self._hot, self.keys, "left").selectExpr(
            *rows.columns, *salt_exprs
        )


def salted_join(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join. ``lookup`` may have any number of keys, but should have few rows per key."""
    salter = HotKeySalter(skewed, keys)
    return (
        salter.deal(skewed)
        .join(salter.repeat(lookup), [*keys, "_lane"], how)
        .drop("_lane", "_is_hot")
    )
