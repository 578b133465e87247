from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendmill.operators.skew import salted_join
from tests.compare import assert_same_rows, count_rows_per_partition

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "case when id % 10 < 8 then 0 when id % 10 = 8 then id end as key", "id"
    )
    lookup_df = spark.range(0, 10_000, 2).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("letter")
    )

    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max(count_rows_per_partition(joined_df)) < 48_000 / 2


def test_salted_join_returns_no_rows_for_empty_input(spark):
    assert salted_join(spark.range(0), spark.range(5), ["id"]).collect() == []
