"""Test range-partitioned scans against standard window functions, using a hot key that spans many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendmill.operators.ordered import (
    next_non_null,
    range_partition_and_sort,
    last_non_null,
    previous_non_null,
    running_min,
    running_sum,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

CUMULATIVE_WINDOW = "over (partition by key order by id rows unbounded preceding)"
PRECEDING_WINDOW = "over (partition by key order by id rows between unbounded preceding and 1 preceding)"
FOLLOWING_WINDOW = "over (partition by key order by id rows between 1 following and unbounded following)"


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share a key, a quarter have a null key, and ``rare`` is all null in most partitions."""
    return spark.range(2_000, numPartitions=3).selectExpr(
        "case when id % 2 = 0 then 'hot' when id % 4 = 1 then concat('key', id % 37) end as key",
        "id",
        "if(id % 5 = 0, null, hash(id) % 100) as value",
        "if(id in (3, 10, 1001, 1900), id, null) as rare",
    )


def test_hot_key_is_split_across_range_partitions(rows):
    counts_df = (
        range_partition_and_sort(rows, ["key"], ["id"])
        .ranged.groupBy("key", "_range")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 500


def test_forward_scans_match_window_functions(rows):
    scanned = range_partition_and_sort(rows, ["key"], ["id"]).scan(
        total=running_sum("value"),
        total_before=running_sum("rare", include_current=False),
        lowest=running_min("value"),
        last_seen=last_non_null("rare"),
        seen_before=previous_non_null("rare"),
    )
    expected_df = rows.selectExpr(
        "*",
        f"zeroifnull(sum(value) {CUMULATIVE_WINDOW}) as total",
        f"zeroifnull(sum(rare) {PRECEDING_WINDOW}) as total_before",
        f"min(value) {CUMULATIVE_WINDOW} as lowest",
        f"last(rare, true) {CUMULATIVE_WINDOW} as last_seen",
        f"last(rare, true) {PRECEDING_WINDOW} as seen_before",
    )
    assert_same_rows(scanned.rows, expected_df)


def test_scans_in_opposite_directions_can_be_chained(rows):
    scanned = (
        range_partition_and_sort(rows, ["key"], ["id"])
        .scan(coming=next_non_null("rare"))
        .scan(total=running_sum("coming"))
    )
    expected_df = rows.selectExpr(
        "*", f"first(rare, true) {FOLLOWING_WINDOW} as coming"
    )
    assert_same_rows(
        scanned.rows,
        expected_df.selectExpr(
            "*", f"zeroifnull(sum(coming) {CUMULATIVE_WINDOW}) as total"
        ),
    )


def test_scan_without_partition_keys_uses_global_order(rows):
    numbered_df = (
        range_partition_and_sort(rows, [], [F.desc("id")])
        .scan(place=running_sum("1L"))
        .rows
    )
    assert_same_rows(numbered_df, rows.selectExpr("*", "2000 - id as place"))


def test_scan_rejects_mixed_directions(rows):
    with pytest.raises(ValueError, match="same direction"):
        range_partition_and_sort(rows, ["key"], ["id"]).scan(
            before=previous_non_null("rare"), after=next_non_null("rare")
        )
