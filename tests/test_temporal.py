"""Tests comparing the temporal operators with day-by-day brute-force implementations."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendmill.operators import temporal
from lendmill.operators.skew import HotKeySalter
from tests.compare import assert_same_rows, values
from tests.rows import day

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

HORIZON = day(16)
CALENDAR = [day(day_number) for day_number in range(1, 17)]

KEY = st.sampled_from(["a", "a", "b", "c", None])
DAY = st.integers(1, 18).map(day)
VALUE = st.sampled_from([None, 1, 2])
INTERVALS = st.lists(
    st.tuples(KEY, DAY, st.none() | DAY, VALUE), min_size=8, max_size=20
)


def make_intervals_df(spark, intervals, value_column="value"):
    return spark.createDataFrame(
        intervals, f"key string, day date, next_update_day date, {value_column} int"
    )


def get_values_at(intervals, key, point) -> list:
    """Return the values of the intervals for ``key`` that contain ``point``."""
    return [
        value
        for interval_key, start, end, value in intervals
        if None not in (key, point, start)
        and interval_key == key
        and start <= point
        and (end is None or point < end)
    ]


@given(entries=st.dictionaries(st.tuples(KEY, DAY), VALUE, min_size=8))
def test_asof_join_returns_latest_entry_even_if_null(spark, entries):
    points = list(itertools.product(["a", "a", "b", "z", None], [None, *CALENDAR]))
    history_df = spark.createDataFrame(
        [(*key_and_day, value) for key_and_day, value in entries.items()],
        "key string, day date, value int",
    )
    joined_df = temporal.asof_join(
        spark.createDataFrame(points, "key string, day date"), ["key"], entry=history_df
    )

    def get_latest_entry(key, as_of):
        effective_date = max(
            (
                d
                for k, d in entries
                if None not in (key, as_of) and k == key and d <= as_of
            ),
            default=None,
        )
        return effective_date, entries.get((key, effective_date))

    actual = values(
        joined_df.selectExpr("*", "entry.day as since", "entry.value"),
        "key",
        "day",
        "since",
        "value",
    )
    assert Counter(actual) == Counter(
        (*point, *get_latest_entry(*point)) for point in points
    )


@pytest.mark.parametrize("busy_from", [1, 1_000])
@given(
    intervals=st.lists(
        st.tuples(KEY, *[st.none() | st.integers(-5, 40)] * 2, VALUE),
        min_size=30,
        max_size=60,
    )
)
def test_interval_join_returns_all_containing_intervals(spark, busy_from, intervals):
    points = list(
        itertools.product(
            ["a", "b", "z", None], [None, -(2**63), 2**63 - 1, *range(-7, 43)]
        )
    )
    joined_df = temporal.interval_join(
        spark.createDataFrame(points, "key string, block long"),
        spark.createDataFrame(
            intervals, "key string, opens long, closes long, value int"
        ),
        ["key"],
        "block",
        "opens",
        "closes",
        busy_from,
    )
    expected = [
        (*point, value)
        for point in points
        for value in get_values_at(intervals, *point) or [None]
    ]
    assert Counter(values(joined_df, "key", "block", "value")) == Counter(expected)


def test_quantile_boundaries_split_skewed_intervals_into_balanced_buckets(spark):
    starts_df = spark.range(10_000).selectExpr(
        "'a' as key", "if(id < 9900, id, id * 1000000000) as opens"
    )
    ((boundaries,),) = (
        temporal.quantile_boundaries(starts_df, ["key"], "opens", busy_from=32)
        .drop("key")
        .collect()
    )
    bucket_sizes = Counter(
        bisect.bisect(boundaries, start) for (start,) in values(starts_df, "opens")
    )
    assert 90 <= len(bucket_sizes) <= 110 and max(bucket_sizes.values()) <= 170


def test_interval_join_matches_plain_join_when_boundaries_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(temporal, "BROADCAST_ROW_LIMIT", 10)
    points_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id % 60) as key", "id as block"
    )
    intervals_df = spark.range(4_000).selectExpr(
        "id % 50 as key", "id * 5 as opens", "id * 5 + 400 as closes", "id"
    )
    joined_df = temporal.interval_join(
        points_df, intervals_df, ["key"], "block", "opens", "closes"
    )
    join_condition = F.expr("key = own_key and opens <= block and block < closes")
    expected_df = points_df.join(
        intervals_df.withColumnRenamed("key", "own_key"), join_condition, "left"
    )
    assert_same_rows(joined_df, expected_df.select(*joined_df.columns))


@pytest.mark.parametrize("hot_key", [None, "a"])
@given(spells=INTERVALS, feed=INTERVALS)
def test_interval_overlap_join_matches_daily_left_join(spark, hot_key, spells, feed):
    salter = hot_key and HotKeySalter(
        spark.range(300).select(F.lit(hot_key).alias("key")), ["key"]
    )
    joined_df = temporal.interval_overlap_join(
        make_intervals_df(spark, spells, "own"),
        make_intervals_df(spark, feed),
        ["key"],
        salter,
    )
    daily_df = temporal.date_spine(
        temporal.split_intervals_by_week(joined_df, HORIZON), HORIZON
    )
    expected = [
        (key, date, left_value, right_value)
        for key, start, end, left_value in spells
        for date in CALENDAR
        if start <= date and (end is None or date < end)
        for right_value in get_values_at(feed, key, date) or [None]
    ]
    assert Counter(values(daily_df, "key", "day", "own", "value")) == Counter(expected)


@given(intervals=INTERVALS)
def test_active_interval_counts_merge_into_maximal_runs(spark, intervals):
    counts_df = temporal.count_active_intervals(
        make_intervals_df(spark, intervals).dropna(subset="key"), ["key"]
    )
    result_df = temporal.merge_consecutive_runs(
        counts_df, ["key"], ["covering_rows"], HORIZON
    )
    expected = []
    for key in "abc":
        daily_counts = itertools.dropwhile(
            lambda row: not row[1],
            ((d, len(get_values_at(intervals, key, d))) for d in CALENDAR),
        )
        for count, run in itertools.groupby(daily_counts, lambda row: row[1]):
            dates = [date for date, _ in run]
            expected.append((key, dates[0], dates[-1], count))
    assert values(result_df, "key", "from_day", "to_day", "covering_rows") == expected
