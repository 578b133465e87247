from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendmill.functions import amounts, time, wide
from tests.compare import values
from tests.rows import MAX_RAW_AMOUNT

BOUNDARY_VALUES = [
    0,
    1,
    10**27 - 1,
    10**27,
    10**27 + 1,
    2 * 10**27 - 1,
    10**35 + 1,
    MAX_RAW_AMOUNT,
]
RAW_AMOUNTS = st.sampled_from(
    [*BOUNDARY_VALUES, *(-value for value in BOUNDARY_VALUES)]
) | st.integers(-MAX_RAW_AMOUNT, MAX_RAW_AMOUNT)


def as_decimal(raw: int | None) -> Decimal | None:
    return None if raw is None else Decimal(raw)


def as_int(wide_number: dict) -> int:
    return int(wide_number["high"]) * 10**27 + int(wide_number["low"])


@given(
    groups=st.lists(
        st.lists(st.none() | RAW_AMOUNTS, min_size=1, max_size=6),
        min_size=20,
        max_size=40,
    )
)
@example(
    groups=[
        [None],
        [None, 7],
        [MAX_RAW_AMOUNT] * 3,
        [MAX_RAW_AMOUNT, 1, -MAX_RAW_AMOUNT],
        [10**27, 1 - 10**27, -1],
    ]
)
def test_sums_and_means_of_raw_amounts_are_exact(spark, groups):
    rows = [(key, as_decimal(raw)) for key, group in enumerate(groups) for raw in group]
    aggregated_df = (
        spark.createDataFrame(rows, "key int, raw decimal(38, 0)")
        .groupBy("key")
        .agg(wide.exact_sum("raw").alias("total"), wide.exact_mean("raw").alias("mean"))
    )
    for key, total, mean in values(aggregated_df, "key", "total", "mean"):
        non_null = [raw for raw in groups[key] if raw is not None]
        expected = (
            pytest.approx(
                (sum(non_null), sum(non_null) / len(non_null)), rel=1e-15, abs=0
            )
            if non_null
            else (None, None)
        )
        assert (total, mean) == expected


def test_wide_numbers_add_subtract_and_compare_like_integers(spark):
    pairs = list(
        itertools.product(
            [*BOUNDARY_VALUES, *(-value for value in BOUNDARY_VALUES[1:])], repeat=2
        )
    )
    result_df = (
        spark.createDataFrame(
            [tuple(map(Decimal, pair)) for pair in pairs],
            "a decimal(38, 0), b decimal(38, 0)",
        )
        .withColumns({"x": wide.widen("a"), "y": wide.widen("b")})
        .withColumns(
            {
                "plus": wide.add("x", "y"),
                "minus": wide.subtract("x", "y", times=2),
                "less": F.expr("x < y"),
            }
        )
        .withColumn(
            "back", F.when(F.col("a") >= 0, wide.to_raw("x")).otherwise(F.col("a"))
        )
    )
    for a, b, total, difference, is_less, round_trip in values(
        result_df, "a", "b", "plus", "minus", "less", "back"
    ):
        assert (as_int(total), as_int(difference), is_less, round_trip) == (
            int(a) + int(b),
            int(a) - 2 * int(b),
            a < b,
            a,
        )


def test_running_total_exceeds_38_digits_and_returns_to_exactly_zero(spark):
    deltas = [
        None,
        MAX_RAW_AMOUNT,
        MAX_RAW_AMOUNT,
        -MAX_RAW_AMOUNT,
        1 - MAX_RAW_AMOUNT,
        -1,
    ]
    totals_df = (
        spark.createDataFrame(
            enumerate(map(as_decimal, deltas)), "step int, raw decimal(38, 0)"
        )
        .groupBy("step")
        .agg(wide.sum_as_wide("raw").alias("net"))
        .withColumn("so_far", wide.running_total("net", Window.orderBy("step")))
    )
    totals = [
        total
        for _, total in values(
            totals_df.withColumn("total", wide.to_double("so_far")), "step", "total"
        )
    ]
    assert totals[0] is None
    assert totals[1:] == pytest.approx([1e38, 2e38, 1e38, 1, 0], rel=1e-15, abs=0)


def test_scaling_preserves_precision_of_small_amounts(spark):
    raw_df = spark.sql("select cast(123456789 as decimal(38, 0)) as raw, 6 as decimals")
    scaled = raw_df.select(
        amounts.scale_fixed_point("raw", 18),
        amounts.scale_exchange_rate("raw", "decimals"),
    ).first()
    assert scaled == pytest.approx((1.23456789e-10, 1.23456789e-8), rel=1e-15, abs=0)


def test_round_usd_matches_spark_round(spark):
    samples = [
        0.0625,
        -0.0625,
        0.1875,
        0.0004,
        -0.0004,
        0.0006,
        12345.67849,
        4e9 + 0.0625,
        None,
    ]
    rounded_df = spark.createDataFrame(
        [(value,) for value in samples], "usd double"
    ).select(amounts.round_usd("usd"), F.round("usd", 3))
    assert [repr(actual) for actual, _ in rounded_df.collect()] == [
        repr(expected) for _, expected in rounded_df.collect()
    ]


@pytest.mark.parametrize(
    "moment",
    ["2025-03-31 23:59:59.999999", "2025-04-01 00:00:00", "1969-12-31 23:59:59.5"],
)
def test_datetime_expressions_use_utc(spark, moment):
    timestamp = datetime.fromisoformat(moment).replace(tzinfo=timezone.utc)
    df = (
        spark.range(1)
        .withColumn("moment", F.lit(timestamp))
        .withColumn("day", time.to_utc_date("moment"))
    )
    df = df.withColumns(
        {
            "minute": time.truncate_to_minute("moment"),
            "start": time.day_start(F.col("day")),
        }
    )
    minute = timestamp.replace(second=0, microsecond=0)
    assert values(df, "day", "minute", "start") == [
        (timestamp.date(), minute, minute.replace(hour=0, minute=0))
    ]


def test_date_range_is_inclusive_and_null_for_reversed_bounds(spark):
    start = F.lit(date(2025, 1, 1))
    end = F.lit(date(2025, 1, 2))
    forward_range, reversed_range = (
        spark.range(1)
        .select(time.date_range(start, end), time.date_range(end, start))
        .first()
    )
    assert (forward_range, reversed_range) == (
        [date(2025, 1, 1), date(2025, 1, 2)],
        None,
    )


def test_next_month_start():
    assert time.next_month_start(date(2024, 12, 31)) == date(2025, 1, 1)
    assert time.next_month_start(date(2025, 1, 31)) == date(2025, 2, 1)


def test_deterministic_sum_is_order_independent_and_preserves_small_terms(spark):
    rng = random.Random(1)
    large_terms = [rng.uniform(1, 10) * 10 ** rng.randint(0, 24) for _ in range(1_000)]
    terms = [*large_terms, *(-term for term in large_terms), 0.1, 1e-9]
    permuted_rows = [
        (order, term)
        for order in range(5)
        for term in [*rng.sample(terms, len(terms)), None]
    ]
    df = spark.createDataFrame([*permuted_rows, (5, None)], "order int, term double")
    sums = values(
        df.groupBy("order").agg(amounts.deterministic_sum("term").alias("sum")), "sum"
    )
    assert sums == [(None,), *[(math.fsum(terms),)] * 5]
