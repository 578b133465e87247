"""A market in both price feeds has one row per pair of quotes. No step may require them all in one partition."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lendmill.plans.market_info import incentives_by_week
from lendmill.plans.prices import quoted_days
from lendmill.plans.tables import MARKET_INFO, MARKET_STATS, ReportInputs
from lendmill.settings import DEFAULTS, ZERO_ADDRESS
from lendmill.sinks.day_table import spread_copies
from lendmill.sql_twins import build_sql_query
from tests.compare import assert_same_rows, count_rows_per_partition, run_sql, values
from tests.rows import (
    daily_price,
    day,
    liquidation,
    make_market,
    secondary_price,
    make_three_day_scenario,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def thousand_days(spark, source_dir) -> ReportInputs:
    """Build 1,000 days of quotes. On odd days the primary price is null and falls back to all 1,000 secondary prices."""
    quotes = [
        daily_price(day_number, None if day_number % 2 else 2.0)
        for day_number in range(1, 1_001)
    ]
    quotes += [
        secondary_price(day_number, float(day_number)) for day_number in range(1, 1_001)
    ]
    scenario = make_three_day_scenario() | {
        "prices_day": quotes,
        "liquidations": [liquidation("0xann", 3, 0.5)],
    }
    return ReportInputs(
        spark, source_dir(**scenario), replace(DEFAULTS, run_date=day(1_001))
    )


def test_quote_product_is_exploded_after_windows_and_evenly_partitioned(
    thousand_days, plan
):
    sources = thousand_days.sources
    market_info_df = thousand_days.rows(MARKET_INFO)
    assert (
        quoted_days(
            sources["markets"], sources["prices_day"], thousand_days.settings
        ).count()
        == 1_000
    )
    plan_above_windows = plan(market_info_df).partition("Window")[0]
    assert "is_blank" in plan_above_windows and "Generate" in plan_above_windows

    partition_sizes = count_rows_per_partition(market_info_df)
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 1.5 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_cumulative_revenue_covers_full_quote_product_without_sorting_it(
    thousand_days, plan
):
    stats_df = thousand_days.rows(MARKET_STATS)
    assert "Window" not in plan(stats_df).partition("FileScan")[0]

    daily_df = stats_df.groupBy(
        "day", "reserve_revenue_acum", "liquidation_revenue_acum"
    ).agg(F.sum("usd_supply"))
    assert values(
        daily_df.filter(F.col("day").isin(day(1), day(2), day(3), day(1_000))),
        *daily_df.columns,
    ) == [
        (day(1), 0, 0, 100 * 500_500),
        (day(2), 2_000, 0, 200_000),
        (day(3), 2_000, 500, 100 * 500_500),
        (day(1_000), 2_000, 500, 200_000),
    ]


def test_null_and_duplicate_quotes_in_both_feeds_match_plain_join(spark, source_dir):
    rng = random.Random(5)
    tokens = ["0xtoken", "0xboth", "0xsecondary"]
    listings = [
        (token, day(start)) for token in tokens[1:] for start in (1, 3, 3, 6, 9)
    ]
    markets = [
        make_market(
            f"0xm{start}", underlying_token_address=token, deployment_date=start
        )
        for token, start in listings
    ]
    quotes = [
        make_quote(
            rng.randint(1, last_day),
            rng.choice([None, 1.0, 2.0]),
            contract_address=rng.choice(feed_tokens),
        )
        for make_quote, last_day, feed_tokens in [
            (daily_price, 7, tokens[:2]),
            (secondary_price, 5, tokens),
        ]
        * 30
    ]
    quotes += [
        daily_price(2, 9.0, blockchain="bitcoin", contract_address=ZERO_ADDRESS)
    ] * 2
    input_dir = source_dir(
        **make_three_day_scenario()
        | {"markets": [make_market(), make_market(), *markets], "prices_day": quotes}
    )
    inputs = ReportInputs(spark, input_dir, DEFAULTS)
    for table_name in (MARKET_INFO, MARKET_STATS):
        assert_same_rows(
            inputs.computed(table_name), run_sql(build_sql_query(table_name), input_dir)
        )


def test_copies_of_skewed_day_are_spread_across_partitions(spark):
    partition_sizes = count_rows_per_partition(
        spread_copies(
            spark.createDataFrame([(day(1), 2_000_001)], ["day", "copies"]), "day"
        )
    )
    assert sum(partition_sizes) == 2_000_001 and max(partition_sizes) < 1_500_000


@pytest.mark.parametrize("days", [70, 3_500])
def test_incentive_array_size_is_independent_of_history_length(spark, days):
    incentives_df = spark.range(days).selectExpr(
        "date'2025-01-01' + int(id) as day",
        f"if(id < {days - 1}, day + 1, null) as next_update_day",
        "'0xcomptroller' as comptroller",
        "string(null) as vtoken_address",
        "1.1D as liquidation_mantissa",
    )
    by_comptroller_df, _ = incentives_by_week(incentives_df, run_date=day(4_000))
    assert by_comptroller_df.selectExpr(
        "min(size(pool_level))", "max(size(pool_level))"
    ).first() == (1, 7)
