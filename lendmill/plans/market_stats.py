"""The ``daily_market_stats`` table: supply, borrows, liquidity and protocol revenue per market and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions import wide
from lendmill.functions.amounts import (
    MANTISSA,
    MANTISSA_DECIMALS,
    RAW_PER_VTOKEN,
    scale_fixed_point,
    deterministic_sum,
)
from lendmill.functions.time import to_utc_date
from lendmill.operators.temporal import asof_join, window_by_day, validity_intervals
from lendmill.plans.market_info import PUBLISHED_MARKET_KEYS, with_published_keys
from lendmill.settings import Settings
from lendmill.sources.logs import MARKET_KEYS, normalize_actions
from lendmill.sources.schemas import DATE, DOUBLE, TEXT, columns
from lendmill.sources.tables import Sources, read_source

SCHEMA = columns(
    blockchain=TEXT,
    day=DATE,
    vtoken=TEXT,
    vtoken_address=TEXT,
    underlying_token=TEXT,
    underlying_token_address=TEXT,
    pool=TEXT,
    token_supply=DOUBLE,
    usd_supply=DOUBLE,
    token_borrows=DOUBLE,
    usd_borrows=DOUBLE,
    reserve_revenue=DOUBLE,
    liquidation_revenue=DOUBLE,
    token_liquidity=DOUBLE,
    usd_liquidity=DOUBLE,
    reserve_revenue_acum=DOUBLE,
    liquidation_revenue_acum=DOUBLE,
)


def signed_supply_deltas(lending_events: DataFrame) -> DataFrame:
    """Return deposits and withdrawals with their signed change in raw receipt-token supply as ``delta``."""
    supply_events = normalize_actions(lending_events).filter(
        "action in ('supply', 'redeem')"
    )
    return supply_events.withColumn(
        "delta", F.expr("tokens * if(action = 'supply', 1BD, -1BD)")
    )


def daily_net_supply(lending_events: DataFrame) -> DataFrame:
    """Aggregate deposits and withdrawals per market and day: count (``moves``) and exact ``net`` raw receipt tokens."""
    deltas = signed_supply_deltas(lending_events)
    return deltas.groupBy(*MARKET_KEYS, "day").agg(
        F.expr("count(*) as moves"), wide.sum_as_wide("delta").alias("net")
    )


def supply_to_date(net_supply: DataFrame) -> DataFrame:
    """Compute each day's ``net_vtokens`` and cumulative end-of-day ``vtoken_supply`` from ``daily_net_supply``."""
    return net_supply.withColumn(
        "outstanding", wide.running_total("net", window_by_day(MARKET_KEYS))
    ).select(
        *MARKET_KEYS,
        "day",
        (wide.to_double("net") / RAW_PER_VTOKEN).alias("net_vtokens"),
        (wide.to_double("outstanding") / RAW_PER_VTOKEN).alias("vtoken_supply"),
    )


def running_supply(lending_events: DataFrame) -> DataFrame:
    """Compute ``net_vtokens`` and the end-of-day ``vtoken_supply`` for each market and day with supply events."""
    return supply_to_date(daily_net_supply(lending_events))


def daily_accrual_totals(accruals: DataFrame) -> DataFrame:
    """Count accruals and non-null debt values (``debts``) per market and day, with exact debt and interest sums."""
    return accruals.groupBy(
        *MARKET_KEYS, to_utc_date("evt_block_time").alias("day")
    ).agg(
        F.expr("count(*) as accrual_count"),
        F.expr("count(totalborrows) as debts"),
        wide.sum_as_wide("totalborrows").alias("debt_sum"),
        wide.sum_as_wide("interestaccumulated").alias("interest"),
    )


def interest_to_date(accrual_totals: DataFrame) -> DataFrame:
    """Compute each day's accrual count, mean debt, interest and cumulative interest from ``daily_accrual_totals``."""
    return accrual_totals.withColumn(
        "to_date", wide.running_total("interest", window_by_day(MARKET_KEYS))
    ).select(
        *MARKET_KEYS,
        "day",
        "accrual_count",
        F.try_divide(wide.to_double("debt_sum"), "debts").alias("mean_borrows_raw"),
        wide.to_double("interest").alias("interest_raw"),
        wide.to_double("to_date").alias("interest_raw_acum"),
    )


def daily_interest(accruals: DataFrame) -> DataFrame:
    """Aggregate accruals per market and day into their count, mean debt, interest and cumulative interest."""
    return interest_to_date(daily_accrual_totals(accruals))


def daily_liquidations(liquidations: DataFrame) -> DataFrame:
    """Aggregate liquidations per market and day: count, distinct borrowers, debt repaid and protocol fees."""
    return liquidations.groupBy(
        "chain", "vtoken_address", F.col("evt_block_date").alias("day")
    ).agg(
        F.expr("count(*) as liquidation_count"),
        F.expr("count(distinct borrower) as borrowers"),
        F.expr("sum(repay_amount_usd) as repay_amount_usd"),
        deterministic_sum("liquidation_protocol_fee_usd").alias(
            "liquidation_protocol_fee"
        ),
    )


def distinct_market_days(info: DataFrame) -> DataFrame:
    """Aggregate market info to one row per market and day, with its row count (``market_rows``) and revenue rate.

    ``revenue_rate`` is the reserve revenue per 10^18 raw units of interest, summed over those rows.
    """
    rate_expr = f"if(earns, price * reserve_factor * power(10, {MANTISSA_DECIMALS} - underlying_token_decimals), null)"
    return (
        info.withColumn("revenue_rate", F.expr(rate_expr))
        .groupBy(*PUBLISHED_MARKET_KEYS, "day")
        .agg(
            F.expr("count(*) as market_rows"),
            deterministic_sum("revenue_rate").alias("revenue_rate"),
        )
    )


def asof_market_balances(
    market_days: DataFrame,
    supply: DataFrame,
    interest: DataFrame,
    liquidation_totals: DataFrame,
) -> DataFrame:
    """As-of join daily metrics. Supply and debt are forward-filled; interest and fees apply only on their own day."""
    joined = asof_join(
        market_days,
        PUBLISHED_MARKET_KEYS,
        supply=with_published_keys(supply.drop("net_vtokens")),
        accrued=with_published_keys(
            interest.drop("accrual_count", "interest_raw_acum")
        ),
        seized=with_published_keys(
            liquidation_totals.drop(
                "liquidation_count", "borrowers", "repay_amount_usd"
            )
        ),
    )
    return joined.selectExpr(
        *market_days.columns,
        "supply.vtoken_supply",
        "accrued.mean_borrows_raw",
        "if(accrued.day = day, accrued.interest_raw, null) as interest_raw",
        "if(seized.day = day, seized.liquidation_protocol_fee, null) as liquidation_protocol_fee",
    )


def filter_supplied_markets(market_days: DataFrame) -> DataFrame:
    """Filter out the days before a market's first deposit or withdrawal."""
    return market_days.filter("vtoken_supply is not null")


def value_markets(market_days: DataFrame) -> DataFrame:
    """Add supply and borrows, in underlying tokens and in USD."""
    token_amounts = {
        "token_supply": F.expr("vtoken_supply * exchange_rate"),
        "token_borrows": scale_fixed_point(
            "mean_borrows_raw", "underlying_token_decimals"
        ),
    }
    return market_days.withColumns(token_amounts).selectExpr(
        "*",
        "token_supply * price as usd_supply",
        "token_borrows * price as usd_borrows",
    )


def market_liquidity(market_days: DataFrame) -> DataFrame:
    """Add available liquidity. It is null, not 0, until the first accrual reports the market's debt."""
    return market_days.selectExpr(
        "*",
        "token_supply - token_borrows as token_liquidity",
        "usd_supply - usd_borrows as usd_liquidity",
    )


def protocol_revenue(market_days: DataFrame) -> DataFrame:
    """Add daily protocol revenue from interest and liquidations in USD, defaulting to 0 where it cannot be valued."""
    interest_usd = scale_fixed_point(
        "interest_raw", "underlying_token_decimals"
    ) * F.col("price")
    return market_days.withColumns(
        {
            "reserve_revenue": F.zeroifnull(
                F.when(F.col("earns"), interest_usd * F.col("reserve_factor"))
            ),
            "liquidation_revenue": F.zeroifnull("liquidation_protocol_fee"),
        }
    )


def running_revenue(market_days: DataFrame) -> DataFrame:
    """Add cumulative revenue to distinct market-days, counting every market info row aggregated into them."""
    revenue_exprs = {
        "reserve_revenue_acum": f"interest_raw * revenue_rate / {MANTISSA}D",
        "liquidation_revenue_acum": "liquidation_protocol_fee * market_rows",
    }
    window = window_by_day(PUBLISHED_MARKET_KEYS)
    return market_days.withColumns(
        {
            name: F.sum(F.zeroifnull(F.expr(expr))).over(window)
            for name, expr in revenue_exprs.items()
        }
    )


def market_stats(
    sources: Sources,
    info: DataFrame,
    net_supply: DataFrame,
    accrual_totals: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the market stats table for the full history.

    Balances and running totals are computed once per market and day, then joined back to the market info table.
    This avoids sorting that table's rows in a window, however many it has per market.
    """
    info = info.withColumn(
        "earns", ~F.col("vtoken_address").isin(*settings.no_revenue_markets)
    )
    liquidation_totals = daily_liquidations(sources["liquidations"])
    histories = (
        supply_to_date(net_supply),
        interest_to_date(accrual_totals),
        liquidation_totals,
    )
    market_days = running_revenue(
        filter_supplied_markets(
            asof_market_balances(distinct_market_days(info), *histories)
        )
    )
    # Hint a shuffle hash join: duplicates compress so well that the planner would broadcast any number of them.
    return (
        info.join(market_days.hint("shuffle_hash"), [*PUBLISHED_MARKET_KEYS, "day"])
        .transform(value_markets)
        .transform(market_liquidity)
        .transform(protocol_revenue)
        .selectExpr(*SCHEMA.names)
    )


def market_supply_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every contract's outstanding receipt tokens as validity intervals, including unpriced contracts."""
    return validity_intervals(
        running_supply(read_source(spark, source_dir, "lending_events")), MARKET_KEYS
    )


def market_interest_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every contract's daily mean debt, interest and cumulative interest, including unpriced days."""
    return validity_intervals(
        daily_interest(read_source(spark, source_dir, "accruals")), MARKET_KEYS
    )


def daily_liquidation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the debt repaid and protocol fees from liquidations, per market and day."""
    return daily_liquidations(read_source(spark, source_dir, "liquidations"))
