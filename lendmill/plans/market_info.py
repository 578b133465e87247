"""The ``daily_market_info`` table: the price, exchange rate and fee parameters in effect per market and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.amounts import scale_exchange_rate
from lendmill.operators.temporal import asof_join, drop_empty_intervals, week_number
from lendmill.plans import parameters
from lendmill.plans.prices import pair_with_secondary_quotes, quoted_days
from lendmill.settings import Settings
from lendmill.sinks.day_table import spread_copies
from lendmill.sources.schemas import DATE, DOUBLE, INT, TEXT, columns
from lendmill.sources.tables import Sources

PUBLISHED_MARKET_KEYS = ["blockchain", "vtoken_address"]

SCHEMA = columns(
    blockchain=TEXT,
    pool=TEXT,
    vtoken=TEXT,
    vtoken_address=TEXT,
    vtoken_decimals=INT,
    underlying_token=TEXT,
    underlying_token_address=TEXT,
    underlying_token_decimals=INT,
    deployment_date=DATE,
    day=DATE,
    price=DOUBLE,
    exchange_rate=DOUBLE,
    reserve_factor=DOUBLE,
    liquidation_seize_share=DOUBLE,
    comptroller=TEXT,
    liquidation_mantissa=DOUBLE,
)


def with_published_keys(df: DataFrame) -> DataFrame:
    """Rename the logs' market key columns to match the published tables."""
    return df.withColumnsRenamed(
        {"chain": "blockchain", "contract_address": "vtoken_address"}
    )


def asof_market_parameters(
    calendar: DataFrame, rate_totals: DataFrame, parameter_events: DataFrame
) -> DataFrame:
    """As-of join each market's exchange rate, reserve factor, seize share and comptroller onto its calendar."""
    joined = asof_join(
        calendar,
        PUBLISHED_MARKET_KEYS,
        rate=with_published_keys(parameters.mean_exchange_rate(rate_totals)),
        reserves=with_published_keys(parameters.daily_reserve_factor(parameter_events)),
        seizure=with_published_keys(parameters.daily_seize_share(parameter_events)),
        governor=with_published_keys(parameters.latest_comptroller(parameter_events)),
    )
    return joined.selectExpr(
        *calendar.columns,
        "rate.exchange_rate_raw",
        "reserves.reserve_factor",
        "seizure.seize_share",
        "governor.comptroller",
    )


def _index_week(day: Column, run_date: date) -> Column:
    """Return the week bucket for ``day``, capped at the run date's week so that open-ended intervals are bounded."""
    return week_number(F.least(day, F.lit(run_date)))


def incentives_by_week(
    incentives: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Collect the incentives overlapping each ``week`` into two lookup tables: by comptroller and by market."""
    first_week, last_week = (
        _index_week(F.expr(day), run_date)
        for day in ("day", "date_sub(next_update_day, 1)")
    )
    weekly = drop_empty_intervals(incentives).withColumn(
        "week", F.explode(F.sequence(first_week, last_week))
    )
    collect_expr = "collect_list(struct(day, next_update_day, liquidation_mantissa))"
    by_comptroller = weekly.groupBy("comptroller", "week").agg(
        F.expr(f"{collect_expr} filter (where vtoken_address is null) as pool_level"),
        F.expr(
            f"{collect_expr} filter (where vtoken_address is not null) as of_any_market"
        ),
    )
    market_level = weekly.filter("vtoken_address is not null")
    return by_comptroller, market_level.groupBy("vtoken_address", "week").agg(
        F.expr(f"{collect_expr} as of_this_market")
    )


def match_liquidation_incentive(
    calendar: DataFrame, incentives: DataFrame, settings: Settings
) -> DataFrame:
    """Give each market-day a row for every ``liquidation_mantissa`` that applies to it, or one with null.

    A comptroller's pool-level incentives apply to all its markets. Market-level ones apply by address in the pool
    that sets them market by market, and by comptroller in any pool known to be another. Each way of matching is an
    equality lookup of one week's list, whose length does not grow with the history.
    """
    by_comptroller, by_market = incentives_by_week(incentives, settings.run_date)
    match_by_address = (F.col("blockchain") == settings.home_chain) & (
        F.col("listed_pool") == settings.market_incentive_pool
    )
    market_level = F.when(match_by_address, F.col("of_this_market")).when(
        ~match_by_address, F.col("of_any_market")
    )
    candidates = F.flatten(F.array_compact(F.array("pool_level", market_level)))
    day = F.col("day")
    active_incentives = F.filter(
        candidates,
        lambda x: (x.day <= day) & F.nvl(day < x.next_update_day, F.lit(True)),
    )
    return (
        calendar.withColumn("week", _index_week(day, settings.run_date))
        .join(by_comptroller, ["comptroller", "week"], "left")
        .join(by_market, ["vtoken_address", "week"], "left")
        .withColumn(
            "liquidation_mantissa",
            F.explode_outer(active_incentives.liquidation_mantissa),
        )
        .drop("week", "pool_level", "of_any_market", "of_this_market")
    )


def seize_share_fallback() -> Column:
    """Return the market's seize share, falling back to half of the liquidation bonus, then to 0."""
    return F.expr("coalesce(seize_share, round((liquidation_mantissa - 1) / 2, 6), 0D)")


def market_info(
    sources: Sources, rate_totals: DataFrame, settings: Settings
) -> DataFrame:
    """Build the market info table for the full history, partitioned by day.

    Parameters are added before the two price feeds are joined, so no window has to sort that join's fan-out.
    """
    parameter_events = sources["parameter_events"]
    price_args = (sources["markets"], sources["prices_day"], settings)
    incentives = parameters.daily_liquidation_incentive(parameter_events, settings)
    return (
        quoted_days(*price_args)
        .transform(asof_market_parameters, rate_totals, parameter_events)
        .transform(
            match_liquidation_incentive,
            parameters.scoped_validity_intervals(incentives),
            settings,
        )
        .withColumns(
            {
                "exchange_rate": scale_exchange_rate(
                    "exchange_rate_raw", "underlying_token_decimals"
                ),
                "liquidation_seize_share": seize_share_fallback(),
            }
        )
        .transform(pair_with_secondary_quotes, *price_args)
        .selectExpr(*SCHEMA.names, "copies")
        .transform(spread_copies, "day")
    )
