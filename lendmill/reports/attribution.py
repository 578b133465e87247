"""Attribution of changes in a market's USD supply to deposits, interest and token price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.temporal import asof_join, window_by_day
from lendmill.plans.market_info import PUBLISHED_MARKET_KEYS, with_published_keys
from lendmill.plans.market_stats import running_supply
from lendmill.plans.tables import MARKET_INFO, ReportInputs, Warehouse
from lendmill.settings import DEFAULTS, Settings


def supply_factors(market_info: DataFrame, lending_events: DataFrame) -> DataFrame:
    """Return each market's receipt ``tokens``, exchange ``rate`` and ``price`` for days with both a rate and a price.

    Duplicate rows for a day resolve to the maximum of each value. A market with no deposits yet has 0 tokens.
    """
    daily_values = market_info.groupBy(*PUBLISHED_MARKET_KEYS, "day").agg(
        F.expr("max(exchange_rate) rate"), F.expr("max(price) price")
    )
    supply = with_published_keys(running_supply(lending_events).drop("net_vtokens"))
    with_supply = asof_join(daily_values.dropna(), PUBLISHED_MARKET_KEYS, supply=supply)
    return with_supply.selectExpr(
        *daily_values.columns, "zeroifnull(supply.vtoken_supply) as tokens"
    )


def supply_changes(factors: DataFrame) -> DataFrame:
    """Decompose each USD supply change by varying one factor at a time, so the components sum exactly to the total."""
    previous_factors = F.lag(F.struct("day", "tokens", "rate", "price")).over(
        window_by_day(PUBLISHED_MARKET_KEYS)
    )
    return (
        factors.withColumn("before", previous_factors)
        .filter("before is not null")
        .selectExpr(
            *PUBLISHED_MARKET_KEYS,
            "day",
            "before.day as previous_day",
            "before.tokens * before.rate * before.price as opening_usd",
            "(tokens - before.tokens) * before.rate * before.price as flow_usd",
            "tokens * (rate - before.rate) * before.price as interest_usd",
            "tokens * rate * (price - before.price) as price_usd",
            "tokens * rate * price as closing_usd",
        )
    )


def supply_change_attribution(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Split each change in a market's USD supply into net deposits, interest and price movement."""
    inputs = ReportInputs(spark, source_dir, settings, warehouse)
    return supply_changes(
        supply_factors(inputs.rows(MARKET_INFO), inputs.sources["lending_events"])
    )
