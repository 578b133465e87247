"""Monthly supplier interest statements. Interest is never paid out; it accrues through a rising exchange rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.amounts import scale_exchange_rate
from lendmill.functions.time import ONE_DAY, date_range, next_month_start
from lendmill.operators.temporal import (
    asof_join,
    window_by_day,
    last_day_covered,
    validity_intervals,
)
from lendmill.plans.parameters import daily_exchange_rate
from lendmill.reports.holders import MIN_BALANCE
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import (
    HOLDER_KEYS,
    MARKET_KEYS,
    holder_balance_changes,
    market_tokens,
)
from lendmill.sources.tables import SourceFolder
from lendmill.workspace import materialize


def fill_daily_exchange_rates(
    deltas: DataFrame, rate_calls: DataFrame, markets: DataFrame, last_day: date
) -> DataFrame:
    """Return each market's daily ``rate``, from the day before its first active month through ``last_day``.

    Gaps are forward-filled. Days before the first known rate are back-filled with that rate.
    """
    known_rates = daily_exchange_rate(rate_calls).filter(
        "exchange_rate_raw is not null"
    )
    first_day = F.date_sub(F.trunc(F.min("day"), "month"), 1)
    market_days = (
        deltas.groupBy(*MARKET_KEYS)
        .agg(date_range(first_day, F.lit(last_day)).alias("days"))
        .join(
            known_rates.groupBy(*MARKET_KEYS).agg(
                F.expr("min_by(exchange_rate_raw, day) as earliest")
            ),
            MARKET_KEYS,
        )
        .join(market_tokens(markets).filter("decimals is not null"), MARKET_KEYS)
        .selectExpr(*MARKET_KEYS, "earliest", "decimals", "explode(days) as day")
    )
    rate = scale_exchange_rate(
        "coalesce(latest.exchange_rate_raw, earliest)", "decimals"
    )
    return asof_join(market_days, MARKET_KEYS, latest=known_rates).select(
        *MARKET_KEYS, "day", rate.alias("rate")
    )


def interest_statements(
    deltas: DataFrame, rate_calls: DataFrame, markets: DataFrame, run_date: date
) -> DataFrame:
    """Compute opening value, transfers, closing value and interest earned per holder and month.

    Only months with a transfer or an opening balance are included. All amounts are in underlying tokens. Markets
    missing an exchange rate or decimals are excluded.
    """
    last_day = next_month_start(run_date) - ONE_DAY
    daily_totals = materialize(
        deltas.filter(F.col("day") <= last_day)
        .groupBy(*HOLDER_KEYS, "day")
        .agg(
            F.expr("sum(greatest(delta, 0)) as credits"),
            F.expr("sum(greatest(-delta, 0)) as debits"),
        )
    )
    rates = materialize(
        fill_daily_exchange_rates(daily_totals, rate_calls, markets, last_day)
    )
    active_months = (
        daily_totals.join(rates, [*MARKET_KEYS, "day"])
        .groupBy(*HOLDER_KEYS, F.trunc("day", "month").alias("day"))
        .agg(
            *map(
                F.expr,
                [
                    "sum(credits - debits) delta",
                    "sum(credits * rate) received",
                    "sum(debits * rate) sent",
                ],
            )
        )
        .withColumn("closing", F.sum("delta").over(window_by_day(HOLDER_KEYS)))
        .withColumn(
            "opening", F.lag("closing", default=0.0).over(window_by_day(HOLDER_KEYS))
        )
    )
    held_until = F.when(
        F.col("closing") >= MIN_BALANCE, last_day_covered(last_day)
    ).otherwise(F.col("day"))
    gap_fills = {"opening": "closing", "received": "0", "sent": "0"}
    months = (
        validity_intervals(active_months, HOLDER_KEYS)
        .withColumn(
            "month_start",
            F.explode(F.sequence("day", held_until, F.expr("interval 1 month"))),
        )
        .withColumns(
            {
                name: F.expr(f"if(month_start = day, {name}, {fill})")
                for name, fill in gap_fills.items()
            }
        )
        .withColumns(
            {
                "opening_day": F.date_sub("month_start", 1),
                "closing_day": F.last_day("month_start"),
            }
        )
    )
    for bound in ("opening", "closing"):
        months = months.join(
            rates.toDF(*MARKET_KEYS, f"{bound}_day", f"{bound}_rate"),
            [*MARKET_KEYS, f"{bound}_day"],
        )
    values = [
        "opening * opening_rate as opening_value",
        "received",
        "sent",
        "closing * closing_rate as closing_value",
    ]
    statements = months.selectExpr(*HOLDER_KEYS, "month_start", *values)
    return statements.selectExpr(
        "*", "closing_value + sent - opening_value - received as interest_earned"
    )


def supplier_interest_statement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each supplier's monthly opening value, transfers, closing value and interest earned."""
    sources = SourceFolder(spark, source_dir)
    deltas = holder_balance_changes(sources["token_transfers"], sources["markets"])
    return interest_statements(
        deltas, sources["rate_calls"], sources["markets"], settings.run_date
    )
