"""Borrow rates, supply rates and protocol reserves, computed from raw amounts and therefore independent of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.amounts import MANTISSA, RAW_PER_VTOKEN
from lendmill.functions.time import DAYS_PER_YEAR, to_utc_date
from lendmill.functions.wide import exact_sum
from lendmill.operators.temporal import asof_join, interval_join
from lendmill.plans.market_stats import daily_interest, running_supply
from lendmill.plans.parameters import daily_exchange_rate, governance_events
from lendmill.sources.logs import MARKET_KEYS, deduplicate_accrual_logs
from lendmill.sources.tables import SourceFolder

# The exchange rate moves so little in a day that its growth is measured over a week.
GROWTH_DAYS = 7


def daily_rates(
    accruals: DataFrame, lending_events: DataFrame, rate_calls: DataFrame
) -> DataFrame:
    """Compute ``utilization``, ``borrow_apr`` and ``supply_apr`` per market and accrual day, as unclipped fractions.

    Each metric is null if an input is missing or its denominator is not positive.
    """
    exchange_rates = (
        daily_exchange_rate(rate_calls)
        .selectExpr(*MARKET_KEYS, "day", "exchange_rate_raw as raw")
        .dropna(subset="raw")
    )
    rate_inputs = asof_join(
        daily_interest(accruals).select(
            *MARKET_KEYS, "day", "mean_borrows_raw", "interest_raw"
        ),
        MARKET_KEYS,
        supply=running_supply(lending_events).drop("net_vtokens"),
        rate=exchange_rates,
        earlier_rate=exchange_rates.withColumn("day", F.date_add("day", GROWTH_DAYS)),
    )
    supplied_raw = F.expr("supply.vtoken_supply * rate.raw") * (
        RAW_PER_VTOKEN / MANTISSA
    )
    growth = "if(earlier_rate.raw > 0, rate.raw / earlier_rate.raw - 1, null)"
    return rate_inputs.withColumn("supplied_raw", supplied_raw).selectExpr(
        *MARKET_KEYS,
        "day",
        "if(supplied_raw > 0, mean_borrows_raw / supplied_raw, null) as utilization",
        f"if(mean_borrows_raw > 0, {DAYS_PER_YEAR} * interest_raw / mean_borrows_raw, null) as borrow_apr",
        f"{growth} * {DAYS_PER_YEAR} / {GROWTH_DAYS} as supply_apr",
    )


def market_rates_and_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each market's daily utilization and realized borrow and supply APRs."""
    sources = SourceFolder(spark, source_dir)
    return daily_rates(
        sources["accruals"], sources["lending_events"], sources["rate_calls"]
    )


def reserve_factor_intervals(parameter_events: DataFrame) -> DataFrame:
    """Return each market's reserve ``factor``, valid from ``set_at`` to ``replaced_at`` (epoch microseconds)."""
    changes = (
        governance_events(parameter_events, "reserve_factor")
        .selectExpr(
            *MARKET_KEYS,
            "unix_micros(evt_block_time) as set_at",
            "evt_index",
            "newreservefactormantissa as raw",
        )
        .dropna(subset="raw")
        .groupBy(*MARKET_KEYS, "set_at")
        .agg(
            (F.expr("double(max(struct(evt_index, raw)).raw)") / MANTISSA).alias(
                "factor"
            )
        )
    )
    return changes.withColumn(
        "replaced_at",
        F.lead("set_at").over(Window.partitionBy(*MARKET_KEYS).orderBy("set_at")),
    )


def daily_reserves(accruals: DataFrame, parameter_events: DataFrame) -> DataFrame:
    """Sum raw interest and protocol reserves per market and day, and count accruals that predate any reserve factor."""
    accrual_logs = deduplicate_accrual_logs(accruals).filter(
        "interestaccumulated is not null"
    )
    accrual_events = accrual_logs.selectExpr(
        *MARKET_KEYS,
        "evt_block_time",
        "unix_micros(evt_block_time) as moment",
        "interestaccumulated",
    )
    factor_intervals = reserve_factor_intervals(parameter_events)
    with_factors = interval_join(
        accrual_events, factor_intervals, MARKET_KEYS, "moment", "set_at", "replaced_at"
    )
    return with_factors.groupBy(
        *MARKET_KEYS, to_utc_date("evt_block_time").alias("day")
    ).agg(
        exact_sum("interestaccumulated").alias("interest_raw"),
        F.expr("sum(double(interestaccumulated) * factor) as reserves_raw"),
        F.expr("count_if(factor is null) as without_factor"),
    )


def reserves_at_exact_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute reserves using the reserve factor in effect at each accrual, rather than the daily average factor."""
    sources = SourceFolder(spark, source_dir)
    return daily_reserves(sources["accruals"], sources["parameter_events"])
