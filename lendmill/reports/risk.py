"""Reports on borrowers' accrued debt as of the run date and their exposure to price shocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.time import ONE_DAY, midnight
from lendmill.operators.ordered import range_partition_and_sort, running_sum
from lendmill.operators.relational import union_all
from lendmill.plans.tables import MARKET_INFO, ReportInputs, Warehouse
from lendmill.reports.holders import MIN_BALANCE
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import (
    MARKET_KEYS,
    POSITION_KEYS,
    deduplicate_accrual_logs,
    debt_reports,
    holder_balance_changes,
)
from lendmill.sources.tables import SourceFolder, Sources
from lendmill.workspace import materialize

PRICE_CHANGES = (-0.5, -0.25, -0.1, 0.25)

# Smaller shortfalls are floating-point residue from an account whose collateral exactly equals its debt.
_NEGLIGIBLE_USD = 1e-5


def open_debts(lending_events: DataFrame, run_date: date) -> DataFrame:
    """Return each position's latest reported ``debt_raw`` as of ``run_date``, if positive, and its report time."""
    return (
        debt_reports(lending_events)
        .filter(F.col("day") <= run_date)
        .groupBy(*POSITION_KEYS)
        .agg(F.expr("max(day) as day"), F.expr("max(report) as report"))
        .filter("report.accountborrows > 0")
        .selectExpr(
            *POSITION_KEYS,
            "day",
            "report.*",
            "double(report.accountborrows) as debt_raw",
        )
        .drop("accountborrows")
    )


def debts_with_interest(
    lending_events: DataFrame, accruals: DataFrame, run_date: date
) -> DataFrame:
    """Return each open debt in raw amounts, both as last reported and compounded by its market's later accruals.

    An accrual adds its interest to the market's total debt, and every borrower's debt grows proportionally.
    Within a block, the log index determines whether an accrual came after the debt report.
    """
    order_columns = ["evt_block_time", "evt_index"]
    log_growth_rates = (
        deduplicate_accrual_logs(accruals)
        .filter("interestaccumulated > 0 and interestaccumulated < totalborrows")
        .filter(F.col("evt_block_time") < midnight(run_date + ONE_DAY))
        .selectExpr(
            *MARKET_KEYS,
            *order_columns,
            "-log1p(-double(interestaccumulated) / double(totalborrows)) as growth",
        )
    )
    timeline = range_partition_and_sort(
        union_all([log_growth_rates, open_debts(lending_events, run_date)]),
        MARKET_KEYS,
        [*order_columns, "account"],
    )
    debts = timeline.scan(
        later_growth=replace(running_sum("growth"), backwards=True)
    ).rows.filter("account is not null")
    return debts.selectExpr(
        *MARKET_KEYS,
        "account as borrower",
        "day as reported_on",
        "debt_raw as reported_debt_raw",
        "debt_raw * exp(later_growth) as accrued_debt_raw",
    )


def accrued_debts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report open debts with the interest accrued since their last report, which the published position table omits."""
    sources = SourceFolder(spark, source_dir)
    return debts_with_interest(
        sources["lending_events"], sources["accruals"], settings.run_date
    )


def latest_market_values(market_info: DataFrame, run_date: date) -> DataFrame:
    """Return each market's latest non-null ``price`` and ``exchange_rate`` as of ``run_date``.

    Same-day ties resolve to the highest value.
    """
    return (
        market_info.filter(F.isnull("day") | (F.col("day") <= run_date))
        .groupBy(
            F.col("blockchain").alias("chain"),
            F.col("vtoken_address").alias("contract_address"),
        )
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("pool", "underlying_token", "underlying_token_decimals")
            ),
            *(
                F.expr(
                    f"max(if({name} is null, null, struct(day, {name}))).{name} as {name}"
                )
                for name in ("price", "exchange_rate")
            ),
        )
    )


def open_positions(
    sources: Sources, market_info: DataFrame, run_date: date
) -> DataFrame:
    """Compute ``net_usd`` (supply minus debt) per account and market; null if the position cannot be valued.

    Each log is counted once, so duplicate logs and duplicate market rows do not inflate balances.
    """
    supply_balances = (
        holder_balance_changes(sources["token_transfers"], sources["markets"])
        .filter(F.col("day") <= run_date)
        .groupBy(*MARKET_KEYS, F.col("holder").alias("account"))
        .agg(F.expr("sum(delta) as vtokens"))
        .filter(F.col("vtokens") >= MIN_BALANCE)
    )
    supply_amount = "if(vtokens is null, 0, vtokens * exchange_rate)"
    debt_amount = (
        "if(debt_raw is null, 0, debt_raw / power(10, underlying_token_decimals))"
    )
    return (
        supply_balances.join(
            open_debts(sources["lending_events"], run_date), POSITION_KEYS, "full"
        )
        .join(materialize(latest_market_values(market_info, run_date)), MARKET_KEYS)
        .selectExpr(
            *POSITION_KEYS,
            "pool",
            "underlying_token",
            "debt_raw",
            f"({supply_amount} - {debt_amount}) * price as net_usd",
        )
    )


def shock_exposure(
    positions: DataFrame, price_changes: Sequence[float] = PRICE_CHANGES
) -> DataFrame:
    """Count borrowers whose debt would exceed their supply, per pool, token and ``price_change`` of that token alone.

    Supply is collateral only within its pool. It counts at full value, so the shortfall is bad debt that liquidation
    could not recover. ``newly_short`` excludes borrowers who already have a shortfall. Borrowers with a position in
    the pool that cannot be valued are excluded from the shortfall metrics and counted as ``unvalued_borrowers``.
    """
    account_window = Window.partitionBy("account", "chain", "pool")
    equity = F.when(
        F.sum("unvalued").over(account_window) == 0,
        F.sum("exposure").over(account_window),
    )
    exposures = (
        positions.groupBy("account", "chain", "pool", "underlying_token")
        .agg(
            *map(
                F.expr,
                [
                    "sum(net_usd) exposure",
                    "count_if(net_usd is null) unvalued",
                    "count(debt_raw) debts",
                ],
            )
        )
        .withColumns(
            {"equity": equity, "is_borrower": F.sum("debts").over(account_window) > 0}
        )
    )
    return (
        exposures.filter("is_borrower")
        .withColumn(
            "price_change",
            F.explode(F.lit([float(change) for change in price_changes])),
        )
        .withColumn(
            "shortfall", F.expr("greatest(-equity - price_change * exposure, 0)")
        )
        .groupBy(
            F.col("chain").alias("blockchain"),
            "pool",
            "underlying_token",
            "price_change",
        )
        .agg(
            F.expr("count(*) as borrowers"),
            F.expr(f"count_if(shortfall > {_NEGLIGIBLE_USD}) as short"),
            F.expr(
                f"count_if(shortfall > {_NEGLIGIBLE_USD} and -equity <= {_NEGLIGIBLE_USD}) as newly_short"
            ),
            F.expr("sum(shortfall) as shortfall_usd"),
            F.expr("count_if(equity is null) as unvalued_borrowers"),
            F.expr("sum(unvalued) as unvalued_positions"),
        )
    )


def price_shock_exposure(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report the bad debt after a price shock to each token, based on positions as of the run date."""
    inputs = ReportInputs(spark, source_dir, settings, warehouse)
    positions = open_positions(
        inputs.sources, inputs.rows(MARKET_INFO), settings.run_date
    )
    return shock_exposure(positions).select(F.lit(settings.run_date).alias("day"), "*")
