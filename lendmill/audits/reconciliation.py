"""Reconciliation checks for missing history: event/transfer mismatches and negative holder balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.amounts import VTOKEN_DECIMALS, scale_fixed_point
from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import union_all
from lendmill.operators.temporal import (
    window_by_day,
    last_day_covered,
    validity_intervals,
)
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import (
    HOLDER_KEYS,
    MARKET_KEYS,
    holder_balance_changes,
    filter_to_listed_markets,
    lending_logs,
    deduplicate_receipt_transfers,
)
from lendmill.sources.tables import SourceFolder

# Relative tolerance for comparing sums. Transfer amounts are doubles, so they accumulate rounding error.
TOLERANCE = 1e-9


def find_supply_mismatches(
    lending_events: DataFrame, transfers: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return transactions where a market's events and transfers disagree on the receipt tokens minted or redeemed."""
    group_keys = [*MARKET_KEYS, "tx_hash", "direction"]
    event_amounts = (
        filter_to_listed_markets(lending_logs(lending_events), markets)
        .filter("tokens > 0")
        .withColumn("event_vtokens", scale_fixed_point("tokens", VTOKEN_DECIMALS))
        .selectExpr(
            "*",
            "evt_tx_hash as tx_hash",
            "if(action = 'supply', 'issue', 'return') as direction",
        )
        .select(*group_keys, "day", "event_vtokens")
    )
    transfer_amounts = (
        deduplicate_receipt_transfers(transfers, markets)
        .selectExpr(
            "*",
            "stack(2, 'issue', from_address, 'return', to_address) as (direction, party)",
        )
        .filter("party = contract_address")
        .select(
            *group_keys,
            to_utc_date("block_time").alias("day"),
            F.col("amount").alias("transfer_vtokens"),
        )
    )
    totals = (
        union_all([event_amounts, transfer_amounts])
        .groupBy(*group_keys)
        .agg(
            F.expr("min(day) as day"),
            F.expr("sum(event_vtokens) as event_vtokens"),
            F.expr("sum(transfer_vtokens) as transfer_vtokens"),
        )
    )
    status_expr = f"""
        case
            when event_vtokens is null then 'no_event'
            when transfer_vtokens is null then 'no_transfer'
            when abs(event_vtokens - transfer_vtokens) > {TOLERANCE} * greatest(event_vtokens, transfer_vtokens)
                then 'differs'
        end
    """
    return totals.withColumn("status", F.expr(status_expr)).filter("status is not null")


def supply_transfer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile decoded deposits and withdrawals with token transfers to find gaps in the decoded history."""
    sources = SourceFolder(spark, source_dir)
    return find_supply_mismatches(
        sources["lending_events"], sources["token_transfers"], sources["markets"]
    )


def find_negative_balances(balance_changes: DataFrame, run_date: date) -> DataFrame:
    """Summarize negative end-of-day balances per holder: first day, number of days and lowest balance."""
    daily_changes = (
        balance_changes.filter(F.col("day") <= run_date)
        .groupBy(*HOLDER_KEYS, "day")
        .agg(F.expr("sum(delta) as net"), F.expr("sum(greatest(-delta, 0)) as debited"))
    )
    window = window_by_day(HOLDER_KEYS)
    balances = daily_changes.withColumns(
        {"balance": F.sum("net").over(window), "debits": F.sum("debited").over(window)}
    )
    overdrawn = validity_intervals(balances, HOLDER_KEYS).filter(
        f"balance < -{TOLERANCE} * debits"
    )
    return overdrawn.groupBy(*HOLDER_KEYS).agg(
        F.expr("min(day) as first_day"),
        F.sum(F.datediff(last_day_covered(run_date), "day") + 1).alias(
            "overdrawn_days"
        ),
        F.expr("min(balance) as lowest_balance"),
    )


def overdrawn_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the holders whose receipt-token balance goes negative, a sign of missing transfers."""
    sources = SourceFolder(spark, source_dir)
    return find_negative_balances(
        holder_balance_changes(sources["token_transfers"], sources["markets"]),
        settings.run_date,
    )
