"""The ``daily_user_stats`` table: user balances, debts, flows and fees per market and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.operators.relational import partition_evenly
from lendmill.operators.skew import HotKeySalter
from lendmill.operators.temporal import (
    intersect,
    drop_empty_intervals,
    interval_overlap_join,
    drop_expired_intervals,
)
from lendmill.plans import labels
from lendmill.plans.period import Period
from lendmill.plans.positions import (
    HOLDING_KEYS,
    repartition_by_week,
    position_intervals,
    join_weekly_prices,
    value_positions,
    explode_position_copies,
)
from lendmill.settings import Settings
from lendmill.sources.logs import LENDING_ACTIONS
from lendmill.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, columns
from lendmill.sources.tables import Sources

FEE_COLUMNS = [
    "interest_paid",
    "interest_paid_usd",
    "reserve_fee_usd",
    "liquidation_fee_usd",
]
LABEL_COLUMNS = [
    "prime_user",
    "vault_staker",
    "safe_multisig",
    "emode_user",
    "emode_group",
]

# The published ``active`` flag does not count a day on which the user only borrowed.
_IS_ACTIVE = "greatest(daily_supply, daily_redeem, daily_repay) > 0"

SCHEMA = columns(
    user=TEXT,
    day=DATE,
    blockchain=TEXT,
    vtoken_address=TEXT,
    vtoken=TEXT,
    underlying_token=TEXT,
    underlying_token_address=TEXT,
    pool=TEXT,
    num_txs=LONG,
    daily_supply=DOUBLE,
    daily_redeem=DOUBLE,
    daily_borrow=DOUBLE,
    daily_repay=DOUBLE,
    net_daily_supply=DOUBLE,
    net_daily_borrow=DOUBLE,
    net_daily_flow=DOUBLE,
    total_supply=DOUBLE,
    total_borrow=DOUBLE,
    supply_balance=DOUBLE,
    supply_balance_usd=DOUBLE,
    borrow_balance=DOUBLE,
    borrow_balance_usd=DOUBLE,
    daily_interest_paid=DOUBLE,
    daily_interest_paid_usd=DOUBLE,
    cum_interest_paid=DOUBLE,
    cum_interest_paid_usd=DOUBLE,
    daily_reserve_fee_usd=DOUBLE,
    cum_reserve_fee_usd=DOUBLE,
    daily_liquidation_fee_usd=DOUBLE,
    cum_liquidation_fee_usd=DOUBLE,
    active=INT,
    active_supply=INT,
    active_redeem=INT,
    active_borrow=INT,
    active_repay=INT,
    prime_user=INT,
    vault_staker=INT,
    safe_multisig=INT,
    emode_user=INT,
    emode_group=LONG,
)


def trim_to_publishable_intervals(spells: DataFrame, since: date | None) -> DataFrame:
    """Trim intervals to exclude days before ``since`` and inactive days with no balance or debt."""
    is_empty_position = (
        "zeroifnull(vtoken_balance) = 0 and zeroifnull(borrow_balance_raw) = 0"
    )
    bounds = {
        "next_update_day": F.expr(
            f"if({is_empty_position}, least(date_add(flow_day, 1), next_update_day), next_update_day)"
        )
    }
    if since is not None:
        bounds["day"] = F.greatest("day", F.lit(since))
    return drop_empty_intervals(spells.withColumns(bounds))


def fees_in_force(spells: DataFrame, fees_paid: DataFrame) -> DataFrame:
    """Split position intervals by the deduplicated fee intervals and join the fees; ``fee_day`` is the payment date."""
    fees = fees_paid.withColumnsRenamed(
        {"borrower": "user", "contract_address": "vtoken_address", "block_date": "day"}
    )
    distinct_fees = fees.groupBy(*fees.columns).agg(F.expr("count(*) as fee_copies"))
    return interval_overlap_join(
        spells,
        distinct_fees.withColumn("fee_day", F.col("day")),
        HOLDING_KEYS,
        HotKeySalter(fees, HOLDING_KEYS),
    )


def account_labels(
    spells: DataFrame,
    account_events: DataFrame,
    account_intervals: DataFrame,
    home_chain: str,
) -> DataFrame:
    """Split position intervals at each user label change and add the labels from all four feeds in a single join."""
    stakes = labels.vault_intervals(account_intervals).filter("staked_amount > 0")
    emode = labels.emode_intervals(account_intervals, home_chain)
    salter = HotKeySalter(emode, labels.ACCOUNT_KEYS)
    return (
        spells.withColumnsRenamed({"blockchain": "chain", "user": "user_address"})
        .transform(
            intersect,
            labels.label_intervals(account_events, stakes, emode, salter),
            labels.ACCOUNT_KEYS,
            salter,
        )
        .fillna(0, LABEL_COLUMNS)
        .withColumnsRenamed({"chain": "blockchain", "user_address": "user"})
    )


def fee_columns(position_days: DataFrame) -> DataFrame:
    """Add daily fees on their payment date and cumulative fees on every day, defaulting missing values to 0."""
    daily_fees = {
        f"daily_{fee}": F.expr(f"zeroifnull(if(day = fee_day, {fee}, null))")
        for fee in FEE_COLUMNS
    }
    cumulative_fees = {
        f"cum_{fee}": F.expr(f"zeroifnull(cum_{fee})") for fee in FEE_COLUMNS
    }
    return position_days.withColumns(daily_fees | cumulative_fees)


def activity_flags(position_days: DataFrame) -> DataFrame:
    """Add a 0/1 flag for each lending action, plus the overall ``active`` flag."""
    conditions = {
        "active": _IS_ACTIVE,
        **{f"active_{action}": f"daily_{action} > 0" for action in LENDING_ACTIONS},
    }
    return position_days.withColumns(
        {
            name: F.expr(f"if({condition}, 1, 0)")
            for name, condition in conditions.items()
        }
    )


def live_positions(position_days: DataFrame) -> DataFrame:
    """Keep daily positions that are active or have a positive USD balance after rounding, which filters out dust."""
    return position_days.filter(
        "active = 1 or greatest(supply_balance_usd, borrow_balance_usd) > 0"
    )


def label_position_intervals(
    spells: DataFrame, sources: Sources, settings: Settings, since: date | None = None
) -> DataFrame:
    """Build the sparse form of the table: position intervals from ``since`` onward, enriched with fees and labels.

    Feeds are not validated: overlapping intervals each produce a row, and duplicate rows are counted in ``repeats``.
    Feed intervals that have ended by ``since`` cannot match a position, so they are filtered out at scan time.
    """
    account_intervals, fees_paid = (
        drop_expired_intervals(sources[feed], since)
        for feed in ("account_intervals", "fees_paid")
    )
    return (
        trim_to_publishable_intervals(spells, since)
        .transform(
            account_labels,
            sources["account_events"],
            account_intervals,
            settings.home_chain,
        )
        .transform(fees_in_force, fees_paid)
        .withColumn(
            "repeats", F.expr("coalesce(label_copies, 1) * coalesce(fee_copies, 1)")
        )
        .drop("label_copies", "fee_copies")
    )


def expand_to_daily_rows(weekly_positions: DataFrame, run_date: date) -> DataFrame:
    """Expand labelled and priced weekly positions into daily rows, each with its duplicate count in ``copies``."""
    return (
        value_positions(weekly_positions, run_date)
        .transform(fee_columns)
        .transform(activity_flags)
        .transform(live_positions)
    )


def labelled_intervals_from_ledger(
    sources: Sources, ledger: DataFrame, settings: Settings, since: date | None = None
) -> DataFrame:
    """Apply ``label_position_intervals`` to all positions in a ledger."""
    return label_position_intervals(
        position_intervals(ledger, sources["lending_events"], since),
        sources,
        settings,
        since,
    )


def user_stats(
    sources: Sources,
    ledger: DataFrame,
    market_info: DataFrame,
    settings: Settings,
    since: date | None = None,
) -> DataFrame:
    """Build the table's rows from ``since`` onward, clustered by day. Totals and debts use the full history."""
    intervals = labelled_intervals_from_ledger(sources, ledger, settings, since)
    weekly_positions = repartition_by_week(
        intervals, Period(since).days_of(market_info, "day"), settings.run_date
    )
    return explode_position_copies(
        expand_to_daily_rows(weekly_positions, settings.run_date)
    ).selectExpr(*SCHEMA.names)


def user_stats_with_duplicate_counts(
    sources: Sources, ledger: DataFrame, market_info: DataFrame, settings: Settings
) -> DataFrame:
    """Build the table's rows for reports, counting duplicates in ``copies`` instead of exploding them.

    Rows are partitioned by user before the daily expansion, so grouping by user does not shuffle the daily rows.
    """
    weekly_positions = partition_evenly(
        join_weekly_prices(
            labelled_intervals_from_ledger(sources, ledger, settings),
            market_info,
            settings.run_date,
        ),
        ["user"],
    )
    return expand_to_daily_rows(weekly_positions, settings.run_date).selectExpr(
        *SCHEMA.names, "copies"
    )
