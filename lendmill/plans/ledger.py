"""The ``all_user_transactions`` table: every user action, valued in USD using minute-level prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.amounts import scale_fixed_point
from lendmill.functions.hex import pack_hex, unpack_hex
from lendmill.functions.time import truncate_to_minute, to_utc_date
from lendmill.operators.relational import broadcast_if_small, sort_before_join
from lendmill.operators.temporal import interval_join
from lendmill.plans.labels import emode_intervals
from lendmill.plans.period import ALL_HISTORY, Period
from lendmill.plans.prices import mask_price_spikes
from lendmill.settings import DEFAULTS, Settings
from lendmill.sinks.day_table import rebalance_days
from lendmill.sources.logs import (
    exclude_markets,
    filter_to_listed_markets,
    normalize_actions,
    transfer_legs,
)
from lendmill.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    RAW_DECIMAL,
    TEXT,
    TIMESTAMP,
    columns,
)
from lendmill.sources.tables import SourceFolder, Sources

ACTIONS_SCHEMA = columns(
    action=TEXT,
    chain=TEXT,
    evt_block_time=TIMESTAMP,
    evt_block_number=LONG,
    user=TEXT,
    vtoken_address=TEXT,
    tx_hash=TEXT,
    amount=RAW_DECIMAL,
    amount_vtoken=DOUBLE,
)

SCHEMA = columns(
    action=TEXT,
    chain=TEXT,
    evt_block_time=TIMESTAMP,
    evt_block_date=DATE,
    evt_block_number=LONG,
    user=TEXT,
    tx_hash=TEXT,
    vtoken_address=TEXT,
    vtoken=TEXT,
    pool=TEXT,
    underlying_token=TEXT,
    underlying_token_address=TEXT,
    amount_token=DOUBLE,
    amount_usd=DOUBLE,
    amount_vtoken=DOUBLE,
    price=DOUBLE,
    exchange_rate=DOUBLE,
    emode_user=INT,
    emode_id=LONG,
    emode_label=TEXT,
)

# Columns joined onto the ledger from the daily market info table.
MARKET_COLUMNS = [
    "vtoken_address",
    "vtoken",
    "pool",
    "underlying_token",
    "underlying_token_address",
    "underlying_token_decimals",
    "exchange_rate",
    "price",
]


def lending_actions(lending_events: DataFrame) -> DataFrame:
    """Return one ledger row per event with a positive amount. ``amount_vtoken`` stays in raw units."""
    return (
        normalize_actions(lending_events)
        .filter("amount > 0")
        .withColumnsRenamed(
            {
                "account": "user",
                "contract_address": "vtoken_address",
                "evt_tx_hash": "tx_hash",
            }
        )
        .withColumn("amount_vtoken", F.expr("double(tokens)"))
        .selectExpr(*ACTIONS_SCHEMA.names)
    )


def transfer_actions(
    transfers: DataFrame, markets: DataFrame, settings: Settings
) -> DataFrame:
    """Return one ledger row per leg of a receipt-token transfer. ``amount_vtoken`` is in whole tokens.

    Decoded events do not cover every market's full history, so balances are built from these rows only.
    """
    market_transfers = filter_to_listed_markets(
        transfers.filter("amount > 0"), exclude_markets(markets, settings.non_markets)
    )
    return transfer_legs(market_transfers).selectExpr(
        "if(sign > 0, 'transfer in', 'transfer out') as action",
        "chain",
        "block_time as evt_block_time",
        "block_number as evt_block_number",
        "holder as user",
        "contract_address as vtoken_address",
        "tx_hash",
        "cast(null as decimal(38, 0)) as amount",
        "amount as amount_vtoken",
    )


def union_ledger(
    lending_events: DataFrame,
    transfers: DataFrame,
    markets: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the unpriced ledger from batch or streaming inputs, without a shuffle."""
    return lending_actions(lending_events).unionByName(
        transfer_actions(transfers, markets, settings)
    )


def with_block_date(actions: DataFrame) -> DataFrame:
    """Add ``evt_block_date``, the ledger's partition column."""
    return actions.withColumn("evt_block_date", to_utc_date("evt_block_time"))


def attach_market_day(actions: DataFrame, info: DataFrame) -> DataFrame:
    """Join market attributes and the daily price on address and day. Chain is not part of the join key."""
    market_days = broadcast_if_small(info).select("day", *MARKET_COLUMNS)
    market_days = market_days.withColumnsRenamed(
        {"day": "evt_block_date", "price": "daily_price"}
    )
    return actions.join(market_days, ["evt_block_date", "vtoken_address"], "left")


def quotes_of_markets(prices_minute: DataFrame, markets: DataFrame) -> DataFrame:
    """Filter quotes to the markets' underlying tokens, so the rest of the feed is never shuffled."""
    underlying_tokens = markets.selectExpr(
        "blockchain", "underlying_token_address as contract_address"
    )
    return prices_minute.join(
        underlying_tokens, ["blockchain", "contract_address"], "left_semi"
    )


def attach_minute_price(actions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join ``minute_price`` on chain, underlying token and minute, producing one row per matching quote."""
    quotes = quotes.selectExpr(
        "blockchain as chain",
        "contract_address as underlying_token_address",
        "price_time",
        "price as minute_price",
    )
    keyed_actions = actions.withColumn(
        "price_time", truncate_to_minute("evt_block_time")
    )
    return keyed_actions.join(
        quotes, ["chain", "underlying_token_address", "price_time"], "left"
    ).drop("price_time")


def emode_at_block(actions: DataFrame, emode: DataFrame) -> DataFrame:
    """Add the user's e-mode group as of the action's block; 0 means no group."""
    intervals = emode.selectExpr(
        "chain",
        "user_address as user",
        "block_number",
        "next_update_block",
        "emode_flag",
        "pool_id",
        "pool_name",
    )
    joined = interval_join(
        actions,
        intervals,
        ["chain", "user"],
        "evt_block_number",
        "block_number",
        "next_update_block",
    )
    return joined.selectExpr(
        *actions.columns,
        "zeroifnull(emode_flag) as emode_user",
        "zeroifnull(pool_id) as emode_id",
        "pool_name as emode_label",
    )


def value_transactions(actions: DataFrame) -> DataFrame:
    """Add token and USD amounts, using the minute price and falling back to the daily price."""
    priced = actions.withColumns(
        {
            "price": F.expr("coalesce(minute_price, daily_price)"),
            "amount_token": scale_fixed_point("amount", "underlying_token_decimals"),
        }
    )
    return priced.withColumn("amount_usd", F.expr("amount_token * price"))


def ledger(
    sources: Sources, info: DataFrame, settings: Settings, period: Period = ALL_HISTORY
) -> DataFrame:
    """Build the ledger for ``period``. Rows do not depend on earlier ones, so only that period is scanned."""
    markets = sources["markets"]
    events = period.moments_of(sources.dated("lending_events"), "evt_block_time")
    transfers = period.moments_of(sources.dated("token_transfers"), "block_time")
    quotes = quotes_of_markets(
        period.moments_of(sources.dated("prices_minute"), "price_time"), markets
    )
    return (
        with_block_date(union_ledger(events, transfers, markets, settings))
        .transform(pack_hex, "tx_hash")
        .transform(sort_before_join, "vtoken_address", "evt_block_time")
        .transform(
            emode_at_block,
            emode_intervals(sources["account_intervals"], settings.home_chain),
        )
        .transform(pack_hex, "user")
        .transform(attach_market_day, period.days_of(info, "day"))
        .transform(attach_minute_price, mask_price_spikes(quotes, settings.spike))
        .transform(unpack_hex, "user", "tx_hash")
        .transform(value_transactions)
        .selectExpr(*SCHEMA.names)
    )


def arrange_ledger(rows: DataFrame, day_column: str) -> DataFrame:
    """Rebalance by day and sort partitions by market and user, to reduce file size and downstream shuffle size."""
    rebalanced = rebalance_days(pack_hex(rows, "user", "tx_hash"), day_column)
    return unpack_hex(
        rebalanced.sortWithinPartitions(
            day_column, "vtoken_address", "user", "tx_hash"
        ),
        "user",
        "tx_hash",
    )


def ledger_actions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all lending events and both legs of receipt-token transfers into one ledger with exact raw amounts."""
    sources = SourceFolder(spark, source_dir)
    return union_ledger(
        sources["lending_events"],
        sources["token_transfers"],
        sources["markets"],
        settings,
    )
