"""Streaming job definitions. Each takes streams from ``read_landing_stream`` and an output folder.

Data can arrive weeks late and must not be dropped, so the jobs set no watermark and their state never expires.
``STREAMING_OPTIONS`` in ``lendmill.session`` keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions import wide
from lendmill.functions.amounts import RAW_PER_VTOKEN, scale_fixed_point
from lendmill.functions.time import truncate_to_minute
from lendmill.operators.relational import collapse_duplicates, expand_duplicates
from lendmill.plans.ledger import quotes_of_markets, union_ledger, with_block_date
from lendmill.plans.prices import mask_price_spikes
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import (
    HOLDER_KEYS,
    MARKET_KEYS,
    debt_reports,
    exclude_markets,
    filter_to_listed_markets,
    market_tokens,
    normalize_actions,
    transfer_legs,
)
from lendmill.streaming.delivery import StreamJob, create_append_job, create_upsert_job

FLOW_COLUMNS = {
    "supply": "supplied_raw",
    "redeem": "redeemed_raw",
    "borrow": "borrowed_raw",
    "repay": "repaid_raw",
}

ALERT_WINDOW_DURATION = "24 hours"
ALERT_SLIDE_DURATION = "6 hours"
ALERT_MIN_REDEEMS = 3
ALERT_OUTFLOW_FACTOR = 2


def _deduplicate_events(df: DataFrame) -> DataFrame:
    return collapse_duplicates(df).drop("copies").dropDuplicates()


def ledger_actions(
    lending_events: DataFrame,
    token_transfers: DataFrame,
    markets: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Append actions to the unpriced ledger. Late rows are written to the partition for their event date."""
    actions = with_block_date(
        union_ledger(lending_events, token_transfers, markets, settings)
    )
    return create_append_job(actions, folder, partition_by=["evt_block_date"])


def unique_transfers(token_transfers: DataFrame, folder: str) -> StreamJob:
    """Deduplicate and store transfers, no matter how late a duplicate arrives."""
    return create_append_job(
        _deduplicate_events(token_transfers.drop("ingested_at")), folder
    )


def daily_market_flows(lending_events: DataFrame, folder: str) -> StreamJob:
    """Maintain daily deposit, withdrawal, borrow and repayment totals per market, in raw amounts."""
    keys = [*MARKET_KEYS, "day"]
    totals = [
        F.zeroifnull(wide.exact_sum(f"if(action = '{action}', amount, null)")).alias(
            name
        )
        for action, name in FLOW_COLUMNS.items()
    ]
    actions = normalize_actions(lending_events).filter("amount > 0")
    return create_upsert_job(
        actions.groupBy(*keys).agg(F.expr("count(*) as event_count"), *totals),
        folder,
        keys,
    )


def latest_debt(lending_events: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest reported debt per borrower and market. A late event never overwrites a newer one."""
    keys = [*MARKET_KEYS, "borrower"]
    latest_reports = (
        debt_reports(lending_events).groupBy(*keys).agg(F.expr("max(report) as report"))
    )
    return create_upsert_job(latest_reports.select(*keys, "report.*"), folder, keys)


def token_balances(
    token_transfers: DataFrame,
    markets: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Maintain each holder's receipt-token balance. As in the ledger, transfers are not deduplicated."""
    transfers = filter_to_listed_markets(
        token_transfers.filter("amount > 0"),
        exclude_markets(markets, settings.non_markets),
    )
    balances = (
        transfer_legs(transfers)
        .groupBy(*HOLDER_KEYS)
        .agg(
            F.expr("count(*) as legs"),
            F.expr("max(block_time) as last_moved_at"),
            F.expr("sum(sign * amount) as balance"),
        )
    )
    return create_upsert_job(balances, folder, HOLDER_KEYS)


def minute_valuation(
    lending_events: DataFrame,
    prices_minute: DataFrame,
    markets: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    lanes: int = 8,
) -> StreamJob:
    """Value each lending action by joining it to every quote for its token and minute, regardless of arrival order.

    The join key is salted: actions are hashed into ``lanes`` buckets and quotes are replicated to every bucket.
    The salt is part of the checkpointed state, so changing ``lanes`` requires a new folder.
    """
    output_cols = ["chain", "evt_tx_hash", "evt_index", "evt_name", "evt_block_time"]
    actions = (
        normalize_actions(lending_events)
        .filter("amount > 0")
        .join(market_tokens(markets), MARKET_KEYS)
        .select(
            *output_cols,
            "token",
            truncate_to_minute("evt_block_time").alias("price_time"),
            scale_fixed_point("amount", "decimals").alias("amount_token"),
            F.expr(f"int(pmod(xxhash64(evt_tx_hash, evt_index), {lanes})) as lane"),
        )
    )
    quotes = (
        mask_price_spikes(quotes_of_markets(prices_minute, markets), settings.spike)
        .filter("price is not null")
        .selectExpr(
            "blockchain as chain", "contract_address as token", "price_time", "price"
        )
        .withColumn("lane", F.expr(f"explode(sequence(0, {lanes - 1}))"))
    )
    joined = collapse_duplicates(actions).join(
        quotes, ["chain", "token", "price_time", "lane"]
    )
    priced_actions = joined.selectExpr(
        *output_cols, "price", "amount_token * price as amount_usd", "copies"
    )
    return create_append_job(expand_duplicates(priced_actions), folder)


def withdrawal_alerts(lending_events: DataFrame, folder: str) -> StreamJob:
    """Flag markets whose withdrawals far exceed deposits in a sliding 24-hour window. Events are deduplicated first."""
    logs = lending_events.drop("source_table", "ingested_at")
    vtoken_events = (
        normalize_actions(logs).filter("tokens > 0").selectExpr(*logs.columns)
    )
    window_totals = (
        normalize_actions(_deduplicate_events(vtoken_events))
        .groupBy(
            *MARKET_KEYS,
            F.window("evt_block_time", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION),
        )
        .agg(
            F.expr("count_if(action = 'redeem') as redeems"),
            wide.sum_as_wide("if(action = 'supply', tokens, 0)").alias("minted"),
            wide.sum_as_wide("if(action = 'redeem', tokens, 0)").alias("redeemed"),
        )
        .filter("redeems > 0")
        .withColumn(
            "excess", wide.subtract("redeemed", "minted", times=ALERT_OUTFLOW_FACTOR)
        )
    )
    alerts = window_totals.select(
        *MARKET_KEYS,
        F.expr("window.start as period_start"),
        "redeems",
        (wide.to_double("minted") / RAW_PER_VTOKEN).alias("minted_vtokens"),
        (wide.to_double("redeemed") / RAW_PER_VTOKEN).alias("redeemed_vtokens"),
        (
            (F.col("redeems") >= ALERT_MIN_REDEEMS) & (wide.to_double("excess") > 0)
        ).alias("alert"),
    )
    return create_upsert_job(alerts, folder, [*MARKET_KEYS, "period_start"])
