"""Incremental ledger updates that rebuild only the daily partitions affected by new or late-arriving data.

Ledger partitions are independent of each other. A partition is stale if an action for that day was ingested since the
last run, if a market with transfers on that day was added to or removed from the registry, or if the day's market info,
minute quotes or e-mode groups have changed since it was built. Only the source partitions for stale days are then read.
Days in the regular refresh window are always rebuilt too; older logs that were modified in place require a repair.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.relational import union_all
from lendmill.plans.arrival_index import ArrivalIndex
from lendmill.plans.backfill import refresh_cutoff
from lendmill.plans.feed_digests import emode_digests, market_digests, quote_digests
from lendmill.plans.labels import emode_intervals
from lendmill.plans.ledger import union_ledger, with_block_date
from lendmill.plans.period import Period
from lendmill.plans.tables import LEDGER, MARKET_INFO, TABLES, BuildContext, Warehouse
from lendmill.settings import Settings
from lendmill.sinks.delivery_state import IncrementalState
from lendmill.sinks.keyed_table import DELETED
from lendmill.sources.logs import (
    MARKET_KEYS,
    exclude_markets,
    filter_to_listed_markets,
    with_market_join_keys,
)
from lendmill.sources.schemas import DATE, INT, LONG, RAW_DECIMAL, TEXT, columns
from lendmill.sources.tables import IncrementalSources, Sources
from lendmill.workspace import materialize, materialize_and_test

DIGEST_COLUMNS = ["market_digest", "quote_digest", "emode_digest"]

SCHEMA = columns(
    evt_block_date=DATE,
    first_block=LONG,
    last_block=LONG,
    **dict.fromkeys(DIGEST_COLUMNS, RAW_DECIMAL),
    last_run=INT,
)
LISTED_MARKETS_SCHEMA = columns(**dict.fromkeys(MARKET_KEYS, TEXT))


def ledger_state(spark: SparkSession, state_dir: str) -> IncrementalState:
    """Return the per-day ledger state: the ``last_run`` that rebuilt it, home-chain block range and feed digests."""
    return IncrementalState(spark, state_dir, SCHEMA, ["evt_block_date"])


def registry_changes(
    markets: DataFrame, previous_markets: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lending markets added to or removed from the registry, with removals flagged as ``DELETED``."""
    current_markets = with_market_join_keys(
        exclude_markets(markets, settings.non_markets)
    )
    combined = current_markets.selectExpr(*MARKET_KEYS, f"false as {DELETED}").union(
        previous_markets.selectExpr(*MARKET_KEYS, "true")
    )
    flags = combined.groupBy(*MARKET_KEYS).agg(
        F.expr(f"every({DELETED}) as {DELETED}"),
        F.expr(f"any({DELETED}) as was_listed"),
    )
    return flags.filter(f"{DELETED} or not was_listed").drop("was_listed")


def find_stale_days(
    changed_logs: DataFrame,
    sources: Sources,
    info: DataFrame,
    previous_state: DataFrame,
    settings: Settings,
    quotes_since: date | None = None,
) -> DataFrame:
    """Return each ``evt_block_date`` that must be rebuilt, with its updated block range and digests.

    ``changed_logs`` holds the chain, time and block of every log added to or removed from the ledger. A rebuilt day
    before ``quotes_since`` gets a null ``quote_digest``, so the next run that checks its quotes rebuilds it again.
    """
    home_chain_block = F.when(
        F.col("chain") == settings.home_chain, F.col("evt_block_number")
    )
    change_columns = {
        "first_block": home_chain_block,
        "last_block": home_chain_block,
        "has_news": F.lit(True),
    }
    staleness_inputs = [
        with_block_date(changed_logs)
        .withColumns(change_columns)
        .select("evt_block_date", *change_columns),
        market_digests(info),
        quote_digests(sources, settings, Period(since=quotes_since)),
        previous_state.select(
            "evt_block_date",
            "first_block",
            "last_block",
            F.struct(*DIGEST_COLUMNS).alias("built"),
        ),
    ]
    max_exprs = (
        F.max(name).alias(name)
        for name in ("last_block", "has_news", "market_digest", "quote_digest", "built")
    )
    by_day = (
        union_all(staleness_inputs)
        .filter("evt_block_date is not null")
        .groupBy("evt_block_date")
    )
    daily_summary = materialize(
        by_day.agg(F.min("first_block").alias("first_block"), *max_exprs)
    )

    block_ranges = daily_summary.filter("first_block is not null").select(
        "evt_block_date", F.struct("first_block", "last_block")
    )
    emode = emode_digests(
        emode_intervals(sources["account_intervals"], settings.home_chain),
        dict(block_ranges.collect()),
    )
    in_quote_range = (
        F.lit(True) if quotes_since is None else F.col("evt_block_date") >= quotes_since
    )
    daily_digests = daily_summary.join(emode, "evt_block_date", "left").withColumn(
        "quote_digest", F.when(in_quote_range, F.zeroifnull("quote_digest"))
    )
    markets_changed, quotes_changed, emode_changed = (
        F.expr(f"{name} is distinct from built.{name}") for name in DIGEST_COLUMNS
    )
    is_recent = F.col("evt_block_date") >= refresh_cutoff(settings)
    is_stale = (
        F.col("has_news")
        | is_recent
        | markets_changed
        | emode_changed
        | (in_quote_range & quotes_changed)
    )
    return daily_digests.filter(is_stale).drop("has_news", "built")


def update_ledger(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    state: IncrementalState,
    until: datetime,
    quotes_since: date | None = None,
) -> list[date]:
    """Update the ledger from rows ingested before ``until`` and the stored market info; return the rebuilt days.

    Minute quotes are scanned for changes from ``quotes_since`` onward, or in full if it is unset. Previously ingested
    transfers are scanned only when the registry has changed. State is committed after the partitions are written, so
    retrying a failed run finds the same days. The run is a no-op if ``until`` does not advance the high-water mark.
    """
    if state.reaches(until):
        return []
    sources.check(TABLES[LEDGER].sources)
    since = state.delivered_until()
    registry_state = IncrementalState(
        sources.spark, (state.path / "markets").uri, LISTED_MARKETS_SCHEMA, MARKET_KEYS
    )
    batch = IncrementalSources(sources, since, until)
    changed_logs = [
        union_ledger(
            batch["lending_events"],
            batch["token_transfers"],
            batch["markets"],
            settings,
        )
    ]
    market_changes = registry_changes(
        sources["markets"], registry_state.read(), settings
    )
    market_changes, registry_changed = materialize_and_test(market_changes, F.lit(True))
    if registry_changed and since is not None:
        past_transfers = filter_to_listed_markets(
            IncrementalSources(sources, None, since)["token_transfers"], market_changes
        )
        changed_logs.append(
            past_transfers.selectExpr(
                "chain",
                "block_time as evt_block_time",
                "block_number as evt_block_number",
            )
        )

    info = warehouse.read(MARKET_INFO)
    table = warehouse.tables[LEDGER]
    stale_days = materialize(
        find_stale_days(
            union_all(changed_logs), sources, info, state.read(), settings, quotes_since
        )
    )
    days = sorted(row.evt_block_date for row in stale_days.collect())
    pruned_sources = ArrivalIndex(sources.spark, (state.path / "arrivals").uri).holding(
        sources, days, until
    )
    TABLES[LEDGER].write(
        BuildContext(pruned_sources, warehouse.read, settings, Period.of(days)), table
    )
    table.mark_built()
    state.finish_run(
        until, stale_days.withColumn("last_run", F.lit(state.batch_count() + 1))
    )
    registry_state.finish_run(until, market_changes)
    return days
