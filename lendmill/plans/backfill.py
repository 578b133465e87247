"""Backfill and incremental refresh jobs for the published tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.operators.relational import union_all
from lendmill.plans.market_totals import MarketTotals
from lendmill.plans.period import ALL_HISTORY, Period
from lendmill.plans.tables import (
    MARKET_STATS,
    TABLES,
    USER_STATS,
    BuildContext,
    Warehouse,
    with_upstream,
)
from lendmill.session import run_concurrently
from lendmill.settings import Settings
from lendmill.sinks.compaction import compact
from lendmill.sinks.restore_points import save_restore_point
from lendmill.sources.tables import Sources

log = logging.getLogger(__name__)

BACKFILL_CUTOFF = date(2020, 1, 1)
REFRESH_DAYS = 2


class BackfillError(RuntimeError):
    """Raised when any table fails to build. Tables in neither ``failed`` nor ``skipped`` were written."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]) -> None:
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def backfill(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    cutoff: date = BACKFILL_CUTOFF,
    tables: Iterable[str] = tuple(TABLES),
    keep_replaced: bool = False,
    keep_older_positions: bool = False,
) -> None:
    """Backfill ``tables`` and their upstream dependencies through the run date; see ``publish_periods``.

    New tables are built in full, and existing tables from ``cutoff`` onward. By default, the position table is fully
    rebuilt on every run so that late-arriving debt reports also correct earlier days. ``keep_older_positions`` applies
    the cutoff to that table too, which is much cheaper for a long history.
    """
    full_refresh_tables = set() if keep_older_positions else {USER_STATS}
    periods = {
        name: (
            Period(since=cutoff)
            if name not in full_refresh_tables and warehouse.tables[name].is_built()
            else ALL_HISTORY
        )
        for name in with_upstream(tables)
    }
    publish_periods(sources, warehouse, settings, periods, keep_replaced)


def publish_periods(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    periods: Mapping[str, Period],
    keep_replaced: bool = False,
    totals: MarketTotals | None = None,
) -> None:
    """Build each table for its period, in dependency order. Upstream tables not in ``periods`` must already exist.

    Each day present in the output is fully overwritten, so reruns are idempotent. All sources are validated before any
    write. If a table fails, its downstream tables are skipped, the rest are still built, and ``BackfillError`` is
    raised. With ``keep_replaced``, the days to be overwritten are first saved to a restore point. If stored ``totals``
    are provided, the market tables are built from them instead of the raw logs.
    """
    pending = list(periods)
    sources.check(source for name in pending for source in TABLES[name].sources)

    def publish(name: str) -> None:
        table = warehouse.tables[name]
        period = periods[name]
        log.info("Building %s from %s", name, period.since or "the beginning")
        if keep_replaced and table.is_built():
            save_restore_point(table, period.since)
        TABLES[name].write(
            BuildContext(sources, warehouse.read, settings, period, totals), table
        )
        table.mark_built()
        compact(table, period.since)

    built = TABLES.keys() - periods.keys()
    failed: dict[str, BaseException] = {}
    while ready := [
        name for name in pending if built.issuperset(TABLES[name].depends_on)
    ]:
        for name, future in run_concurrently(sources.spark, publish, ready).items():
            pending.remove(name)
            if error := future.exception():
                log.error("Building %s failed", name, exc_info=error)
                failed[name] = error
            else:
                built.add(name)
    if failed:
        raise BackfillError(failed, skipped=pending) from next(iter(failed.values()))


def refresh_cutoff(settings: Settings) -> date:
    """Return the first day that a routine refresh overwrites."""
    return settings.run_date - timedelta(days=REFRESH_DAYS)


def refresh(
    sources: Sources, warehouse: Warehouse, settings: Settings, **options: Any
) -> None:
    """Run the routine ``backfill`` for the run date with a two-day lookback. Rows arriving later need a repair."""
    backfill(sources, warehouse, settings, refresh_cutoff(settings), **options)


def publish_incremental(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    totals: MarketTotals,
    until: datetime,
) -> None:
    """Update both market tables to match a full build from the logs and calls ingested before ``until``.

    Only data not yet included in ``totals`` is read. The tables are small, so they are fully overwritten, which restates
    all subsequent balances and running totals affected by late-arriving rows.
    """
    totals.add_deliveries(sources, until)
    periods = dict.fromkeys(with_upstream([MARKET_STATS]), ALL_HISTORY)
    publish_periods(sources, warehouse, settings, periods, totals=totals)


def day_counts(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows and distinct markets per published table and day."""
    unioned = union_all(
        table.read().selectExpr(
            f"'{name}' as table_name", f"{table.day_column} as day", "vtoken_address"
        )
        for name, table in warehouse.tables.items()
    )
    return unioned.groupBy("table_name", "day").agg(
        F.expr("count(*) as row_count"),
        F.expr("count(distinct vtoken_address) as market_count"),
    )
