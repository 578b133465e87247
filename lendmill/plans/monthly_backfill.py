"""A resumable ledger backfill that processes and checkpoints one month at a time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.time import ONE_DAY, next_month_start
from lendmill.plans.backfill import backfill
from lendmill.plans.ledger import union_ledger, with_block_date
from lendmill.plans.period import Period
from lendmill.plans.tables import LEDGER, MARKET_INFO, TABLES, BuildContext, Warehouse
from lendmill.settings import Settings
from lendmill.sinks.day_table import DayTable
from lendmill.sources.tables import Sources

log = logging.getLogger(__name__)

_PROGRESS_FOLDER = "_finished_months"


def finished_months(table: DayTable) -> dict[date, int]:
    """Map each completed month to the number of the run that completed it.

    Completion is recorded atomically by an empty marker file named ``<first day>.<run>``.
    """
    marker_parts = (
        marker.name.partition(".")
        for marker in (table.path / _PROGRESS_FOLDER).glob("[0-9]*")
    )
    return {
        date.fromisoformat(month): int(run_number)
        for month, _, run_number in marker_parts
    }


def backfill_ledger_by_month(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    complete_through: date | None = None,
) -> list[date]:
    """Write the ledger's pending months, oldest first, and return them.

    Completed months are skipped. A month is marked complete only after all its days are written, so partial output
    from an interrupted run is overwritten on retry. A month that ends after ``complete_through`` (default: the run
    date) is still open: it is written but not marked complete, so the next run rewrites it.
    """
    sources.check(TABLES[LEDGER].sources)
    if not warehouse.tables[MARKET_INFO].is_built():
        backfill(sources, warehouse, settings, tables=[MARKET_INFO])

    table = warehouse.tables[LEDGER]
    completed_months = finished_months(table)
    run_number = max(completed_months.values(), default=0) + 1
    pending_months = [
        month
        for month in _months_with_actions(sources, settings)
        if month not in completed_months
    ]
    for month in pending_months:
        log.info("Run %d writes the ledger of %s", run_number, f"{month:%Y-%m}")
        TABLES[LEDGER].write(
            BuildContext(
                sources,
                warehouse.read,
                settings,
                Period(month, next_month_start(month)),
            ),
            table,
        )
        if next_month_start(month) - ONE_DAY <= (complete_through or settings.run_date):
            (table.path / _PROGRESS_FOLDER / f"{month}.{run_number}").touch()
    table.mark_built()
    return pending_months


def _months_with_actions(sources: Sources, settings: Settings) -> list[date]:
    actions = union_ledger(
        sources["lending_events"],
        sources["token_transfers"],
        sources["markets"],
        settings,
    )
    months = (
        with_block_date(actions)
        .selectExpr("trunc(evt_block_date, 'month') as month")
        .distinct()
    )
    return sorted(row.month for row in months.collect())


def ledger_progress(table: DayTable) -> DataFrame:
    """Summarize each stored ledger day: row count, distinct users, USD volume and the run that completed its month."""
    map_literals = [
        F.lit(value) for entry in finished_months(table).items() for value in entry
    ]
    run_by_month = F.create_map(*map_literals).cast("map<date, int>")
    return (
        table.read()
        .groupBy("evt_block_date")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count(distinct user) as users"),
            F.expr("sum(amount_usd) as amount_usd"),
        )
        .withColumn(
            "finished_by_run",
            F.try_element_at(run_by_month, F.trunc("evt_block_date", "month")),
        )
    )
