"""Test incremental updates of the market tables from stored totals and newly ingested rows."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest

from lendmill.plans.backfill import BackfillError, publish_incremental
from lendmill.plans.market_totals import DAILY_TOTALS_SPECS, MarketTotals
from lendmill.plans.tables import MARKET_INFO, MARKET_STATS, PublishedTable, Warehouse
from lendmill.settings import DEFAULTS
from lendmill.sources.tables import SourceFolder
from lendmill.sql_twins import build_sql_query
from tests import rows
from tests.awkward import EdgeCaseTableGenerator
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import at, day


def test_incremental_runs_on_new_rows_only_match_full_rebuild(
    spark, source_dir, tmp_path
):
    tables = EdgeCaseTableGenerator(2).tables()

    def write_source_batch(since, until) -> str:
        logs = {
            name: [row for row in tables[name] if since <= row["ingested_at"] < until]
            for name in DAILY_TOTALS_SPECS
        }
        return source_dir(**tables | logs)

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    watermarks = [at(-20), at(-10), at(110), at(200)]
    for since, until in zip(watermarks, watermarks[1:]):
        totals = MarketTotals(spark, tmp_path / "totals")
        publish_incremental(
            SourceFolder(spark, write_source_batch(since, until)),
            warehouse,
            DEFAULTS,
            totals,
            until,
        )
        cumulative_dir = write_source_batch(watermarks[0], until)
        for name in (MARKET_INFO, MARKET_STATS):
            assert_same_rows(
                warehouse.read(name), run_sql(build_sql_query(name), cumulative_dir)
            )


def test_late_arriving_rows_restate_later_days_exactly_once_despite_failed_run(
    spark, source_dir, tmp_path, monkeypatch
):
    scenario = rows.make_three_day_scenario()
    late_arrival = {"ingested_at": at(20)}
    scenario["lending_events"].append(
        rows.make_event("mint", "0xbob", at(1), tokens=5 * 10**11, **late_arrival)
    )
    scenario["accruals"].append(
        rows.accrual(at(2), 9 * 10**7, 4 * 10**6, **late_arrival)
    )
    scenario["rate_calls"] += [
        rows.rate_call(1, 4 * 10**14, **late_arrival),
        rows.rate_call(1, 0, ingested_at=at(21)),
    ]
    sources = SourceFolder(spark, source_dir(**scenario))
    settings = replace(DEFAULTS, run_date=day(3))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    totals = MarketTotals(spark, tmp_path / "totals")

    def publish_and_read_stats(until) -> list[tuple]:
        publish_incremental(sources, warehouse, settings, totals, until)
        stats_df = totals.with_delivery_counts(warehouse.read(MARKET_STATS))
        return values(
            stats_df,
            "day",
            "token_supply",
            "token_borrows",
            "reserve_revenue_acum",
            "source_rows",
            "last_run",
        )

    assert totals.state.delivered_until() is None
    assert publish_and_read_stats(at(20)) == [
        (day(1), 100, None, 0, 2, 1),
        (day(2), 100, 30, 2, 4, 1),
        (day(3), 100, 30, 2, 0, None),
    ]
    with monkeypatch.context() as patch, pytest.raises(BackfillError):
        patch.setattr(
            PublishedTable, "write", Mock(side_effect=OSError("The disk is full"))
        )
        publish_and_read_stats(at(21))
    totals.add_deliveries(sources, at(20, 18))
    assert totals.state.delivered_until() == at(21)
    assert publish_and_read_stats(at(21)) == [
        (day(1), 300, None, 0, 4, 2),
        (day(2), 300, 50, 4, 5, 2),
        (day(3), 300, 50, 4, 0, None),
    ]
