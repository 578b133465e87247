from __future__ import annotations

import inspect
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from lendmill.plans import user_stats
from lendmill.plans.backfill import BackfillError, backfill, refresh
from lendmill.plans.monthly_backfill import (
    backfill_ledger_by_month,
    finished_months,
    ledger_progress,
)
from lendmill.plans.tables import (
    LEDGER,
    MARKET_INFO,
    MARKET_STATS,
    TABLES,
    USER_STATS,
    Warehouse,
)
from lendmill.settings import DEFAULTS
from lendmill.sources.schemas import SchemaError
from lendmill.sources.tables import SourceFolder
from tests import rows
from tests.compare import list_files_by_partition, values
from tests.rows import at, day

SETTINGS = replace(DEFAULTS, run_date=day(3))


def test_refresh_overwrites_only_recent_partitions_and_preserves_running_totals(
    spark, source_dir, tmp_path
):
    scenario = rows.make_three_day_scenario()
    scenario["markets"].append(
        rows.make_market("0xunpriced", underlying_token_address="0xunknown")
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    backfill(SourceFolder(spark, source_dir(**scenario)), warehouse, SETTINGS)
    before = {
        name: list_files_by_partition(tmp_path / "warehouse" / name) for name in TABLES
    }

    scenario["prices_day"] += [rows.daily_price(4, 4.0), rows.daily_price(5, 1.0)]
    scenario["lending_events"] += [
        rows.make_event("mint", "0xlate", at(day_number), 10**6, 5 * 10**9)
        for day_number in (2, 3)
    ]
    refresh_settings = replace(SETTINGS, run_date=day(5))
    refresh(
        SourceFolder(spark, source_dir(**scenario)),
        warehouse,
        refresh_settings,
        keep_older_positions=True,
    )

    for name in TABLES:
        after = list_files_by_partition(tmp_path / "warehouse" / name)
        assert [
            partition[-10:]
            for partition, files in before[name].items()
            if after[partition] != files
        ] == ["2025-01-03"]
    assert [row_day for (row_day,) in values(warehouse.read(MARKET_INFO), "day")] == [
        None,
        *map(day, range(1, 6)),
    ]
    assert values(
        warehouse.read(MARKET_STATS), "day", "token_supply", "reserve_revenue_acum"
    ) == [
        (day(1), 100, 0),
        (day(2), 100, 2),
        *((day(day_number), 102, 2) for day_number in (3, 4, 5)),
    ]
    assert values(
        warehouse.read(LEDGER).filter("user = '0xlate'"), "evt_block_date"
    ) == [(day(3),)]
    last_day_df = warehouse.read(USER_STATS).filter("day = '2025-01-05'")
    assert values(
        last_day_df, "user", "total_supply", "supply_balance_usd", "borrow_balance_usd"
    ) == [
        ("0xann", 100, 80, 40),
        ("0xbob", 0, 20, None),
    ]

    scenario["lending_events"].append(
        rows.make_event("repay", "0xann", at(2, 20), debt=10**7)
    )
    refresh(SourceFolder(spark, source_dir(**scenario)), warehouse, refresh_settings)
    pre_cutoff_df = warehouse.read(USER_STATS).filter("day = '2025-01-02'")
    assert values(pre_cutoff_df, "user", "daily_repay", "borrow_balance") == [
        ("0xann", 0, 10)
    ]


def test_backfill_writes_nothing_when_schema_validation_fails(
    spark, source_dir, tmp_path
):
    input_dir = source_dir(**rows.make_three_day_scenario())
    for name, column in (("fees_paid", "borrower"), ("accruals", "totalborrows")):
        pq.write_table(
            pq.read_table(f"{input_dir}/{name}.parquet").drop_columns(column),
            f"{input_dir}/{name}.parquet",
        )
    with pytest.raises(
        SchemaError,
        match="accruals: totalborrows is missing\nfees_paid: borrower is missing",
    ):
        backfill(
            SourceFolder(spark, input_dir),
            Warehouse(spark, tmp_path / "warehouse"),
            SETTINGS,
        )
    assert not (tmp_path / "warehouse").exists()


def test_table_failure_skips_only_downstream_tables(
    spark, source_dir, tmp_path, monkeypatch
):
    def fail_write(_df):
        raise OSError("no space left")

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    monkeypatch.setattr(warehouse.tables[LEDGER], "replace_days", fail_write)
    with pytest.raises(BackfillError) as exc_info:
        backfill(
            SourceFolder(spark, source_dir(**rows.make_three_day_scenario())),
            warehouse,
            SETTINGS,
        )
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        [LEDGER],
        [USER_STATS],
    )
    assert [name for name, table in warehouse.tables.items() if table.is_built()] == [
        MARKET_INFO,
        MARKET_STATS,
    ]


def test_missing_table_is_fully_built_regardless_of_cutoff(spark, source_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    backfill(
        SourceFolder(spark, source_dir(**rows.make_three_day_scenario())),
        warehouse,
        SETTINGS,
        day(3),
        [MARKET_INFO],
    )
    assert warehouse.read(MARKET_INFO).count() == 3


def test_interrupted_monthly_backfill_resumes_without_data_loss_or_duplicates(
    spark, source_dir, tmp_path, monkeypatch
):
    events = [
        rows.make_event("mint", user, at(day_number, 0))
        for day_number in (31, 32, 59, 91)
        for user in ("0xann", "0xbob")
    ]
    sources = SourceFolder(
        spark, source_dir(markets=[rows.make_market()], lending_events=events)
    )
    failing_warehouse = Warehouse(spark, tmp_path / "warehouse")
    table = failing_warehouse.tables[LEDGER]
    original_replace_days = table.replace_days

    def interrupt_second_month(month_df):
        if not finished_months(table):
            return original_replace_days(month_df)
        original_replace_days(month_df.filter("user = '0xann'"))
        raise InterruptedError

    monkeypatch.setattr(table, "replace_days", interrupt_second_month)
    with pytest.raises(InterruptedError):
        backfill_ledger_by_month(sources, failing_warehouse, DEFAULTS)
    assert not table.is_built()
    january_files = list_files_by_partition(table.path.uri)["evt_block_date=2025-01-31"]

    resumed_warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert backfill_ledger_by_month(sources, resumed_warehouse, DEFAULTS) == [
        day(32),
        day(91),
    ]
    assert backfill_ledger_by_month(sources, resumed_warehouse, DEFAULTS) == []
    assert (
        list_files_by_partition(table.path.uri)["evt_block_date=2025-01-31"]
        == january_files
    )
    assert values(
        ledger_progress(resumed_warehouse.tables[LEDGER]),
        "evt_block_date",
        "row_count",
        "finished_by_run",
    ) == [
        (day(31), 2, 1),
        (day(32), 2, 2),
        (day(59), 2, 2),
        (day(91), 2, 2),
    ]


def test_incomplete_month_is_rewritten_on_next_run(spark, source_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    events = []
    for run_day in (30, 31):
        events.append(rows.make_event("mint", "0xann", at(run_day)))
        sources = SourceFolder(spark, source_dir(lending_events=events))
        assert backfill_ledger_by_month(
            sources, warehouse, replace(DEFAULTS, run_date=day(run_day))
        ) == [day(1)]
    assert (
        finished_months(warehouse.tables[LEDGER]),
        warehouse.read(LEDGER).count(),
    ) == ({day(1): 1}, 2)
