"""Test incremental updates from sources partitioned by arrival date."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from lendmill.functions.time import to_utc_date
from lendmill.plans.backfill import publish_incremental
from lendmill.plans.ledger_updates import ledger_state, update_ledger
from lendmill.plans.market_totals import MarketTotals
from lendmill.plans.tables import LEDGER, MARKET_STATS, Warehouse
from lendmill.settings import DEFAULTS
from lendmill.sources.schemas import SOURCE_SCHEMAS, SchemaError
from lendmill.sources.tables import SourceFolder
from lendmill.sql_twins import build_sql_query
from tests import rows
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import at, day

LOG_TABLES = ("lending_events", "token_transfers", "accruals", "rate_calls")


def write_arrival_partitions(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write the log tables partitioned by arrival date and the other tables unpartitioned."""
    for name in SOURCE_SCHEMAS.keys() - LOG_TABLES:
        rows.write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    for name in LOG_TABLES:
        for arrival_date in {row["ingested_at"].date() for row in tables[name]}:
            partition_rows = [
                row for row in tables[name] if row["ingested_at"].date() == arrival_date
            ]
            rows.write_table(
                folder / f"{name}.parquet" / f"loaded={arrival_date}" / "part.parquet",
                name,
                partition_rows,
            )
    return folder


def test_update_reads_only_new_partitions_and_those_with_affected_days(
    spark, source_dir, tmp_path
):
    tables = rows.make_three_day_scenario()
    tables["lending_events"].append(
        rows.make_event("mint", "0xbob", at(3), ingested_at=at(5))
    )
    tables["lending_events"].append(
        rows.make_event("mint", "0xcy", at(1), ingested_at=at(6))
    )
    late_arrival = {"ingested_at": at(40)}
    tables["lending_events"].append(
        rows.make_event("repay", "0xann", at(3), **late_arrival)
    )
    tables["token_transfers"].append(
        rows.transfer("0xbob", "0xcy", at(3), **late_arrival)
    )
    tables["accruals"].append(rows.accrual(at(1), 10**7, 10**6, **late_arrival))
    tables["rate_calls"].append(rows.rate_call(3, 3 * 10**14, **late_arrival))
    folder = write_arrival_partitions(tmp_path / "landed", tables)
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def run_update(until) -> list:
        sources = SourceFolder(
            spark, folder, arrival_columns=dict.fromkeys(LOG_TABLES, "loaded")
        )
        publish_incremental(
            sources,
            warehouse,
            DEFAULTS,
            MarketTotals(spark, tmp_path / "totals"),
            until,
        )
        return update_ledger(
            sources, warehouse, DEFAULTS, ledger_state(spark, tmp_path / "state"), until
        )

    assert run_update(at(7, 0)) == [day(1), day(2), day(3)]
    # Corrupt the partitions that should be pruned, so that opening any of their files fails.
    corrupted_files = list(folder.rglob("loaded=2025-01-0[126]/*.parquet"))
    assert len(corrupted_files) == 7
    for file in corrupted_files:
        file.write_bytes(b"?" * file.stat().st_size)

    assert run_update(at(41)) == [day(3)]
    for name in (MARKET_STATS, LEDGER):
        assert_same_rows(
            warehouse.read(name), run_sql(build_sql_query(name), source_dir(**tables))
        )


def test_missing_arrival_column_fails_schema_validation(spark, source_dir):
    with pytest.raises(
        SchemaError, match="accruals: the partition column loaded is missing"
    ):
        SourceFolder(spark, source_dir(), arrival_columns={"accruals": "loaded"}).check(
            ["accruals"]
        )
