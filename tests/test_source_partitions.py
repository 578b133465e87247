"""Tests for ledgers built from sources that are partitioned by date, split by chain, or use binary addresses."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from lendmill.functions.time import to_utc_date
from lendmill.plans.period import Period
from lendmill.plans.tables import LEDGER, TABLES, BuildContext, ReportInputs
from lendmill.settings import DEFAULTS, ZERO_ADDRESS
from lendmill.sources.schemas import SOURCE_SCHEMAS
from lendmill.sources.tables import SourceCatalog, SourceFolder
from tests import rows
from tests.compare import values
from tests.rows import at, day, hex_address

SETTINGS = replace(DEFAULTS, run_date=day(5))
TIMESTAMP_COLUMNS = {
    "lending_events": "evt_block_time",
    "token_transfers": "block_time",
    "prices_minute": "price_time",
}
ADDRESS_COLUMN_PATTERN = re.compile(
    r".*(address|hash)|minter|receiver|redeemer|borrower|payer"
)
ANN = hex_address("0xann")
BOB = hex_address("0xbob")


@pytest.fixture
def given(spark, source_dir) -> SourceFolder:
    """Add a repayment, a burn, and a same-address transfer on another chain to day 3 of the three-day scenario."""
    scenario = rows.make_three_day_scenario()
    scenario["lending_events"].append(
        rows.make_event("repay", "0xann", at(3, 0), 10**7)
    )
    scenario["prices_minute"].append(rows.make_price_quote(at(3, 0), 5.0))
    scenario["token_transfers"] += [
        rows.transfer("0xbob", ZERO_ADDRESS, at(3, 23.99), 7.0),
        rows.transfer("0xbob", "0xann", at(3), chain="base"),
    ]
    return SourceFolder(spark, source_dir(**rows.with_hex_addresses(scenario)))


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    name = f"indexer_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{tmp_path}/indexer'")
    return name


def corrupt_first_two_days(root_dir: Path) -> None:
    """Corrupt the Parquet files in the first two date partitions so that reading any of them fails."""
    files = list(root_dir.rglob("event_date=2025-01-0[12]/*.parquet"))
    assert len(files) == 5
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_period_filter_prunes_partitions_in_all_three_sources(
    spark, given, namespace, tmp_path, plan, kind
):
    for source, timestamp_column in TIMESTAMP_COLUMNS.items():
        writer = (
            given[source]
            .withColumn("event_date", to_utc_date(timestamp_column).cast("string"))
            .write.partitionBy("event_date")
        )
        writer.saveAsTable(
            f"{namespace}.{source}", path=f"{tmp_path}/dated/{source}.parquet"
        )
    corrupt_first_two_days(tmp_path / "dated")
    reader_cls, location = {
        "folder": (SourceFolder, tmp_path / "dated"),
        "catalog": (SourceCatalog, namespace),
    }[kind]
    sources = reader_cls(
        spark, location, dict.fromkeys(TIMESTAMP_COLUMNS, "event_date")
    )
    for name in ("markets", "account_intervals"):
        given[name].write.saveAsTable(
            f"{namespace}.{name}", path=f"{tmp_path}/dated/{name}.parquet"
        )

    upstream = ReportInputs(spark, given.folder, SETTINGS).computed
    ledger_df = TABLES[LEDGER].rows(
        BuildContext(sources, upstream, SETTINGS, Period(day(3), day(4)))
    )

    for source in TIMESTAMP_COLUMNS:
        (scan,) = (
            line
            for line in plan(ledger_df).splitlines()
            if "FileScan" in line and source in line
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2025-01-03[^]]*< 2025-01-04", scan
        )
        assert sources[source].columns == SOURCE_SCHEMAS[source].names
    assert [action for (action,) in values(ledger_df, "action")] == [
        "repay",
        "transfer in",
        *["transfer out"] * 2,
    ]
