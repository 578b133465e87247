"""Test the binary encoding used to shuffle ledger hashes and the sort order within daily partitions."""

from __future__ import annotations

import pyarrow.parquet as pq

from lendmill.functions.hex import pack_hex, unpack_hex
from lendmill.plans.backfill import backfill
from lendmill.plans.tables import LEDGER, Warehouse
from lendmill.settings import DEFAULTS
from lendmill.sources.tables import SourceFolder
from tests.compare import values
from tests.rows import MARKET, at, make_three_day_scenario, transfer


def test_pack_hex_halves_hex_size_and_round_trips_any_string(spark):
    # The hash is synthetic test data.
    strings = [
        "0x" + "09af" * 16,
        "0x",
        "0x00",
        "0x0",
        "0xabc",
        "0xAB",
        "0Xab",
        "abcd",
        "0xann",
        "0xé",
        "\0a",
        "",
        None,
    ]
    packed_df = pack_hex(
        spark.createDataFrame(list(enumerate(strings)), "place int, text string"),
        "text",
    )
    assert len(packed_df.filter("place = 0").first().text) == 33
    assert values(
        unpack_hex(packed_df.repartition(2), "text"), "place", "text"
    ) == list(enumerate(strings))


def test_daily_partition_is_sorted_by_user_within_market(spark, source_dir, tmp_path):
    # The addresses are synthetic test data.
    users = [f"0x{i * 37 % 101:040x}" for i in range(1, 101)]
    scenario = make_three_day_scenario() | {
        "token_transfers": [transfer(MARKET, user, at(3)) for user in users]
    }
    backfill(
        SourceFolder(spark, source_dir(**scenario)),
        Warehouse(spark, tmp_path),
        DEFAULTS,
        tables=[LEDGER],
    )
    (parquet_path,) = (tmp_path / LEDGER).glob("*=2025-01-03/*.parquet")
    assert pq.ParquetFile(parquet_path).read()["user"].to_pylist() == sorted(users)
