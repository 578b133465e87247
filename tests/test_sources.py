from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lendmill.sources.relations import read_lending_events, stack_relations
from lendmill.sources.schemas import SOURCE_SCHEMAS, SchemaError
from lendmill.sources.tables import SourceCatalog, read_source
from lendmill.sources.wide_export import read_wide_export
from tests.compare import values
from tests.rows import MARKET, MAX_RAW_AMOUNT, at, make_market, make_three_day_scenario


def test_schema_error_lists_missing_and_mistyped_columns(spark, source_dir):
    input_dir = source_dir(markets=[make_market()])
    table = pq.read_table(f"{input_dir}/markets.parquet").drop_columns(
        ["pool", "decimals"]
    )
    pq.write_table(
        table.append_column("decimals", pa.array(["6"])), f"{input_dir}/markets.parquet"
    )
    with pytest.raises(
        SchemaError, match="markets: pool is missing; decimals is string, not int"
    ):
        read_source(spark, input_dir, "markets")


def test_read_source_ignores_extra_columns_and_column_name_case(spark, source_dir):
    input_dir = source_dir(markets=[make_market()])
    table = pq.read_table(f"{input_dir}/markets.parquet").rename_columns(
        {"vtoken": "vToken"}
    )
    pq.write_table(
        table.append_column("note", pa.array(["hand-kept"])),
        f"{input_dir}/markets.parquet",
    )
    markets_df = read_source(spark, input_dir, "markets")
    assert markets_df.schema == SOURCE_SCHEMAS["markets"]
    assert values(markets_df, "vtoken") == [("vTOK",)]


def test_catalog_table_schemas_are_validated(spark, source_dir):
    markets_df = read_source(spark, source_dir(markets=[make_market()]), "markets")
    markets_df.createOrReplaceGlobalTempView("markets")
    markets_df.createOrReplaceGlobalTempView("accruals")
    sources = SourceCatalog(spark, "global_temp")
    assert sources["markets"].count() == 1
    with pytest.raises(SchemaError, match="accruals: contract_address is missing"):
        sources.check(["markets", "accruals"])


def write_json_export(
    export_dir, source_table: str, event_name: str, *lines: dict | str
) -> None:
    partition_dir = (
        export_dir / f"source_table={source_table}" / f"evt_name={event_name}"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )


def test_relations_are_unioned_without_precision_loss(spark, tmp_path):
    timestamp_field = {"evt_block_time": "2025-01-01T12:00:00.000001Z"}
    write_json_export(
        tmp_path,
        "bnb_delegate",
        "mint_behalf",
        timestamp_field
        | {"receiver": "0xann", "payer": "0xbob", "mintamount": MAX_RAW_AMOUNT},
    )
    write_json_export(
        tmp_path,
        "multichain",
        "repay",
        *[timestamp_field | {"chain": "base", "repayamount": 0, "accountborrows": 7}]
        * 2,
    )
    unioned_df = stack_relations(spark, str(tmp_path))
    assert values(
        unioned_df,
        "source_table",
        "evt_name",
        "chain",
        "account",
        "amount",
        "accountborrows",
    ) == [
        ("bnb_delegate", "mint_behalf", "bnb", "0xann", Decimal(MAX_RAW_AMOUNT), None),
        *[("multichain", "repay", "base", None, 0, 7)] * 2,
    ]
    assert set(values(unioned_df, "evt_block_time")) == {(at(1, seconds=1e-6),)}


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        '{"minter": "0xann", "mintam',
        '{"mintamount": "plenty"}',
        f'{{"mintamount": {2**256}}}',
    ],
)
def test_read_fails_on_malformed_line(spark, tmp_path, line):
    write_json_export(tmp_path, "bnb_native", "mint", {"minter": "0xann"}, line)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        stack_relations(spark, str(tmp_path)).collect()


def test_empty_export_returns_empty_dataframe(spark, tmp_path):
    events_df = read_lending_events(spark, str(tmp_path))
    assert events_df.schema == SOURCE_SCHEMAS["lending_events"]
    assert events_df.isEmpty()


def test_integers_over_38_digits_are_scaled_only_with_allow_wide(
    spark, source_dir, tmp_path
):
    markets_df = read_source(spark, source_dir(markets=[make_market()]), "markets")

    def write_and_read(*amounts, **options) -> list[tuple]:
        lines = (
            json.dumps({"chain": "bnb", "contract_address": MARKET, "amount": amount})
            for amount in amounts
        )
        (tmp_path / "export.json").write_text("\n".join(lines))
        return values(
            read_wide_export(spark, f"{tmp_path}/export.json", markets_df, **options),
            "is_wide",
            "amount_token",
        )

    assert write_and_read(None, f"-00{MAX_RAW_AMOUNT}") == [
        (False, None),
        (False, pytest.approx(-1e32)),
    ]
    assert write_and_read(2**256, allow_wide=True) == [
        (True, pytest.approx(2**256 / 1e6))
    ]
    with pytest.raises(Exception, match="Wider than 38 digits"):
        write_and_read(MAX_RAW_AMOUNT + 1)
    with pytest.raises(Exception, match="Not an integer: 1e5"):
        write_and_read("1e5", allow_wide=True)
