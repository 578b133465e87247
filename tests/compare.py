"""Helpers for comparing Spark and DuckDB results computed from the same source folder."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.sources.schemas import SOURCE_SCHEMAS

RELATIVE_TOLERANCE = 1e-9

# A difference inherits the rounding error of its operands, so its tolerance is scaled by their magnitude.
DIFFERENCE_OPERANDS = {
    "token_liquidity": ["token_supply", "token_borrows"],
    "usd_liquidity": ["usd_supply", "usd_borrows"],
    "net_daily_supply": ["daily_supply", "daily_redeem"],
    "net_daily_borrow": ["daily_borrow", "daily_repay"],
    "net_usd": ["supply_usd", "borrow_usd"],
    "closing_value": ["opening_value", "received", "sent", "closing_value"],
    **dict.fromkeys(
        ["flow_usd", "interest_usd", "price_usd"], ["opening_usd", "closing_usd"]
    ),
    "interest_earned": ["opening_value", "received", "sent", "closing_value"],
}


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_for_comparison(actual.cast(schema)), _sort_for_comparison(
        expected.cast(schema)
    )
    for field in schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            operand_cols = {field.name, *DIFFERENCE_OPERANDS.get(field.name, [])} & set(
                schema.names
            )
            magnitudes = [np.abs(expected[name].to_numpy()) for name in operand_cols]
            tolerance = (
                RELATIVE_TOLERANCE * np.nan_to_num(np.max(magnitudes, axis=0)) + 1e-11
            )
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            both_null = pc.and_(actual_col.is_null(), expected_col.is_null())
            matches = pc.or_(
                both_null, pc.equal(actual_col, expected_col).fill_null(False)
            ).to_numpy()
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {int((~matches).sum())} rows, such as\n"
                f"{actual.slice(mismatch_index, 1).to_pylist()}\n{expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns, then by float columns rounded to ignore floating-point error."""
    exact = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded = {
        name: np.round(np.arcsinh(table[name].to_numpy() * 1e4), 6)
        for name in table.column_names
        if name not in exact
    }
    sort_keys = pa.table(exact | rounded)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def values(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first. Timestamps are returned in UTC."""
    table = df.select(*cols).orderBy(*cols).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty Spark partition, in ascending order."""
    return [
        count
        for (count,) in values(df.groupBy(F.spark_partition_id()).count(), "count")
    ]


def list_files_by_partition(table_dir: Path) -> dict[str, set[str]]:
    """Return a table's Parquet file names, keyed by partition directory."""
    return {
        subdir.name: {file.name for file in subdir.glob("*.parquet")}
        for subdir in Path(table_dir).glob("*=*")
    }
