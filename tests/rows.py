"""Builders for small source tables. All addresses, hashes and amounts are synthetic test data."""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendmill.sources.logs import EVENT_KINDS
from lendmill.sources.schemas import SOURCE_SCHEMAS

MARKET = "0xmarket"
TOKEN = "0xtoken"
COMPTROLLER = "0xcomptroller"
MAX_RAW_AMOUNT = 10**38 - 1

_log_counter = itertools.count(1)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def at(day_number: int, hours: float = 12, seconds: float = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day_number - 1, hours=hours, seconds=seconds
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[name])), path
    )


def write_sources(folder: Path, **tables: list[dict]) -> str:
    for name in SOURCE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def make_market(address: str | None = MARKET, **columns) -> dict:
    return {
        "vtoken_contract_address": address,
        "blockchain": "bnb",
        "pool": "Core",
        "vtoken": "vTOK",
        "vtoken_decimals": 8,
        "symbol": "TOK",
        "underlying_token_address": TOKEN,
        "decimals": 6,
        "deployment_date": day(1),
    } | columns


def make_price_quote(time: datetime, price: float | None, **columns) -> dict:
    return {
        "contract_address": TOKEN,
        "blockchain": "bnb",
        "symbol": "TOK",
        "price_time": time,
        "price": price,
    } | columns


def daily_price(day_number: int, price: float | None, **columns) -> dict:
    return make_price_quote(at(day_number, 0), price, feed="primary") | columns


def secondary_price(day_number: int, price: float, **columns) -> dict:
    return daily_price(
        day_number, price, feed="secondary", blockchain=None, symbol=None, **columns
    )


def _make_log(time: datetime) -> dict:
    number = next(_log_counter)
    return {
        "chain": "bnb",
        "contract_address": MARKET,
        "source_table": "bnb_native",
        "evt_tx_hash": f"0xtx{number:08}",
        "evt_index": number,
        "evt_block_number": number,
        "evt_block_time": time,
        "evt_block_date": time.date(),
        "ingested_at": time + timedelta(minutes=1),
    }


def make_event(
    kind: str,
    account: str | None,
    time: datetime,
    amount: int | None = 1,
    tokens: int | None = 1,
    debt: int | None = 1,
    **columns,
) -> dict:
    event_spec = EVENT_KINDS[kind]
    fields = {
        event_spec.account: account,
        event_spec.amount: amount,
        event_spec.tokens: tokens,
        event_spec.debt: debt,
    }
    return (
        _make_log(time)
        | {"evt_name": kind}
        | {name: value for name, value in fields.items() if name}
        | columns
    )


def transfer(
    sender: str | None,
    receiver: str | None,
    time: datetime,
    amount: float | None = 1.0,
    **columns,
) -> dict:
    log = _make_log(time)
    fields = {
        "block_time": time,
        "block_number": log["evt_block_number"],
        "tx_hash": log["evt_tx_hash"],
    }
    return (
        log
        | fields
        | {"from_address": sender, "to_address": receiver, "amount": amount}
        | columns
    )


def accrual(
    time: datetime, borrows: int | None, interest: int | None, **columns
) -> dict:
    return (
        _make_log(time)
        | {"totalborrows": borrows, "interestaccumulated": interest}
        | columns
    )


def rate_call(day_number: int, rate: int | None, **columns) -> dict:
    return (
        _make_log(at(day_number))
        | {"call_block_date": day(day_number), "call_success": True, "output_0": rate}
        | columns
    )


def make_parameter_event(
    kind: str, time: datetime, value: int | str | None, **columns
) -> dict:
    fields_by_kind = {
        "reserve_factor": {"newreservefactormantissa": value},
        "comptroller": {"newcomptroller": value},
        "seize_share": {"newprotocolseizesharemantissa": value},
        "incentive": {
            "newliquidationincentivemantissa": value,
            "contract_address": COMPTROLLER,
            "source_table": "bnb_core",
        },
    }
    return _make_log(time) | {"evt_name": kind} | fields_by_kind[kind] | columns


def percent_to_mantissa(value: int) -> int:
    """Convert a percentage to a mantissa scaled by 1e18."""
    return value * 10**16


def liquidation(
    borrower: str | None, day_number: int, fee: float | None = 1.0, **columns
) -> dict:
    fields = {
        "borrower": borrower,
        "repay_amount_usd": 10.0,
        "liquidation_protocol_fee_usd": fee,
    }
    return (
        {"vtoken_address": MARKET, "chain": "bnb", "evt_block_date": day(day_number)}
        | fields
        | columns
    )


def _make_interval(first: int, end: int | None) -> dict:
    return {
        "block_date": day(first),
        "next_update_day": None if end is None else day(end),
    }


def fee(borrower: str | None, first: int, end: int | None, **columns) -> dict:
    return (
        {"contract_address": MARKET, "borrower": borrower}
        | _make_interval(first, end)
        | columns
    )


def make_stake(
    user: str | None, first: int, end: int | None, amount: float | None = 1.0, **columns
) -> dict:
    fields = {
        "user_address": user,
        "feed": "vault",
        "chain": "bnb",
        "staked_amount": amount,
    }
    return fields | _make_interval(first, end) | columns


def make_emode(
    user: str | None, first: int, end: int | None, group: int | None = 1, **columns
) -> dict:
    fields = {
        "user_address": user,
        "feed": "emode",
        "emode_flag": 1,
        "pool_id": group,
        "pool_name": f"group {group}",
    }
    return fields | _make_interval(first, end) | columns


def account_event(kind: str, user: str | None, time: datetime, **columns) -> dict:
    return _make_log(time) | {"evt_name": kind, "user_address": user} | columns


def make_redelivery(row: dict, delay_hours: float = 1, **columns) -> dict:
    """Return a duplicate of a log row, ingested `delay_hours` later."""
    return (
        row
        | {"ingested_at": row["ingested_at"] + timedelta(hours=delay_hours)}
        | columns
    )


def hex_address(value):
    """Encode a placeholder address or hash as valid hex. Return any other value unchanged."""
    is_placeholder = (
        isinstance(value, str)
        and value.startswith("0x")
        and not re.fullmatch("0x([0-9a-f]{2})*", value)
    )
    return f"0x00{value[2:].encode().hex()}" if is_placeholder else value


def with_hex_addresses(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [dict(zip(row, map(hex_address, row.values()))) for row in rows]
        for name, rows in tables.items()
    }


def make_three_day_scenario() -> dict[str, list[dict]]:
    """Build source rows for three days of activity in one market.

    The underlying token has 6 decimals and daily prices of $2, $2 and $4. One receipt token is worth 0.02 tokens.
    On day 1 an account deposits 100 tokens, on day 2 it borrows 40 at a minute-level price of $2.50, and on day 3 it
    transfers a fifth of its receipt tokens to another account.
    """
    return {
        "markets": [make_market()],
        "prices_day": [daily_price(1, 2.0), daily_price(2, 2.0), daily_price(3, 4.0)],
        "prices_minute": [
            make_price_quote(at(2), 2.5),
            make_price_quote(at(1, seconds=-60), 9.0),
        ],
        "rate_calls": [rate_call(1, 2 * 10**14), rate_call(2, 0, call_success=False)],
        "parameter_events": [
            make_parameter_event("reserve_factor", at(1), percent_to_mantissa(25)),
            make_parameter_event("comptroller", at(1), COMPTROLLER),
            make_parameter_event("incentive", at(1), percent_to_mantissa(110)),
        ],
        "lending_events": [
            make_event("mint", "0xann", at(1), 10**8, 5 * 10**11),
            make_event("borrow", "0xann", at(2, seconds=59), 4 * 10**7, debt=4 * 10**7),
        ],
        "accruals": [
            accrual(at(2), 2 * 10**7, 10**6),
            accrual(at(2, 13), 4 * 10**7, 3 * 10**6),
        ],
        "token_transfers": [
            transfer(MARKET, "0xann", at(1), 5_000.0),
            transfer("0xann", "0xbob", at(3), 1_000.0),
        ],
    }
