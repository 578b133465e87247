"""Tests for the streaming jobs, restarted after each input batch. Later batches include rows that arrive weeks late."""

from __future__ import annotations

import inspect
import itertools

import pytest

from lendmill.session import STREAMING_OPTIONS
from lendmill.sources.schemas import SOURCE_SCHEMAS
from lendmill.sources.tables import read_source
from lendmill.streaming import jobs, sessions
from lendmill.streaming.delivery import read_landing_stream
from tests import rows
from tests.compare import list_files_by_partition, values
from tests.rows import (
    MARKET,
    MAX_RAW_AMOUNT,
    at,
    day,
    make_event,
    make_redelivery,
    transfer,
)


@pytest.fixture
def deliver(spark, source_dir, tmp_path, spark_options):
    """Provide a function that writes landing files, runs a new job instance until caught up, and returns its table."""
    spark_options(STREAMING_OPTIONS | {"spark.sql.shuffle.partitions": "2"})
    markets_df = read_source(
        spark,
        source_dir(markets=[rows.make_market(), rows.make_market(decimals=None)]),
        "markets",
    )
    file_ids = itertools.count()
    landing_dir = tmp_path / "landing"

    def run_job(make_job, **rows_by_source):
        inputs = {}
        for name in SOURCE_SCHEMAS.keys() & inspect.signature(make_job).parameters:
            (landing_dir / name).mkdir(parents=True, exist_ok=True)
            inputs[name] = (
                markets_df
                if name == "markets"
                else read_landing_stream(spark, str(landing_dir), name)
            )
        for name, new_rows in rows_by_source.items():
            rows.write_table(
                landing_dir / name / f"{next(file_ids)}.parquet", name, new_rows
            )
        job = make_job(**inputs, folder=str(tmp_path / "job"))
        job.catch_up()
        return job.read_table()

    return run_job


def remove_checkpoint_commit(tmp_path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "job" / "progress" / "commits" / name).unlink()


def test_ledger_rows_are_written_exactly_once_to_event_date_partition(
    deliver, tmp_path
):
    deliver(
        jobs.ledger_actions, lending_events=[make_event("mint", "0xann", at(40))] * 2
    )
    remove_checkpoint_commit(tmp_path, 0)
    result_df = deliver(
        jobs.ledger_actions,
        token_transfers=[
            transfer(MARKET, "0xann", at(2)),
            transfer("0xann", None, at(2), 0.0),
        ],
    )
    assert values(result_df, "evt_block_date", "action") == [
        (day(2), "transfer in"),
        *[(day(40), "supply")] * 2,
    ]
    assert set(list_files_by_partition(tmp_path / "job" / "table")) == {
        "evt_block_date=2025-01-02",
        "evt_block_date=2025-02-09",
    }


def test_transfers_are_deduplicated_regardless_of_lateness(deliver):
    original = transfer("0xann", "0xbob", at(1), evt_index=1)
    null_transfer = transfer(None, None, at(1), None, evt_index=2)
    deliver(
        jobs.unique_transfers,
        token_transfers=[
            original,
            original,
            null_transfer,
            transfer("0xann", "0xbob", at(90), evt_index=3),
        ],
    )
    late_transfers = [
        make_redelivery(original, 5_000),
        make_redelivery(null_transfer, 5_000),
        original | {"evt_index": 4},
    ]
    assert values(
        deliver(jobs.unique_transfers, token_transfers=late_transfers), "evt_index"
    ) == [(1,), (2,), (3,), (4,)]


def test_daily_flows_handle_late_rows_and_totals_over_38_digits(deliver):
    max_amount_event = make_event("mint", None, at(1), MAX_RAW_AMOUNT)
    deliver(
        jobs.daily_market_flows,
        lending_events=[max_amount_event, make_event("borrow", "0xann", at(60), 5)],
    )
    result_df = deliver(
        jobs.daily_market_flows,
        lending_events=[max_amount_event, make_event("repay", "0xann", at(1), 0)],
    )
    assert values(result_df, "day", "event_count", "supplied_raw", "borrowed_raw") == [
        (day(1), 2, pytest.approx(2e38), 0),
        (day(60), 1, 0, 5),
    ]


def test_late_event_does_not_overwrite_newer_debt(deliver):
    deliver(
        jobs.latest_debt,
        lending_events=[
            make_event("borrow", borrower, at(30), debt=MAX_RAW_AMOUNT)
            for borrower in ("0xann", "0xbob")
        ],
    )
    second_batch = [
        make_event("repay", "0xann", at(2), debt=0),
        make_event("repay", "0xbob", at(31), debt=None),
        make_event("repay", None, at(31)),
    ]
    assert values(
        deliver(jobs.latest_debt, lending_events=second_batch),
        "borrower",
        "evt_block_time",
        "accountborrows",
    ) == [
        ("0xann", at(30), MAX_RAW_AMOUNT),
        ("0xbob", at(31), None),
    ]


def test_replayed_batch_updates_balances_exactly_once(deliver, tmp_path):
    deliver(
        jobs.token_balances, token_transfers=[transfer(MARKET, "0xann", at(50), 8.0)]
    )
    remove_checkpoint_commit(tmp_path, 0)
    result_df = deliver(
        jobs.token_balances,
        token_transfers=[
            transfer("0xann", "0xbob", at(3), 9.0),
            transfer("0xcy", "0xcy", at(3)),
        ],
    )
    assert values(result_df, "holder", "legs", "last_moved_at", "balance") == [
        ("0xann", 2, at(50), -1),
        ("0xbob", 1, at(3), 9),
        ("0xcy", 2, at(3), 0),
    ]


def test_job_fails_when_table_is_ahead_of_checkpoint(deliver, tmp_path):
    future_batch_dir = tmp_path / "job" / "table" / "changes" / "7.attempt"
    future_batch_dir.mkdir(parents=True)
    (future_batch_dir / "_COMPLETE").touch()
    with pytest.raises(Exception, match="ahead of the saved progress"):
        deliver(jobs.latest_debt, lending_events=[make_event("borrow", "0xann", at(1))])


def test_events_join_quotes_regardless_of_arrival_order(deliver):
    older_event = make_event("mint", "0xann", at(1, seconds=59), 10**6)
    newer_event = make_event("mint", "0xann", at(70), 3 * 10**6)
    unusable_quotes = [
        rows.make_price_quote(at(1), None),
        rows.make_price_quote(at(1), 2e6, symbol="xOrbBTC"),
        rows.make_price_quote(at(1, seconds=60), 9.0),
    ]
    assert deliver(
        jobs.minute_valuation,
        lending_events=[newer_event],
        prices_minute=[rows.make_price_quote(at(1), 2.0), *unusable_quotes],
    ).isEmpty()
    result_df = deliver(
        jobs.minute_valuation,
        lending_events=[older_event],
        prices_minute=[rows.make_price_quote(at(70), 4.0)] * 2,
    )
    assert values(result_df, "price", "amount_usd") == [(2, 2), (4, 12), (4, 12)]


def test_late_event_merges_or_extends_sessions(deliver, tmp_path):
    initial_events = [
        make_event("borrow", account, at(1, hours), None)
        for account, hours in (("0xann", 1), ("0xann", 2), ("0xann", 9), ("0xbob", 5))
    ]
    assert (
        deliver(
            sessions.account_sessions,
            lending_events=[*initial_events, make_event("mint", None, at(1))],
        ).count()
        == 4
    )
    remove_checkpoint_commit(tmp_path, 0)
    late_events = [
        make_event("mint", "0xann", at(1, 1.5)),
        make_event("mint", "0xann", at(1, 9.5, 1)),
        *[make_event("mint", "0xbob", at(1, 4.5))] * 2,
    ]
    result_df = deliver(sessions.account_sessions, lending_events=late_events)
    assert values(
        result_df, "account", "started_at", "ended_at", "event_count", "borrow_count"
    ) == [
        ("0xann", at(1, 1), at(1, 2), 3, 2),
        ("0xann", at(1, 9), at(1, 9), 1, 1),
        ("0xann", at(1, 9.5, 1), at(1, 9.5, 1), 1, 0),
        ("0xbob", at(1, 4.5), at(1, 5), 3, 1),
    ]


def test_late_deposit_of_one_raw_token_clears_alert(deliver):
    redeems = [
        make_event("redeem", "0xann", at(2, 13), tokens=tokens)
        for tokens in (10**30, 10**30, 2)
    ]
    deposits = [
        make_event("mint", "0xann", at(2, 12), tokens=10**30),
        make_event("mint", "0xann", at(80)),
    ]
    result_df = deliver(jobs.withdrawal_alerts, lending_events=redeems + deposits)
    assert values(result_df, "redeems", "alert") == [(3, True)] * 4
    late_events = [
        make_redelivery(redeems[0], 900, source_table="multichain"),
        make_event("mint", "0xann", at(2, 6, -1), tokens=1),
    ]
    assert values(
        deliver(jobs.withdrawal_alerts, lending_events=late_events),
        "period_start",
        "redeems",
        "alert",
    ) == [
        (at(1, 18), 3, False),
        (at(2, 0), 3, False),
        (at(2, 6), 3, True),
        (at(2, 12), 3, True),
    ]
