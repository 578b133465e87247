from __future__ import annotations

import random
import statistics

import pytest

from lendmill.audits import (
    confirmation,
    intervals,
    pricing,
    reconciliation,
    sampling,
    validation,
)
from lendmill.sources.tables import read_source
from tests import rows
from tests.compare import assert_same_rows, values
from tests.rows import MARKET, at, day, make_event

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_validation_writes_valid_rows_unchanged_and_quarantines_invalid_rows(
    spark, source_dir, tmp_path
):
    valid_rows = [make_event("mint", "0xann", at(2))] * 2
    invalid_rows = {
        "unknown_kind": make_event("mint", None, at(2), evt_name="Mint"),
        "unlisted_market": make_event("mint", None, at(2), chain="base"),
        "before_deployment": make_event("mint", None, at(0)),
        "missing_account": make_event("redeem", None, at(2), None, minter="0xann"),
        "missing_value": make_event(
            "repay", "0xann", at(2), 0, debt=None, minttokens=1
        ),
        "not_positive": make_event("borrow", "0xann", at(2), 0),
    }
    markets = [
        rows.make_market(),
        rows.make_market(deployment_date=day(9)),
        rows.make_market(deployment_date=None),
    ]
    input_dir = source_dir(
        markets=markets, lending_events=valid_rows + list(invalid_rows.values())
    )
    summary_df = validation.validate_lending_events(
        spark, input_dir, str(tmp_path / "checked")
    )

    assert dict(values(summary_df, "verdict", "row_count")) == dict.fromkeys(
        invalid_rows, 1
    ) | {"valid": 2}
    quarantine_df, valid_df = (
        spark.read.parquet(str(tmp_path / "checked" / name))
        for name in ("quarantine", "valid")
    )
    assert dict(values(quarantine_df, "verdict", "evt_index")) == {
        name: row["evt_index"] for name, row in invalid_rows.items()
    }
    assert_same_rows(
        valid_df,
        read_source(spark, source_dir(lending_events=valid_rows), "lending_events"),
    )


def test_backfill_confirmation_distinguishes_recovered_rows_from_duplicates(
    spark, source_dir
):
    existing_event = make_event("borrow", None, at(2))
    backfilled = [
        rows.make_redelivery(existing_event),
        *[make_event("borrow", "0xann", at(5))] * 2,
    ]
    events = [
        make_event("borrow", "0xann", at(1)),
        existing_event,
        *(row | {"source_table": "bnb_delegate"} for row in backfilled),
    ]
    result_df = confirmation.confirm_backfill(spark, source_dir(lending_events=events))
    assert values(result_df, *result_df.columns) == [
        ("bnb", MARKET, "borrow", 2, 5, 2, 1, day(2), day(5))
    ]


def test_price_spikes_are_detected_across_dense_and_sparse_weeks(spark, source_dir):
    rng = random.Random(9)
    elapsed_seconds = 0
    series = []
    for _ in range(600):
        elapsed_seconds += 60 * rng.choice([1] * 30 + [5_000, 20_000])
        series.append(
            (
                at(1, seconds=elapsed_seconds),
                rng.uniform(1, 2) * rng.choice([1] * 12 + [30, 1 / 30]),
            )
        )
    ignored_quotes = [
        rows.make_price_quote(series[20][0], 1e-9),
        rows.make_price_quote(at(1), None),
        rows.make_price_quote(at(1), 0.0),
        rows.make_price_quote(at(1), 9.0, blockchain=None),
    ]
    spikes_df = pricing.minute_price_spikes(
        spark,
        source_dir(
            prices_minute=[rows.make_price_quote(*row) for row in series]
            + ignored_quotes
        ),
    )

    baselines = [
        (*series[i], statistics.median(price for _, price in series[i - 15 : i]))
        for i in range(15, len(series))
    ]
    expected = [
        (time, price, median)
        for time, price, median in baselines
        if not median / 5 <= price <= 5 * median
    ]
    assert values(spikes_df, "price_time", "price", "baseline") == expected


def test_feed_audit_reports_overlaps_and_gaps(spark, source_dir):
    fees = [
        rows.fee("0xann", 1, 5),
        rows.fee("0xann", 3, 8),
        rows.fee("0xann", 9, 9),
        rows.fee("0xann", 10, 100),
    ]
    valid_intervals = [
        rows.make_stake("0xann", 1, 4),
        rows.make_stake("0xann", 4, None),
        rows.make_emode(None, 1, 2),
    ]
    audit_df = intervals.interval_feed_audit(
        spark, source_dir(fees_paid=fees, account_intervals=valid_intervals)
    )
    assert values(audit_df, "feed", "from_day", "to_day", "covering_rows") == [
        ("fees", day(3), day(4), 2),
        ("fees", day(8), day(9), 0),
        ("fees", day(100), day(120), 0),
    ]


def test_overdrawn_balances_use_only_first_delivery_of_each_transfer(spark, source_dir):
    unlisted = rows.transfer("0xbob", MARKET, at(1), contract_address="0xunlisted")
    outgoing = rows.transfer("0xann", MARKET, at(2), 3.0)
    transfers = [
        unlisted,
        rows.make_redelivery(unlisted, contract_address=MARKET),
        outgoing,
        rows.make_redelivery(outgoing),
    ]
    transfers.append(rows.transfer(MARKET, "0xann", at(6), 3.0))
    overdrawn_df = reconciliation.overdrawn_balances(
        spark, source_dir(markets=[rows.make_market()], token_transfers=transfers)
    )
    assert values(
        overdrawn_df, "holder", "first_day", "overdrawn_days", "lowest_balance"
    ) == [("0xann", day(2), 4, -3)]


def test_audit_sample_ignores_order_and_duplicates_and_weights_sum_to_log_count(
    spark, source_dir
):
    events = [make_event("mint", "0xann", at(1)) for _ in range(50)] + [
        make_event("repay", None, at(1), None) for _ in range(3)
    ]
    sample_df = sampling.ledger_audit_sample(spark, source_dir(lending_events=events))
    assert (
        values(sample_df, "evt_name", "weight")
        == [("mint", 2.5)] * 20 + [("repay", 1)] * 3
    )
    assert_same_rows(
        sampling.ledger_audit_sample(
            spark, source_dir(lending_events=events[::-1] + events[:30])
        ),
        sample_df,
    )
