"""Brute-force checks for reports with no SQL equivalent, and edge cases for those that have one."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from lendmill.reports import holders, markets, quotes, risk
from lendmill.sources.logs import lending_logs
from lendmill.sql_twins import build_sql_query
from tests import rows
from tests.compare import run_sql, values
from tests.rows import MARKET, at, day, make_event

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SECONDS_PER_YEAR = 365 * 86_400


def read_supply_logs(input_dir: str) -> list[dict]:
    """Return deposits and withdrawals that move receipt tokens in time order, keeping the first of any duplicates."""
    predicate = "tokens > 0 AND account IS NOT NULL AND amount IS NOT NULL"
    sql = f"SELECT * FROM ({build_sql_query('lending_logs')}) WHERE {predicate} ORDER BY evt_block_time, evt_index, evt_tx_hash"
    return run_sql(sql, input_dir).to_pylist()


def solve_irr_by_bisection(cash_flows: list[tuple[float, float]]) -> float:
    """Return the rate at which the (years, amount) cash flows have zero net present value."""
    low, high = -1e5, 1e5
    for _ in range(120):
        rate = (low + high) / 2
        max_exponent = max(-rate * years for years, _ in cash_flows)
        scaled_npv = math.fsum(
            amount * math.exp(-rate * years - max_exponent)
            for years, amount in cash_flows
        )
        low, high = (rate, high) if scaled_npv > 0 else (low, rate)
    return rate


def test_market_report_is_sorted_with_nulls_last(spark):
    sorted_rows = [
        ("Zeta", day(1), "0xa", 1.0, None),
        ("base", day(2), "0xb", 5.0, None),
        ("base", day(2), "0xa", 2.0, 9.0),
        ("base", day(2), "0xa", 2.0, None),
        ("base", day(2), "0xb", 2.0, 99.0),
        ("base", day(2), "0xa", None, None),
        ("base", day(1), "0xa", 7.0, None),
        (None, day(9), "0xa", 7.0, None),
    ]
    schema = "blockchain string, day date, vtoken_address string, usd_supply double, usd_borrows double"
    report_df = markets.order_market_report(
        spark.createDataFrame(sorted_rows[::-1], schema)
    )
    assert [tuple(row) for row in report_df.collect()] == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_concentration_metrics_match_brute_force(spark):
    rng = random.Random(6)
    groups = {
        "alone": [3.0],
        "even": [2.0] * 4,
        "even and inexact": [1.157920892373162e59] * 14,
        "half": [4.0, 2.0, 2.0],
        "many": [2.0 ** rng.randint(0, 12) for _ in range(90)],
    }
    balances = [
        ("bnb", name, day(5), balance)
        for name, group in groups.items()
        for balance in group
    ]
    result_df = holders.concentration(
        spark.createDataFrame(balances, [*holders.SNAPSHOT_KEYS, "balance"])
    )
    for name, herfindahl, gini, majority in values(
        result_df, "contract_address", "herfindahl", "gini", "majority_holders"
    ):
        group, total = sorted(groups[name], reverse=True), sum(groups[name])
        assert herfindahl == pytest.approx(
            sum((balance / total) ** 2 for balance in group)
        )
        assert gini == pytest.approx(
            sum(abs(a - b) for a in group for b in group) / (2 * len(group) * total),
            abs=0,
        )
        exact_balances = [Fraction(balance) for balance in group]
        assert majority == next(
            count
            for count in range(1, 99)
            if sum(exact_balances[:count]) > sum(exact_balances) / 2
        )


def test_negative_balance_counts_as_zero_but_offsets_later_inflows(spark, source_dir):
    transfers = [
        rows.transfer("0xann", MARKET, at(60, 0), 4.0),
        rows.transfer(MARKET, "0xann", at(106, 0), 10.0),
        rows.transfer(MARKET, "0xann", at(110), 500.0),
        rows.transfer("0xann", MARKET, at(110), 500.0),
    ]
    result_df = holders.time_weighted_balances(
        spark, source_dir(markets=[rows.make_market()], token_transfers=transfers)
    )
    assert values(
        result_df, "holder", "month_start", "average_balance", "peak_balance"
    ) == [("0xann", day(91), 3, 6)]


def test_quote_is_valid_only_for_24_hours_from_its_timestamp(spark, source_dir):
    event_times = [at(1, seconds=-1), at(1), at(2), at(2, seconds=1)]
    input_dir = source_dir(
        markets=[rows.make_market()],
        prices_minute=[
            rows.make_price_quote(at(1), 2.0),
            rows.make_price_quote(at(1), 3.0),
            rows.make_price_quote(at(1, 13), 0.0),
        ],
        lending_events=[
            make_event("borrow", "0xann", event_time, 10**6)
            for event_time in event_times
        ],
    )
    result_df = quotes.actions_at_latest_price(spark, input_dir)
    assert values(result_df, "evt_block_time", "amount_usd") == list(
        zip(event_times, [None, 3, 3, None])
    )


def test_debt_compounds_with_each_accrual_after_it_is_reported(spark, source_dir):
    accrual_100_pct = rows.accrual(at(3), 200, 100, evt_index=5)
    accrual_50_pct = rows.accrual(at(9), 300, 100)
    invalid_accruals = [
        rows.accrual(at(9), None, 5),
        rows.accrual(at(9), 5, 5),
        rows.accrual(at(121, 0), 200, 100),
    ]
    debt_reports = {
        "days before": (at(1), 9),
        "hours before": (at(3, 1), 9),
        "earlier in the block": (at(3), 4),
        "later in the block": (at(3), 6),
        "hours after": (at(3, 20), 1),
        "after all": (at(50), 1),
    }
    events = [
        make_event("repay", borrower, time, debt=10, evt_index=index)
        for borrower, (time, index) in debt_reports.items()
    ]
    events += [
        make_event("repay", "cleared", at(day_number), debt=debt)
        for day_number, debt in [(1, 10), (2, 0)]
    ]
    input_dir = source_dir(
        accruals=[
            accrual_100_pct,
            rows.make_redelivery(accrual_100_pct),
            accrual_50_pct,
            *invalid_accruals,
        ],
        lending_events=events,
    )
    debt_by_borrower = dict(
        values(risk.accrued_debts(spark, input_dir), "borrower", "accrued_debt_raw")
    )
    assert debt_by_borrower == pytest.approx(
        dict(zip(debt_reports, [30, 30, 30, 15, 15, 10]))
    )


def test_price_shock_uses_latest_collateral_price_and_counts_unpriced_positions(
    spark, source_dir
):
    def make_pool_market(symbol: str, pool: str = "Core") -> dict:
        return rows.make_market(
            f"0x{pool}{symbol}",
            symbol=symbol,
            underlying_token_address=symbol,
            pool=pool,
            decimals=0,
        )

    market_rows = [
        make_pool_market("CASH"),
        make_pool_market("GOLD"),
        make_pool_market("RARE"),
        make_pool_market("GOLD", "Arcade"),
    ]
    supplies = [
        ("safe", "CoreGOLD", 1e3),
        ("thin", "CoreGOLD", 110.0),
        ("thin", "ArcadeGOLD", 900.0),
    ]
    supplies += [("unknown", "CoreRARE", 1.0), ("saver", "CoreGOLD", 50.0)]
    input_dir = source_dir(
        markets=market_rows,
        prices_day=[
            *[rows.daily_price(120, 1.0, contract_address="CASH")] * 2,
            *(
                rows.secondary_price(day_number, price, contract_address="GOLD")
                for day_number, price in [(9, 7.0), (119, 1.0)]
            ),
        ],
        rate_calls=[
            rows.rate_call(
                1, 10**10, contract_address=market["vtoken_contract_address"]
            )
            for market in market_rows
        ],
        token_transfers=[
            rows.transfer(
                None, user, at(1), amount, contract_address=f"0x{market_name}"
            )
            for user, market_name, amount in supplies
        ],
        lending_events=[
            make_event("borrow", user, at(2), debt=100, contract_address="0xCoreCASH")
            for user in ("safe", "thin", "unknown")
        ],
    )
    result_df = risk.price_shock_exposure(spark, input_dir).filter(
        "price_change in (-0.5, 0.25)"
    )
    metric_columns = [
        "borrowers",
        "short",
        "newly_short",
        "shortfall_usd",
        "unvalued_borrowers",
        "unvalued_positions",
    ]
    assert values(result_df, "underlying_token", "price_change", *metric_columns) == [
        ("CASH", -0.5, 3, 0, 0, 0, 1, 0),
        ("CASH", 0.25, 3, 1, 1, 15, 1, 0),
        ("GOLD", -0.5, 2, 1, 1, 45, 0, 0),
        ("GOLD", 0.25, 2, 0, 0, 0, 0, 0),
        ("RARE", -0.5, 1, 0, 0, 0, 1, 1),
        ("RARE", 0.25, 1, 0, 0, 0, 1, 1),
    ]
