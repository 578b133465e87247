"""Tests for the columns in the final positions shuffle and the order of the daily output rows."""

from __future__ import annotations

import re

import pytest

from lendmill.plans import positions
from lendmill.plans.position_updates import build_positions_for_days
from lendmill.plans.tables import LEDGER, MARKET_INFO, ReportInputs
from lendmill.plans.user_stats import SCHEMA, label_position_intervals
from lendmill.settings import DEFAULTS
from lendmill.workspace import materialize
from tests.compare import assert_same_rows
from tests.rows import MARKET, at, day, make_three_day_scenario, transfer

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_weekly_shuffle_excludes_broadcast_prices_and_output_is_sorted_by_user(
    spark, source_dir, capsys, monkeypatch
):
    # These addresses are synthetic.
    users = [f"0x{user_id:040x}" for user_id in range(1, 41)]
    source_overrides = {
        "lending_events": [],
        "token_transfers": [transfer(MARKET, user, at(1), 50.0) for user in users],
    }
    inputs = ReportInputs(
        spark, source_dir(**make_three_day_scenario() | source_overrides), DEFAULTS
    )
    intervals_df = positions.position_intervals(
        inputs.computed(LEDGER), inputs.sources["lending_events"]
    )
    intervals_df = materialize(
        label_position_intervals(intervals_df, inputs.sources, DEFAULTS)
    )
    market_info_df = inputs.computed(MARKET_INFO)

    positions_df = build_positions_for_days(
        intervals_df, market_info_df, [day(2)], DEFAULTS.run_date
    ).select(*SCHEMA.names)
    positions_df.explain("formatted")
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput (.*)\n.*REBALANCE", capsys.readouterr().out
    )
    assert "market_days" not in shuffled_columns
    assert [row.user for row in positions_df.collect()] == users

    monkeypatch.setattr(positions, "BROADCAST_ROW_LIMIT", 0)
    assert_same_rows(
        build_positions_for_days(
            intervals_df, market_info_df, [day(2)], DEFAULTS.run_date
        ).select(*SCHEMA.names),
        positions_df,
    )
