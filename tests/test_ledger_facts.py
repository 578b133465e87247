"""Test aggregation of the ledger into daily flows per position."""

from __future__ import annotations

import pytest

from lendmill.plans.positions import position_flows
from lendmill.workspace import materialize
from tests.compare import values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_position_flows_use_two_shuffles_and_count_distinct_transactions_across_actions_and_markets(
    spark, plan
):
    ledger_df = spark.range(6_000, numPartitions=3).selectExpr(
        "'0xrouter' as user",
        "'0xmarket' as vtoken_address",
        "date'2025-01-01' as evt_block_date",
        "elt(int(id % 3) + 1, 'supply', 'borrow', 'transfer in') as action",
        "if(id < 6, null, string(if(id % 3 = 2, -id, id div 6))) as tx_hash",
        "if(id % 2 = 0, 'core', null) as pool",
        "0.5D as amount_token",
        "2D as amount_vtoken",
        *(
            f"'any' as {name}"
            for name in (
                "chain",
                "vtoken",
                "underlying_token",
                "underlying_token_address",
            )
        ),
    )
    flows_df = position_flows(materialize(ledger_df))
    assert plan(flows_df).count("Exchange") == 2
    assert values(
        flows_df, "num_txs", "daily_supply", "daily_borrow", "vtoken_balance"
    ) == [(999, 1_000, 1_000, 4_000)]
