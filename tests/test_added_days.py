"""Test that incremental builds of the position table match a full build and shuffle no unneeded history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendmill.plans.tables import LEDGER, MARKET_INFO, ReportInputs
from lendmill.plans.user_stats import labelled_intervals_from_ledger, user_stats
from lendmill.settings import DEFAULTS
from lendmill.sources.tables import SourceFolder
from tests.compare import assert_same_rows, values
from tests.rows import (
    at,
    day,
    make_emode,
    make_event,
    fee,
    make_stake,
    make_three_day_scenario,
    write_sources,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> ReportInputs:
    """Build inputs with debts, fees and labels that end before, on and after day 3.

    Includes one debt with a null block time and one on a second chain.
    """
    tables = make_three_day_scenario()
    tables["lending_events"] += [
        make_event("borrow", "0xann", at(1), debt=9 * 10**7),
        make_event("borrow", "0xbob", at(1), debt=10**6, chain="base"),
        make_event("borrow", "0xbob", at(2), debt=8 * 10**6),
        make_event("repay", "0xbob", at(3, 0), debt=2 * 10**6),
        make_event("mint", "0xcat", at(3)),
        make_event("borrow", "0xcat", at(1), evt_block_time=None),
    ]
    tables["fees_paid"] = [
        fee("0xann", 1, end, cum_interest_paid=float(end)) for end in (2, 3, 4)
    ]
    tables["account_intervals"] = [
        make_stake("0xann", 1, 3),
        make_stake("0xbob", 1, 4),
        make_emode("0xann", 1, None, group=2),
    ]
    return ReportInputs(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **tables), DEFAULTS
    )


@pytest.fixture
def shuffled(spark_options):
    """Return a function that executes a DataFrame and measures its uncompressed shuffle size in bytes."""
    spark_options({"spark.sql.adaptive.enabled": "false"})

    def sum_exchange_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    def measure_shuffle_bytes(df) -> int:
        df.collect()
        return sum_exchange_bytes(df._jdf.queryExecution().executedPlan())

    return measure_shuffle_bytes


def test_incremental_build_matches_full_build(story):
    inputs = (
        story.sources,
        story.computed(LEDGER),
        story.computed(MARKET_INFO),
        DEFAULTS,
    )
    incremental_df = user_stats(*inputs, since=day(3))

    assert_same_rows(incremental_df, user_stats(*inputs).filter(F.col("day") >= day(3)))
    columns = [
        "user",
        "blockchain",
        "borrow_balance",
        "num_txs",
        "cum_interest_paid",
        "vault_staker",
        "emode_group",
    ]
    assert values(incremental_df.filter(F.col("day") == day(3)), *columns) == [
        ("0xann", "bnb", 40, 0, 4, 0, 2),
        ("0xbob", "base", 1, 1, 0, 0, 0),
        ("0xbob", "base", 2, 1, 0, 0, 0),
        ("0xbob", "bnb", 1, 1, 0, 1, 0),
        ("0xbob", "bnb", 2, 1, 0, 1, 0),
        ("0xcat", "bnb", None, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("feed", ["fees_paid", "account_intervals", "lending_events"])
def test_expired_rows_are_not_shuffled(spark, story, source_dir, shuffled, feed):
    make_row = {
        "fees_paid": lambda day_number: fee("0xann", day_number, day_number + 1),
        "account_intervals": lambda day_number: make_stake(
            "0xann", day_number, day_number + 1
        ),
        "lending_events": lambda day_number: make_event(
            "borrow", "0xann", at(day_number), debt=day_number
        ),
    }[feed]

    def measure_shuffle_bytes(first_day: int) -> int:
        sources = SourceFolder(
            spark,
            source_dir(
                **{feed: [make_row(day_number) for day_number in range(first_day, 101)]}
            ),
        )
        return shuffled(
            labelled_intervals_from_ledger(
                sources, story.computed(LEDGER), DEFAULTS, since=day(100)
            )
        )

    assert measure_shuffle_bytes(1) == measure_shuffle_bytes(100) > 0


def test_historical_transaction_hashes_are_not_shuffled(story, shuffled):
    def measure_shuffle_bytes(hash_length: int) -> int:
        ledger = story.computed(LEDGER).withColumn("tx_hash", F.lit("z" * hash_length))
        return shuffled(
            labelled_intervals_from_ledger(
                story.sources, ledger, DEFAULTS, since=day(100)
            )
        )

    assert measure_shuffle_bytes(1_000) == measure_shuffle_bytes(1) > 0
