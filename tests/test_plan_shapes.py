"""Test the physical plan properties that the published tables need in order to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from lendmill.operators.relational import broadcast_if_small, bloom_semi_join, union_all
from lendmill.plans.period import Period
from lendmill.plans.positions import position_intervals
from lendmill.plans.tables import (
    LEDGER,
    MARKET_INFO,
    TABLES,
    USER_STATS,
    BuildContext,
    ReportInputs,
    Warehouse,
)
from lendmill.plans.user_stats import label_position_intervals
from lendmill.settings import DEFAULTS
from lendmill.sources.logs import lending_logs, deduplicate_receipt_transfers
from tests.compare import list_files_by_partition, count_rows_per_partition
from tests.rows import (
    account_event,
    at,
    make_emode,
    fee,
    make_stake,
    make_three_day_scenario,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def tables(spark, data_root) -> ReportInputs:
    return ReportInputs(spark, str(data_root / "sf0.001"), DEFAULTS)


@pytest.mark.parametrize("name", TABLES)
def test_plans_avoid_cartesian_products_nested_loops_python_udfs_and_single_partitions(
    tables, plan, name
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|SinglePartition", plan(tables.rows(name))
    )


def test_refresh_pushes_down_time_filters_and_prunes_columns(tables, plan):
    context = BuildContext(
        tables.sources, tables.computed, DEFAULTS, Period(since=date(2025, 4, 28))
    )
    plan_lines = plan(TABLES[LEDGER].rows(context)).splitlines()
    for source, time_column in (
        ("lending_events", "evt_block_time"),
        ("token_transfers", "block_time"),
        ("prices_minute", "price_time"),
    ):
        (scan,) = (line for line in plan_lines if f"{source}.parquet" in line)
        assert f"GreaterThanOrEqual({time_column}," in scan
        assert "ingested_at" not in scan


def test_daily_position_rows_are_not_shuffled_even_with_large_market_table(
    spark, tables, plan, tmp_path
):
    market_info_df = tables.computed(MARKET_INFO)
    market_day_exprs = [
        "string(id div 500) as vtoken_address",
        "date'2025-04-30' - int(id % 500) as day",
    ]
    idle_markets_df = spark.range(600_000).selectExpr(*market_day_exprs)
    upstream = {
        MARKET_INFO: union_all([market_info_df, idle_markets_df]),
        LEDGER: tables.computed(LEDGER),
    }
    context = BuildContext(tables.sources, upstream.get, DEFAULTS)

    post_explode_plan, explode_node, _ = plan(
        TABLES[USER_STATS].rows(context)
    ).partition("Generate inline")
    assert explode_node and not re.findall("Exchange|Join", post_explode_plan)
    TABLES[USER_STATS].write(context, Warehouse(spark, tmp_path).tables[USER_STATS])
    assert {
        len(files) for files in list_files_by_partition(tmp_path / USER_STATS).values()
    } == {1}


def test_fan_out_from_duplicates_is_distributed_across_partitions_before_write(
    spark, source_dir
):
    feeds = {
        "account_events": [account_event("multisig", "0xann", at(1))] * 41,
        "account_intervals": [
            make_stake("0xann", 1, None),
            make_emode("0xann", 1, None),
        ]
        * 41,
    }
    stats_df = ReportInputs(
        spark, source_dir(**make_three_day_scenario(), **feeds), DEFAULTS
    ).rows(USER_STATS)
    partition_sizes = count_rows_per_partition(stats_df)
    assert sum(partition_sizes) == 3 * 41**3 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_user_stats_scans_ledger_once(tables, plan):
    ledger_dir = tables.computed(LEDGER).inputFiles()[0].split("/")[-2]
    assert plan(tables.rows(USER_STATS)).count(ledger_dir) == 1


@pytest.mark.parametrize("feed", ["fees_paid", "account_intervals"])
def test_distinct_overlapping_intervals_for_one_user_are_distributed_across_partitions(
    spark, source_dir, feed
):
    feeds = {
        "fees_paid": [
            fee("0xann", 1, None, interest_paid=float(i)) for i in range(5_000)
        ],
        "account_intervals": [
            make_emode("0xann", 1, None, group=i) for i in range(5_000)
        ],
    }
    inputs = ReportInputs(
        spark, source_dir(**make_three_day_scenario(), **{feed: feeds[feed]}), DEFAULTS
    )
    intervals_df = position_intervals(
        inputs.computed(LEDGER), inputs.sources["lending_events"]
    )
    partition_sizes = count_rows_per_partition(
        label_position_intervals(intervals_df, inputs.sources, DEFAULTS)
    )
    assert sum(partition_sizes) == 3 * 5_000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_non_receipt_token_transfers_are_filtered_before_shuffle(tables, plan):
    transfers_df = deduplicate_receipt_transfers(
        tables.sources["token_transfers"], tables.sources["markets"]
    )
    scan_stage = plan(transfers_df).partition("FileScan")[0].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", scan_stage)


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 10_100


def test_duplicate_logs_are_dropped_before_shuffle(tables, plan):
    pre_shuffle_plan = plan(lending_logs(tables.sources["lending_events"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_broadcast_if_small_respects_row_limit(spark, plan):
    assert "BroadcastHashJoin" in plan(
        spark.range(99).join(broadcast_if_small(spark.range(10), 10), "id")
    )
    assert "Broadcast" not in plan(
        spark.range(99).join(broadcast_if_small(spark.range(11), 10), "id")
    )
