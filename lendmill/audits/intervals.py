"""Check that the upstream interval feeds cover each day exactly once, as the position table assumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators.relational import union_all
from lendmill.operators.temporal import count_active_intervals, merge_consecutive_runs
from lendmill.plans.labels import emode_intervals, vault_intervals
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.tables import SourceFolder

HISTORY_KEY = ["feed", "scope", "user_address"]


def find_gaps_and_overlaps(
    fees_paid: DataFrame, account_intervals: DataFrame, settings: Settings
) -> DataFrame:
    """Return the date ranges in each user's history covered by no interval (gaps) or by several (overlaps).

    ``scope`` is the market for fees and the chain for the other feeds.
    """
    status_columns = ["chain as scope", "user_address", "day", "next_update_day"]
    fee_columns = [
        "contract_address as scope",
        "borrower as user_address",
        "block_date as day",
        "next_update_day",
    ]
    intervals = union_all(
        [
            fees_paid.selectExpr("'fees' as feed", *fee_columns),
            vault_intervals(account_intervals).selectExpr(
                "'vault' as feed", *status_columns
            ),
            emode_intervals(account_intervals, settings.home_chain).selectExpr(
                "feed", *status_columns
            ),
        ]
    )
    coverage = count_active_intervals(intervals.dropna(subset=HISTORY_KEY), HISTORY_KEY)
    return merge_consecutive_runs(
        coverage, HISTORY_KEY, ["covering_rows"], settings.run_date
    ).filter("covering_rows != 1")


def interval_feed_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overlaps and gaps in the fee, staking and e-mode intervals, which cause duplicate or incomplete positions."""
    sources = SourceFolder(spark, source_dir)
    return find_gaps_and_overlaps(
        sources["fees_paid"], sources["account_intervals"], settings
    )
