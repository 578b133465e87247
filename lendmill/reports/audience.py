"""Reports on active users, cohort retention, user overlap between markets and the supplier funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.ordered import range_partition_and_sort, running_min
from lendmill.operators.temporal import window_by_day, date_spine, validity_intervals
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import account_actions, normalize_actions
from lendmill.sources.tables import SourceFolder, read_source

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def active_user_counts(actions: DataFrame, run_date: date) -> DataFrame:
    """Compute exact counts of active and new accounts per day and ``scope`` (a single chain, or ``all``).

    Each active day counts an account until the rolling window expires or the account is active again. Each metric is
    therefore a running sum of entry and exit deltas, which avoids exploding accounts across every day of the window.
    """
    account_keys = ["scope", "account"]
    window = window_by_day(account_keys)
    daily_activity = (
        actions.filter(F.col("day") <= run_date)
        .selectExpr("explode(array(chain, 'all')) as scope", "account", "day")
        .distinct()
        .withColumns(
            {
                "days_away": F.least(
                    F.datediff(F.lead("day").over(window), "day"),
                    F.lit(max(ACTIVE_WINDOW_DAYS)),
                ),
                "is_first": F.lag("day").over(window).isNull(),
            }
        )
        .groupBy("scope", "day", "days_away")
        .agg(F.expr("count(*) as accounts"), F.expr("count_if(is_first) as newcomers"))
    )
    metrics = {
        f"active_{window_days}d": (window_days, "accounts")
        for window_days in ACTIVE_WINDOW_DAYS
    } | {"new_users": (1, "newcomers")}
    stack_args = ", ".join(
        f"'{name}', day, {count_col}, '{name}', date_add(day, least(days_away, {window_days})), -{count_col}"
        for name, (window_days, count_col) in metrics.items()
    )
    running_counts = (
        daily_activity.selectExpr(
            "scope", f"stack({2 * len(metrics)}, {stack_args}) as (counter, day, step)"
        )
        .groupBy("scope", "day")
        .agg(
            *(
                F.expr(f"sum(if(counter = '{name}', step, 0)) as {name}")
                for name in metrics
            )
        )
        .withColumns(
            {name: F.sum(name).over(window_by_day(["scope"])) for name in metrics}
        )
    )
    return date_spine(validity_intervals(running_counts, ["scope"]), run_date)


def rolling_active_users(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report exact counts of daily, weekly and monthly active users and of new users, per chain and overall."""
    events = normalize_actions(read_source(spark, source_dir, "lending_events"))
    return active_user_counts(account_actions(events), settings.run_date)


def cohort_retention(actions: DataFrame, run_date: date) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week, including weeks with no activity."""
    cohort_activity = (
        actions.filter(F.col("day") <= run_date)
        .selectExpr("account", "trunc(day, 'week') as week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("account")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) as weeks_later"),
        )
        .agg(F.expr("count(*) as accounts"))
    )
    cohorts = cohort_activity.groupBy("cohort_week").agg(
        F.expr(
            "map_from_entries(collect_list(struct(weeks_later, accounts))) as by_week"
        )
    )
    week_offsets = F.sequence(
        F.lit(0), F.floor(F.datediff(F.lit(run_date), "cohort_week") / 7).cast("int")
    )
    return (
        cohorts.withColumn("weeks_later", F.explode(week_offsets))
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "by_week[0] as cohort_size",
            "zeroifnull(by_week[weeks_later]) as retained",
        )
        .withColumn("retention", F.expr("retained / cohort_size"))
    )


def weekly_cohort_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many of each week's new users are retained in later weeks."""
    events = normalize_actions(read_source(spark, source_dir, "lending_events"))
    return cohort_retention(account_actions(events), settings.run_date)


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute account counts, intersection size and Jaccard index for each pair of markets with shared accounts.

    To avoid a self-join on account, accounts are first counted by the set of markets they use, and each distinct set
    then adds its count to its market pairs. Pairing a market with itself gives its total account count.
    """
    market_sets = (
        events.filter("account is not null")
        .groupBy("account")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(chain, contract_address))) as markets"
            )
        )
        .groupBy("markets")
        .agg(F.expr("count(*) as accounts"))
    )
    overlaps = (
        market_sets.selectExpr("*", "posexplode(markets) as (place, a)")
        .selectExpr(
            "a", "explode(slice(markets, place + 1, size(markets))) as b", "accounts"
        )
        .groupBy("a", "b")
        .agg(F.expr("sum(accounts) as shared_accounts"))
    )
    account_counts = {
        f"accounts_{side}": F.max("shared_accounts").over(Window.partitionBy(side))
        for side in "ab"
    }
    return (
        overlaps.withColumns(account_counts)
        .filter("a != b")
        .selectExpr(
            "a.chain as chain_a",
            "a.contract_address as contract_a",
            "b.chain as chain_b",
            "b.contract_address as contract_b",
            "accounts_a",
            "accounts_b",
            "shared_accounts",
            "shared_accounts / (accounts_a + accounts_b - shared_accounts) as jaccard",
        )
    )


def market_user_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many accounts each pair of markets shares, within and across chains."""
    return audience_overlap(
        normalize_actions(read_source(spark, source_dir, "lending_events"))
    )


def supplier_funnel(actions: DataFrame, liquidations: DataFrame) -> DataFrame:
    """Count suppliers and those who then borrowed, fully repaid or were liquidated, by chain and first deposit month."""
    account_keys = ["account", "chain"]
    funnel_events = actions.filter("action in ('supply', 'borrow') or debt = 0").select(
        *account_keys, "evt_block_time", "action"
    )
    suppliers = (
        range_partition_and_sort(
            funnel_events,
            account_keys,
            ["evt_block_time", F.expr("action != 'supply'")],
        )
        .scan(started_at=running_min("if(action = 'supply', evt_block_time, null)"))
        .rows.filter("started_at is not null")
        .groupBy(*account_keys)
        .agg(
            F.expr("min(started_at) as started_at"),
            F.expr(
                "min(if(action = 'borrow', evt_block_time, null)) as first_borrowed_at"
            ),
            F.expr(
                "max(if(action = 'repay', evt_block_time, null)) as last_cleared_at"
            ),
        )
    )
    last_liquidations = liquidations.groupBy(
        "chain", F.col("borrower").alias("account")
    ).agg(F.expr("max(evt_block_date) as last_liquidated_on"))
    return (
        suppliers.join(last_liquidations, account_keys, "left")
        .groupBy(
            "chain", F.trunc(to_utc_date("started_at"), "month").alias("cohort_month")
        )
        .agg(
            F.expr("count(*) as suppliers"),
            F.expr("count(first_borrowed_at) as borrowed"),
            F.expr("count_if(last_cleared_at >= first_borrowed_at) as cleared"),
            F.count_if(
                F.col("last_liquidated_on") >= to_utc_date("first_borrowed_at")
            ).alias("liquidated"),
        )
    )


def supply_to_liquidation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how many new suppliers go on to borrow, to repay a debt in full, or to be liquidated."""
    sources = SourceFolder(spark, source_dir)
    return supplier_funnel(
        account_actions(normalize_actions(sources["lending_events"])),
        sources["liquidations"],
    )
