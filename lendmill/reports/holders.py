"""Reports on each market's receipt token holders, with balances derived only from the transfer log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import (
    SECONDS_PER_DAY,
    day_start,
    midnight,
    next_month_start,
    seconds_between,
    to_utc_date,
)
from lendmill.operators.ordered import (
    range_partition_and_sort,
    previous_non_null,
    running_sum,
)
from lendmill.operators.relational import top_n_per_key
from lendmill.operators.temporal import (
    window_by_day,
    last_day_covered,
    validity_intervals,
)
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import HOLDER_KEYS, MARKET_KEYS, holder_balance_changes
from lendmill.sources.tables import SourceFolder

# Smaller values are floating-point residue from a balance that is actually zero.
MIN_BALANCE = 1e-6

# Slightly above 0.5, so floating-point error never counts exactly half of a set of equal holders as a majority.
_MAJORITY_THRESHOLD = 0.5 + 1e-13

SNAPSHOT_KEYS = [*MARKET_KEYS, "snapshot_day"]


@dataclass(frozen=True)
class SnapshotSchedule:
    """Snapshot cadence: ``on_or_after`` rounds a date up to a snapshot day; ``step`` is the snapshot interval."""

    on_or_after: Callable[[Column], Column]
    step: str


MONTH_ENDS = SnapshotSchedule(F.last_day, "interval 1 month")
SUNDAYS = SnapshotSchedule(
    lambda day: F.next_day(F.date_sub(day, 1), "Sunday"), "interval 7 days"
)


def _read_balance_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = SourceFolder(spark, source_dir)
    return holder_balance_changes(sources["token_transfers"], sources["markets"])


def snapshot_balances(
    balance_changes: DataFrame, schedule: SnapshotSchedule, settings: Settings
) -> DataFrame:
    """Return each holder's closing ``balance`` on every snapshot day, forward-filled through inactive periods."""
    first_snapshot = schedule.on_or_after(
        F.greatest("day", F.lit(settings.history_start))
    )
    running_balances = (
        balance_changes.groupBy(*HOLDER_KEYS, first_snapshot.alias("day"))
        .agg(F.expr("sum(delta) as delta"))
        .filter(F.col("day") <= settings.run_date)
        .withColumn("balance", F.sum("delta").over(window_by_day(HOLDER_KEYS)))
    )
    last_day = last_day_covered(settings.run_date)
    return (
        validity_intervals(running_balances, HOLDER_KEYS)
        .filter(f"balance >= {MIN_BALANCE}")
        .withColumn(
            "step", F.explode(F.sequence("day", last_day, F.expr(schedule.step)))
        )
        .withColumn("snapshot_day", schedule.on_or_after(F.col("step")))
        .filter(F.col("snapshot_day") <= last_day)
        .select(*SNAPSHOT_KEYS, "holder", "balance")
    )


def largest_holders(balances: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` holders by balance in each snapshot, with their share of the total supply."""
    supply = balances.groupBy(*SNAPSHOT_KEYS).agg(F.expr("sum(balance) as supply"))
    top_balances = top_n_per_key(
        balances, SNAPSHOT_KEYS, [F.desc("balance"), "holder"], count
    )
    return top_balances.join(supply, SNAPSHOT_KEYS).selectExpr(
        *SNAPSHOT_KEYS, "place", "holder", "balance", "balance / supply as supply_share"
    )


def top_holders(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, count: int = 10
) -> DataFrame:
    """List each market's largest suppliers at every month end."""
    return largest_holders(
        snapshot_balances(
            _read_balance_changes(spark, source_dir), MONTH_ENDS, settings
        ),
        count,
    )


def concentration(balances: DataFrame) -> DataFrame:
    """Compute each snapshot's Herfindahl index, Gini coefficient and minimum holder count for a majority of supply.

    The Gini coefficient uses ranks instead of pairwise differences: across all pairs, a balance is added once for each
    smaller balance and subtracted once for each larger one.
    """
    balance_counts = balances.groupBy(*SNAPSHOT_KEYS, "balance").agg(
        F.expr("count(*) as ties")
    )
    ordered = range_partition_and_sort(
        balance_counts, SNAPSHOT_KEYS, [F.desc("balance")]
    )
    totals = ordered.rows.groupBy(*SNAPSHOT_KEYS).agg(
        F.expr("sum(ties) as holders"), F.expr("sum(ties * balance) as total_balance")
    )
    ranked = ordered.scan(
        larger=running_sum("ties", include_current=False),
        held_by_larger=running_sum("ties * balance", include_current=False),
    ).rows
    holders_needed = "floor(least((half - held_by_larger) / balance + 1, ties))"
    return (
        ranked.join(totals, SNAPSHOT_KEYS)
        .selectExpr(
            "*",
            "balance / total_balance as share",
            f"total_balance * {_MAJORITY_THRESHOLD}D as half",
        )
        .groupBy(*SNAPSHOT_KEYS, "holders", "total_balance")
        .agg(
            F.expr("sum(ties * share * share) as herfindahl"),
            F.expr(
                "sum(ties * share * (holders - ties - 2 * larger)) / holders as gini"
            ),
            F.expr(
                f"sum(if(held_by_larger <= half, {holders_needed}, 0)) as majority_holders"
            ),
        )
    )


def holder_concentration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each market's holder concentration from weekly snapshots taken on Sundays."""
    return concentration(
        snapshot_balances(_read_balance_changes(spark, source_dir), SUNDAYS, settings)
    )


def monthly_average_balances(balance_changes: DataFrame, run_date: date) -> DataFrame:
    """Compute each holder's monthly time-weighted average and peak balance through the month of ``run_date``.

    Negative balances are treated as 0.
    """
    end_time = midnight(next_month_start(run_date))
    change_and_sentinel = F.array(
        F.struct(F.col("block_time").alias("until"), "delta"),
        F.struct(end_time.alias("until"), F.lit(0.0).alias("delta")),
    )
    net_changes = (
        balance_changes.filter(F.col("block_time") < end_time)
        .select(*HOLDER_KEYS, F.inline(change_and_sentinel))
        .groupBy(*HOLDER_KEYS, "until")
        .agg(F.expr("sum(delta) as delta"))
    )
    balance_intervals = (
        range_partition_and_sort(net_changes, HOLDER_KEYS, ["until"])
        .scan(
            since=previous_non_null("until"),
            balance=running_sum("delta", include_current=False),
        )
        .rows.filter("balance > 0")
    )
    first_month, last_month = (
        F.trunc(to_utc_date(time_col), "month") for time_col in ("since", "until")
    )
    month_start_time, month_end_time = (
        day_start(F.add_months("month_start", offset)) for offset in (0, 1)
    )
    return (
        balance_intervals.withColumn(
            "month_start",
            F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))),
        )
        .withColumn(
            "seconds",
            seconds_between(
                F.greatest("since", month_start_time), F.least("until", month_end_time)
            ),
        )
        .filter("seconds > 0")
        .groupBy(*HOLDER_KEYS, "month_start")
        .agg(
            F.expr(
                f"sum(balance * seconds) / (day(last_day(month_start)) * {SECONDS_PER_DAY}) as average_balance"
            ),
            F.expr("max(balance) as peak_balance"),
        )
        .filter(f"average_balance >= {MIN_BALANCE}")
    )


def time_weighted_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each holder's monthly time-weighted average balance, as a basis for distributing rewards."""
    return monthly_average_balances(
        _read_balance_changes(spark, source_dir), settings.run_date
    )
