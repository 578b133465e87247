"""Incremental updates to the position table, without a full ledger scan or a full table rewrite.

The state stores each holding's daily activity and each loan's last debt report per day. Each run merges changes into
this state and derives the position intervals, a sparse representation of the table. A sweep over the interval endpoints
then detects which days have changed, and only those are expanded and written. Because this compares results rather than
ingestion times, it also detects changes of any age in the fee and label feeds, which have no ingestion timestamps.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.relational import union_all
from lendmill.operators.temporal import (
    window_by_day,
    date_spine,
    drop_empty_intervals,
    validity_intervals,
)
from lendmill.plans.feed_digests import row_digest
from lendmill.plans.period import Period
from lendmill.plans.positions import (
    DAILY_SUM_COLUMNS,
    HOLDING_KEYS,
    LOAN_KEYS,
    repartition_by_week,
    daily_action_pivot,
    debt_intervals,
    last_debt_reports,
    ledger_facts,
    build_position_intervals,
    explode_position_copies,
)
from lendmill.plans.tables import LEDGER, MARKET_INFO, TABLES, USER_STATS, Warehouse
from lendmill.plans.user_stats import (
    label_position_intervals,
    trim_to_publishable_intervals,
    expand_to_daily_rows,
)
from lendmill.settings import Settings
from lendmill.sinks.day_table import DayTable, is_in_days, rebalance_days
from lendmill.sinks.delivery_state import IncrementalState
from lendmill.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RAW_DECIMAL,
    TEXT,
    TIMESTAMP,
    columns,
)
from lendmill.sources.tables import IncrementalSources, Sources
from lendmill.workspace import materialize, materialize_with_metrics

# The only market table columns that positions depend on.
PRICING_COLUMNS = [
    "vtoken_address",
    "exchange_rate",
    "price",
    "underlying_token_decimals",
]

ACTIVITY_SCHEMA = columns(
    user=TEXT,
    vtoken_address=TEXT,
    day=DATE,
    market=columns(
        blockchain=TEXT,
        vtoken=TEXT,
        underlying_token=TEXT,
        underlying_token_address=TEXT,
        pool=TEXT,
    ),
    num_txs=LONG,
    **dict.fromkeys(
        [*DAILY_SUM_COLUMNS, "net_daily_supply", "net_daily_borrow", "net_vtoken_flow"],
        DOUBLE,
    ),
)
DEBTS_SCHEMA = columns(
    **dict.fromkeys(LOAN_KEYS, TEXT),
    day=DATE,
    report=columns(
        evt_block_time=TIMESTAMP, evt_index=LONG, accountborrows=RAW_DECIMAL
    ),
)
DAYS_SCHEMA = columns(day=DATE, ledger_version=TEXT, digest=RAW_DECIMAL, version=TEXT)


class PositionState:
    """State persisted in ``folder`` between incremental updates of the position table.

    Attributes:
        activity: The ledger aggregated by holding and day.
        debts: The last debt report per loan and day.
        days: Per day, the ``ledger_version`` its activity was built from, and its positions' ``digest`` and ``version``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.activity = DayTable(spark, f"{folder}/activity", ACTIVITY_SCHEMA)
        self.debts = IncrementalState(
            spark, f"{folder}/debts", DEBTS_SCHEMA, [*LOAN_KEYS, "day"]
        )
        self.days = IncrementalState(spark, f"{folder}/days", DAYS_SCHEMA, ["day"])

    def add_ledger_days(
        self, ledger: DayTable, processed_versions: Mapping[date, str]
    ) -> dict[date, str]:
        """Aggregate new or changed ledger partitions and return the ledger versions of all days with activity.

        Changes are detected against ``processed_versions``, regardless of which job rewrote the partition.
        """
        ledger_versions = ledger.day_versions()
        activity_versions_before = self.activity.day_versions()
        changed_days = {
            day
            for day, version in ledger_versions.items()
            if version != processed_versions.get(day)
        }
        facts = ledger_facts(
            Period.of(changed_days).days_of(ledger.read(), ledger.day_column),
            markets_by_day=True,
        )
        self.activity.replace_days(rebalance_days(daily_action_pivot(facts), "day"))
        self.activity.mark_built()
        activity_versions_after = self.activity.day_versions()
        inactive_days = {
            day
            for day in changed_days
            if activity_versions_after.get(day) == activity_versions_before.get(day)
        }
        return {
            day: version
            for day, version in ledger_versions.items()
            if day not in inactive_days
        }

    def add_debt_reports(self, sources: Sources, until: datetime) -> None:
        """Upsert reports ingested since the last run. A late-arriving report only replaces an earlier one for its day."""
        if self.debts.reaches(until):
            return
        events = IncrementalSources(sources, self.debts.delivered_until(), until)[
            "lending_events"
        ]
        new_reports, (first_day,) = materialize_with_metrics(
            last_debt_reports(events), F.min("day")
        )
        combined = union_all(
            [
                self.debts.read(F.col("day") >= F.lit(first_day)),
                new_reports.withColumn("is_new", F.lit(True)),
            ]
        )
        latest = combined.groupBy(*LOAN_KEYS, "day").agg(
            F.max("report").alias("report"), F.max("is_new").alias("is_new")
        )
        self.debts.finish_run(until, latest.filter("is_new"))

    def spells(self, active_days: Collection[date]) -> DataFrame:
        """Build all position intervals from the stored activity on ``active_days`` and all stored debt reports."""
        activity = (
            self.activity.read()
            .filter(is_in_days("day", active_days))
            .repartition(*HOLDING_KEYS)
        )
        with_entry_day = activity.withColumn(
            "entry_day", F.min("day").over(window_by_day([*HOLDING_KEYS, "market"]))
        )
        daily_activity = with_entry_day.filter(
            "market is null or day = entry_day"
        ).drop("entry_day")
        return build_position_intervals(
            daily_activity, debt_intervals(self.debts.read())
        )


def day_digests(
    intervals: DataFrame, market_info: DataFrame, run_date: date
) -> DataFrame:
    """Compute an order-independent ``digest`` of the labelled intervals and prices for each ``day`` they cover.

    An interval's hash is added at its start and subtracted at its end, so splitting an interval changes no digest.
    Endpoints are pre-aggregated by day, so the sweep processes at most one row per calendar day.
    """
    value_columns = [
        name for name in intervals.columns if name not in ("day", "next_update_day")
    ]
    endpoints_expr = "stack(2, day, step, next_update_day, -step) as (day, step)"
    deltas = (
        drop_empty_intervals(intervals)
        .withColumn("step", row_digest(value_columns))
        .selectExpr(endpoints_expr)
    )
    changes = union_all(
        [deltas, market_info.select("day", row_digest(PRICING_COLUMNS).alias("prices"))]
    ).filter("day is not null")
    daily_changes = changes.groupBy("day").agg(
        F.sum("step").alias("step"), F.sum("prices").alias("prices")
    )
    cumulative = daily_changes.withColumns(
        {"held": F.sum("step").over(window_by_day([])), "priced_day": F.col("day")}
    )
    covered_days = date_spine(
        validity_intervals(cumulative, []).filter("held != 0"), run_date
    )
    return covered_days.selectExpr(
        "day", "held + zeroifnull(if(day = priced_day, prices, null)) as digest"
    )


def build_positions_for_days(
    intervals: DataFrame, market_info: DataFrame, days: Collection[date], run_date: date
) -> DataFrame:
    """Build position rows for ``days``, clustered by day. Only weeks containing those days are shuffled or expanded."""
    period = Period.of(days)
    weeks = repartition_by_week(
        trim_to_publishable_intervals(intervals, period.since),
        period.days_of(market_info, "day"),
        run_date,
    )
    target_weeks = weeks.filter(
        F.col("week").isin({(day - date(1970, 1, 1)).days // 7 for day in days})
    )
    return period.days_of(
        explode_position_copies(expand_to_daily_rows(target_weeks, run_date)), "day"
    )


def update_positions(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    state: PositionState,
    until: datetime,
) -> list[date]:
    """Update positions from the stored ledger and data ingested before ``until``, and return the rebuilt days.

    A day is rebuilt if its digest or its files have changed since the last run. The run is committed last, so a failed
    run can be retried, and a run that does not advance the watermark is a no-op.
    As with a refresh, a day that no longer has any rows must be cleared by a repair.
    """
    if state.days.reaches(until):
        return []
    sources.check(TABLES[USER_STATS].sources)
    table = warehouse.tables[USER_STATS]
    market_info = warehouse.read(MARKET_INFO)
    state_rows = state.days.read().collect()

    ledger_versions = state.add_ledger_days(
        warehouse.tables[LEDGER], {row.day: row.ledger_version for row in state_rows}
    )
    state.add_debt_reports(sources, until)
    intervals = materialize(
        label_position_intervals(state.spells(ledger_versions), sources, settings)
    )

    digests, versions = (
        dict(day_digests(intervals, market_info, settings.run_date).collect()),
        table.day_versions(),
    )
    previous_state = {row.day: (row.digest, row.version) for row in state_rows}
    stale_days = sorted(
        day
        for day, digest in digests.items()
        if previous_state.get(day) != (digest, versions.get(day))
    )
    if stale_days:
        table.replace_days(
            build_positions_for_days(
                intervals, market_info, stale_days, settings.run_date
            )
        )
    table.mark_built()

    versions = table.day_versions()
    new_state_rows = [
        (day, ledger_versions.get(day), digests.get(day), versions.get(day))
        for day in {*previous_state, *ledger_versions, *digests}
    ]
    state.days.finish_run(
        until, sources.spark.createDataFrame(new_state_rows, DAYS_SCHEMA).coalesce(1)
    )
    return stale_days
