"""Persisted totals per market and day, updated incrementally from each run's newly ingested rows.

The market tables need only counts and sums from their three large source logs. These aggregates are exact, so merging
a batch's totals into the stored totals for any day, however old, gives the same result as a full recompute.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions import wide
from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import union_all
from lendmill.plans.market_info import PUBLISHED_MARKET_KEYS, with_published_keys
from lendmill.plans.market_stats import daily_accrual_totals, daily_net_supply
from lendmill.plans.parameters import daily_rate_totals
from lendmill.sinks.delivery_state import IncrementalState
from lendmill.sources.logs import MARKET_KEYS
from lendmill.sources.schemas import DATE, INT, LONG, RAW_DECIMAL, TEXT, columns
from lendmill.sources.tables import IncrementalSources, Sources

MARKET_DAY_KEYS = [*MARKET_KEYS, "day"]


@dataclass(frozen=True)
class DailyTotalsSpec:
    """How to aggregate a source into ``counts`` and wide ``sums``. The first count covers all aggregated rows."""

    reduce: Callable[[DataFrame], DataFrame]
    day: Callable[[], Column]
    counts: tuple[str, ...]
    sums: tuple[str, ...]


DAILY_TOTALS_SPECS = {
    "rate_calls": DailyTotalsSpec(
        daily_rate_totals,
        lambda: F.col("call_block_date"),
        ("calls", "rates"),
        ("rate_sum",),
    ),
    "lending_events": DailyTotalsSpec(
        daily_net_supply, lambda: to_utc_date("evt_block_time"), ("moves",), ("net",)
    ),
    "accruals": DailyTotalsSpec(
        daily_accrual_totals,
        lambda: to_utc_date("evt_block_time"),
        ("accrual_count", "debts"),
        ("debt_sum", "interest"),
    ),
}

_COUNT_COLUMNS = [
    "source_rows",
    *(name for spec in DAILY_TOTALS_SPECS.values() for name in spec.counts),
]
_SUM_COLUMNS = [name for spec in DAILY_TOTALS_SPECS.values() for name in spec.sums]

SCHEMA = columns(
    chain=TEXT,
    contract_address=TEXT,
    day=DATE,
    last_run=INT,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    **dict.fromkeys(_SUM_COLUMNS, columns(high=RAW_DECIMAL, low=RAW_DECIMAL)),
)


class MarketTotals:
    """Market-day totals stored in ``folder``, each with its ``source_rows`` and the ``last_run`` that updated it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.state = IncrementalState(spark, folder, SCHEMA, MARKET_DAY_KEYS)

    def add_deliveries(self, sources: Sources, until: datetime) -> None:
        """Merge in the rows ingested since the last run and before ``until``, which must be safely in the past.

        The sources may still contain already processed rows; the scans skip them. The run is a no-op if ``until``
        does not advance the high-water mark.
        """
        if self.state.reaches(until):
            return
        batch = IncrementalSources(sources, self.state.delivered_until(), until)
        batch_totals = []
        batch.check(DAILY_TOTALS_SPECS)
        for name, spec in DAILY_TOTALS_SPECS.items():
            row_counts = (
                batch[name]
                .groupBy(*MARKET_KEYS, spec.day().alias("day"))
                .agg(F.expr("count(*) as source_rows"))
            )
            batch_totals += [spec.reduce(batch[name]), row_counts]

        run_number = self.state.batch_count() + 1
        combined = union_all(
            [
                self.state.read(),
                union_all(batch_totals).withColumn("last_run", F.lit(run_number)),
            ]
        )
        merged = combined.groupBy(*MARKET_DAY_KEYS).agg(
            F.max("last_run").alias("last_run"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(wide.sum_wide(name).alias(name) for name in _SUM_COLUMNS),
        )
        self.state.finish_run(until, merged.filter(F.col("last_run") == run_number))

    def of(self, source: str) -> DataFrame:
        """Return one source's totals, equivalent to aggregating all of its rows processed so far."""
        spec = DAILY_TOTALS_SPECS[source]
        return (
            self.state.read()
            .select(*MARKET_DAY_KEYS, *spec.counts, *spec.sums)
            .dropna(subset=spec.counts[0])
        )

    def with_delivery_counts(self, market_days: DataFrame) -> DataFrame:
        """Add ``source_rows`` and ``last_run`` to a market table. Days with no source rows get 0 and null."""
        counts = with_published_keys(self.state.read())
        joined = market_days.join(counts, [*PUBLISHED_MARKET_KEYS, "day"], "left")
        return joined.selectExpr(
            *market_days.columns, "zeroifnull(source_rows) as source_rows", "last_run"
        )
