"""Index for looking up logs by event date in sources partitioned by arrival date.

An append-only loader writes on-time logs to their event date's partition and late-arriving logs to any later one.
Lateness is assumed to be unbounded. The index has one row per observed (event date, arrival date) pair for each source.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import union_all
from lendmill.sinks.day_table import is_in_days
from lendmill.sinks.delivery_state import IncrementalState
from lendmill.sources.schemas import DATE, TEXT, columns
from lendmill.sources.tables import ARRIVAL_DAY, IncrementalSources, Sources

# The event time column for each source of ledger actions.
EVENT_TIME_COLUMNS = {
    "lending_events": "evt_block_time",
    "token_transfers": "block_time",
}

SCHEMA = columns(source=TEXT, day=DATE, arrived_on=DATE)


class ArrivalFilteredSources(Sources):
    """A ``Sources`` wrapper that prunes each table listed in ``days`` to the given arrival date partitions."""

    def __init__(self, sources: Sources, days: Mapping[str, Collection[date]]) -> None:
        super().__init__(sources.spark)
        self.whole, self.days = sources, days

    def open(self, name: str) -> DataFrame:
        rows = self.whole.dated(name)
        if name not in self.days or ARRIVAL_DAY not in rows.columns:
            return rows
        return rows.filter(is_in_days(ARRIVAL_DAY, [*self.days[name], None]))


class ArrivalIndex:
    """An index stored in ``folder`` that maps each ``source`` and event ``day`` to its ``arrived_on`` dates."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.state = IncrementalState(spark, folder, SCHEMA, SCHEMA.names)

    def add_deliveries(self, sources: Sources, until: datetime) -> None:
        """Index rows ingested since the last run and before ``until``, reading only event and ingestion timestamps."""
        if self.state.reaches(until):
            return
        incremental_sources = IncrementalSources(
            sources, self.state.delivered_until(), until
        )
        entries = union_all(
            incremental_sources[name]
            .select(F.lit(name), to_utc_date(time_column), to_utc_date("ingested_at"))
            .toDF(*SCHEMA.names)
            for name, time_column in EVENT_TIME_COLUMNS.items()
        )
        self.state.finish_run(until, entries.distinct())

    def holding(
        self, sources: Sources, days: Collection[date], until: datetime
    ) -> Sources:
        """Return data ingested before ``until``, pruned to the arrival partitions that contain logs for ``days``.

        The index is updated first. If no source is partitioned by arrival date, it is neither written nor read.
        """
        ingested_sources = IncrementalSources(sources, None, until)
        if not any(
            ARRIVAL_DAY in sources.dated(name).columns for name in EVENT_TIME_COLUMNS
        ):
            return ingested_sources
        self.add_deliveries(sources, until)
        arrival_days = (
            self.state.read(is_in_days("day", days))
            .groupBy("source")
            .agg(F.collect_set("arrived_on"))
        )
        return ArrivalFilteredSources(
            ingested_sources,
            dict.fromkeys(EVENT_TIME_COLUMNS, ()) | dict(arrival_days.collect()),
        )
