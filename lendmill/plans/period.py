"""Date range filtering for table builds."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.time import midnight, to_utc_date
from lendmill.sinks.day_table import is_in_days
from lendmill.sources.tables import ARRIVAL_DAY, PARTITION_DAY


@dataclass(frozen=True)
class Period:
    """The date range ``[since, until)``, optionally restricted to the dates in ``only``. ``None`` means unbounded."""

    since: date | None = None
    until: date | None = None
    only: frozenset[date | None] | None = None

    @classmethod
    def of(cls, days: Collection[date | None]) -> Period:
        """Create a period from specific dates, which may be non-contiguous and may include ``None``."""
        return cls(
            since=None if None in days else min(days, default=None),
            only=frozenset(days),
        )

    def days_of(self, df: DataFrame, column: str) -> DataFrame:
        """Filter rows to the period by a date column. Null dates are treated as earlier than any other date."""
        return (
            df
            if self == ALL_HISTORY
            else df.filter(self._holds(F.col(column), F.lit, F.col(column)))
        )

    def moments_of(self, df: DataFrame, column: str) -> DataFrame:
        """Filter rows to the period by a timestamp column, with partition pruning for ``dated`` sources.

        Spark cannot infer the partition date from the timestamp, so the filter is applied to both columns.
        """
        if self != ALL_HISTORY:
            df = df.filter(self._holds(F.col(column), midnight, to_utc_date(column)))
            if PARTITION_DAY in df.columns:
                partition_day = F.col(PARTITION_DAY)
                df = df.filter(
                    partition_day.isNull()
                    | self._holds(partition_day, F.lit, partition_day)
                )
        return df.drop(PARTITION_DAY, ARRIVAL_DAY)

    def _holds(
        self, time_col: Column, to_bound: Callable[[date], Column], day_col: Column
    ) -> Column:
        condition = F.lit(True) if self.only is None else is_in_days(day_col, self.only)
        if self.since is not None:
            condition &= time_col >= to_bound(self.since)
        if self.until is not None:
            condition &= (time_col < to_bound(self.until)) | (
                time_col.isNull() & F.lit(self.since is None)
            )
        return condition


ALL_HISTORY = Period()
