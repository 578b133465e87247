"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal, which allows predicate pushdown to the Parquet scan."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def time_slot(timestamp: str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets of ``seconds`` counted from the epoch."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def day_start(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def truncate_to_minute(timestamp: str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(time_slot(timestamp, 60) * 60)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def date_range(start: str | Column, end: str | Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null where ``sequence`` would count backwards."""
    return F.when(F.datediff(end, start) >= 0, F.sequence(start, end))


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)
