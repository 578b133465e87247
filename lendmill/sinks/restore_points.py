"""Backups of the partitions that a run overwrites, so that a bad run can be rolled back."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.files import StoragePath
from lendmill.operators.relational import union_all
from lendmill.sinks.day_table import DayTable

RETENTION = timedelta(days=7)

_STAMP = "%Y%m%dT%H%M%S%fZ"


def save_restore_point(table: DayTable, since: date | None) -> datetime:
    """Back up partitions from ``since`` onward (all if None) to ``<table>.replaced/<time>`` and return that time."""
    created_at = datetime.now(timezone.utc)
    backup = table.at(_restore_point_path(table, created_at).uri)
    backup.replace_days(
        table.read()
        if since is None
        else table.read().filter(F.col(table.day_column) >= since)
    )
    backup.mark_built()
    return created_at


def restore(table: DayTable, created_at: datetime) -> None:
    """Restore the partitions saved in a restore point. Partitions added since then are kept."""
    backup = table.at(_restore_point_path(table, created_at).uri)
    if not backup.is_built():
        raise ValueError(
            f"{table.path.name} has no complete restore point of {created_at}"
        )
    table.replace_days(backup.read())


def stored_files(table: DayTable, retention: timedelta = RETENTION) -> DataFrame:
    """Summarize storage usage (``days``, ``files`` and ``bytes``) by ``replaced_at`` and ``status``.

    The status is ``live`` for current data, ``kept`` for a backup within ``retention``, or ``due`` for an expired one.
    Deleting expired backups is left to storage lifecycle rules, because a job never deletes what an earlier run
    created.
    """
    cutoff = datetime.now(timezone.utc) - retention
    backup_sizes = [
        _list_day_sizes(
            table.at(_restore_point_path(table, time).uri),
            time,
            "kept" if time > cutoff else "due",
        )
        for time in restore_times(table)
    ]
    return (
        union_all([_list_day_sizes(table, None, "live"), *backup_sizes])
        .groupBy(F.lit(table.path.name).alias("table_name"), "replaced_at", "status")
        .agg(
            F.expr("count(*) as days"),
            F.expr("sum(files) as files"),
            F.expr("sum(bytes) as bytes"),
        )
    )


def restore_times(table: DayTable) -> list[datetime]:
    """Return the creation times of the table's restore points, oldest first."""
    folders = _restore_root(table).glob("[0-9]*T[0-9]*Z")
    return [
        datetime.strptime(folder.name, _STAMP).replace(tzinfo=timezone.utc)
        for folder in folders
    ]


def _restore_root(table: DayTable) -> StoragePath:
    return table.path.parent / f"{table.path.name}.replaced"


def _restore_point_path(table: DayTable, created_at: datetime) -> StoragePath:
    return _restore_root(table) / created_at.astimezone(timezone.utc).strftime(_STAMP)


def _list_day_sizes(
    table: DayTable, replaced_at: datetime | None, status: str
) -> DataFrame:
    return table.day_sizes().withColumns(
        {"replaced_at": F.lit(replaced_at).cast("timestamp"), "status": F.lit(status)}
    )
