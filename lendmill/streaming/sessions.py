"""Sessionization of account actions, where arbitrarily late events can still extend or merge sessions.

Spark's built-in session windows either drop late rows or emit all sessions in every micro-batch. This module uses
the output table as its state instead, and each micro-batch rewrites only the sessions it changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.time import seconds_between, time_slot
from lendmill.operators.relational import union_all
from lendmill.sinks.keyed_table import DELETED, KeyedTable
from lendmill.sources.logs import normalize_actions
from lendmill.sources.schemas import LONG, TEXT, TIMESTAMP, columns
from lendmill.streaming.delivery import StreamJob, create_merge_job, get_table_path

SESSION_GAP_SECONDS = 1_800

ACCOUNT_KEYS = ["chain", "account"]
SCHEMA = columns(
    chain=TEXT,
    account=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    event_count=LONG,
    borrow_count=LONG,
)


def build_partial_sessions(actions: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate actions into one partial session per account and time bucket of ``gap_seconds``.

    Actions in the same bucket always share a session, so even the busiest account is reduced to a few rows per day.
    """
    return actions.groupBy(
        *ACCOUNT_KEYS, time_slot("evt_block_time", gap_seconds).alias("slot")
    ).agg(
        F.expr("min(evt_block_time) as started_at"),
        F.expr("max(evt_block_time) as ended_at"),
        F.expr("count(*) as event_count"),
        F.expr("count_if(action = 'borrow') as borrow_count"),
    )


def compute_session_changes(
    existing: DataFrame, actions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions merged into one that starts earlier."""
    accounts = actions.select(*ACCOUNT_KEYS).distinct()
    affected = existing.join(accounts, ACCOUNT_KEYS, "left_semi").withColumn(
        "stored_start", F.col("started_at")
    )
    window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("started_at", "stored_start")
    idle_time = seconds_between(
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    new_session_start = F.when(F.col("silence") <= gap_seconds, None).otherwise(
        F.col("started_at")
    )
    partial_sessions = (
        union_all([affected, build_partial_sessions(actions, gap_seconds)])
        .withColumn("silence", idle_time)
        .withColumn("session_start", F.max(new_session_start).over(window))
    )
    stale_start = "if(stored_start != session_start, stored_start, null)"
    return (
        partial_sessions.selectExpr(
            "*",
            f"stack(2, session_start, false, {stale_start}, true) as (session, {DELETED})",
        )
        .filter("session is not null")
        .groupBy(*ACCOUNT_KEYS, F.col("session").alias("started_at"), DELETED)
        .agg(
            F.expr("max(ended_at) as ended_at"),
            F.expr("sum(event_count) as event_count"),
            F.expr("sum(borrow_count) as borrow_count"),
            F.expr("bool_or(stored_start is null) as has_news"),
        )
        .filter(f"has_news or {DELETED}")
    )


def merge_sessions(
    table: KeyedTable, gap_seconds: int, batch_id: int, actions: DataFrame
) -> None:
    """Merge a micro-batch of actions into the session table.

    Sessions that ended more than ``gap_seconds`` before the batch's earliest action are not read. This filter is
    safe because a session's end time never decreases.
    """
    actions.persist()
    try:
        cutoff = actions.selectExpr(
            f"min(evt_block_time) - interval {gap_seconds} seconds"
        ).scalar()
        table.upsert(
            batch_id,
            compute_session_changes(
                table.read(F.col("ended_at") >= cutoff), actions, gap_seconds
            ),
        )
    finally:
        actions.unpersist()


def account_sessions(
    lending_events: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Sessionize actions per chain and account, splitting on inactivity over ``gap_seconds`` (default: 30 minutes)."""
    table = KeyedTable(
        lending_events.sparkSession,
        get_table_path(folder),
        SCHEMA,
        [*ACCOUNT_KEYS, "started_at"],
    )
    actions = normalize_actions(lending_events).filter("account is not null")
    merge = partial(merge_sessions, table, gap_seconds)
    return create_merge_job(
        actions.select(*ACCOUNT_KEYS, "evt_block_time", "action"), folder, table, merge
    )
