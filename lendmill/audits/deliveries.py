"""Log ingestion audits: duplicate deliveries, overlapping sources and late arrivals that miss the refresh window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import union_all
from lendmill.plans.backfill import REFRESH_DAYS
from lendmill.sources.logs import MARKET_KEYS
from lendmill.sources.tables import SourceFolder


def summarize_source_overlaps(
    lending_events: DataFrame, accruals: DataFrame
) -> DataFrame:
    """Count rows, distinct logs, multi-source logs and redelivered rows per market and log ``kind``."""
    common_columns = [*MARKET_KEYS, "source_table", "evt_block_time", "evt_index"]
    raw_logs = union_all(
        [
            lending_events.selectExpr(
                *common_columns, "evt_name as kind", "evt_tx_hash"
            ),
            accruals.selectExpr(
                *common_columns, "'accrual' as kind", "evt_block_number"
            ),
        ]
    ).withColumn("day", to_utc_date("evt_block_time"))
    log_stats = raw_logs.groupBy(
        *MARKET_KEYS, "kind", "evt_tx_hash", "evt_block_number", "evt_index"
    ).agg(
        F.expr("count(*) as copies"),
        F.expr("count(distinct source_table) as sources"),
        F.expr("min(day) as first_day"),
        F.expr("max(day) as last_day"),
    )
    return log_stats.groupBy(*MARKET_KEYS, "kind").agg(
        F.expr("sum(copies) as row_count"),
        F.expr("count(*) as logs"),
        F.expr("count_if(sources > 1) as multi_source_logs"),
        F.expr("sum(copies - sources) as redelivered_rows"),
        F.expr("min(if(sources > 1, first_day, null)) as first_overlap_day"),
        F.expr("max(if(sources > 1, last_day, null)) as last_overlap_day"),
    )


def source_overlap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find markets with multi-source or redelivered logs, which are double-counted when published."""
    sources = SourceFolder(spark, source_dir)
    return summarize_source_overlaps(sources["lending_events"], sources["accruals"])


def late_arrival_audit(
    spark: SparkSession, source_dir: str, refresh_days: int = REFRESH_DAYS
) -> DataFrame:
    """Count late-arriving rows and rows that miss the refresh window, per log table, chain and day.

    A row is late if it was ingested after its event date. A day with ``missed_rows`` needs a backfill.
    """
    sources = SourceFolder(spark, source_dir)
    event_days = {
        "lending_events": to_utc_date("evt_block_time"),
        "token_transfers": to_utc_date("block_time"),
        "accruals": to_utc_date("evt_block_time"),
        "rate_calls": F.col("call_block_date"),
    }
    arrival_day = to_utc_date("ingested_at")
    ingestion_lags = union_all(
        sources[name].select(
            F.lit(name).alias("table_name"),
            "chain",
            day.alias("day"),
            F.datediff(arrival_day, day).alias("lag_days"),
        )
        for name, day in event_days.items()
    )
    return ingestion_lags.groupBy("table_name", "chain", "day").agg(
        F.expr("count(*) as row_count"),
        F.expr("count_if(lag_days > 0) as late_rows"),
        F.expr(f"count_if(lag_days > {refresh_days}) as missed_rows"),
        F.expr("max(lag_days) as max_lag_days"),
    )
