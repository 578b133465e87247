"""A table of lending logs, deduplicated across redeliveries and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.sinks.keyed_table import KeyedTable
from lendmill.sources.logs import LENDING_LOG_KEYS, normalize_actions
from lendmill.sources.schemas import LONG, RAW_DECIMAL, TEXT, TIMESTAMP, columns

SCHEMA = columns(
    chain=TEXT,
    evt_tx_hash=TEXT,
    evt_index=LONG,
    source_table=TEXT,
    evt_name=TEXT,
    contract_address=TEXT,
    evt_block_time=TIMESTAMP,
    account=TEXT,
    amount=RAW_DECIMAL,
    first_ingested_at=TIMESTAMP,
    last_ingested_at=TIMESTAMP,
    deliveries=LONG,
)

_VALUE_COLUMNS = [
    "source_table",
    "evt_name",
    "contract_address",
    "evt_block_time",
    "account",
    "amount",
]


def log_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, SCHEMA, LENDING_LOG_KEYS)


def upsert_logs(table: KeyedTable, batch_id: int, lending_events: DataFrame) -> None:
    """Upsert a batch of lending logs. Replaying an already applied batch is a no-op.

    Each log keeps the values of its most recently ingested record, with ties broken by the lowest ``source_table``,
    and a count of all its deliveries. The result is independent of batch boundaries.
    """
    if table.has_batch(batch_id):
        return
    incoming = normalize_actions(lending_events).selectExpr(
        *LENDING_LOG_KEYS,
        *_VALUE_COLUMNS,
        "ingested_at as first_ingested_at",
        "ingested_at as last_ingested_at",
        "1L as deliveries",
    )
    existing = table.read().join(
        incoming.select(*LENDING_LOG_KEYS).distinct(), LENDING_LOG_KEYS, "left_semi"
    )
    merged = (
        existing.unionByName(incoming)
        .groupBy(*LENDING_LOG_KEYS)
        .agg(
            F.min_by(
                F.struct(*_VALUE_COLUMNS),
                F.expr("struct(-unix_micros(last_ingested_at), source_table)"),
            ).alias("latest"),
            F.expr("min(first_ingested_at) as first_ingested_at"),
            F.expr("max(last_ingested_at) as last_ingested_at"),
            F.expr("sum(deliveries) as deliveries"),
        )
    )
    table.upsert(batch_id, merged.selectExpr("*", "latest.*"))
