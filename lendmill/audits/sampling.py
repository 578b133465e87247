"""Stratified sampling of lending logs for manual verification against a block explorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.relational import top_n_per_key
from lendmill.sources.logs import MARKET_KEYS, lending_logs
from lendmill.sources.tables import read_source

STRATUM_KEY = [*MARKET_KEYS, "evt_name"]


def stratified_sample(logs: DataFrame, per_stratum: int, salt: str) -> DataFrame:
    """Select the logs with the lowest ``ticket`` per market and event type, and add their sampling ``weight``.

    ``ticket`` is a salted hash of the transaction hash and event index, so the sample is reproducible.
    """
    sample_hash = F.sha2(F.concat_ws(":", F.lit(salt), "evt_tx_hash", "evt_index"), 256)
    sampled_logs = top_n_per_key(
        logs.withColumn("ticket", sample_hash), STRATUM_KEY, ["ticket"], per_stratum
    )
    stratum_sizes = logs.groupBy(*STRATUM_KEY).agg(F.expr("count(*) as stratum_logs"))
    weight_expr = f"stratum_logs / least(stratum_logs, {per_stratum}) as weight"
    return sampled_logs.join(stratum_sizes, STRATUM_KEY).selectExpr(
        "chain",
        "evt_tx_hash",
        "evt_index",
        "contract_address",
        "evt_name",
        "ticket",
        "stratum_logs",
        weight_expr,
    )


def ledger_audit_sample(
    spark: SparkSession, source_dir: str, per_stratum: int = 20, salt: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of lending logs, stratified by market and event type."""
    return stratified_sample(
        lending_logs(read_source(spark, source_dir, "lending_events")),
        per_stratum,
        salt,
    )
