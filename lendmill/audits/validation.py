"""Validate decoded events for the ledger and quarantine invalid rows for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.sources.logs import MARKET_KEYS, with_market_join_keys, normalize_actions
from lendmill.sources.tables import SourceFolder
from lendmill.workspace import make_scratch_path

VALID = "valid"

# Rules are evaluated in order; the first matching condition sets the event's verdict.
VALIDATION_RULES = {
    "unknown_kind": "action is null",
    "unlisted_market": "listings is null",
    "before_deployment": "day < deployed_on",
    "missing_account": "account is null",
    "missing_value": "amount is null or coalesce(tokens, debt) is null",
    "not_positive": "amount <= 0",
}


def with_validation_result(lending_events: DataFrame, markets: DataFrame) -> DataFrame:
    """Add a ``verdict`` column containing ``valid`` or the name of the first rule the event violates."""
    registry = (
        with_market_join_keys(markets)
        .groupBy(*MARKET_KEYS)
        .agg(
            F.expr("count(*) as listings"),
            F.expr("min(deployment_date) as deployed_on"),
        )
    )
    when_clauses = " ".join(
        f"when {condition} then '{rule_name}'"
        for rule_name, condition in VALIDATION_RULES.items()
    )
    return (
        normalize_actions(lending_events)
        .join(registry, MARKET_KEYS, "left")
        .selectExpr(
            *lending_events.columns,
            f"case {when_clauses} else '{VALID}' end as verdict",
        )
    )


def validate_lending_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate events against the market registry and their event type, and count them by source, type and verdict.

    Valid rows are written unchanged to ``<target_dir>/valid``; invalid rows go to ``quarantine`` with their verdict.
    """
    sources = SourceFolder(spark, source_dir)
    validated = with_validation_result(sources["lending_events"], sources["markets"])
    output_dir = target_dir or make_scratch_path(spark, "validation")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    is_valid = F.col("verdict") == VALID
    valid_events = write_and_reload("valid", validated.filter(is_valid).drop("verdict"))
    quarantined_events = write_and_reload("quarantine", validated.filter(~is_valid))
    return (
        quarantined_events.unionByName(valid_events.withColumn("verdict", F.lit(VALID)))
        .withColumn("day", to_utc_date("evt_block_time"))
        .groupBy("source_table", "evt_name", "verdict")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("min(day) as first_day"),
            F.expr("max(day) as last_day"),
        )
    )
