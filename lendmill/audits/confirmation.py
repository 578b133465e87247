"""Backfill verification: count the ledger rows recovered or duplicated by adding a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.plans.ledger import ACTIONS_SCHEMA, union_ledger
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.tables import SourceFolder
from lendmill.workspace import make_scratch_path

ADDED_SOURCE = "bnb_delegate"


def compare_ledger_rows(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Compare two unpriced ledgers as multisets of rows, for each market and action in the new ledger.

    ``recovered_rows`` counts rows absent from the old ledger; ``doubled_rows`` counts extra copies of existing rows.
    """
    combined = old_ledger.selectExpr("*", "false as is_new").unionByName(
        new_ledger.selectExpr("*", "true as is_new")
    )
    row_counts = combined.groupBy(*ACTIONS_SCHEMA.names).agg(
        F.expr("count_if(not is_new) as old_copies"),
        F.expr("count_if(is_new) as new_copies"),
    )
    changed_day = F.when(
        F.expr("new_copies > old_copies"), to_utc_date("evt_block_time")
    )
    return (
        row_counts.groupBy("chain", "vtoken_address", "action")
        .agg(
            F.expr("sum(old_copies) as old_rows"),
            F.expr("sum(new_copies) as new_rows"),
            F.expr("sum(if(old_copies = 0, new_copies, 0)) as recovered_rows"),
            F.expr(
                "sum(if(old_copies > 0, greatest(new_copies - old_copies, 0), 0)) as doubled_rows"
            ),
            F.min(changed_day).alias("first_changed_day"),
            F.max(changed_day).alias("last_changed_day"),
        )
        .filter("new_rows > 0")
    )


def confirm_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    added_source: str = ADDED_SOURCE,
) -> DataFrame:
    """Write the ledger with and without ``added_source``, and compare the two stored tables."""
    sources = SourceFolder(spark, source_dir)
    output_dir = target_dir or make_scratch_path(spark, "confirmation")

    def materialize_ledger(name: str, lending_events: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}"
        union_ledger(
            lending_events, sources["token_transfers"], sources["markets"], settings
        ).write.parquet(path)
        return spark.read.schema(ACTIONS_SCHEMA).parquet(path)

    events = sources["lending_events"]
    old_ledger = materialize_ledger(
        "old", events.filter(F.col("source_table") != added_source)
    )
    return compare_ledger_rows(old_ledger, materialize_ledger("new", events))
