"""Liquidations reconstructed from raw logs: a liquidator repays a borrower's debt and seizes their receipt tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.plans.tables import MARKET_INFO, ReportInputs, Warehouse
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import (
    MARKET_KEYS,
    lending_logs,
    deduplicate_receipt_transfers,
)
from lendmill.workspace import materialize

LIQUIDATION_KEYS = ["chain", "tx_hash", "borrower", "liquidator"]
DETAIL_COLUMNS = [
    "liquidated_at",
    "debt_market",
    "collateral_market",
    "repaid_usd",
    "seized_usd",
    "in_feed",
]


def _null_propagating_sum(expression: str) -> Column:
    """Sum ``expression``, returning null if any value is null so a partial sum is not mistaken for the total."""
    return F.expr(f"if(count({expression}) = count(*), sum({expression}), null)")


def rebuild_liquidations(
    lending_logs: DataFrame,
    transfer_logs: DataFrame,
    market_info: DataFrame,
    liquidation_feed: DataFrame,
) -> DataFrame:
    """Compute the debt repaid and collateral seized per transaction, borrower and liquidator, at that day's prices.

    A third-party repayment that seizes no collateral is excluded unless it is ``in_feed``, meaning the upstream feed
    has a liquidation for the same borrower, market and day.
    """
    daily_market_info = materialize(
        market_info.groupBy(
            F.col("blockchain").alias("chain"),
            F.col("vtoken_address").alias("contract_address"),
            "day",
        ).agg(
            *(
                F.max(name).alias(name)
                for name in ("underlying_token_decimals", "exchange_rate", "price")
            )
        )
    )
    repayments = (
        lending_logs.filter("action = 'repay' and amount > 0 and borrower != payer")
        .withColumnsRenamed({"evt_tx_hash": "tx_hash", "payer": "liquidator"})
        .join(daily_market_info, [*MARKET_KEYS, "day"], "left")
        .groupBy(*LIQUIDATION_KEYS)
        .agg(
            F.expr("min_by(evt_block_time, evt_index) as liquidated_at"),
            F.expr("min_by(contract_address, evt_index) as debt_market"),
            _null_propagating_sum(
                "double(amount) / power(10, underlying_token_decimals) * price"
            ).alias("repaid_usd"),
        )
    )
    seizures = (
        transfer_logs.withColumnsRenamed(
            {"from_address": "borrower", "to_address": "liquidator"}
        )
        .withColumn("day", to_utc_date("block_time"))
        .join(daily_market_info, [*MARKET_KEYS, "day"], "left")
        .groupBy(*LIQUIDATION_KEYS)
        .agg(
            F.expr("min_by(contract_address, evt_index) as collateral_market"),
            _null_propagating_sum("amount * exchange_rate * price").alias("seized_usd"),
        )
    )
    known_liquidations = liquidation_feed.selectExpr(
        "chain", "borrower", "vtoken_address as debt_market", "evt_block_date as day"
    ).distinct()
    return (
        repayments.join(seizures, LIQUIDATION_KEYS, "left")
        .withColumn("day", to_utc_date("liquidated_at"))
        .join(
            materialize(known_liquidations).withColumn("in_feed", F.lit(True)),
            known_liquidations.columns,
            "left",
        )
        .fillna(False, "in_feed")
        .filter("collateral_market is not null or in_feed")
        .select(*LIQUIDATION_KEYS, *DETAIL_COLUMNS)
    )


def liquidations_from_logs(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild liquidations with the fields the upstream feed lacks: transaction, liquidator and seized collateral."""
    inputs = ReportInputs(spark, source_dir, settings, warehouse)
    sources = inputs.sources
    transfer_logs = deduplicate_receipt_transfers(
        sources["token_transfers"], sources["markets"]
    )
    return rebuild_liquidations(
        lending_logs(sources["lending_events"]),
        transfer_logs,
        inputs.rows(MARKET_INFO),
        sources["liquidations"],
    )
