"""Predict which borrowers will be liquidated in the next 30 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.models.classifier import (
    WITHIN_HORIZON,
    expand_by_observation_date,
    latest_evaluation_cutoff,
    train_and_score,
    get_observation_dates,
)
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import POSITION_KEYS, normalize_actions
from lendmill.sources.tables import SourceFolder
from lendmill.workspace import make_scratch_path

FEATURES = [
    "borrows",
    "repays",
    "recent_borrows",
    "recent_events",
    "open_loans",
    "idle_days",
    "past_liquidations",
    "recent_liquidations",
]


def build_borrower_features(
    lending_events: DataFrame,
    liquidations: DataFrame,
    cutoff: date,
    label_days: Sequence[int] | None = None,
) -> DataFrame:
    """Build features and the liquidation ``label`` for accounts that had borrowed before each observation date."""
    borrower_keys = ["chain", "account", "vantage"]
    observation_dates = get_observation_dates(lending_events, cutoff, label_days)
    daily = (
        normalize_actions(lending_events)
        .filter("account is not null")
        .groupBy(*POSITION_KEYS, "day")
        .agg(
            F.expr("count(*) as events"),
            F.expr("count_if(action = 'borrow') as borrows"),
            F.expr("count_if(action = 'repay') as repays"),
            F.expr("max(if(debt > 0, evt_block_time, null)) as owed_at"),
            F.expr("max(if(debt <= 0, evt_block_time, null)) as cleared_at"),
        )
    )
    by_market = (
        expand_by_observation_date(daily, observation_dates)
        .filter("age > 0")
        .groupBy(*POSITION_KEYS, "vantage")
        .agg(
            F.expr("sum(borrows) as borrows"),
            F.expr("sum(repays) as repays"),
            F.expr("sum(if(age <= 30, borrows, 0)) as recent_borrows"),
            F.expr("sum(if(age <= 30, events, 0)) as recent_events"),
            F.expr(
                "int(coalesce(max(owed_at) > max(cleared_at), max(owed_at) is not null)) as open_loans"
            ),
            F.expr("min(age) as idle_days"),
        )
    )
    sum_columns = ["borrows", "repays", "recent_borrows", "recent_events", "open_loans"]
    lending_stats = by_market.groupBy(*borrower_keys).agg(
        *(F.expr(f"sum({name}) as {name}") for name in sum_columns),
        F.expr("min(idle_days) as idle_days"),
    )
    liquidation_stats = (
        expand_by_observation_date(
            liquidations.selectExpr(
                "chain", "borrower as account", "evt_block_date as day"
            ),
            observation_dates,
        )
        .groupBy(*borrower_keys)
        .agg(
            F.expr("count_if(age > 0) as past_liquidations"),
            F.expr("count_if(age between 1 and 30) as recent_liquidations"),
            F.expr(f"int(bool_or({WITHIN_HORIZON})) as label"),
        )
    )
    return (
        lending_stats.filter("borrows > 0")
        .join(liquidation_stats, borrower_keys, "left")
        .fillna(0)
    )


def liquidation_risk_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: date | None = None,
    label_days: Sequence[int] | None = None,
) -> DataFrame:
    """Return each borrower's liquidation ``risk`` for the 30 days from ``cutoff``, alongside the actual outcome.

    The model is saved to ``target_dir``. By default the 30 days end on the run date.
    It is trained on snapshots of all accounts ``label_days`` before the cutoff; see ``get_observation_dates``.
    """
    sources = SourceFolder(spark, source_dir)
    cutoff = cutoff or latest_evaluation_cutoff(settings.run_date)
    borrowers = build_borrower_features(
        sources["lending_events"], sources["liquidations"], cutoff, label_days
    )
    scored = train_and_score(
        borrowers,
        FEATURES,
        cutoff,
        target_dir or make_scratch_path(spark, "liquidation-risk"),
    )
    return scored.selectExpr(
        "chain", "account as borrower", "label as liquidated", "probability as risk"
    )
