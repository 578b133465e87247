"""Churn prediction: which recently active accounts will be inactive for the next 30 days."""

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
from lendmill.sources.logs import normalize_actions
from lendmill.sources.tables import read_source
from lendmill.workspace import make_scratch_path

RECENT_DAYS = 30

# Aggregates over an account's active days. Each uses only days before the observation date (age > 0).
FEATURES = {
    "idle_days": "min(if(age > 0, age, null))",
    "tenure_days": "max(if(age > 0, age, null))",
    "active_days": "count_if(age > 0)",
    "recent_days": f"count_if(age between 1 and {RECENT_DAYS})",
    "last_week_days": "count_if(age between 1 and 7)",
    "recent_events": f"sum(if(age between 1 and {RECENT_DAYS}, events, 0))",
}


def build_account_features(
    lending_events: DataFrame, cutoff: date, label_days: Sequence[int] | None = None
) -> DataFrame:
    """Build features and the churn ``label`` for accounts recently active as of each observation date."""
    daily = (
        normalize_actions(lending_events)
        .filter("account is not null")
        .groupBy("account", "day")
        .agg(F.expr("count(*) as events"))
    )
    return (
        expand_by_observation_date(
            daily, get_observation_dates(lending_events, cutoff, label_days)
        )
        .groupBy("account", "vantage")
        .agg(
            *(F.expr(f"{aggregate} as {name}") for name, aggregate in FEATURES.items()),
            F.expr(f"int(not bool_or({WITHIN_HORIZON})) as label"),
        )
        .filter(f"idle_days <= {RECENT_DAYS}")
    )


def churn_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: date | None = None,
    label_days: Sequence[int] | None = None,
) -> DataFrame:
    """Return each recently active account's 30-day churn probability, alongside the actual outcome.

    The model is saved to ``target_dir``. By default the 30 days from ``cutoff`` end on the run date.
    It is trained on snapshots of all accounts ``label_days`` before the cutoff; see ``get_observation_dates``.
    """
    cutoff = cutoff or latest_evaluation_cutoff(settings.run_date)
    accounts = build_account_features(
        read_source(spark, source_dir, "lending_events"), cutoff, label_days
    )
    scored = train_and_score(
        accounts,
        list(FEATURES),
        cutoff,
        target_dir or make_scratch_path(spark, "churn"),
    )
    return scored.selectExpr(
        "account", "idle_days", "label as churned", "probability as churn_probability"
    )
