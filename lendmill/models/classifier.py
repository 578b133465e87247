"""Predict account outcomes in the 30 days from a cutoff, using only data from before the cutoff.

Point-in-time features are computed as of the cutoff and of earlier *observation dates* (the ``vantage`` column).
The outcomes of those earlier dates are already known at the cutoff and provide the training labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.workspace import materialize

HORIZON_DAYS = 30

WITHIN_HORIZON = f"datediff(day, vantage) between 0 and {HORIZON_DAYS - 1}"


def latest_evaluation_cutoff(run_date: date, horizon_days: int = HORIZON_DAYS) -> date:
    """Return the latest cutoff whose full horizon is observed by ``run_date``, so that a model can be evaluated."""
    return run_date - timedelta(days=horizon_days - 1)


def get_observation_dates(
    lending_events: DataFrame, cutoff: date, label_days: Sequence[int] | None = None
) -> list[date]:
    """Return the cutoff and the dates ``label_days`` before it. Each offset must be at least one full horizon.

    The default offsets are 30, 45, 60, 90, 120, 180 and so on, back to the first event. Exponential spacing gives
    recent behaviour the most weight and keeps the cost manageable for a history of any length.
    """
    if label_days is not None:
        if any(offset < HORIZON_DAYS for offset in label_days):
            raise ValueError(
                f"Labels from under {HORIZON_DAYS} days before the cutoff are not yet known at it"
            )
        return [cutoff - timedelta(days=offset) for offset in sorted({0, *label_days})]
    first_day = (
        lending_events.agg(F.min(to_utc_date("evt_block_time"))).first()[0] or cutoff
    )
    dates, offset, next_offset = [cutoff], HORIZON_DAYS, HORIZON_DAYS * 3 // 2
    while offset < (cutoff - first_day).days:
        dates.append(cutoff - timedelta(days=offset))
        offset, next_offset = next_offset, 2 * offset
    return dates


def expand_by_observation_date(
    daily: DataFrame, observation_dates: Sequence[date]
) -> DataFrame:
    """Replicate daily rows for each observation date (``vantage``), adding their ``age`` in days on that date.

    Only rows with ``age >= 1`` are known as of the observation date.
    """
    date_array = F.array(*map(F.lit, observation_dates))
    return daily.withColumn("vantage", F.explode(date_array)).withColumn(
        "age", F.expr("datediff(vantage, day)")
    )


def _build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'log1p({expr})' for expr in feature_exprs)})")
    ).alias("features")


def train(examples: DataFrame, feature_columns: Sequence[str], model_dir: str) -> None:
    """Fit a logistic regression of ``label`` on the log-transformed ``feature_columns`` and save it.

    One low-weight dummy row per class keeps the fit defined when the training data is empty or has a single class.
    """
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) as label", "0.01D as weight"
    )
    training_data = examples.select(
        "label", F.lit(1.0).alias("weight"), _build_feature_vector(feature_columns)
    )
    training_data = training_data.unionByName(
        dummy_rows.select("*", _build_feature_vector(["0"] * len(feature_columns)))
    )
    LogisticRegression(regParam=0.01, weightCol="weight").fit(
        training_data
    ).write().save(model_dir)


def score(df: DataFrame, feature_columns: Sequence[str], model_dir: str) -> DataFrame:
    """Add the ``probability`` that the saved model predicts for each row.

    It is rounded to remove floating-point differences caused by task completion order during training.
    """
    scored = LogisticRegressionModel.load(model_dir).transform(
        df.select("*", _build_feature_vector(feature_columns))
    )
    return scored.select(
        *df.columns, F.round(vector_to_array("probability")[1], 8).alias("probability")
    )


def train_and_score(
    examples: DataFrame, feature_columns: Sequence[str], cutoff: date, model_dir: str
) -> DataFrame:
    """Train on observation dates before the cutoff, then score the rows at the cutoff with the saved model."""
    examples = materialize(examples)
    train(examples.filter(F.col("vantage") < cutoff), feature_columns, model_dir)
    return score(
        examples.filter(F.col("vantage") == cutoff), feature_columns, model_dir
    )
