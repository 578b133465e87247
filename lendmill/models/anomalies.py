"""Anomaly detection on daily account activity.

The baseline is the mean and covariance of a few measures over all account-days. Each day is scored by its Mahalanobis
distance from the baseline, which detects unusual combinations of ordinary values as well as single extreme values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import broadcast_if_small, union_all
from lendmill.sources.logs import (
    MARKET_KEYS,
    POSITION_KEYS,
    is_holder,
    lending_logs,
    deduplicate_receipt_transfers,
    transfer_legs,
)
from lendmill.sources.tables import SourceFolder
from lendmill.workspace import materialize

MEASURES = {
    "supplies": "count_if(action = 'supply')",
    "redeems": "count_if(action = 'redeem')",
    "borrows": "count_if(action = 'borrow')",
    "repays": "count_if(action = 'repay')",
    "transfers_sent": "count_if(action = 'send')",
    "transfers_received": "count_if(action = 'receive')",
    "counterparties": "count(distinct counterparty)",
    "largest_size": "round(greatest(max(relative_size), 0), 6)",
}

FLAGGED_SHARE = 0.01

# Added to every variance so that a near-constant measure cannot make the distance infinite.
_VARIANCE_FLOOR = 0.01

# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_size_baselines(actions: DataFrame) -> DataFrame:
    """Compute ``usual_size`` and ``size_spread`` per market and action from quartiles, which are robust to outliers.

    Sizes are on a log scale, so rounding leaves few distinct values for the exact percentile to track.
    """
    quartiles = actions.groupBy(*MARKET_KEYS, "action").agg(
        F.expr("percentile(round(size, 1), array(0.25, 0.5, 0.75)) as q")
    )
    spread_expr = (
        f"sqrt(pow((q[2] - q[0]) / {_STANDARD_NORMAL_IQR}, 2) + {_VARIANCE_FLOOR})"
    )
    return quartiles.selectExpr(
        *MARKET_KEYS, "action", "q[1] as usual_size", f"{spread_expr} as size_spread"
    )


def compute_daily_account_measures(
    lending_events: DataFrame, transfers: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate deduplicated logs into measures per account and active day, across all chains.

    Only transfers between holders count, since the others mirror deposits and withdrawals. ``largest_size`` is the
    day's highest robust z-score of log amount, relative to the baseline for the same market and action.
    """
    lending = lending_logs(lending_events).filter("account is not null")
    legs = transfer_legs(deduplicate_receipt_transfers(transfers, markets)).withColumns(
        {
            "account": F.col("holder"),
            "action": F.expr("if(sign > 0, 'receive', 'send')"),
            "counterparty": F.expr("if(sign > 0, from_address, to_address)"),
            "day": to_utc_date("block_time"),
        }
    )
    common_columns = [
        *POSITION_KEYS,
        "day",
        "action",
        "if(amount > 0, ln(amount), null) as size",
    ]
    peer_legs = legs.filter(is_holder("counterparty")).selectExpr(
        *common_columns, "counterparty"
    )
    actions = materialize(union_all([lending.selectExpr(*common_columns), peer_legs]))
    return (
        actions.join(
            broadcast_if_small(materialize(compute_size_baselines(actions))),
            [*MARKET_KEYS, "action"],
            "left",
        )
        .withColumn("relative_size", F.expr("(size - usual_size) / size_spread"))
        .groupBy("account", "day")
        .agg(
            *(F.expr(f"{aggregate} as {name}") for name, aggregate in MEASURES.items())
        )
    )


@dataclass(frozen=True)
class BehaviourBaseline:
    """The mean and precision (inverse covariance) matrix of ``ln(1 + measure)`` over account-days."""

    mean: list[float]
    precision: list[list[float]]

    @classmethod
    def learn(cls, account_days: DataFrame) -> BehaviourBaseline:
        log_exprs = [f"log1p({name})" for name in MEASURES]
        moments = [f"avg({a})" for a in log_exprs] + [
            f"avg({a} * {b})" for a in log_exprs for b in log_exprs
        ]
        values = np.nan_to_num(
            np.array(account_days.selectExpr(*moments).first(), dtype=float)
        )
        mean = values[: len(log_exprs)]
        second_moments = values[len(log_exprs) :].reshape(
            len(log_exprs), len(log_exprs)
        )
        covariance = (
            second_moments
            - np.outer(mean, mean)
            + _VARIANCE_FLOOR * np.eye(len(log_exprs))
        )
        return cls(mean.tolist(), np.linalg.inv(covariance).tolist())

    def score(self, account_days: DataFrame) -> DataFrame:
        """Add each account-day's anomaly ``score`` and ``main_measure``, the measure that contributes most to it."""
        deviations = F.array(
            *(F.log1p(name) - mean for name, mean in zip(MEASURES, self.mean))
        )
        terms = [
            f"deviation[{i}] * ({' + '.join(f'deviation[{j}] * {weight!r}D' for j, weight in enumerate(weights))})"
            for i, weights in enumerate(self.precision)
        ]
        named_terms = ", ".join(
            f"struct({term} as part, '{name}' as name)"
            for term, name in zip(terms, MEASURES)
        )
        return account_days.withColumn("deviation", deviations).selectExpr(
            *account_days.columns,
            f"round(sqrt(greatest({' + '.join(terms)}, 0)), 6) as score",
            f"greatest({named_terms}).name as main_measure",
        )


def unusual_account_days(
    spark: SparkSession, source_dir: str, flagged_share: float = FLAGGED_SHARE
) -> DataFrame:
    """Compute an anomaly score for every active account-day and flag the highest scores for review."""
    sources = SourceFolder(spark, source_dir)
    account_days = materialize(
        compute_daily_account_measures(
            sources["lending_events"], sources["token_transfers"], sources["markets"]
        )
    )
    scored = BehaviourBaseline.learn(account_days).score(account_days)
    threshold = scored.selectExpr(
        f"percentile_disc({1 - flagged_share}) within group (order by round(score, 2))"
    )
    return scored.withColumn(
        "flagged", F.round("score", 2) > F.lit(threshold.first()[0])
    )
