"""Recommend the markets an account is most likely to enter next.

Accounts mostly stay on one chain. The model therefore ranks markets by popularity among accounts with the same
home chain, and falls back to a global ranking when those candidates are exhausted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.models.classifier import latest_evaluation_cutoff
from lendmill.operators.relational import top_n_per_key
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import MARKET_KEYS, POSITION_KEYS, normalize_actions
from lendmill.sources.tables import read_source
from lendmill.workspace import materialize, make_scratch_path

NUM_SUGGESTIONS = 3

RANKING_KEYS = ["is_fallback", "peers"]
_STACK_RANKINGS_EXPR = (
    "stack(2, false, home_chain, true, 'everyone') as (is_fallback, peers)"
)


def market_usage(lending_events: DataFrame) -> DataFrame:
    """Return the ``first_day`` on which each account used each market."""
    events = normalize_actions(lending_events).filter("account is not null")
    return events.groupBy(*POSITION_KEYS).agg(F.expr("min(day) as first_day"))


def account_profiles(usage: DataFrame) -> DataFrame:
    """Return each account's ``markets_used`` count and ``home_chain``, the chain where it uses the most markets."""
    by_chain = usage.groupBy("account", "chain").agg(F.expr("count(*) as markets"))
    return by_chain.groupBy("account").agg(
        F.expr("min_by(chain, struct(-markets, chain)) as home_chain"),
        F.expr("int(sum(markets)) as markets_used"),
    )


def fit_rankings(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fit the popularity model: each market's ``users`` count and ``rank``, per home chain and globally."""
    counts = (
        usage.join(profiles, "account")
        .selectExpr(*MARKET_KEYS, _STACK_RANKINGS_EXPR)
        .groupBy(*RANKING_KEYS, *MARKET_KEYS)
        .agg(F.expr("count(*) as users"))
    )
    popularity_window = Window.partitionBy(*RANKING_KEYS).orderBy(
        F.desc("users"), *MARKET_KEYS
    )
    return counts.withColumn("rank", F.row_number().over(popularity_window))


def suggest_markets(
    rankings: DataFrame,
    usage: DataFrame,
    profiles: DataFrame,
    top_n: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return each account's top-ranked unused markets, numbered by ``place``.

    These must lie within a ranking's first ``markets_used + top_n`` entries, so only those are joined.
    """
    ranks_expr = f"explode(sequence(1, markets_used + {top_n})) as rank"
    candidates = (
        profiles.selectExpr("*", _STACK_RANKINGS_EXPR)
        .selectExpr("account", *RANKING_KEYS, ranks_expr)
        .join(rankings, [*RANKING_KEYS, "rank"])
        .join(usage, POSITION_KEYS, "left_anti")
        .groupBy("account", *MARKET_KEYS)
        .agg(F.expr("min(struct(is_fallback, rank)) as standing"))
    )
    return top_n_per_key(candidates, ["account"], ["standing"], top_n).drop("standing")


def next_market_suggestions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: date | None = None,
) -> DataFrame:
    """Suggest three new markets to each account seen before ``cutoff``, and flag those it later ``entered``.

    The model is saved as a table in ``target_dir``. By default the 30 days ending on the run date are held out.
    """
    cutoff = cutoff or latest_evaluation_cutoff(settings.run_date)
    model_dir = target_dir or make_scratch_path(spark, "market-rankings")
    usage = materialize(market_usage(read_source(spark, source_dir, "lending_events")))
    training_usage = usage.filter(F.col("first_day") < cutoff)
    profiles = materialize(account_profiles(training_usage))

    rankings = fit_rankings(training_usage, profiles)
    rankings.write.parquet(model_dir)
    suggestions = suggest_markets(
        spark.read.schema(rankings.schema).parquet(model_dir), training_usage, profiles
    )
    return suggestions.join(
        usage.filter(F.col("first_day") >= cutoff), POSITION_KEYS, "left"
    ).selectExpr("account", "place", *MARKET_KEYS, "first_day is not null as entered")
