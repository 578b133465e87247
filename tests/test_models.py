"""Test ML model accuracy on the holdout period and check that holdout data never leaks into training."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lendmill.models.anomalies import unusual_account_days
from lendmill.models.churn import churn_model
from lendmill.models.classifier import get_observation_dates
from lendmill.models.forecast import market_activity_forecast, compute_baselines
from lendmill.models.liquidation_risk import liquidation_risk_model
from lendmill.models.segments import COUNT_FEATURES, account_segments
from lendmill.models.suggestions import next_market_suggestions
from lendmill.sql_twins import build_sql_query
from tests import rows
from tests.awkward import EdgeCaseTableGenerator
from tests.compare import run_sql, values
from tests.rows import at, make_event

APRIL = date(2025, 4, 1)
FORECAST_START = date(2025, 4, 17)


@pytest.fixture(scope="module")
def history_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def history(history_dir) -> pd.DataFrame:
    return run_sql(build_sql_query("normalized_events"), history_dir).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def test_liquidation_risk_model_outperforms_prior_liquidation_count_baseline(
    spark, history_dir, tmp_path
):
    predictions = liquidation_risk_model(
        spark, history_dir, str(tmp_path / "model")
    ).toPandas()
    liquidations = pq.read_table(f"{history_dir}/liquidations.parquet").to_pylist()
    prior_counts = Counter(
        (row["chain"], row["borrower"])
        for row in liquidations
        if row["evt_block_date"] < APRIL
    )
    baseline = pd.Series(
        [prior_counts[key] for key in zip(predictions.chain, predictions.borrower)]
    )
    assert (
        compute_roc_auc(predictions.liquidated, predictions.risk)
        > compute_roc_auc(predictions.liquidated, baseline) + 0.1
    )
    assert (tmp_path / "model" / "metadata").is_dir()


def test_churn_model_matches_or_outperforms_idle_days_baseline(spark, history_dir):
    predictions = churn_model(spark, history_dir).toPandas()
    baseline_auc = compute_roc_auc(predictions.churned, predictions.idle_days)
    assert (
        compute_roc_auc(predictions.churned, predictions.churn_probability)
        >= baseline_auc
    )


def test_churn_model_uses_30_day_windows_before_and_after_cutoff(spark, source_dir):
    active_days = {
        "0xgone": [60],
        "0xedge": [61, 121],
        "0xback": [90, 120],
        "0xnew": [91],
        None: [90],
    }
    events = [
        make_event("repay", account, at(day_number, 0), None)
        for account, days in active_days.items()
        for day_number in days
    ]
    predictions_df = churn_model(spark, source_dir(lending_events=events))
    assert values(predictions_df, "account", "idle_days", "churned") == [
        ("0xback", 1, 0),
        ("0xedge", 30, 1),
    ]
    assert all(
        0 <= probability <= 1
        for (probability,) in values(predictions_df, "churn_probability")
    )


def test_observation_dates_span_long_history(spark):
    first_event_df = spark.createDataFrame([(at(-700),)], "evt_block_time timestamp")
    assert get_observation_dates(first_event_df, APRIL, [31, 30]) == [
        APRIL - timedelta(days) for days in (0, 30, 31)
    ]
    with pytest.raises(ValueError, match="not yet known"):
        get_observation_dates(first_event_df, APRIL, [29])
    offsets = [
        (APRIL - observation_date).days
        for observation_date in get_observation_dates(first_event_df, APRIL)
    ]
    assert offsets == [0, 30, 45, 60, 90, 120, 180, 240, 360, 480, 720]

    activity_rows = [
        ("bnb", "0xa", APRIL - timedelta(days=offset), 1) for offset in range(1, 701)
    ]
    activity_df = spark.createDataFrame(
        activity_rows, "chain string, contract_address string, day date, actual long"
    )
    observation_dates = values(
        compute_baselines(activity_df, APRIL).select("vantage").distinct(), "vantage"
    )
    assert observation_dates == [
        (APRIL - timedelta(weeks=weeks),) for weeks in reversed(range(100))
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, history_dir, history):
    predictions = market_activity_forecast(spark, history_dir).toPandas()
    tx_counts = Counter(
        history.groupby(["chain", "contract_address", "day"])
        .evt_tx_hash.nunique()
        .to_dict()
    )
    keys = list(zip(predictions.chain, predictions.contract_address, predictions.day))
    assert list(predictions.actual) == [tx_counts[key] for key in keys]
    baseline = [
        tx_counts[
            chain,
            market,
            FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7),
        ]
        for chain, market, day in keys
    ]
    assert ((predictions.forecast - predictions.actual) ** 2).mean() < (
        (baseline - predictions.actual) ** 2
    ).mean()


def test_suggestions_exclude_used_markets_and_outperform_popularity_baseline(
    spark, history_dir, history
):
    suggestions = next_market_suggestions(spark, history_dir).toPandas()
    first_use_dates = history.groupby(
        ["account", "chain", "contract_address"]
    ).day.min()
    train_keys, holdout_keys = (
        set(first_use_dates[mask].index)
        for mask in (first_use_dates < APRIL, first_use_dates >= APRIL)
    )
    accounts = {key[0] for key in train_keys}
    user_counts = Counter(key[1:] for key in train_keys)
    ranked_markets = sorted(
        user_counts, key=lambda market: (-user_counts[market], market)
    )
    baseline_keys = {
        key
        for account in accounts
        for key in [
            (account, *m) for m in ranked_markets if (account, *m) not in train_keys
        ][:3]
    }

    suggested_keys = set(
        zip(suggestions.account, suggestions.chain, suggestions.contract_address)
    )
    assert len(suggested_keys) == len(suggestions) == 3 * len(accounts)
    assert not suggested_keys & train_keys
    assert (
        suggestions.entered.sum()
        == len(suggested_keys & holdout_keys)
        > len(baseline_keys & holdout_keys)
    )


def test_suggestions_span_chains_and_are_limited_by_available_markets(
    spark, source_dir
):
    used_markets = {
        "0xann": [("bnb", "0xa"), ("bnb", "0xb")],
        "0xbob": [("bnb", "0xb")],
        "0xcy": [("base", "0xc")],
    }
    events = [
        make_event("mint", account, at(1), chain=c, contract_address=m)
        for account in used_markets
        for c, m in used_markets[account]
    ]
    suggestions_df = next_market_suggestions(spark, source_dir(lending_events=events))
    assert values(suggestions_df, "account", "place", "contract_address") == [
        ("0xann", 1, "0xc"),
        ("0xbob", 1, "0xa"),
        ("0xbob", 2, "0xc"),
        ("0xcy", 1, "0xb"),
        ("0xcy", 2, "0xa"),
    ]


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (liquidation_risk_model, APRIL, "liquidated"),
        (churn_model, APRIL, "churned"),
        (market_activity_forecast, FORECAST_START, "actual"),
        (next_market_suggestions, APRIL, "entered"),
    ],
)
def test_predictions_do_not_depend_on_holdout_rows_or_row_order(
    spark, source_dir, job, cutoff, outcome
):
    tables = EdgeCaseTableGenerator(3).tables()
    full_tables = {name: tables[name] for name in ("lending_events", "liquidations")}
    pre_cutoff_tables = {
        name: [row for row in reversed(table) if row["evt_block_date"] < cutoff]
        for name, table in full_tables.items()
    }
    full_df, pre_cutoff_df = (
        job(spark, source_dir(**inputs)).drop(outcome)
        for inputs in (full_tables, pre_cutoff_tables)
    )
    assert (
        values(full_df, *full_df.columns)
        == values(pre_cutoff_df, *pre_cutoff_df.columns)
        != []
    )


def test_segments_are_compact_and_assign_accounts_to_nearest_centroid(
    spark, sample_dir, tmp_path
):
    segments = account_segments(spark, sample_dir, str(tmp_path / "centres")).toPandas()
    features = np.log1p(segments[list(COUNT_FEATURES)])

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(segments.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert sorted(set(segments.segment)) == list(range(6))
    assert (nearest_centroid == segments.segment).mean() >= 0.98
    activity_quantiles = pd.qcut(
        segments[["supplies", "redeems", "borrows", "repays"]]
        .sum(axis=1)
        .rank(method="first"),
        6,
        labels=False,
    )
    assert compute_inertia(segments.segment) < compute_inertia(activity_quantiles)
    saved_centroids = (
        pq.read_table(tmp_path / "centres").to_pandas().sort_values("segment")
    )
    assert saved_centroids[list(COUNT_FEATURES)].to_numpy() == pytest.approx(
        centroids, abs=1e-3
    )


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, request):
    expected = values(account_segments(spark, sample_dir), "account", "segment")
    request.getfixturevalue("as_on_a_cluster")
    assert values(account_segments(spark, sample_dir), "account", "segment") == expected


def test_injected_anomalies_get_highest_scores(spark, source_dir):
    rng = random.Random(10)
    normal_activity = [
        (f"0x{rng.randrange(150)}", at(rng.randint(1, 30))) for _ in range(900)
    ]
    events = [
        make_event(
            rng.choice(["mint", "redeem", "borrow", "repay"]),
            *activity,
            rng.randint(100, 300),
        )
        for activity in normal_activity
    ]
    transfers = [
        rows.transfer(account, "0x0", time, rng.uniform(1, 3))
        for account, time in normal_activity[:30]
    ]
    events += [make_event("borrow", "0xlooper", at(7), 200) for _ in range(40)] + [
        make_event("mint", "0xwhale", at(8), 10**30)
    ]
    events += [rows.make_redelivery(events[0], hours) for hours in range(1, 60)]
    events += [make_event("mint", None, at(1)), make_event("mint", "0x1", at(1), None)]
    transfers += [rows.transfer("0xmailer", f"0x{i}", at(9)) for i in range(100)]

    scored_df = unusual_account_days(
        spark,
        source_dir(
            markets=[rows.make_market()],
            lending_events=events,
            token_transfers=transfers,
        ),
    )
    top_anomalies = {
        row.account: row for row in scored_df.orderBy("score", ascending=False).take(3)
    }
    assert set(top_anomalies) == {"0xlooper", "0xwhale", "0xmailer"}
    assert all(row.flagged for row in top_anomalies.values())
    assert (
        top_anomalies["0xlooper"].main_measure,
        top_anomalies["0xwhale"].main_measure,
    ) == ("borrows", "largest_size")
    assert scored_df.where("flagged").count() <= 0.011 * scored_df.count()
