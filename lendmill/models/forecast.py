"""A two-week forecast of each market's daily transactions.

The baseline is a market's weekly level, distributed by protocol-wide day-of-week seasonality. That level averages the
market's own last week with a pooled estimate (its four-week share times the protocol's last week), which is more stable
for small markets. A regression on the baseline's residuals in all weeks before the cutoff then provides a correction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.models.classifier import latest_evaluation_cutoff
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import MARKET_KEYS
from lendmill.sources.tables import read_source
from lendmill.workspace import materialize

FORECAST_DAYS = 14
LOOKBACK_DAYS = 28


def daily_activity(lending_events: DataFrame) -> DataFrame:
    """Count distinct transactions per market and active day, as ``actual``."""
    return lending_events.groupBy(
        *MARKET_KEYS, to_utc_date("evt_block_time").alias("day")
    ).agg(F.expr("count(distinct evt_tx_hash) as actual"))


def compute_baselines(activity: DataFrame, cutoff: date) -> DataFrame:
    """Compute each market's ``baseline`` forecast from the cutoff and from each earlier weekly origin (``vantage``).

    Forecast origins go back to the end of the first week of data. Daily rows are replicated only to the origins whose
    lookback window includes them, and to the cutoff.
    """
    first_day = activity.agg(F.min("day")).first()[0] or cutoff
    next_origin = f"date_add(day, pmod(datediff(date'{cutoff}', day) - 1, 7) + 1)"
    weekly_origins = ", ".join(
        f"date_add({next_origin}, {offset})" for offset in range(0, LOOKBACK_DAYS, 7)
    )
    origins = F.expr(f"array_distinct(array({weekly_origins}, date'{cutoff}'))")

    def sum_by_weekday(lookback_days: int) -> str:
        sums = (
            f"sum(if(age <= {lookback_days} and pmod(-age, 7) = {weekday}, actual, 0))"
            for weekday in range(7)
        )
        return f"array({', '.join(sums)})"

    market_weekdays = (
        activity.withColumn("vantage", F.explode(origins))
        .withColumn("age", F.expr("datediff(vantage, day)"))
        .filter(
            F.expr("age > 0")
            & F.col("vantage").between(
                min(first_day + timedelta(weeks=1), cutoff), cutoff
            )
        )
        .groupBy(*MARKET_KEYS, "vantage")
        .agg(
            F.expr(f"{sum_by_weekday(7)} as week"),
            F.expr(f"{sum_by_weekday(LOOKBACK_DAYS)} as lookback"),
        )
        .selectExpr("*", "explode(sequence(0, 6)) as weekday")
        .selectExpr(
            *MARKET_KEYS,
            "vantage",
            "weekday",
            "week[weekday] as last_week",
            "lookback[weekday] as lately",
        )
    )
    protocol_window = Window.partitionBy("vantage")
    market_window = Window.partitionBy("vantage", *MARKET_KEYS)
    weekday_window = Window.partitionBy("vantage", "weekday")
    last_week_sum = F.sum("last_week")
    lookback_sum = F.sum("lately")
    weekday_share = (lookback_sum.over(weekday_window) + 1) / (
        lookback_sum.over(protocol_window) + 7
    )
    market_share = F.zeroifnull(
        F.try_divide(
            lookback_sum.over(market_window), lookback_sum.over(protocol_window)
        )
    )
    levels = {
        "own": last_week_sum.over(market_window),
        "pooled": market_share * last_week_sum.over(protocol_window),
    }
    return (
        market_weekdays.repartition("vantage")
        .withColumns({name: level * weekday_share for name, level in levels.items()})
        .selectExpr(
            "*", f"explode(sequence(weekday, {FORECAST_DAYS - 1}, 7)) as days_ahead"
        )
        .selectExpr(
            "*",
            "date_add(vantage, days_ahead) as day",
            "(own + pooled) / 2 as baseline",
        )
    )


def forecast_activity(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` activity from the cutoff on, for each market seen before it."""
    activity = materialize(activity)
    correction_features = F.expr(
        "array(baseline * (days_ahead + 4) / 7, own - pooled, last_week - baseline)"
    )
    examples = materialize(
        compute_baselines(activity, cutoff)
        .join(activity, [*MARKET_KEYS, "day"], "left")
        .fillna(0, "actual")
    ).withColumns(
        {
            "features": array_to_vector(correction_features),
            "label": F.expr("actual - baseline"),
        }
    )

    # An all-zero dummy row changes no coefficient, but keeps the fit defined when there is no training data.
    dummy_row = activity.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.expr("array(0D, 0D, 0D)")).alias("features"),
        F.lit(0.0).alias("label"),
    )
    training_data = (
        examples.filter(F.col("day") < cutoff)
        .select("features", "label")
        .unionByName(dummy_row)
    )
    model = LinearRegression(fitIntercept=False, regParam=0.1, solver="normal").fit(
        training_data
    )
    return model.transform(examples.filter(F.col("vantage") == cutoff)).selectExpr(
        *MARKET_KEYS,
        "day",
        "actual",
        "round(greatest(baseline + prediction, 0), 6) as forecast",
    )


def market_activity_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast each market's daily transactions for two weeks from ``cutoff``, alongside the actual counts.

    By default the two weeks end on the run date.
    """
    activity = daily_activity(read_source(spark, source_dir, "lending_events"))
    return forecast_activity(
        activity, cutoff or latest_evaluation_cutoff(settings.run_date, FORECAST_DAYS)
    )
