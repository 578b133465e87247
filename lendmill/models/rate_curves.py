"""Model each market's borrow rate as a function of its utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.reports.rates import market_rates_and_utilization
from lendmill.sources.logs import MARKET_KEYS

MIN_DAYS = 10
MIN_UTILIZATION_SPREAD = 0.01


def fit_rate_curves(rates: DataFrame) -> DataFrame:
    """Fit ``borrow_apr`` on ``utilization`` by least squares, for markets with enough days and utilization range.

    RMSE is computed directly from the residuals, because the sum-of-squares formula loses precision on a close fit.
    """
    market_window = Window.partitionBy(*MARKET_KEYS)
    fitted = rates.filter(
        "borrow_apr is not null and utilization between 0 and 1"
    ).withColumns(
        {
            "base_rate": F.regr_intercept("borrow_apr", "utilization").over(
                market_window
            ),
            "slope": F.regr_slope("borrow_apr", "utilization").over(market_window),
        }
    )
    return (
        fitted.groupBy(*MARKET_KEYS, "base_rate", "slope")
        .agg(
            F.expr("count(*) as day_count"),
            F.expr("max(utilization) - min(utilization) as spread"),
            F.expr(
                "sqrt(avg(pow(borrow_apr - base_rate - slope * utilization, 2))) as rmse"
            ),
        )
        .filter(f"day_count >= {MIN_DAYS} and spread > {MIN_UTILIZATION_SPREAD}")
        .select(*MARKET_KEYS, "day_count", "base_rate", "slope", "rmse")
    )


def borrow_rate_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit each market's borrow rate as a linear function of its utilization."""
    return fit_rate_curves(market_rates_and_utilization(spark, source_dir))
