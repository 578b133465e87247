"""Reports on top of the ``daily_market_stats`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.operators.ordered import range_partition_and_sort, running_sum
from lendmill.plans.market_info import PUBLISHED_MARKET_KEYS
from lendmill.plans.tables import MARKET_STATS, ReportInputs, Warehouse
from lendmill.settings import DEFAULTS, Settings

REVENUE_COLUMNS = ["reserve_revenue", "liquidation_revenue"]


def average_daily_duplicates(
    stats: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Average duplicate rows per market and day to avoid double counting in totals."""
    return stats.groupBy(*keys, "day").agg(
        *(F.expr(f"avg({metric}) as {metric}") for metric in metrics)
    )


def order_market_report(stats: DataFrame) -> DataFrame:
    """Number and sort the rows by chain, day descending, then supply descending, with nulls last throughout."""
    sort_order = [
        F.asc_nulls_last("blockchain"),
        F.desc_nulls_last("day"),
        F.desc_nulls_last("usd_supply"),
        F.asc_nulls_last("vtoken_address"),
        F.desc_nulls_last("usd_borrows"),
    ]
    output_columns = [
        "blockchain",
        "day",
        "vtoken_address",
        "usd_supply",
        "usd_borrows",
    ]
    numbered = (
        range_partition_and_sort(stats.select(*output_columns), [], sort_order)
        .scan(report_row=running_sum("1L"))
        .rows
    )
    return numbered.select("report_row", *output_columns).orderBy("report_row")


def ordered_market_report(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """List the market statistics sorted by chain, day descending, then supply descending."""
    return order_market_report(
        ReportInputs(spark, source_dir, settings, warehouse).rows(MARKET_STATS)
    )


def daily_totals(stats: DataFrame) -> DataFrame:
    """Aggregate daily totals at three levels of ``grain``: pool, chain and protocol."""
    metrics = ["usd_supply", "usd_borrows", *REVENUE_COLUMNS]
    grouping_sets = [["day", "blockchain", "pool"], ["day", "blockchain"], ["day"]]
    grain = "case when grouping(blockchain) = 1 then 'protocol' when grouping(pool) = 1 then 'chain' else 'pool' end"
    return (
        average_daily_duplicates(stats, [*PUBLISHED_MARKET_KEYS, "pool"], metrics)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(f"{grain} as grain"),
            F.expr("count(*) as market_count"),
            F.expr("count_if(usd_supply is null) as unvalued_markets"),
            *(F.expr(f"zeroifnull(sum({metric})) as {metric}") for metric in metrics),
        )
        .select(
            "day",
            "grain",
            "blockchain",
            "pool",
            "market_count",
            "unvalued_markets",
            *metrics,
        )
    )


def protocol_daily_totals(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report daily supply, borrow and revenue totals by pool, by chain and for the whole protocol."""
    return daily_totals(
        ReportInputs(spark, source_dir, settings, warehouse).rows(MARKET_STATS)
    )


def revenue_by_month(stats: DataFrame) -> DataFrame:
    """Compute each market's monthly revenue, its share of the month's total and its prior calendar month's revenue."""
    monthly_revenue = (
        average_daily_duplicates(stats, PUBLISHED_MARKET_KEYS, REVENUE_COLUMNS)
        .groupBy(*PUBLISHED_MARKET_KEYS, F.trunc("day", "month").alias("month_start"))
        .agg(
            *(
                F.expr(f"sum({revenue_col}) as {revenue_col}")
                for revenue_col in REVENUE_COLUMNS
            )
        )
        .withColumn("total_revenue", F.expr("reserve_revenue + liquidation_revenue"))
    )
    month_number = F.expr("year(month_start) * 12 + month(month_start)")
    previous_month_window = (
        Window.partitionBy(*PUBLISHED_MARKET_KEYS)
        .orderBy(month_number)
        .rangeBetween(-1, -1)
    )
    revenue_sum = F.sum("total_revenue")
    return monthly_revenue.withColumns(
        {
            "revenue_share": F.try_divide(
                "total_revenue", revenue_sum.over(Window.partitionBy("month_start"))
            ),
            "previous_total": revenue_sum.over(previous_month_window),
        }
    )


def monthly_revenue_statement(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report each market's monthly revenue, its share of protocol revenue and its previous month's total."""
    return revenue_by_month(
        ReportInputs(spark, source_dir, settings, warehouse).rows(MARKET_STATS)
    )
