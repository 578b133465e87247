"""Price feed audits: join fan-out, missing prices and outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendmill.functions.time import SECONDS_PER_DAY, date_range, time_slot, to_utc_date
from lendmill.operators.temporal import window_by_day
from lendmill.plans.ledger import union_ledger
from lendmill.plans.market_info import PUBLISHED_MARKET_KEYS, with_published_keys
from lendmill.plans.market_stats import daily_interest
from lendmill.plans.prices import lending_markets, priced_days
from lendmill.plans.tables import MARKET_INFO, ReportInputs, Warehouse
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import MARKET_KEYS, TOKEN_KEYS, usable_quotes
from lendmill.sources.tables import SourceFolder, read_source

BASELINE_QUOTES = 15
SPIKE_FACTOR = 5
DIVERGENCE_FACTOR = 2


def find_duplicate_market_days(market_info: DataFrame, actions: DataFrame) -> DataFrame:
    """Return duplicate (address, day) keys in the market table and the ``surplus_rows`` they add to the ledger."""
    join_keys = ["vtoken_address", "day"]
    duplicates = (
        market_info.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) as market_rows"),
            F.expr("count(distinct blockchain) as chains"),
            F.expr("count(distinct price) as prices"),
        )
        .filter("market_rows > 1")
    )
    action_counts = (
        actions.withColumn("day", to_utc_date("evt_block_time"))
        .groupBy(*join_keys)
        .agg(F.expr("count(*) as actions"))
    )
    return (
        duplicates.join(action_counts, join_keys, "left")
        .fillna(0, "actions")
        .withColumn("surplus_rows", F.expr("actions * (market_rows - 1)"))
    )


def ledger_fanout_audit(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find duplicate market-days in the market table and measure the resulting join fan-out in the ledger."""
    inputs = ReportInputs(spark, source_dir, settings, warehouse)
    sources = inputs.sources
    actions = union_ledger(
        sources["lending_events"],
        sources["token_transfers"],
        sources["markets"],
        settings,
    )
    return find_duplicate_market_days(inputs.rows(MARKET_INFO), actions)


def find_unpriced_days(
    markets: DataFrame, priced_market_days: DataFrame, run_date: date
) -> DataFrame:
    """Return the days without a price for each market, from its deployment through ``run_date``."""
    market_calendars = (
        markets.dropna(subset=PUBLISHED_MARKET_KEYS)
        .groupBy(*PUBLISHED_MARKET_KEYS)
        .agg(date_range(F.min("deployment_date"), F.lit(run_date)).alias("days"))
    )
    market_days = market_calendars.selectExpr(
        *PUBLISHED_MARKET_KEYS, "explode(days) as day"
    )
    return market_days.join(
        priced_market_days, [*PUBLISHED_MARKET_KEYS, "day"], "left_anti"
    )


def summarize_gap_activity(
    market_days: DataFrame, lending_events: DataFrame, accruals: DataFrame
) -> DataFrame:
    """Merge consecutive market-days into date ranges, with the event count and total raw interest for each range."""
    join_keys = [*PUBLISHED_MARKET_KEYS, "day"]
    event_counts = lending_events.groupBy(
        *MARKET_KEYS, to_utc_date("evt_block_time").alias("day")
    ).agg(F.expr("count(*) as events"))
    return (
        market_days.join(with_published_keys(event_counts), join_keys, "left")
        .join(with_published_keys(daily_interest(accruals)), join_keys, "left")
        .withColumn(
            "run",
            F.date_sub(
                "day", F.row_number().over(window_by_day(PUBLISHED_MARKET_KEYS))
            ),
        )
        .groupBy(*PUBLISHED_MARKET_KEYS, "run")
        .agg(
            F.expr("min(day) as from_day"),
            F.expr("max(day) as to_day"),
            F.expr("int(count(*)) as gap_days"),
            F.expr("zeroifnull(sum(events)) as event_count"),
            F.expr("zeroifnull(sum(interest_raw)) as interest_raw"),
        )
        .drop("run")
    )


def unpriced_activity_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each market's gaps in price coverage, with the actions and interest affected."""
    sources = SourceFolder(spark, source_dir)
    priced_market_days = priced_days(
        sources["markets"], sources["prices_day"], settings
    )
    unpriced_days = find_unpriced_days(
        lending_markets(sources["markets"], settings),
        priced_market_days,
        settings.run_date,
    )
    return summarize_gap_activity(
        unpriced_days, sources["lending_events"], sources["accruals"]
    )


def find_price_spikes(
    quotes: DataFrame, window_size: int = BASELINE_QUOTES, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return quotes more than ``factor`` times above or below the rolling median of the token's preceding quotes.

    Quotes are partitioned by token and week for parallelism. The first quotes of each week have no baseline within
    their partition, so a much smaller second pass computes it from the rows at the week boundaries.
    """

    def rolling_median(window: WindowSpec) -> Column:
        sorted_prices = F.sort_array(
            F.collect_list("price").over(window.rowsBetween(-window_size, -1))
        )
        median = (
            F.get(sorted_prices, (window_size - 1) // 2) / 2
            + F.get(sorted_prices, window_size // 2) / 2
        )
        return F.when(F.size(sorted_prices) == window_size, median)

    direction_expr = f"case when price > {factor} * baseline then 'up' when price < baseline / {factor} then 'down' end"
    weekly_window = Window.partitionBy(*TOKEN_KEYS, "week").orderBy("price_time")
    first_pass = quotes.withColumn(
        "week", time_slot("price_time", 7 * SECONDS_PER_DAY)
    ).withColumns(
        {
            "baseline": rolling_median(weekly_window),
            "far_ahead": F.lead("price", window_size).over(weekly_window),
        }
    )
    is_boundary = "baseline is null or far_ahead is null"
    boundary_window = Window.partitionBy(
        *TOKEN_KEYS, F.expr(f"if({is_boundary}, null, week)")
    ).orderBy("price_time")
    return (
        first_pass.filter(f"{is_boundary} or {direction_expr} is not null")
        .withColumn("baseline", F.coalesce("baseline", rolling_median(boundary_window)))
        .selectExpr(
            *TOKEN_KEYS,
            "price_time",
            "price",
            "baseline",
            f"{direction_expr} as direction",
        )
        .filter("direction is not null")
    )


def minute_price_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect outliers in each token's minute quotes relative to its recent prices, beyond the one known spike."""
    return find_price_spikes(
        usable_quotes(read_source(spark, source_dir, "prices_minute"))
    )


def find_divergent_prices(
    prices_day: DataFrame, quotes: DataFrame, factor: float = DIVERGENCE_FACTOR
) -> DataFrame:
    """Return primary-feed daily prices more than ``factor`` times above the token's intraday high or below its low."""
    intraday_ranges = quotes.groupBy(
        *TOKEN_KEYS, to_utc_date("price_time").alias("day")
    ).agg(
        F.expr("count(*) as quotes"),
        F.expr("min(price) as low_price"),
        F.expr("max(price) as high_price"),
    )
    daily_prices = prices_day.filter("feed = 'primary'").select(
        *TOKEN_KEYS, to_utc_date("price_time").alias("day"), "price"
    )
    return (
        daily_prices.withColumnRenamed("price", "daily_price")
        .join(intraday_ranges, [*TOKEN_KEYS, "day"])
        .filter(
            f"daily_price > {factor} * high_price or daily_price < low_price / {factor}"
        )
        .distinct()
    )


def daily_price_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days when a token's daily price diverges from its minute quotes, indicating an error in one of the feeds."""
    sources = SourceFolder(spark, source_dir)
    return find_divergent_prices(
        sources["prices_day"], usable_quotes(sources["prices_minute"])
    )
