"""Reports built on minute quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.amounts import scale_fixed_point
from lendmill.functions.time import day_start, seconds_between, to_utc_date
from lendmill.operators.ordered import range_partition_and_sort, last_non_null
from lendmill.operators.relational import union_all
from lendmill.plans.ledger import quotes_of_markets
from lendmill.sources.logs import (
    MARKET_KEYS,
    TOKEN_KEYS,
    lending_logs,
    market_tokens,
    usable_quotes,
)
from lendmill.sources.tables import SourceFolder, read_source

MAX_QUOTE_AGE_SECONDS = 24 * 3_600


def price_bars(quotes: DataFrame) -> DataFrame:
    """Build one OHLC bar per token and day with quotes.

    The time-weighted price weights each quote by the time until the next quote or midnight.
    """
    bar_keys = [*TOKEN_KEYS, "day"]
    next_quote_time = F.lead("price_time").over(
        Window.partitionBy(*bar_keys).orderBy("price_time")
    )
    duration_seconds = seconds_between(
        "price_time", F.coalesce(next_quote_time, day_start(F.date_add("day", 1)))
    )
    return (
        quotes.withColumn("day", to_utc_date("price_time"))
        .withColumn("held", duration_seconds)
        .groupBy(*bar_keys)
        .agg(
            F.expr("count(*) as quotes"),
            F.expr("min_by(price, price_time) as open_price"),
            F.expr("max(price) as high_price"),
            F.expr("min(price) as low_price"),
            F.expr("max_by(price, price_time) as close_price"),
            F.expr(
                "least(greatest(sum(price * held) / sum(held), min(price)), max(price)) as time_weighted_price"
            ),
        )
    )


def daily_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll minute quotes up to daily open, high, low, close and time-weighted prices per token."""
    return price_bars(usable_quotes(read_source(spark, source_dir, "prices_minute")))


def value_at_latest_quote(
    lending_logs: DataFrame,
    markets: DataFrame,
    prices_minute: DataFrame,
    max_age_seconds: int = MAX_QUOTE_AGE_SECONDS,
) -> DataFrame:
    """Price each action in a listed market at its token's latest quote, ignoring quotes older than ``max_age_seconds``.

    This as-of join unions actions and quotes in time order, so each action matches at most one quote.
    """
    output_columns = ["chain", "evt_tx_hash", "evt_index", "evt_name", "evt_block_time"]
    actions = (
        lending_logs.filter("amount > 0")
        .join(market_tokens(markets), MARKET_KEYS)
        .select(
            *output_columns,
            "token",
            scale_fixed_point("amount", "decimals").alias("amount_token"),
        )
    )
    quotes = usable_quotes(quotes_of_markets(prices_minute, markets)).selectExpr(
        "blockchain as chain",
        "contract_address as token",
        "price_time as evt_block_time",
        "struct(price_time as quote_time, price) as own_quote",
    )
    quotes_first = F.asc_nulls_first("evt_tx_hash")
    merged = range_partition_and_sort(
        union_all([actions, quotes]),
        ["chain", "token"],
        ["evt_block_time", quotes_first],
    )
    is_fresh = seconds_between("quote.quote_time", "evt_block_time") <= max_age_seconds
    return (
        merged.scan(quote=last_non_null("own_quote"))
        .rows.filter("own_quote is null")
        .withColumn("quote", F.when(is_fresh, F.col("quote")))
        .selectExpr(
            *output_columns, "quote.*", "amount_token * quote.price as amount_usd"
        )
    )


def actions_at_latest_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each lending action at the latest quote in the prior 24 hours, so gaps need no daily price fallback."""
    sources = SourceFolder(spark, source_dir)
    return value_at_latest_quote(
        lending_logs(sources["lending_events"]),
        sources["markets"],
        sources["prices_minute"],
    )
