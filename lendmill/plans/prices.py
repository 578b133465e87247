"""Daily prices for every market. The priced days form the date spine for all published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import midnight, to_utc_date
from lendmill.operators.relational import partition_evenly
from lendmill.settings import DEFAULTS, Settings, SpikeRule
from lendmill.sinks.day_table import spread_copies
from lendmill.sources.logs import exclude_markets
from lendmill.sources.tables import SourceFolder

_IN_PRIMARY = "asset = primary_asset and primary_day >= deployment_date"
_IN_SECONDARY = (
    "underlying_token_address = secondary_token and secondary_day >= deployment_date"
)
_ONLY_IN_SECONDARY = f"if(primary_day is null, underlying_token_address, null) = secondary_token and {_IN_SECONDARY}"

# Number of salt buckets used when joining a market's days to its secondary quotes.
PAIRING_SALT_BUCKETS = 64


def is_spike(rule: SpikeRule) -> Column:
    """Return a predicate matching daily or minute quotes affected by the known price spike."""
    return (
        (F.col("blockchain") == rule.chain)
        & (F.col("symbol") == rule.symbol)
        & (F.col("price") > rule.ceiling)
    )


def repair_price_spikes(quotes: DataFrame, rule: SpikeRule) -> DataFrame:
    """Replace daily price spikes with the fallback price at the same timestamp, or null if there is none.

    If a timestamp has several fallback quotes, the join fans out all its quotes, whether or not they are spikes.
    """
    fallback_quotes = quotes.filter(
        (F.col("blockchain") == rule.stand_in_chain)
        & (F.col("contract_address") == rule.stand_in_address)
    ).selectExpr("price_time as stand_in_time", "price as stand_in_price")
    return (
        quotes.join(fallback_quotes, F.expr("price_time = stand_in_time"), "left")
        .withColumn(
            "price",
            F.when(is_spike(rule), F.col("stand_in_price")).otherwise(F.col("price")),
        )
        .drop("stand_in_time", "stand_in_price")
    )


def mask_price_spikes(quotes: DataFrame, rule: SpikeRule) -> DataFrame:
    """Set price spikes in minute quotes to null, so that the repaired daily price is used instead."""
    return quotes.withColumn(
        "price", F.when(is_spike(rule), None).otherwise(F.col("price"))
    )


def normalize_pool(settings: Settings) -> Column:
    """Lowercase a market's pool name, falling back to the chain's default pool if the registry value is null."""
    defaults = [
        F.when(F.col("blockchain") == chain, pool)
        for chain, pool in settings.default_pools.items()
    ]
    return F.coalesce(F.lower("pool"), *defaults)


def lending_markets(markets: DataFrame, settings: Settings) -> DataFrame:
    """Select the registry's lending markets with their published column names; ``listed_pool`` keeps the raw pool."""
    normalized = exclude_markets(markets, settings.non_markets).withColumn(
        "published_pool", normalize_pool(settings)
    )
    return normalized.selectExpr(
        "blockchain",
        "published_pool as pool",
        "pool as listed_pool",
        "vtoken",
        "vtoken_contract_address as vtoken_address",
        "vtoken_decimals",
        "symbol as underlying_token",
        "underlying_token_address",
        "decimals as underlying_token_decimals",
        "deployment_date",
    )


def price_series_mapping(markets: DataFrame, settings: Settings) -> DataFrame:
    """Map each distinct underlying ``asset`` to its primary price series: its own and an optional proxy.

    The mapping turns the "own series or proxy" condition into an equi-join with the quotes.
    """

    def build_series_key(chain: Column, token: Column) -> Column:
        return F.struct(chain.cast("string").alias("chain"), token.alias("token"))

    direct_series = F.when(
        F.expr("blockchain is not null"),
        build_series_key(F.col("blockchain"), F.col("underlying_token_address")),
    )
    symbol = F.col("underlying_token")
    proxy_series = [
        F.when(symbol == name, build_series_key(F.lit(proxy.chain), F.lit(proxy.token)))
        for name, proxy in settings.price_proxies.items()
    ]
    mapping = markets.select(
        "asset", F.explode(F.array(direct_series, *proxy_series)).alias("series")
    )
    return mapping.filter("series.token is not null").distinct()


def price_calendar(
    markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per market, primary quote and secondary quote, starting from the market's deployment date.

    Overlapping feeds cause fan-out instead of being coalesced: a market with its own series and a proxy has two rows
    per day, and a market in both feeds has one row per pair of quotes. A market that is never priced has one row with a
    null day. ``ledger_fanout_audit`` shows where this duplicates rows in the published tables.
    """
    paired = pair_with_secondary_quotes(
        quoted_days(markets, prices_day, settings), markets, prices_day, settings
    )
    return spread_copies(paired, "day")


def quoted_days(
    markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> DataFrame:
    """Return each market's distinct quotes from a single feed, with duplicate counts in ``copies``.

    This first stage of ``price_calendar`` already covers all its days, so columns that depend only on market and day
    are joined to these rows. Rows flagged ``in_primary`` still need to be paired with the secondary quotes.
    """
    markets, primary, secondary = _markets_and_feeds(markets, prices_day, settings)
    return (
        markets.join(primary, F.expr(_IN_PRIMARY), "left")
        .join(secondary, F.expr(_ONLY_IN_SECONDARY), "left")
        .groupBy(
            *markets.drop("asset").columns,
            F.expr("coalesce(primary_day, secondary_day) as day"),
            F.expr("coalesce(primary_price, secondary_price) as price"),
            F.expr("primary_day is not null as in_primary"),
        )
        .agg(F.expr("count(*) as copies"))
    )


def pair_with_secondary_quotes(
    days: DataFrame, markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> DataFrame:
    """Join ``quoted_days`` to the secondary quotes, representing the fan-out as duplicate counts where possible.

    A non-null primary price takes precedence, so matching secondary quotes only multiply its ``copies``. A null
    primary price produces one row per distinct secondary price.
    """
    listing_keys = ["underlying_token_address", "deployment_date"]
    secondary_counts = (
        markets.select(*listing_keys)
        .distinct()
        .join(_secondary_quotes(prices_day, settings), F.expr(_IN_SECONDARY))
        .selectExpr(
            *listing_keys,
            "stack(2, false, null, true, secondary_price) as (is_blank, secondary_price)",
        )
        .groupBy(*listing_keys, "is_blank", "secondary_price")
        .agg(F.expr("count(*) as partners"))
        .selectExpr("*", f"explode(sequence(0, {PAIRING_SALT_BUCKETS - 1})) as lane")
    )
    join_keys = [*listing_keys, "is_blank", "lane"]
    salted_days = days.selectExpr(
        "*",
        "if(in_primary, price is null, null) as is_blank",
        f"pmod(unix_date(day), {PAIRING_SALT_BUCKETS}) as lane",
    )
    updated_columns = {
        "price": F.expr("coalesce(price, secondary_price)"),
        "copies": F.expr("copies * coalesce(partners, 1)"),
    }
    joined = partition_evenly(salted_days, join_keys).join(
        secondary_counts, join_keys, "left"
    )
    return joined.withColumns(updated_columns).select(*days.drop("in_primary").columns)


def priced_days(
    markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> DataFrame:
    """Return each market and ``day`` priced in ``price_calendar``, without pairing the feeds. May contain duplicates.

    A market with primary quotes uses their dates, and any secondary price since its deployment fills their null prices.
    Only markets with no primary quotes use the secondary feed's dates.
    """
    markets, primary, secondary = _markets_and_feeds(markets, prices_day, settings)
    secondary = secondary.filter("secondary_price is not null")
    last_secondary = secondary.groupBy("secondary_token").agg(
        F.expr("max(secondary_day) as secondary_day")
    )
    primary_days = (
        markets.join(last_secondary, F.expr(_IN_SECONDARY), "left")
        .join(primary, F.expr(_IN_PRIMARY))
        .filter("primary_price is not null or secondary_day is not null")
        .selectExpr("blockchain", "vtoken_address", "primary_day as day")
    )
    secondary_days = markets.join(primary, F.expr(_IN_PRIMARY), "left_anti").join(
        secondary, F.expr(_IN_SECONDARY)
    )
    return primary_days.unionByName(
        secondary_days.selectExpr(
            "blockchain", "vtoken_address", "secondary_day as day"
        )
    )


def _markets_and_feeds(
    markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return lending markets with an ``asset`` key, primary quotes by asset, and secondary quotes by token."""
    markets = lending_markets(markets, settings).withColumn(
        "asset",
        F.expr("struct(blockchain, underlying_token_address, underlying_token)"),
    )
    quotes = prices_day.withColumn("day", to_utc_date("price_time"))
    series_key = "struct(blockchain as chain, if(blockchain is null, symbol, contract_address) as token)"
    primary = (
        repair_price_spikes(quotes.filter("feed = 'primary'"), settings.spike)
        .withColumn("series", F.expr(series_key))
        .join(price_series_mapping(markets, settings), "series")
        .selectExpr(
            "asset as primary_asset", "day as primary_day", "price as primary_price"
        )
    )
    return markets, primary, _secondary_quotes(prices_day, settings)


def _secondary_quotes(prices_day: DataFrame, settings: Settings) -> DataFrame:
    return secondary_prices(
        prices_day.withColumn("day", to_utc_date("price_time")), settings
    ).selectExpr(
        "contract_address as secondary_token",
        "day as secondary_day",
        "price as secondary_price",
    )


def secondary_prices(prices_day: DataFrame, settings: Settings) -> DataFrame:
    """Return secondary feed quotes for completed days, excluding tokens that the feed misprices."""
    is_valid = (F.col("price_time") < midnight(settings.run_date)) & ~F.col(
        "contract_address"
    ).isin(*settings.mispriced_tokens)
    return prices_day.filter("feed = 'secondary'").filter(is_valid)


def market_price_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each market's daily prices from its own, proxy and secondary series, with the known spike repaired."""
    sources = SourceFolder(spark, source_dir)
    return price_calendar(sources["markets"], sources["prices_day"], settings).drop(
        "listed_pool"
    )
