"""Daily histories of slowly changing market parameters: exchange rate, fees and comptroller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.amounts import MANTISSA
from lendmill.functions.wide import exact_mean, to_double, sum_as_wide
from lendmill.operators.relational import first_per_key
from lendmill.operators.temporal import validity_intervals
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.logs import MARKET_KEYS
from lendmill.sources.tables import read_source


def governance_events(parameter_events: DataFrame, event_name: str) -> DataFrame:
    """Filter to one parameter's change events and rename the date column to ``day``."""
    return parameter_events.filter(F.col("evt_name") == event_name).withColumnRenamed(
        "evt_block_date", "day"
    )


def successful_calls(rate_calls: DataFrame) -> DataFrame:
    """Filter to successful exchange-rate calls and rename the date column to ``day``."""
    return rate_calls.filter("call_success").withColumnRenamed("call_block_date", "day")


def daily_rate_totals(rate_calls: DataFrame) -> DataFrame:
    """Count successful ``calls`` and non-null ``rates`` per market and day, and compute the exact ``rate_sum``."""
    return (
        successful_calls(rate_calls)
        .groupBy(*MARKET_KEYS, "day")
        .agg(
            F.expr("count(*) as calls"),
            F.expr("count(output_0) as rates"),
            sum_as_wide("output_0").alias("rate_sum"),
        )
    )


def mean_exchange_rate(rate_totals: DataFrame) -> DataFrame:
    """Compute the mean ``exchange_rate_raw`` from ``daily_rate_totals``, keeping the ``calls`` count."""
    mean_rate = F.try_divide(to_double("rate_sum"), "rates")
    return rate_totals.select(
        *MARKET_KEYS, "day", "calls", mean_rate.alias("exchange_rate_raw")
    )


def daily_exchange_rate(rate_calls: DataFrame) -> DataFrame:
    """Return the number of successful ``calls`` and their mean ``exchange_rate_raw``, per market and day."""
    return mean_exchange_rate(daily_rate_totals(rate_calls))


def daily_reserve_factor(parameter_events: DataFrame) -> DataFrame:
    """Return the mean ``reserve_factor`` (the protocol's share of interest) set per market and day."""
    return (
        governance_events(parameter_events, "reserve_factor")
        .groupBy(*MARKET_KEYS, "day")
        .agg(
            (exact_mean("newreservefactormantissa") / MANTISSA).alias("reserve_factor")
        )
    )


def daily_seize_share(parameter_events: DataFrame) -> DataFrame:
    """Return the maximum ``seize_share`` set per market and day, since some chains log a reset to 0 first."""
    return (
        governance_events(parameter_events, "seize_share")
        .groupBy(*MARKET_KEYS, "day")
        .agg(
            (F.max("newprotocolseizesharemantissa").cast("double") / MANTISSA).alias(
                "seize_share"
            )
        )
    )


def latest_comptroller(parameter_events: DataFrame) -> DataFrame:
    """Return each market's ``comptroller`` and effective day, using the latest change per source and address.

    Earlier changes are dropped, so a market has no comptroller before that day.
    """
    order_columns = [
        "evt_block_time",
        "evt_index",
        "source_table",
        "chain",
        "newcomptroller",
    ]
    changes = governance_events(parameter_events, "comptroller")
    latest_changes = first_per_key(
        changes, ["source_table", "contract_address"], [F.struct(*order_columns).desc()]
    )
    return latest_changes.groupBy(*MARKET_KEYS, "day").agg(
        F.max_by("newcomptroller", F.struct(*order_columns)).alias("comptroller")
    )


def incentive_scope(parameter_events: DataFrame, settings: Settings) -> DataFrame:
    """Return the relevant incentive changes with the ``vtoken_address`` they apply to; null means the whole pool.

    Excludes e-mode group incentives and the multichain source's duplicates of home-chain events.
    """
    source = F.col("source_table")
    is_market_level = source == settings.market_incentive_source
    is_emode_incentive = is_market_level & F.expr("coalesce(poolid, 0) != 0")
    is_duplicate = (source == settings.multichain_source) & (
        F.col("chain") == settings.home_chain
    )
    return (
        governance_events(parameter_events, "incentive")
        .filter(~is_emode_incentive & ~is_duplicate)
        .withColumnRenamed("contract_address", "comptroller")
        .withColumn("vtoken_address", F.when(is_market_level, F.col("vtoken")))
    )


def daily_liquidation_incentive(
    parameter_events: DataFrame, settings: Settings
) -> DataFrame:
    """The mean ``liquidation_mantissa`` per source, comptroller, market and day."""
    return (
        incentive_scope(parameter_events, settings)
        .groupBy("source_table", "comptroller", "vtoken_address", "day")
        .agg(
            (exact_mean("newliquidationincentivemantissa") / MANTISSA).alias(
                "liquidation_mantissa"
            )
        )
    )


def scoped_validity_intervals(incentives: DataFrame) -> DataFrame:
    """End market-level intervals at the market's next change, and pool-level ones at the next change in the pool."""
    order_columns = ["day", "vtoken_address", "source_table"]
    next_in_pool = F.lead("day").over(
        Window.partitionBy("comptroller").orderBy(*order_columns)
    )
    next_in_market = F.lead("day").over(
        Window.partitionBy("comptroller", "vtoken_address").orderBy(*order_columns)
    )
    end_day = F.when(F.expr("vtoken_address is null"), next_in_pool).otherwise(
        next_in_market
    )
    return incentives.select(
        "day",
        "comptroller",
        "vtoken_address",
        "liquidation_mantissa",
        end_day.alias("next_update_day"),
    ).distinct()


def exchange_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate exchange-rate calls into daily validity intervals for every contract, including unlisted ones."""
    return validity_intervals(
        daily_exchange_rate(read_source(spark, source_dir, "rate_calls")), MARKET_KEYS
    )


def reserve_factor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the protocol's share of each market's interest as validity intervals."""
    return validity_intervals(
        daily_reserve_factor(read_source(spark, source_dir, "parameter_events")),
        MARKET_KEYS,
    )


def seize_share_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the protocol's share of each market's liquidations as validity intervals."""
    return validity_intervals(
        daily_seize_share(read_source(spark, source_dir, "parameter_events")),
        MARKET_KEYS,
    )


def comptroller_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the comptroller that the published tables assume for each market, as validity intervals."""
    return validity_intervals(
        latest_comptroller(read_source(spark, source_dir, "parameter_events")),
        MARKET_KEYS,
    )


def liquidation_incentive_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build pool-level and market-level validity intervals from liquidation incentive changes across all sources."""
    parameter_events = read_source(spark, source_dir, "parameter_events")
    return scoped_validity_intervals(
        daily_liquidation_incentive(parameter_events, settings)
    )
