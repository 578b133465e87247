"""Positions: each user's supply and borrow balances in a market.

Positions change on few days. They are therefore represented as validity intervals (date ranges with the same flows and
debt) through every shuffle and join, and expanded into daily rows only in the final step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmill.functions.amounts import round_usd, deterministic_sum_slices
from lendmill.functions.hex import pack_hex, unpack_hex
from lendmill.operators.relational import BROADCAST_ROW_LIMIT, sort_before_join
from lendmill.operators.temporal import (
    window_by_day,
    split_intervals_by_week,
    interval_overlap_join,
    validity_intervals,
    week_number,
)
from lendmill.sinks.day_table import rebalance_days
from lendmill.sources.logs import LENDING_ACTIONS, debt_reports
from lendmill.sources.tables import read_source

# The join key for flows, debts and fees excludes the chain, so the same address on two chains shares them.
HOLDING_KEYS = ["user", "vtoken_address"]
LOAN_KEYS = ["chain", "vtoken_address", "user"]
POSITION_ATTRIBUTES = [
    "blockchain",
    "vtoken_address",
    "vtoken",
    "underlying_token",
    "underlying_token_address",
    "pool",
]

DAILY_SUM_COLUMNS = [f"daily_{action}" for action in LENDING_ACTIONS]
DAILY_FLOW_COLUMNS = [
    "num_txs",
    *DAILY_SUM_COLUMNS,
    "net_daily_supply",
    "net_daily_borrow",
]
BALANCE_COLUMNS = [
    "user",
    "day",
    *POSITION_ATTRIBUTES,
    *DAILY_FLOW_COLUMNS,
    "net_daily_flow",
    "total_supply",
    "total_borrow",
    "supply_balance",
    "supply_balance_usd",
    "borrow_balance",
    "borrow_balance_usd",
]

# Salt buckets per holding and day, to spread the transactions of hot keys such as routers across tasks.
TRANSACTION_SALT_BUCKETS = 64

# Before the final shuffle, an interval's duplicates are split into chunks (`share`), grouped into salt buckets (`lane`)
# that go to different partitions. This caps each task's fan-out, while a day with few duplicates stays in one file.
REPEATS_PER_SHARE, SHARES_PER_LANE = 8, 512

_UNPRICED_DAY = "double(null) as exchange_rate, double(null) as price, double(null) as raw_per_token, 1L as market_rows"
_UNPRICED_WEEK = f"array({', '.join(f'struct({weekday} as weekday, {_UNPRICED_DAY})' for weekday in range(7))})"


def ledger_facts(
    ledger: DataFrame, markets_by_day: bool = False, counted_since: date | None = None
) -> DataFrame:
    """Aggregate the ledger in a single scan into the facts that positions need, partitioned by holding.

    Each row holds either the ``amount`` of an ``action`` on a ``day``, with a partial count of the day's distinct
    ``lending_txs``, or the entry date for a ``market``. Actions on unpriced days produce no market entry. Amounts are
    independent of row order. With ``markets_by_day``, an entry is emitted for every active day in a market, so each day
    can be processed independently. Actions are pre-aggregated by salt bucket, so the number of days bounds a holding's
    rows per task. Transactions before ``counted_since`` are not counted, which keeps their hashes out of the shuffle.
    """
    is_lending = f"action in {LENDING_ACTIONS}"
    is_counted = (
        is_lending
        if counted_since is None
        else f"{is_lending} and evt_block_date >= date'{counted_since}'"
    )
    market_columns = [
        "blockchain",
        "vtoken",
        "underlying_token",
        "underlying_token_address",
        "pool",
    ]
    actions = (
        ledger.filter("user is not null")
        .withColumnRenamed("chain", "blockchain")
        .selectExpr(
            *HOLDING_KEYS,
            *market_columns,
            "action",
            "evt_block_date as day",
            f"if({is_lending}, amount_token, amount_vtoken) as amount",
            f"if({is_counted}, tx_hash, null) as lending_tx",
            f"pmod(xxhash64(tx_hash), {TRANSACTION_SALT_BUCKETS}) as lane",
        )
    )
    salted_keys = ["vtoken_address", "user", "day", "lane"]
    amount_slices = {
        f"slice_{index}": expr
        for index, expr in enumerate(deterministic_sum_slices("amount"))
    }
    partial_aggregates = (
        pack_hex(actions, "user", "lending_tx")
        .withColumn(
            "previous_tx",
            F.lag("lending_tx").over(
                Window.partitionBy(*salted_keys).orderBy("lending_tx")
            ),
        )
        .groupBy(*salted_keys, "action", *market_columns)
        .agg(
            F.expr(
                "count_if(lending_tx is not null and lending_tx is distinct from previous_tx) as lending_txs"
            ),
            *(F.expr(f"sum({expr}) as {name}") for name, expr in amount_slices.items()),
        )
    )
    grouping_exprs = [
        "if(is_entry, null, action) as action",
        f"if(is_entry, struct({', '.join(market_columns)}), null) as market",
        f"{'day' if markets_by_day else 'if(is_entry, null, day)'} as evt_block_date",
    ]
    return (
        unpack_hex(partial_aggregates, "user")
        .repartition(*HOLDING_KEYS)
        .selectExpr("*", "explode(array(false, true)) as is_entry")
        .filter("not is_entry or vtoken is not null and pool is not null")
        .groupBy(*HOLDING_KEYS, *map(F.expr, grouping_exprs))
        .agg(
            F.expr("min(day) as day"),
            F.expr("sum(if(is_entry, 0, lending_txs)) as lending_txs"),
            F.expr(" + ".join(f"sum({name})" for name in amount_slices)).alias(
                "amount"
            ),
        )
    )


def daily_action_pivot(facts: DataFrame) -> DataFrame:
    """Compute distinct lending transaction counts, action totals and net flows per user, market and active day.

    Each ``market`` entry remains a separate row in which all of these metrics are 0.
    """
    action_by_column = {
        **dict(zip(DAILY_SUM_COLUMNS, LENDING_ACTIONS)),
        "transfer_in": "transfer in",
        "transfer_out": "transfer out",
    }
    pivot_exprs = [
        f"zeroifnull(max(if(action = '{action}', amount, null))) as {name}"
        for name, action in action_by_column.items()
    ]
    return (
        facts.groupBy(*HOLDING_KEYS, "day", "market")
        .agg(
            F.expr("zeroifnull(sum(lending_txs)) as num_txs"), *map(F.expr, pivot_exprs)
        )
        .selectExpr(
            "*",
            "daily_supply - daily_redeem as net_daily_supply",
            "daily_borrow - daily_repay as net_daily_borrow",
            "transfer_in - transfer_out as net_vtoken_flow",
        )
    )


def running_position_totals(flows: DataFrame) -> DataFrame:
    """Add running totals for gross supply, gross borrows and the receipt token balance."""
    window = window_by_day(HOLDING_KEYS)
    totals = {
        "total_supply": "daily_supply",
        "total_borrow": "daily_borrow",
        "vtoken_balance": "net_vtoken_flow",
    }
    return flows.withColumns(
        {
            name: F.sum(daily_column).over(window)
            for name, daily_column in totals.items()
        }
    )


def position_flows(ledger: DataFrame) -> DataFrame:
    """Compute daily flows and running totals for each user and market."""
    return running_position_totals(
        daily_action_pivot(ledger_facts(ledger).filter("market is null")).drop("market")
    )


def last_debt_reports(
    lending_events: DataFrame, since: date | None = None
) -> DataFrame:
    """Return the last ``report`` per loan and ``day``. Results from several batches can be merged by taking the max.

    Reports before ``since`` are clamped to that date, so each task shuffles only the last of them per loan.
    """
    reports = debt_reports(lending_events).withColumnsRenamed(
        {"contract_address": "vtoken_address", "account": "user"}
    )
    if since is not None:
        reports = reports.withColumn(
            "day", F.when(F.col("day") < since, since).otherwise(F.col("day"))
        )
    return reports.groupBy(*LOAN_KEYS, "day").agg(F.max("report").alias("report"))


def debt_intervals(last_reports: DataFrame) -> DataFrame:
    """Convert end-of-day reports into ``borrow_balance_raw`` intervals, each valid until the next report."""
    debts = last_reports.selectExpr(
        *LOAN_KEYS, "day", "double(report.accountborrows) as borrow_balance_raw"
    )
    return validity_intervals(debts, LOAN_KEYS)


def end_of_day_debt(lending_events: DataFrame, since: date | None = None) -> DataFrame:
    """Build debt intervals from each borrower's last event per day. No interest is accrued between reports."""
    return debt_intervals(last_debt_reports(lending_events, since))


def position_intervals(
    ledger: DataFrame, lending_events: DataFrame, since: date | None = None
) -> DataFrame:
    """Build each position's intervals from its first day, with running totals, debt and the flows on ``flow_day``.

    Days before ``since`` contribute to the totals but lack debt and transaction counts, so callers must filter them out.
    """
    daily_activity = daily_action_pivot(ledger_facts(ledger, counted_since=since))
    return build_position_intervals(
        daily_activity, end_of_day_debt(lending_events, since)
    )


def build_position_intervals(days: DataFrame, debts: DataFrame) -> DataFrame:
    """Build position intervals from the full ledger's ``daily_action_pivot`` and all ``debt_intervals``.

    ``days`` is partitioned by user and market once. Positions, totals and debts all reuse that partitioning.
    """
    flows = days.withColumn(
        "entered", F.collect_list("market").over(window_by_day(HOLDING_KEYS))
    ).filter("market is null")
    intervals = validity_intervals(running_position_totals(flows), HOLDING_KEYS)
    positions = intervals.selectExpr("*", "day as flow_day", "inline(entered)").drop(
        "market", "entered"
    )
    return interval_overlap_join(positions, debts.drop("chain"), HOLDING_KEYS)


def pack_market_days_by_week(market_info: DataFrame) -> DataFrame:
    """Collect distinct daily market rows into ``market_days`` per address and ``week``, null-padding missing days."""
    pricing_columns = [
        "exchange_rate",
        "price",
        F.expr("power(10, underlying_token_decimals) as raw_per_token"),
    ]
    week = week_number(F.col("day")).alias("week")
    weekday = F.expr("pmod(unix_date(day), 7) as weekday")
    unpriced_days = f"filter({_UNPRICED_WEEK}, blank -> not array_contains(priced.weekday, blank.weekday))"
    return (
        market_info.select("vtoken_address", week, weekday, *pricing_columns)
        .repartition("vtoken_address", "week")
        .groupBy(
            "vtoken_address",
            "week",
            "weekday",
            "exchange_rate",
            "price",
            "raw_per_token",
        )
        .agg(F.expr("count(*) as market_rows"))
        .groupBy("vtoken_address", "week")
        .agg(
            F.expr(
                "collect_list(struct(weekday, exchange_rate, price, raw_per_token, market_rows)) as priced"
            )
        )
        .selectExpr(
            "vtoken_address", "week", f"concat(priced, {unpriced_days}) as market_days"
        )
    )


def join_weekly_prices(
    spells: DataFrame, market_info: DataFrame, run_date: date
) -> DataFrame:
    """Split intervals by week and join their ``market_days``, avoiding a join on daily rows at any data volume."""
    return split_intervals_by_week(spells, run_date).join(
        pack_market_days_by_week(market_info), ["vtoken_address", "week"], "left"
    )


def repartition_by_week(
    spells: DataFrame, market_info: DataFrame, run_date: date
) -> DataFrame:
    """Rebalance the ``join_weekly_prices`` rows, splitting their duplicates into ``shares`` chunks indexed by ``share``.

    Each task then holds whole days unless they are large, so daily rows are written without another shuffle. Rows are
    sorted by market before the shuffle and by user after it, which gives the best compression at each stage.
    Prices make up half of a weekly row's size, so they are broadcast after the shuffle if the market table is small.
    """
    weeks = join_weekly_prices(
        pack_hex(spells, "user").sortWithinPartitions("vtoken_address", "user"),
        market_info,
        run_date,
    )
    max_copies = "repeats * coalesce(array_max(market_days.market_rows), 1)"
    with_chunk_count = weeks.selectExpr(
        "*", f"({max_copies} - 1) div {REPEATS_PER_SHARE} + 1 as shares"
    )
    chunks = with_chunk_count.selectExpr(
        "*", "explode(sequence(0L, shares - 1)) as share"
    )
    rebalanced = rebalance_days(
        chunks.selectExpr("*", f"share div {SHARES_PER_LANE} as lane"), "week", "lane"
    )
    sorted_weeks = unpack_hex(sort_before_join(rebalanced, "user"), "user")
    if market_info.count() > BROADCAST_ROW_LIMIT:
        return sorted_weeks
    return sorted_weeks.drop("market_days").join(
        F.broadcast(pack_market_days_by_week(market_info)),
        ["vtoken_address", "week"],
        "left",
    )


def explode_position_copies(daily_positions: DataFrame) -> DataFrame:
    """Explode each daily row into its chunk's portion of ``copies``, as assigned by ``repartition_by_week``."""
    non_empty_chunks = daily_positions.filter("share < copies")
    return non_empty_chunks.selectExpr(
        "*", "explode(sequence(share, copies - 1, shares)) as copy_number"
    )


def value_positions(weeks: DataFrame, run_date: date) -> DataFrame:
    """Expand priced weeks into daily rows through ``run_date``, valued at each day's exchange rate and price.

    Flows are set on the day they occur and null on inactive days. Balances are null on unpriced days. ``copies`` is the
    row's duplicate count: the interval's ``repeats`` times the number of identical market table rows.
    """
    daily_positions = (
        weeks.withColumnRenamed("day", "first_day")
        .selectExpr("*", f"inline(coalesce(market_days, {_UNPRICED_WEEK}))")
        .selectExpr(
            "*",
            "date_from_unix_date(7 * week + weekday) as day",
            "repeats * market_rows as copies",
        )
        .filter(
            F.expr("first_day <= day and day < next_update_day")
            & (F.col("day") <= run_date)
        )
    )
    flow_columns = {
        name: F.expr(f"if(day = flow_day, {name}, null)") for name in DAILY_FLOW_COLUMNS
    }
    token_columns = {
        "net_daily_flow": F.expr(
            "if(day = flow_day, net_vtoken_flow, null) * exchange_rate"
        ),
        "supply_balance": F.expr("vtoken_balance * exchange_rate"),
        "borrow_balance": F.expr("borrow_balance_raw / raw_per_token"),
    }
    usd_columns = {
        f"{balance}_usd": round_usd(f"{balance} * price")
        for balance in ("supply_balance", "borrow_balance")
    }
    return daily_positions.withColumns(flow_columns | token_columns).withColumns(
        usd_columns
    )


def position_balances(
    ledger: DataFrame, market_info: DataFrame, lending_events: DataFrame, run_date: date
) -> DataFrame:
    """Compute each position's daily balances from its first action through ``run_date``, even if inactive or zero."""
    weeks = repartition_by_week(
        position_intervals(ledger, lending_events).selectExpr("*", "1L as repeats"),
        market_info,
        run_date,
    )
    return explode_position_copies(value_positions(weeks, run_date)).selectExpr(
        *BALANCE_COLUMNS
    )


def position_debt_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each borrower's last reported debt per market and day, as validity intervals."""
    return end_of_day_debt(read_source(spark, source_dir, "lending_events"))
