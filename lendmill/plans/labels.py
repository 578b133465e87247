"""Account labels over time: Prime membership, vault staking, multisig status and e-mode group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import union_all
from lendmill.operators.skew import HotKeySalter
from lendmill.operators.temporal import (
    asof_join,
    window_by_day,
    count_active_intervals,
    drop_empty_intervals,
    merge_consecutive_runs,
    validity_intervals,
)
from lendmill.settings import DEFAULTS, Settings
from lendmill.sources.tables import SourceFolder, read_source

ACCOUNT_KEYS = ["chain", "user_address"]


def end_of_day_membership(account_events: DataFrame) -> DataFrame:
    """Return each account's end-of-day ``prime_user`` flag for days with a mint or burn. Burns take priority in ties."""
    changes = account_events.filter(
        "evt_name in ('prime_mint', 'prime_burn') and user_address is not null"
    )
    last_change = (
        "max(struct(evt_block_time, evt_index, evt_name = 'prime_burn' as leaves))"
    )
    return changes.groupBy(
        *ACCOUNT_KEYS, to_utc_date("evt_block_time").alias("day")
    ).agg(F.expr(f"int(not {last_change}.leaves) as prime_user"))


def multisig_wallets(account_events: DataFrame) -> DataFrame:
    """Return the accounts in the multisig registry, without deduplicating."""
    return account_events.filter("evt_name = 'multisig'").select(*ACCOUNT_KEYS)


def vault_intervals(account_intervals: DataFrame) -> DataFrame:
    """Return the staking feed: each account's ``staked_amount`` over ``[day, next_update_day)``."""
    return account_intervals.filter("feed = 'vault'").selectExpr(
        *ACCOUNT_KEYS, "block_date as day", "next_update_day", "staked_amount"
    )


def emode_intervals(account_intervals: DataFrame, home_chain: str) -> DataFrame:
    """Return e-mode intervals with both date and block bounds. The feed omits the chain, so ``home_chain`` is used."""
    return (
        account_intervals.filter("feed = 'emode'")
        .withColumn("chain", F.lit(home_chain))
        .withColumnRenamed("block_date", "day")
    )


def sweep_labels(
    account_events: DataFrame, stakes: DataFrame, emode: DataFrame
) -> DataFrame:
    """Split each account's full timeline wherever a label starts or ends. The first ``day`` is null (unbounded).

    Each segment has the ``prime_user`` flag and the active row counts ``multisig_rows``, ``vault_rows`` and
    ``emode_rows``. Boundary events are pre-aggregated by day, so the window has at most one row per account and day.
    """

    def to_boundary_events(intervals: DataFrame, count_column: str) -> DataFrame:
        deltas_expr = f"stack(3, null, 0, day, 1, next_update_day, if(next_update_day is null, 0, -1)) as (day, {count_column})"
        return drop_empty_intervals(intervals).selectExpr(*ACCOUNT_KEYS, deltas_expr)

    count_columns = ["multisig_rows", "vault_rows", "emode_rows"]
    window = window_by_day(ACCOUNT_KEYS)
    changes = [
        end_of_day_membership(account_events),
        account_events.selectExpr(
            *ACCOUNT_KEYS, "int(evt_name = 'multisig') as multisig_rows"
        ),
        to_boundary_events(stakes, "vault_rows"),
        to_boundary_events(emode, "emode_rows"),
    ]
    changes_by_day = (
        union_all(changes).dropna(subset=ACCOUNT_KEYS).groupBy(*ACCOUNT_KEYS, "day")
    )
    return changes_by_day.agg(
        F.max("prime_user").alias("prime_user"),
        *(F.sum(name).alias(name) for name in count_columns),
    ).select(
        *ACCOUNT_KEYS,
        "day",
        F.lead("day").over(window).alias("next_update_day"),
        F.last("prime_user", ignorenulls=True).over(window).alias("prime_user"),
        *(F.zeroifnull(F.sum(name).over(window)).alias(name) for name in count_columns),
    )


def label_intervals(
    account_events: DataFrame, stakes: DataFrame, emode: DataFrame, salter: HotKeySalter
) -> DataFrame:
    """Build each account's label intervals, with one row per active e-mode group, or a single row if there is none.

    ``label_copies`` counts the combinations of feed rows that produce the same labels. ``salter`` must be built from
    the e-mode feed, the only feed with an unbounded number of distinct label values per account.
    """
    group_keys = [*ACCOUNT_KEYS, "emode_flag", "pool_id"]
    group_intervals = validity_intervals(
        count_active_intervals(emode, group_keys), group_keys
    ).filter("covering_rows > 0")
    salted_groups = salter.deal(group_intervals).select(F.struct("*").alias("emode"))
    join_condition = """
        chain = emode.chain and user_address = emode.user_address and _lane = emode._lane
        and emode.day <= day and coalesce(day < emode.next_update_day, true)
    """
    return (
        salter.repeat(sweep_labels(account_events, stakes, emode))
        .join(salted_groups, F.expr(join_condition), "left")
        .filter("emode is not null or emode_rows = 0 and _lane = 0")
        .selectExpr(
            *ACCOUNT_KEYS,
            "day",
            "next_update_day",
            "prime_user",
            "int(vault_rows > 0) as vault_staker",
            "int(multisig_rows > 0) as safe_multisig",
            "emode.emode_flag as emode_user",
            "emode.pool_id as emode_group",
            "greatest(vault_rows, 1) * greatest(multisig_rows, 1) * coalesce(emode.covering_rows, 1) as label_copies",
        )
    )


def label_timeline(
    account_events: DataFrame, account_intervals: DataFrame, settings: Settings
) -> DataFrame:
    """Return each account's maximal date ranges with constant ``prime_user``, ``vault_staker`` and ``emode_group``.

    Labels can only change at membership events and interval boundaries, so only those days are evaluated.
    """
    membership = end_of_day_membership(account_events)
    vault = vault_intervals(account_intervals).dropna(subset=ACCOUNT_KEYS)
    emode = emode_intervals(account_intervals, settings.home_chain).dropna(
        subset=ACCOUNT_KEYS
    )

    boundary_exprs = [
        *ACCOUNT_KEYS,
        "explode(array(day, greatest(day, next_update_day))) as day",
    ]
    change_days = union_all(
        [
            membership.select(*ACCOUNT_KEYS, "day"),
            vault.selectExpr(*boundary_exprs),
            emode.selectExpr(*boundary_exprs),
        ]
    ).distinct()

    group_keys = [*ACCOUNT_KEYS, "pool_id"]
    group_intervals = validity_intervals(
        count_active_intervals(drop_empty_intervals(emode), group_keys), group_keys
    ).filter("covering_rows > 0")
    join_condition = """
        change.chain = spell.chain and change.user_address = spell.user_address
        and spell.day <= change.day and coalesce(change.day < spell.next_update_day, true)
    """
    with_emode_group = (
        change_days.alias("change")
        .join(group_intervals.alias("spell"), F.expr(join_condition), "left")
        .groupBy("change.chain", "change.user_address", "change.day")
        .agg(F.expr("coalesce(max(pool_id), 0) as emode_group"))
    )
    stakes = count_active_intervals(vault.filter("staked_amount > 0"), ACCOUNT_KEYS)
    labelled = asof_join(
        with_emode_group, ACCOUNT_KEYS, membership=membership, stakes=stakes
    ).selectExpr(
        *ACCOUNT_KEYS,
        "day",
        "coalesce(membership.prime_user, 0) as prime_user",
        "if(stakes.covering_rows > 0, 1, 0) as vault_staker",
        "emode_group",
    )
    return merge_consecutive_runs(
        labelled,
        ACCOUNT_KEYS,
        ["prime_user", "vault_staker", "emode_group"],
        settings.run_date,
    )


def membership_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert Prime membership mint and burn events into validity intervals per account."""
    return validity_intervals(
        end_of_day_membership(read_source(spark, source_dir, "account_events")),
        ACCOUNT_KEYS,
    )


def account_label_timeline(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge membership, staking and e-mode into one history per account, including accounts with no position."""
    sources = SourceFolder(spark, source_dir)
    return label_timeline(
        sources["account_events"], sources["account_intervals"], settings
    )
