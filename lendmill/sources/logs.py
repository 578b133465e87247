"""Raw log handling: column mappings per event kind, deduplication, and token holder identification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.relational import first_per_key, bloom_semi_join
from lendmill.settings import ZERO_ADDRESS

MARKET_KEYS = ["chain", "contract_address"]
POSITION_KEYS = [*MARKET_KEYS, "account"]
HOLDER_KEYS = [*MARKET_KEYS, "holder"]
TOKEN_KEYS = ["blockchain", "contract_address"]

# Deduplication keys for logs. The highest-cardinality column comes first, because Spark sorts by a prefix of the first
# key and compares full rows only on a tie.
LENDING_LOG_KEYS = ["evt_tx_hash", "evt_index", "chain"]
ACCRUAL_LOG_KEYS = ["evt_block_number", "evt_index", "chain"]
TRANSFER_LOG_KEYS = ["tx_hash", "evt_index", "chain"]

EVENT_ORDER = ["evt_block_time", "evt_index", "evt_tx_hash"]


@dataclass(frozen=True)
class EventKind:
    """A kind of lending event: its ledger action and the columns it populates."""

    action: str
    account: str
    amount: str
    tokens: str | None = None
    debt: str | None = None
    payer: str | None = None

    @property
    def filled_columns(self) -> list[str]:
        return [
            name
            for name in (self.account, self.amount, self.tokens, self.debt, self.payer)
            if name
        ]


EVENT_KINDS = {
    "mint": EventKind("supply", "minter", "mintamount", tokens="minttokens"),
    "mint_behalf": EventKind(
        "supply", "receiver", "mintamount", tokens="minttokens", payer="payer"
    ),
    "redeem": EventKind("redeem", "redeemer", "redeemamount", tokens="redeemtokens"),
    "borrow": EventKind("borrow", "borrower", "borrowamount", debt="accountborrows"),
    "repay": EventKind(
        "repay", "borrower", "repayamount", debt="accountborrows", payer="payer"
    ),
}

LENDING_ACTIONS = ("supply", "redeem", "borrow", "repay")


def _case_by_event_kind(expressions: dict[str, str | None]) -> Column:
    branches = " ".join(
        f"when '{name}' then {value}" for name, value in expressions.items() if value
    )
    return F.expr(f"case evt_name {branches} end")


def normalize_actions(events: DataFrame) -> DataFrame:
    """Add ``action``, ``account``, ``amount``, ``tokens``, ``debt`` and ``day`` to lending events of any kind.

    Values come from the source columns mapped to each event's kind; values in other columns are ignored.
    """
    mapped_columns = {
        field: _case_by_event_kind(
            {name: getattr(kind, field) for name, kind in EVENT_KINDS.items()}
        )
        for field in ("account", "amount", "tokens", "debt")
    }
    action = _case_by_event_kind(
        {name: f"'{kind.action}'" for name, kind in EVENT_KINDS.items()}
    )
    return events.withColumns(
        {"action": action, **mapped_columns, "day": to_utc_date("evt_block_time")}
    )


def account_actions(events: DataFrame) -> DataFrame:
    """Filter normalized events to those with a non-null account and a positive amount."""
    return events.filter("account is not null and amount > 0")


def debt_reports(events: DataFrame) -> DataFrame:
    """Return borrow and repay events with a non-null borrower. ``max(report)`` selects the latest reported debt."""
    reports = normalize_actions(events).filter(
        "action in ('borrow', 'repay') and borrower is not null"
    )
    return reports.withColumn(
        "report", F.expr("struct(evt_block_time, evt_index, accountborrows)")
    )


def lending_logs(events: DataFrame) -> DataFrame:
    """Deduplicate and normalize lending logs, keeping the earliest ingested record."""
    return normalize_actions(
        first_per_key(events, LENDING_LOG_KEYS, ["ingested_at", "source_table"])
    )


def deduplicate_accrual_logs(accruals: DataFrame) -> DataFrame:
    """Deduplicate accrual logs, keeping the earliest ingested record."""
    return first_per_key(accruals, ACCRUAL_LOG_KEYS, ["ingested_at", "source_table"])


def exclude_markets(markets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter the registry to lending markets by dropping rows whose name is null or in ``names``."""
    return markets.filter(F.col("vtoken").isNotNull() & ~F.col("vtoken").isin(*names))


def with_market_join_keys(markets: DataFrame) -> DataFrame:
    """Rename the registry's key columns to match the market join keys in the logs."""
    return markets.withColumnsRenamed(
        {"blockchain": "chain", "vtoken_contract_address": "contract_address"}
    )


def market_tokens(markets: DataFrame) -> DataFrame:
    """Return each market's underlying token address and decimals, taking the maximum across duplicate entries."""
    return (
        with_market_join_keys(markets)
        .groupBy(*MARKET_KEYS)
        .agg(
            F.max("underlying_token_address").alias("token"),
            F.max("decimals").alias("decimals"),
        )
    )


def filter_to_listed_markets(logs: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep logs whose chain and contract are in the registry. Duplicate registry entries do not duplicate logs."""
    return logs.join(with_market_join_keys(markets), MARKET_KEYS, "left_semi")


def deduplicate_receipt_transfers(
    transfers: DataFrame, markets: DataFrame
) -> DataFrame:
    """Keep each log's earliest ingested record if it transfers a positive amount of a market's receipt token.

    Duplicates may conflict, so all records of a candidate log are deduplicated before that condition is applied. Logs
    of other tokens, which make up most of the table, are filtered out during the scan.
    """
    listed = (
        with_market_join_keys(markets)
        .selectExpr(*MARKET_KEYS, "true as is_listed")
        .distinct()
    )
    move = "if(is_listed and amount > 0, struct(contract_address, block_time, from_address, to_address, amount), null)"
    candidates = bloom_semi_join(
        transfers, filter_to_listed_markets(transfers, markets), TRANSFER_LOG_KEYS
    )
    logs = candidates.join(listed, MARKET_KEYS, "left").selectExpr(
        *TRANSFER_LOG_KEYS, "ingested_at", f"{move} as move"
    )
    deduplicated = first_per_key(logs, TRANSFER_LOG_KEYS, ["ingested_at"])
    return deduplicated.filter("move is not null").select(*TRANSFER_LOG_KEYS, "move.*")


def is_holder(address_column: str) -> Column:
    """Return a predicate for holder addresses, excluding the token's own contract, the zero address and null."""
    return F.expr(f"{address_column} not in (contract_address, '{ZERO_ADDRESS}')")


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Split transfers into a leg for each ``holder``, with ``sign`` 1 for the receiver and -1 for the sender."""
    legs = "inline(array(struct(to_address as holder, 1 as sign), struct(from_address as holder, -1 as sign)))"
    return transfers.selectExpr("*", legs).filter(is_holder("holder"))


def holder_balance_changes(transfers: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each ``holder``'s receipt token credits and debits as a signed ``delta``, with block time and ``day``."""
    legs = transfer_legs(deduplicate_receipt_transfers(transfers, markets))
    return legs.selectExpr(
        *HOLDER_KEYS, "block_time", "sign * amount as delta"
    ).withColumn("day", to_utc_date("block_time"))


def usable_quotes(prices_minute: DataFrame) -> DataFrame:
    """Return one positive ``price`` per token and quoted minute, keeping the highest among duplicates."""
    quotes = prices_minute.dropna(subset=TOKEN_KEYS).filter("price > 0")
    return quotes.groupBy(*TOKEN_KEYS, "price_time").agg(F.expr("max(price) as price"))
