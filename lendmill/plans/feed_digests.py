"""Daily digests for detecting changes in ledger inputs that have no ingestion timestamp.

Each digest is an exact sum of row hashes, so it is independent of row order and partitioning. Duplicate rows are
counted, as they are in the ledger, and only one row per day and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.time import to_utc_date
from lendmill.operators.temporal import with_bin_from_boundaries
from lendmill.plans.ledger import MARKET_COLUMNS, quotes_of_markets
from lendmill.plans.period import Period
from lendmill.plans.prices import mask_price_spikes
from lendmill.settings import Settings
from lendmill.sources.schemas import DATE, RAW_DECIMAL, columns
from lendmill.sources.tables import Sources

QUOTE_COLUMNS = ["blockchain", "contract_address", "price_time", "price"]
EMODE_COLUMNS = ["user_address", "emode_flag", "pool_id", "pool_name"]

EMODE_DIGESTS_SCHEMA = columns(evt_block_date=DATE, emode_digest=RAW_DECIMAL)


def row_digest(column_names: Sequence[str]) -> Column:
    """Hash the given columns and their null flags, casting to decimal so that sums are exact and do not overflow."""
    return F.xxhash64(*column_names, *map(F.isnull, column_names)).cast(RAW_DECIMAL)


def market_digests(market_info: DataFrame) -> DataFrame:
    """Compute a daily ``market_digest`` over the market table columns used by the ledger."""
    row_hash = row_digest(MARKET_COLUMNS)
    return market_info.groupBy(F.col("day").alias("evt_block_date")).agg(
        F.sum(row_hash).alias("market_digest")
    )


def quote_digests(sources: Sources, settings: Settings, period: Period) -> DataFrame:
    """Compute a daily ``quote_digest`` over the period's minute quotes for the markets' underlying tokens."""
    quotes = quotes_of_markets(
        period.moments_of(sources.dated("prices_minute"), "price_time"),
        sources["markets"],
    )
    quotes_by_day = mask_price_spikes(quotes, settings.spike).groupBy(
        to_utc_date("price_time").alias("evt_block_date")
    )
    return quotes_by_day.agg(F.sum(row_digest(QUOTE_COLUMNS)).alias("quote_digest"))


def emode_digests(
    emode: DataFrame, block_ranges: Mapping[date, tuple[int, int]]
) -> DataFrame:
    """Compute a daily ``emode_digest`` of the group memberships active in each day's inclusive block range.

    The digest covers the membership snapshot at the first block and subsequent changes through the last, so closing an
    old interval today does not affect earlier days. Start and end events are summed in bins bounded by the block ranges,
    so intervals are never exploded into days and the prefix sums have at most two rows per day. Ranges may overlap.
    """
    if not block_ranges:
        return emode.sparkSession.createDataFrame([], EMODE_DIGESTS_SCHEMA)
    bin_by_block = {
        boundary: bin_index
        for bin_index, boundary in enumerate(
            sorted({block for bounds in block_ranges.values() for block in bounds})
        )
    }
    boundary_events = (
        emode.filter(
            "block_number is not null and (next_update_block is null or next_update_block > block_number)"
        )
        .withColumn("member", row_digest(EMODE_COLUMNS))
        .selectExpr(
            "member",
            "stack(2, block_number, 1, next_update_block, -1) as (block, step)",
        )
        .filter("block is not null")
    )
    events_by_bin = with_bin_from_boundaries(
        boundary_events, "cell", "cast(block as decimal(20, 0)) - 1", list(bin_by_block)
    ).groupBy("cell")
    hash_sums = (
        F.sum(F.col("step") * row_hash)
        for row_hash in (F.col("member"), row_digest(["member", "block"]))
    )
    bin_totals = {
        bin_index: (int(member_sum), int(change_sum))
        for bin_index, member_sum, change_sum in events_by_bin.agg(*hash_sums).collect()
    }
    member_prefix_sums, change_prefix_sums = (
        list(accumulate(deltas))
        for deltas in zip(
            *(bin_totals.get(bin_index, (0, 0)) for bin_index in bin_by_block.values())
        )
    )
    digests = [
        (
            day,
            Decimal(
                member_prefix_sums[bin_by_block[first]]
                + change_prefix_sums[bin_by_block[last]]
                - change_prefix_sums[bin_by_block[first]]
            ),
        )
        for day, (first, last) in block_ranges.items()
    ]
    return emode.sparkSession.createDataFrame(digests, EMODE_DIGESTS_SCHEMA)
