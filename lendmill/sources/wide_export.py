"""Reader for lending event exports whose raw 256-bit integer amounts can exceed Spark's decimal precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.amounts import is_wide, parse_raw, scale_fixed_point
from lendmill.sources.logs import MARKET_KEYS, market_tokens
from lendmill.sources.schemas import LONG, TEXT, columns

SCHEMA = columns(
    chain=TEXT,
    contract_address=TEXT,
    evt_tx_hash=TEXT,
    evt_index=LONG,
    evt_name=TEXT,
    amount=TEXT,
    accountborrows=TEXT,
)
RAW_COLUMNS = ["amount", "accountborrows"]


def read_wide_export(
    spark: SparkSession, folder: str, markets: DataFrame, allow_wide: bool = False
) -> DataFrame:
    """Read a JSON Lines folder and scale each event's amount and debt to token units using its market's decimals.

    Values longer than 38 digits retain only about 16 significant digits, so they fail the job unless ``allow_wide``
    is set. Non-integer values always fail. Events from unlisted markets keep the raw amount, with null scaled values.
    """
    raw_events = spark.read.schema(SCHEMA).option("mode", "FAILFAST").json(folder)
    has_wide_value = F.greatest(
        F.lit(False), *(is_wide(F.col(name)) for name in RAW_COLUMNS)
    )
    parsed_cols = {name: parse_raw(F.col(name), allow_wide) for name in RAW_COLUMNS}
    return (
        raw_events.withColumns({"is_wide": has_wide_value, **parsed_cols})
        .join(market_tokens(markets), MARKET_KEYS, "left")
        .select(
            *(name for name in SCHEMA.names if name not in RAW_COLUMNS),
            "is_wide",
            F.col("amount").alias("amount_raw"),
            scale_fixed_point("amount", "decimals").alias("amount_token"),
            scale_fixed_point("accountborrows", "decimals").alias("borrow_balance"),
        )
    )
