"""Readers for decoded lending events, exported as one directory of JSON Lines per source and event kind."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmill.files import StoragePath
from lendmill.operators.relational import union_all
from lendmill.sources.logs import EVENT_KINDS, normalize_actions
from lendmill.sources.schemas import SOURCE_SCHEMAS

# Sources that cover a single chain and therefore have no ``chain`` column.
SINGLE_CHAIN_SOURCES = {"bnb_native": "bnb", "bnb_delegate": "bnb"}

COMMON_COLUMNS = [
    "contract_address",
    "evt_tx_hash",
    "evt_index",
    "evt_block_number",
    "evt_block_time",
]

_EVENTS_SCHEMA = SOURCE_SCHEMAS["lending_events"]


@dataclass(frozen=True)
class Relation:
    """Events of one kind from one source. ``chain`` is set when the rows have no chain column."""

    source_table: str
    evt_name: str
    chain: str | None

    @property
    def schema(self) -> StructType:
        kind = EVENT_KINDS.get(self.evt_name)
        base_columns = [
            *([] if self.chain else ["chain"]),
            *COMMON_COLUMNS,
            "ingested_at",
        ]
        return StructType(
            [
                _EVENTS_SCHEMA[name]
                for name in base_columns + (kind.filled_columns if kind else [])
            ]
        )

    def read(self, folder: StoragePath) -> DataFrame:
        """Read the relation using its schema. A malformed record fails the job."""
        rows = (
            folder.spark.read.schema(self.schema)
            .option("mode", "FAILFAST")
            .json(folder.uri)
        )
        literals = {
            "source_table": self.source_table,
            "evt_name": self.evt_name,
            "chain": self.chain,
        }
        return rows.withColumns(
            {
                name: F.lit(value)
                for name, value in literals.items()
                if value is not None
            }
        )


def read_lending_events(
    spark: SparkSession,
    folder: str,
    single_chain_sources: Mapping[str, str] = SINGLE_CHAIN_SOURCES,
) -> DataFrame:
    """Stack the relations in ``<folder>/source_table=<source>/evt_name=<kind>`` into the ``lending_events`` table."""
    relations = []
    for path in StoragePath(spark, folder).glob("source_table=*/evt_name=*"):
        source, kind = (
            unquote(part.name.partition("=")[2]) for part in (path.parent, path)
        )
        relations.append(
            Relation(source, kind, single_chain_sources.get(source)).read(path)
        )
    empty_df = spark.range(0).select(
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in _EVENTS_SCHEMA
        )
    )
    return union_all([empty_df, *relations])


def stack_relations(
    spark: SparkSession,
    folder: str,
    single_chain_sources: Mapping[str, str] = SINGLE_CHAIN_SOURCES,
) -> DataFrame:
    """Read exported relations into one normalized table with the account, raw amount, receipt tokens and debt."""
    return normalize_actions(
        read_lending_events(spark, folder, single_chain_sources)
    ).selectExpr(
        "source_table",
        "evt_name",
        "chain",
        *COMMON_COLUMNS,
        "account",
        "amount",
        "tokens",
        "debt as accountborrows",
    )
