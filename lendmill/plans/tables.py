"""Definitions of the four published tables: their inputs, build logic and storage locations."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmill.plans import ledger, market_info, market_stats, user_stats
from lendmill.plans.market_totals import DAILY_TOTALS_SPECS, MarketTotals
from lendmill.plans.period import ALL_HISTORY, Period
from lendmill.settings import Settings
from lendmill.sinks.day_table import DayTable, spread_days
from lendmill.sinks.named_table import NamedDayTable
from lendmill.sources.tables import SourceFolder, Sources
from lendmill.workspace import materialize

MARKET_INFO = "daily_market_info"
MARKET_STATS = "daily_market_stats"
LEDGER = "all_user_transactions"
USER_STATS = "daily_user_stats"

# Catalog table names are suffixed with the version of their definitions.
NAME_SUFFIX = "_v2"


@dataclass(frozen=True)
class BuildContext:
    """Inputs for building a table. ``upstream`` returns a full upstream table by name."""

    sources: Sources
    upstream: Callable[[str], DataFrame]
    settings: Settings
    period: Period = ALL_HISTORY
    stored_totals: MarketTotals | None = None

    def totals(self, source: str) -> DataFrame:
        """Return a source's totals per market and day, from stored totals if available or else from a full scan."""
        if self.stored_totals:
            return self.stored_totals.of(source)
        return DAILY_TOTALS_SPECS[source].reduce(self.sources[source])


@dataclass(frozen=True)
class PublishedTable:
    """A table definition. ``arrange`` repartitions rows for writing, unless ``make_rows`` already does."""

    schema: StructType
    sources: tuple[str, ...]
    depends_on: tuple[str, ...]
    make_rows: Callable[[BuildContext], DataFrame]
    arrange: Callable[[DataFrame, str], DataFrame] | None = None
    day_column: str = "day"

    def rows(self, ctx: BuildContext) -> DataFrame:
        """Return the rows for the build period. The period filter is applied last, so it never resets a running total."""
        return ctx.period.days_of(self.make_rows(ctx), self.day_column)

    def write(self, ctx: BuildContext, table: DayTable) -> None:
        """Overwrite the day partitions for which the build produces rows."""
        df = self.rows(ctx)
        table.replace_days(self.arrange(df, self.day_column) if self.arrange else df)


# In dependency order.
TABLES = {
    MARKET_INFO: PublishedTable(
        market_info.SCHEMA,
        sources=("markets", "prices_day", "rate_calls", "parameter_events"),
        depends_on=(),
        make_rows=lambda ctx: market_info.market_info(
            ctx.sources, ctx.totals("rate_calls"), ctx.settings
        ),
    ),
    MARKET_STATS: PublishedTable(
        market_stats.SCHEMA,
        sources=("lending_events", "accruals", "liquidations"),
        depends_on=(MARKET_INFO,),
        make_rows=lambda ctx: market_stats.market_stats(
            ctx.sources,
            ctx.upstream(MARKET_INFO),
            ctx.totals("lending_events"),
            ctx.totals("accruals"),
            ctx.settings,
        ),
        arrange=spread_days,
    ),
    LEDGER: PublishedTable(
        ledger.SCHEMA,
        sources=(
            "markets",
            "lending_events",
            "token_transfers",
            "prices_minute",
            "account_intervals",
        ),
        depends_on=(MARKET_INFO,),
        make_rows=lambda ctx: ledger.ledger(
            ctx.sources, ctx.upstream(MARKET_INFO), ctx.settings, ctx.period
        ),
        arrange=ledger.arrange_ledger,
        day_column="evt_block_date",
    ),
    USER_STATS: PublishedTable(
        user_stats.SCHEMA,
        sources=("lending_events", "fees_paid", "account_intervals", "account_events"),
        depends_on=(MARKET_INFO, LEDGER),
        make_rows=lambda ctx: user_stats.user_stats(
            ctx.sources,
            ctx.upstream(LEDGER),
            ctx.upstream(MARKET_INFO),
            ctx.settings,
            ctx.period.since,
        ),
    ),
}


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the given table names and their upstream dependencies, in dependency order."""
    required_tables = {
        table_name for name in names for table_name in (name, *TABLES[name].depends_on)
    }
    return [name for name in TABLES if name in required_tables]


class Warehouse:
    """A directory that stores the published tables, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = str(folder).rstrip("/")
        self.tables = {
            name: DayTable(spark, f"{root}/{name}", table.schema, table.day_column)
            for name, table in TABLES.items()
        }

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()


class NamedWarehouse(Warehouse):
    """The published tables in an existing catalog namespace, stored at its location and read by name."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        super().__init__(spark, spark.catalog.getDatabase(namespace).locationUri)
        self.tables = {
            name: NamedDayTable(f"{namespace}.{name}{NAME_SUFFIX}", table)
            for name, table in self.tables.items()
        }


class ReportInputs:
    """Sources and published tables for reports. Tables are read from ``warehouse`` if given, or computed on demand."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings,
        warehouse: Warehouse | None = None,
    ) -> None:
        self.sources = SourceFolder(spark, source_dir)
        self.settings = settings
        self.warehouse = warehouse
        self._computed: dict[str, DataFrame] = {}

    def rows(self, name: str) -> DataFrame:
        """Return a table as a lazy DataFrame, so that Spark can prune unused columns."""
        if self.warehouse:
            return self.warehouse.read(name)
        self.sources.check(
            source
            for table in with_upstream([name])
            for source in TABLES[table].sources
        )
        return TABLES[name].rows(
            BuildContext(self.sources, self.computed, self.settings)
        )

    def computed(self, name: str) -> DataFrame:
        """Return a table that is computed at most once, for plans that read it several times."""
        if name not in self._computed:
            self._computed[name] = (
                self.rows(name) if self.warehouse else materialize(self.rows(name))
            )
        return self._computed[name]

    def counted(self, name: str) -> DataFrame:
        """Return a table with duplicate counts in ``copies``. Positions computed on demand are never materialized."""
        if self.warehouse or name != USER_STATS:
            return self.computed(name).withColumn("copies", F.lit(1))
        upstream = self.computed(LEDGER), self.computed(MARKET_INFO)
        return user_stats.user_stats_with_duplicate_counts(
            self.sources, *upstream, self.settings
        )
