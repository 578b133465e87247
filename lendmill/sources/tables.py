"""Source table readers that validate each table against its declared schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmill.files import StoragePath
from lendmill.session import run_concurrently
from lendmill.sources.schemas import (
    DATE,
    SOURCE_SCHEMAS,
    TEXT,
    SchemaError,
    check_schema,
)

# UTC date of a row's event or price time, taken from its partition value. Null if the row has no such partition.
PARTITION_DAY = "partition_day"

# Like ``PARTITION_DAY``, but for the UTC date of ``ingested_at``.
ARRIVAL_DAY = "arrival_day"


def partition_days(
    name: str, df: DataFrame, event_date_col: str | None, arrival_date_col: str | None
) -> list[Column]:
    """Cast any given partition columns (date or ISO string) to dates named ``PARTITION_DAY`` and ``ARRIVAL_DAY``."""
    columns_by_alias = {PARTITION_DAY: event_date_col, ARRIVAL_DAY: arrival_date_col}
    return [
        _as_date(name, df, column).alias(alias)
        for alias, column in columns_by_alias.items()
        if column
    ]


def _as_date(name: str, df: DataFrame, column: str) -> Column:
    actual_type = {field.name.lower(): field.dataType for field in df.schema}.get(
        column.lower()
    )
    if actual_type not in (DATE, TEXT):
        reason = (
            "is missing"
            if actual_type is None
            else f"is {actual_type.simpleString()}, not date"
        )
        raise SchemaError(f"{name}: the partition column {column} {reason}")
    return df[column].cast(DATE)


class Sources(ABC):
    """Source tables for one run, keyed by name. Each is opened once so that all steps read the same files."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.dated(name).drop(PARTITION_DAY, ARRIVAL_DAY)

    def dated(self, name: str) -> DataFrame:
        """Return a table with its ``PARTITION_DAY`` and ``ARRIVAL_DAY`` columns, if any, for partition pruning."""
        if name not in self._opened:
            self._opened[name] = self.open(name)
        return self._opened[name]

    @abstractmethod
    def open(self, name: str) -> DataFrame:
        """Read a table's declared columns and any partition date columns, or raise ``SchemaError``."""

    def check(self, names: Iterable[str]) -> None:
        """Open the named tables and report all validation failures in a single ``SchemaError``."""
        errors = []
        for future in run_concurrently(
            self.spark, self.dated, sorted(set(names) - self._opened.keys())
        ).values():
            try:
                future.result()
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("\n".join(errors))


class SourceFolder(Sources):
    """Source tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    ``partition_columns`` maps each table name to its partition column for the UTC event or price date.
    ``arrival_columns`` does the same for the UTC date of ``ingested_at``. A table may be partitioned by both.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_columns: Mapping[str, str] | None = None,
        arrival_columns: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.partition_columns = partition_columns or {}
        self.arrival_columns = arrival_columns or {}

    def open(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        expected_schema = SOURCE_SCHEMAS[name]
        partition_cols = self.partition_columns.get(name), self.arrival_columns.get(
            name
        )
        # Spark infers the schema from a single file. Use the latest partition, which every run reads anyway.
        dirs = [
            d
            for col in filter(None, partition_cols)
            for d in StoragePath(self.spark, path).glob(f"{col}=[0-9]*")
        ]
        probe = (
            self.spark.read.load(dirs[-1].uri, "parquet", basePath=path)
            if dirs
            else self.spark.read.parquet(path)
        )
        check_schema(name, probe.schema, expected_schema)
        if not any(partition_cols):
            return self.spark.read.schema(expected_schema).parquet(path)
        extra_fields = [
            field
            for field in probe.schema
            if field.name.lower() not in expected_schema.names
        ]
        df = self.spark.read.schema(
            StructType([*expected_schema, *extra_fields])
        ).parquet(path)
        return df.select(
            *expected_schema.names, *partition_days(name, df, *partition_cols)
        )


class SourceCatalog(Sources):
    """Catalog tables or views named ``<database>.<name>``. Partition columns are configured as in ``SourceFolder``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        partition_columns: Mapping[str, str] | None = None,
        arrival_columns: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.database = database
        self.partition_columns = partition_columns or {}
        self.arrival_columns = arrival_columns or {}

    def open(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}")
        expected_schema = SOURCE_SCHEMAS[name]
        check_schema(name, df.schema, expected_schema)
        partition_cols = self.partition_columns.get(name), self.arrival_columns.get(
            name
        )
        return df.select(
            *expected_schema.names, *partition_days(name, df, *partition_cols)
        )


class IncrementalSources(Sources):
    """Sources filtered to ``since <= ingested_at < until``. Tables without ``ingested_at`` are not filtered.

    For tables partitioned by ingestion date, partitions outside the range are pruned.
    """

    def __init__(
        self, sources: Sources, since: datetime | None, until: datetime
    ) -> None:
        super().__init__(sources.spark)
        self.whole = sources
        self.since = since
        self.until = until

    def open(self, name: str) -> DataFrame:
        df = self.whole.dated(name)
        ingested_at = F.col("ingested_at")
        arrival_day = F.col(ARRIVAL_DAY)
        if "ingested_at" not in df.columns:
            return df
        inclusive_end = self.until.astimezone(timezone.utc) - timedelta(microseconds=1)
        df = df.filter(ingested_at < self.until)
        partition_filter = arrival_day <= inclusive_end.date()
        if self.since is not None:
            df = df.filter(ingested_at >= self.since)
            partition_filter &= (
                arrival_day >= self.since.astimezone(timezone.utc).date()
            )
        return (
            df.filter(arrival_day.isNull() | partition_filter)
            if ARRIVAL_DAY in df.columns
            else df
        )


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a source folder and validate its schema."""
    return SourceFolder(spark, folder)[name]
