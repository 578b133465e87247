"""A day-partitioned Parquet table that is updated by overwriting whole partitions."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from lendmill.files import StoragePath
from lendmill.session import default_options

_BUILT_MARKER = "_BUILT"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

# Use enough shuffle partitions that days rarely collide. AQE then coalesces small partitions and splits only the
# large ones; splitting a partition that holds several days would produce small files for each of them.
_DAY_PARTITIONS = 1_024

_COPIES_PER_SPLIT = 2**16

# Each task keeps one writer open per day, for up to seven weeks of days. Beyond that it falls back to sorting by day,
# which spills if the rows were exploded from a much smaller input. The row group size bounds each writer's memory use.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "50"}
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}


def spread_days(rows: DataFrame, day_column: str, *further_keys: str) -> DataFrame:
    """Repartition across all cores to write one file per day. Intended for tables with small daily partitions."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, day_column, *further_keys
    )


def spread_copies(rows: DataFrame, day_column: str) -> DataFrame:
    """Repartition by day before replicating each row ``copies`` times. Large counts are split across tasks."""
    splits = rows.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_SPLIT})) as _first"
    )
    copy_index = F.expr(
        f"explode(sequence(1L, least(copies - _first, {_COPIES_PER_SPLIT})))"
    )
    return (
        spread_days(splits, day_column, "_first")
        .withColumn("copies", copy_index)
        .drop("copies", "_first")
    )


def rebalance_days(rows: DataFrame, day_column: str, *further_keys: str) -> DataFrame:
    """Rebalance rows so that the number of write tasks and files for each day scales with its size."""
    return rows.hint("rebalance", _DAY_PARTITIONS, day_column, *further_keys)


def is_in_days(day: str | Column, days: Collection[date | None]) -> Column:
    """Return a null-safe predicate that tests whether ``day`` is in ``days``, which may include None."""
    day = F.col(day) if isinstance(day, str) else day
    is_listed = day.isNotNull() & day.isin(
        [value for value in days if value is not None]
    )
    return is_listed | day.isNull() if None in days else is_listed


class DayTable:
    """A day-partitioned table with an explicit schema. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        day_column: str = "day",
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, str(folder))
        self.schema = schema
        self.day_column = day_column
        self._scan: DataFrame | None = None

    def at(self, folder: str) -> DayTable:
        """Return a table at ``folder`` with the same schema and partition column."""
        return DayTable(self.spark, folder, self.schema, self.day_column)

    def is_built(self) -> bool:
        """Return whether a full build has ever completed. Data files alone may be left over from a failed build."""
        return (self.path / _BUILT_MARKER).exists()

    def mark_built(self) -> None:
        (self.path / _BUILT_MARKER).touch()

    def read(self) -> DataFrame:
        """Read the table with columns in schema order. The file listing is cached until the next write."""
        if self._scan is None:
            self._scan = (
                self.spark.read.schema(self.schema)
                .parquet(self.path.uri)
                .to(self.schema)
            )
        return self._scan

    def day_versions(self) -> dict[date | None, str]:
        """Return a version hash for each day partition that changes on every write to it. No files are opened.

        The hash covers the partition's file names, which Spark makes unique to each write.
        """
        hashes = defaultdict(hashlib.sha256)
        for file in (
            sorted(self.at(self.path.uri).read().inputFiles())
            if self.path.exists()
            else ()
        ):
            *_, partition_dir, file_name = file.split("/")
            hashes[partition_dir.partition("=")[2]].update(file_name.encode())
        return {
            None if day == _NULL_DAY else date.fromisoformat(day): sha.hexdigest()
            for day, sha in hashes.items()
        }

    def day_sizes(self) -> DataFrame:
        """Return ``row_count``, ``files`` and ``bytes`` for each ``day`` without reading any data columns."""
        file_size = (
            "if(_metadata.row_index = 0, _metadata.file_size, null) as file_size"
        )
        return (
            self.read()
            .selectExpr(f"{self.day_column} as day", file_size)
            .groupBy("day")
            .agg(
                F.expr("count(*) as row_count"),
                F.expr("count(file_size) as files"),
                F.expr("sum(file_size) as bytes"),
            )
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the day partitions present in ``rows``, including the null partition.

        Each task writes one file per day it holds, so repartition by day first. Spark stages the files and commits the
        partitions only after all tasks have succeeded. Existing partitions remain readable until then, even by the job
        that overwrites them.
        """
        writer = (
            rows.selectExpr(*self.schema.names)
            .to(self.schema)
            .write.partitionBy(self.day_column)
        )
        # Amounts rarely repeat within a day, so dictionary encoding would only waste time and memory.
        amounts = (
            field.name for field in self.schema if field.dataType == DoubleType()
        )
        writer = writer.options(
            **_FILE_OPTIONS,
            **{f"parquet.enable.dictionary#{name}": "false" for name in amounts},
        )
        with default_options(rows.sparkSession, _CONCURRENT_WRITER_OPTIONS):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path.uri)
        self._scan = None

    def empty_day(self, day: date | None) -> None:
        """Truncate a day partition, which the dynamic overwrite in ``replace_days`` cannot do."""
        empty_df = (
            self.spark.createDataFrame([], self.schema).drop(self.day_column).limit(0)
        )
        empty_df.write.mode("overwrite").parquet(
            (self.path / f"{self.day_column}={day or _NULL_DAY}").uri
        )
        self._scan = None
