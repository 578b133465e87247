"""Compaction of the small files that separate loads leave in a day partition."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.sinks.day_table import DayTable, is_in_days

# A file is full when it reaches either limit. A byte limit alone is not enough: identical rows compress to almost
# nothing, so a single task would have to write all of them.
TARGET_FILE_BYTES = 128 * 2**20
TARGET_FILE_ROWS = 1_000_000

# Compact a partition in place when its average file is below this fraction of the target size.
SMALL_FILE_RATIO = 1 / 16


def compact(
    table: DayTable, since: date | None = None, file_rows: int = TARGET_FILE_ROWS
) -> list[date | None]:
    """Compact fragmented partitions from ``since`` onward in place and return their days. Others are untouched."""
    files = table.read().inputFiles()
    if len({file.rpartition("/")[0] for file in files}) == len(files):
        return []
    file_counts = _file_counts_by_day(table, file_rows)
    if since is not None:
        file_counts = file_counts.filter(F.col("day") >= since)
    fragmented = file_counts.filter(
        f"files > ceil(full_files) and full_files / files < {SMALL_FILE_RATIO}"
    ).toArrow()
    days = fragmented["day"].to_pylist()
    if days:
        rows = table.read().filter(is_in_days(table.day_column, days))
        table.replace_days(_repartition_into_files(rows, table.day_column, fragmented))
    return days


def compact_into(
    table: DayTable, folder: str, file_rows: int = TARGET_FILE_ROWS
) -> DayTable:
    """Write a compacted copy of the whole table to ``folder``, leaving the original unchanged."""
    target = table.at(folder)
    target.replace_days(
        _repartition_into_files(
            table.read(),
            table.day_column,
            _file_counts_by_day(table, file_rows).toArrow(),
        )
    )
    target.mark_built()
    return target


def _file_counts_by_day(table: DayTable, file_rows: int) -> DataFrame:
    """Return each day's current file count (``files``) and fractional count at the target size (``full_files``)."""
    full_files = (
        f"greatest(bytes / {TARGET_FILE_BYTES}, row_count / {file_rows}) as full_files"
    )
    return table.day_sizes().selectExpr("day", "files", full_files)


def _repartition_into_files(
    rows: DataFrame, day_column: str, file_counts: pa.Table
) -> DataFrame:
    """Repartition stored rows so that each day is written with exactly its target number of files.

    Output files are numbered consecutively and assigned to tasks round-robin. Each row is assigned to one of its day's
    files by hashing its source file path and row index. That pair is unique, unlike the row's content, and is
    deterministic across task retries, unlike a random number. ``file_counts`` has one row per day, so it is small
    enough to broadcast.
    """
    spark = rows.sparkSession
    full_files = file_counts["full_files"].to_numpy()
    num_files = np.ceil(full_files).astype(np.int64)
    file_ranges = pa.table(
        {
            "_day": file_counts["day"],
            "_files": num_files,
            "_first": num_files.cumsum() - num_files,
        }
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(full_files.sum())
    )
    return (
        rows.withColumn(
            "_ticket", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        .join(
            F.broadcast(spark.createDataFrame(file_ranges)),
            F.col(day_column).eqNullSafe(F.col("_day")),
        )
        .repartitionById(
            num_partitions,
            F.expr(f"int((_first + pmod(_ticket, _files)) % {num_partitions})"),
        )
    )
