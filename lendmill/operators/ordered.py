"""Running aggregates per key, for keys too large for a single task.

A window function sends all rows of a key to one task, and a single router or market can account for a third of a table.
To handle this skew, rows are first range-partitioned by key and sort order into partitions of similar size. Windows
then run within each partition, and a key that spans several partitions gets a carry-in aggregated from the others. At
most one key crosses each partition boundary, so the carry-ins are always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.workspace import materialize

# ``monotonically_increasing_id`` starts each partition's row IDs at a multiple of this value.
_ROW_ID_STRIDE = 2**33

_DUMMY_KEY = "_only_key"


@dataclass(frozen=True)
class RunningAggregate:
    """Definition of a cumulative aggregate over a key's ordered rows.

    Attributes:
        value: Input expression, evaluated for each row.
        summarize: Aggregate function that reduces a key's values in one partition to a partial aggregate.
        accumulate: Window aggregate function, applied to both rows and partial aggregates.
        merge: Function that combines the partition-local result with the carry-in.
        include_current: Whether the window frame includes the current row.
        backwards: Whether to accumulate in descending order, from the key's last row to its first.
    """

    value: Column
    summarize: Callable[[Column], Column]
    accumulate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    include_current: bool = True
    backwards: bool = False


def running_sum(expr: str, include_current: bool = True) -> RunningAggregate:
    """Define the running sum of a SQL expression, defaulting to 0 for an empty frame."""

    def add(local_sum: Column, carry_in: Column) -> Column:
        return F.coalesce(local_sum + carry_in, local_sum, carry_in, F.lit(0))

    return RunningAggregate(F.expr(expr), F.sum, F.sum, add, include_current)


def running_min(expr: str, include_current: bool = True) -> RunningAggregate:
    """Define the running minimum of a SQL expression."""
    return RunningAggregate(F.expr(expr), F.min, F.min, F.least, include_current)


def last_non_null(expr: str) -> RunningAggregate:
    """Define a forward fill: the last non-null value of a SQL expression up to and including the current row."""
    return RunningAggregate(
        F.expr(expr),
        lambda column: F.max_by(column, _row_id_if_not_null(column)),
        _last_ignore_nulls,
        F.coalesce,
    )


def previous_non_null(expr: str) -> RunningAggregate:
    """Define an aggregate for the last non-null value of a SQL expression before the current row."""
    return replace(last_non_null(expr), include_current=False)


def next_non_null(expr: str) -> RunningAggregate:
    """Define an aggregate for the first non-null value of a SQL expression after the current row."""
    return replace(
        previous_non_null(expr),
        summarize=lambda column: F.min_by(column, _row_id_if_not_null(column)),
        backwards=True,
    )


def _row_id_if_not_null(column: Column) -> Column:
    return F.when(column.isNotNull(), F.col("_place"))


def _last_ignore_nulls(column: Column) -> Column:
    return F.last(column, ignorenulls=True)


@dataclass(frozen=True)
class RangePartitionedRows:
    """The result of ``range_partition_and_sort``. Multiple scans can reuse the same partitioning.

    ``opening_keys`` holds the keys that start a partition. Only these keys can span multiple partitions.
    """

    ranged: DataFrame
    keys: Sequence[str]
    opening_keys: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range", "_place", _DUMMY_KEY)

    def with_columns(self, **columns: Column) -> RangePartitionedRows:
        """Add row-level columns for use in a later scan."""
        return replace(self, ranged=self.ranged.withColumns(columns))

    def scan(self, **aggregates: RunningAggregate) -> RangePartitionedRows:
        """Add running columns, which must all run in the same direction."""
        directions = {agg.backwards for agg in aggregates.values()}
        if len(directions) != 1:
            raise ValueError(
                "The columns of one scan must all run in the same direction"
            )
        direction = F.desc if directions.pop() else F.asc

        join_condition = F.expr(
            "_range = _carry._range and _place between _carry._first and _carry._last"
        )
        joined = self.ranged.join(
            F.broadcast(self._carries(aggregates, direction)), join_condition, "left"
        )
        local_window = Window.partitionBy(*self.keys, "_range").orderBy(
            direction("_place")
        )
        results = {}
        for name, agg in aggregates.items():
            frame = local_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.include_current else -1
            )
            results[name] = agg.merge(
                agg.accumulate(agg.value).over(frame), F.col(f"_carry.{name}")
            )
        return replace(self, ranged=joined.withColumns(results).drop("_carry"))

    def _carries(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Compute the carry-in from preceding partitions for each key that crosses a partition boundary."""
        is_boundary_key = " and ".join(f"{key} <=> _opening_{key}" for key in self.keys)
        boundary_key_rows = self.ranged.join(
            F.broadcast(self.opening_keys), F.expr(is_boundary_key), "left_semi"
        )
        partial_aggs = boundary_key_rows.groupBy(*self.keys, "_range").agg(
            F.expr("min(_place) as _first"),
            F.expr("max(_place) as _last"),
            *(agg.summarize(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("_range"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = [
            agg.accumulate(F.col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_ins = partial_aggs.select(
            F.struct("_range", "_first", "_last", *carry_columns).alias("_carry"),
            F.count("*").over(preceding_window).alias("_ranges_before"),
        )
        return carry_ins.filter("_ranges_before > 0").drop("_ranges_before")


def range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> RangePartitionedRows:
    """Range-partition and sort ``rows`` by ``keys`` and ``order_by``. With no keys, all rows form a single group.

    Partition boundaries are sampled, so the result is materialized to fix them before any downstream use.
    """
    if not keys:
        rows, keys = rows.withColumn(_DUMMY_KEY, F.lit(0)), [_DUMMY_KEY]
    partitioned = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    with_row_ids = partitioned.selectExpr(
        "*", "spark_partition_id() as _range", "monotonically_increasing_id() as _place"
    )
    materialized = materialize(
        with_row_ids.withColumn(
            "_opens", F.expr(f"_range > 0 and _place % {_ROW_ID_STRIDE} = 0")
        )
    )
    boundary_keys = materialized.filter("_opens").selectExpr(
        *(f"{key} as _opening_{key}" for key in keys)
    )
    return RangePartitionedRows(materialized.drop("_opens"), keys, boundary_keys)
