"""Test that catalog tables, like path-based tables, are written without an extra sort."""

from __future__ import annotations

from lendmill.sinks.day_table import DayTable
from lendmill.sinks.named_table import NamedDayTable
from lendmill.sources.schemas import DATE, LONG, columns
from tests.compare import assert_same_rows


def test_initial_and_incremental_partition_writes_do_not_sort(
    spark, plans_run, tmp_path
):
    spark.sql("CREATE NAMESPACE unsorted LOCATION {folder}", folder=str(tmp_path))
    table = NamedDayTable(
        "unsorted.counts",
        DayTable(spark, tmp_path / "counts", columns(day=DATE, id=LONG)),
    )
    df = spark.range(70, numPartitions=1).selectExpr(
        "date'2025-01-01' + int(id % 7) as day", "id"
    )

    for predicate in ("day < '2025-01-05'", "day >= '2025-01-05'"):
        (write_plan,) = (
            plan
            for plan in plans_run(lambda: table.replace_days(df.filter(predicate)))
            if "WriteFiles" in plan
        )
        assert "Sort" not in write_plan
    assert_same_rows(table.read(), df)
