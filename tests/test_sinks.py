from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendmill.files import StoragePath
from lendmill.plans.log_store import log_table, upsert_logs
from lendmill.sinks.compaction import compact, compact_into
from lendmill.sinks.day_table import DayTable, rebalance_days
from lendmill.sinks.keyed_table import DELETED, KeyedTable
from lendmill.sinks.restore_points import (
    restore,
    restore_times,
    save_restore_point,
    stored_files,
)
from lendmill.sources.schemas import DATE, LONG, TEXT, columns
from lendmill.sources.tables import read_source
from lendmill.workspace import materialize, materialize_and_test, get_checkpoint_dir
from tests.compare import assert_same_rows, list_files_by_partition, values
from tests.rows import at, day, make_event, make_redelivery

DAILY_SCHEMA = columns(day=DATE, value=LONG)
KEYED_SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    return DayTable(spark, tmp_path / "table", DAILY_SCHEMA)


def write(table: DayTable, *rows: tuple) -> None:
    table.replace_days(
        rebalance_days(table.spark.createDataFrame(rows, DAILY_SCHEMA), "day")
    )


def test_overwrites_only_partitions_in_batch(table):
    write(table, (None, 0), (day(1), 1), (day(2), 2), (day(2), 2))
    write(table, (day(2), 20), (day(3), 30))
    write(table)
    assert values(table.read(), "day", "value") == [
        (None, 0),
        (day(1), 1),
        (day(2), 20),
        (day(3), 30),
    ]


def test_failed_write_leaves_existing_partitions_unchanged(spark, table):
    write(table, (day(1), 1))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "date'2025-01-01' as day", "if(id < 3, id, raise_error('lost')) as value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_days(failing_df)
    assert values(table.at(table.path.uri).read(), "day", "value") == [(day(1), 1)]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    write(table, (day(1), 1))
    table.replace_days(
        spark.createDataFrame(
            [(None, None), (day(2), 2), (day(3), 3)] * 6, DAILY_SCHEMA
        ).repartition(6)
    )
    expected_rows = table.read().toArrow()
    files_before = list_files_by_partition(table.path.uri)

    assert compact(table, since=day(3)) == [day(3)]
    assert set(compact(table)) == {None, day(2)}
    assert compact(table) == []
    files_after = list_files_by_partition(table.path.uri)
    assert {len(files) for files in files_after.values()} == {1}
    assert files_after["day=2025-01-01"] == files_before["day=2025-01-01"]
    assert_same_rows(table.read(), expected_rows)


def test_compaction_splits_large_partition_of_identical_rows_across_files(
    spark, table, tmp_path
):
    table.replace_days(
        spark.range(4_000, numPartitions=12).selectExpr(
            "date'2025-01-01' as day", "7L as value"
        )
    )
    files_before = list_files_by_partition(table.path.uri)
    compacted_table = compact_into(table, tmp_path / "copy", file_rows=1_500)
    assert len(list_files_by_partition(compacted_table.path.uri)["day=2025-01-01"]) == 3
    assert list_files_by_partition(table.path.uri) == files_before
    assert_same_rows(compacted_table.read(), table.read())


def test_restore_rolls_back_to_restore_point(table):
    write(table, (day(1), 1), (day(2), 2))
    saved_at = save_restore_point(table, since=day(2))
    write(table, (day(2), -2))
    restore(table, saved_at)
    assert values(table.read(), "day", "value") == [(day(1), 1), (day(2), 2)]
    with pytest.raises(ValueError, match="no complete restore point"):
        restore(table, at(1))


def test_expired_restore_points_are_listed_as_due_but_not_deleted(table):
    write(table, (None, 0), (day(1), 1), (day(2), 2))
    timestamps = [save_restore_point(table, since) for since in (None, day(2))]
    for retention, status in ((timedelta(days=7), "kept"), (timedelta(0), "due")):
        listing = values(
            stored_files(table, retention), "replaced_at", "status", "days"
        )
        assert listing == [
            (None, "live", 3),
            (timestamps[0], status, 3),
            (timestamps[1], status, 1),
        ]
    assert restore_times(table) == timestamps


def test_upserts_update_delete_and_ignore_replays(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.upsert(
        0, spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], KEYED_SCHEMA)
    )
    table.upsert(
        1,
        spark.createDataFrame(
            [("a", None), ("b", 0), (None, 4)], KEYED_SCHEMA
        ).withColumn(DELETED, F.expr("key <=> 'b'")),
    )
    for replayed_batch_id in (0, 1):
        table.upsert(
            replayed_batch_id, spark.createDataFrame([("a", 99)], KEYED_SCHEMA)
        )
    assert values(
        KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"]).read(), "key", "value"
    ) == [(None, 4), ("a", None)]


def test_out_of_order_batch_raises_instead_of_being_dropped(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"])
    table.upsert(7, spark.createDataFrame([("a", 1)], KEYED_SCHEMA))
    with pytest.raises(ValueError, match="Batch 5 was never applied"):
        table.upsert(5, spark.createDataFrame([("b", 2)], KEYED_SCHEMA))


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    uncommitted_df = spark.sql(
        "select 'a' as key, 1L as value, false as _deleted, 0L as _batch"
    )
    uncommitted_df.write.parquet(str(tmp_path / "changes" / "0.unfinished"))
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.upsert(0, spark.createDataFrame([("b", 2)], KEYED_SCHEMA))
    assert values(table.read(), "key", "value") == [("b", 2)]


def test_snapshots_preserve_all_keys_and_files_from_earlier_runs(spark, tmp_path):
    KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"]).upsert(
        0, spark.createDataFrame([("first", 0)], KEYED_SCHEMA)
    )
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(1, 6):
        table.upsert(
            batch_id,
            spark.createDataFrame([("ab"[batch_id % 2], batch_id)], KEYED_SCHEMA),
        )
    assert values(table.read(), "key", "value") == [("a", 4), ("b", 5), ("first", 0)]
    assert sorted(path.stem for path in (tmp_path / "snapshots").iterdir()) == [
        "2",
        "4",
    ]
    assert sorted(path.stem for path in (tmp_path / "changes").iterdir()) == [
        "0",
        "2",
        "3",
        "4",
        "5",
    ]
    assert [batch_id for batch_id in range(8) if table.has_batch(batch_id)] == list(
        range(6)
    )


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[0, 4], [1, 2], [3]], [[3], [2, 4], [0, 1]]]
)
def test_merged_logs_do_not_depend_on_batch_boundaries(
    spark, source_dir, tmp_path, batches
):
    original = make_event("mint", "0xann", at(1), 5)
    redeliveries = [
        make_redelivery(original, 2, source_table=source, mintamount=amount)
        for source, amount in (("a", None), ("b", 7))
    ]
    events = [original, original, *redeliveries, make_event("borrow", None, at(2), 0)]
    table = log_table(spark, tmp_path / "logs")
    for batch_id, event_indices in [
        *enumerate(batches),
        (len(batches) - 1, batches[-1]),
    ]:
        input_dir = source_dir(
            lending_events=[events[index] for index in event_indices]
        )
        upsert_logs(table, batch_id, read_source(spark, input_dir, "lending_events"))
    ingestion_columns = ["deliveries", "first_ingested_at", "last_ingested_at"]
    assert values(
        table.read(), "account", "source_table", "amount", *ingestion_columns
    ) == [
        (None, "bnb_native", 0, 1, at(2, seconds=60), at(2, seconds=60)),
        ("0xann", "a", None, 4, at(1, seconds=60), at(1, 14, seconds=60)),
    ]


def make_stub_session(master: str, **options: str):
    """Return a stub SparkSession, since tests cannot start a cluster."""
    return SimpleNamespace(
        conf=options,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(get_checkpoint_dir(spark)).name in file
        for file in materialized_df.inputFiles()
    )
    for df, expected in (
        (materialized_df, True),
        (materialized_df.limit(0), False),
        (spark.range(2), False),
    ):
        assert materialize_and_test(df, F.col("id") > 1)[1] is expected


def test_only_intermediate_tables_are_deleted_when_replaced(spark, table):
    write(table, (day(1), 1))
    intermediate_df = materialize(table.read(), replaces=table.read())
    (intermediate_file,) = intermediate_df.inputFiles()
    assert_same_rows(
        materialize(intermediate_df, replaces=intermediate_df), table.read()
    )
    assert not StoragePath(spark, intermediate_file).exists()
