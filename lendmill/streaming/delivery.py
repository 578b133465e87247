"""Streaming reads from the landing directory, and exactly-once writes to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendmill.sinks.keyed_table import KeyedTable
from lendmill.sources.schemas import SOURCE_SCHEMAS


def read_landing_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<name>``, oldest first, using the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{landing_dir}/{name}")


@dataclass(frozen=True)
class StreamJob:
    """A resumable streaming query that stores its output (``table``) and checkpoint (``progress``) in one folder."""

    writer: DataStreamWriter
    read_table: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files at the given interval until stopped."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def get_table_path(folder: str) -> str:
    return f"{folder}/table"


def _create_stream_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/progress")


def create_append_job(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends to a Parquet table. The file sink's metadata log hides uncommitted files."""
    table_path = get_table_path(folder)
    writer = (
        _create_stream_writer(df, folder)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", table_path)
    )
    return StreamJob(
        writer,
        lambda: df.sparkSession.read.schema(df.schema)
        .parquet(table_path)
        .select(*df.columns),
    )


def create_merge_job(
    df: DataFrame,
    folder: str,
    table: KeyedTable,
    merge: Callable[[int, DataFrame], None],
) -> StreamJob:
    """Create a job that calls ``merge`` with each micro-batch's new or updated rows, skipping committed batches."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() > batch_id:
            raise RuntimeError(
                f"The table in {folder} is ahead of the saved progress; start over in a new folder"
            )
        if not table.has_batch(batch_id):
            merge(batch_id, batch_df)
        else:
            # The query stopped after writing this batch but before committing the checkpoint.
            # The batch must still be executed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(
        _create_stream_writer(df, folder)
        .outputMode("update")
        .foreachBatch(apply_batch),
        table.read,
    )


def create_upsert_job(
    aggregated_df: DataFrame, folder: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that maintains a streaming aggregate by upserting the groups changed in each micro-batch."""
    table = KeyedTable(
        aggregated_df.sparkSession, get_table_path(folder), aggregated_df.schema, keys
    )
    return create_merge_job(aggregated_df, folder, table, table.upsert)
