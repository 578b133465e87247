"""Upserts into plain Parquet, for tables that change a few keys at a time."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lendmill.files import ManagedDirectories, StoragePath
from lendmill.operators.relational import first_per_key

DELETED = "_deleted"

_COMPLETE_MARKER = "_COMPLETE"

# Directory with an empty marker file for each batch whose files were deleted after compaction into a snapshot.
_COMPACTED = "folded"


class KeyedTable:
    """A merge-on-read table with one row per key, written in numbered batches.

    Each batch stores only its changed rows under ``changes``, and readers select the latest row per key. Batches
    commit atomically, and their cost depends on the number of changes rather than the table size. Every
    ``snapshot_every`` batches, a full snapshot is written under ``snapshots`` to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, str(folder))
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._own_folders = ManagedDirectories()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch with this exact ID has been committed."""
        return (
            batch_id in self._complete("changes")
            or (self.path / _COMPACTED / str(batch_id)).exists()
        )

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        compacted_ids = {
            int(marker.name) for marker in (self.path / _COMPACTED).glob("[0-9]*")
        }
        return len(compacted_ids | self._complete("changes").keys())

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max(self._complete("changes"), default=-1)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered by ``predicate``.

        The predicate is pushed down to the scan to skip old files. It must therefore be monotonic: once true for a
        row, it must be true for all later versions and tombstones of that key.
        """
        schema = StructType(
            [
                *self.schema,
                StructField(DELETED, BooleanType()),
                StructField("_batch", LongType()),
            ]
        )
        versions = self.spark.read.schema(schema).parquet(
            *(folder.uri for folder in self._live_folders())
        )
        if predicate is not None:
            versions = versions.filter(predicate)
        return (
            first_per_key(versions, self.keys, [F.desc("_batch")])
            .filter(f"not {DELETED}")
            .drop(DELETED, "_batch")
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch with at most one row per key. Replaying a batch is a no-op.

        Batch IDs must increase: an out-of-order batch would be shadowed by later ones, so it raises ``ValueError``.
        If ``rows`` has a ``DELETED`` column, rows where it is true are tombstones that delete their key.
        """
        if self.has_batch(batch_id):
            return
        if batch_id <= self.last_batch():
            raise ValueError(
                f"Batch {batch_id} was never applied; deliver it under a number above {self.last_batch()}"
            )
        self._write("changes", batch_id, rows)
        if len(self._live_folders()) > self.snapshot_every:
            self._snapshot(batch_id)

    def _snapshot(self, batch_id: int) -> None:
        """Write a full snapshot and delete the files this run wrote before the previous snapshot.

        One generation of files is retained for in-flight readers.
        """
        previous_snapshot_id = max(self._complete("snapshots"), default=-1)
        self._write("snapshots", batch_id, self.read())
        for subdir in ("changes", "snapshots"):
            for batch, folder in self._complete(subdir).items():
                if batch < previous_snapshot_id and folder in self._own_folders:
                    (self.path / _COMPACTED / str(batch)).touch()
                    self._own_folders.remove(folder)

    def _write(self, subdir: str, batch_id: int, rows: DataFrame) -> None:
        """Write to a unique directory per attempt, so partial output from a failed attempt is never read."""
        folder = self.path / subdir / f"{batch_id}.{uuid.uuid4().hex}"
        self._own_folders.make(folder)
        deleted = DELETED if DELETED in rows.columns else f"false as {DELETED}"
        rows.selectExpr(
            *self.schema.names, deleted, f"{batch_id}L as _batch"
        ).write.mode("append").parquet(folder.uri)
        (folder / _COMPLETE_MARKER).touch()

    def _complete(self, subdir: str) -> dict[int, StoragePath]:
        names = (
            marker.parent.name
            for marker in (self.path / subdir).glob(f"*/{_COMPLETE_MARKER}")
        )
        return {
            int(name.partition(".")[0]): self.path / subdir / name for name in names
        }

    def _live_folders(self) -> list[StoragePath]:
        snapshots = self._complete("snapshots")
        latest_snapshot_id = max(snapshots, default=-1)
        changes = [
            folder
            for batch, folder in self._complete("changes").items()
            if batch > latest_snapshot_id
        ]
        return [snapshots[latest_snapshot_id], *changes] if snapshots else changes
