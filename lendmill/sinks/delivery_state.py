"""Persistent state for incremental jobs, which process only the rows ingested since the previous run."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from lendmill.sinks.keyed_table import KeyedTable

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TICK = timedelta(microseconds=1)


class IncrementalState(KeyedTable):
    """A keyed table with one batch per run, using the run's ingestion watermark as the batch ID.

    The rows and the watermark are therefore committed atomically, so a failed run can safely be retried.
    """

    def delivered_until(self) -> datetime | None:
        """Return the ingestion watermark (exclusive), or None if no run has completed."""
        last_batch_id = self.last_batch()
        return None if last_batch_id < 0 else _EPOCH + last_batch_id * _TICK

    def reaches(self, watermark: datetime) -> bool:
        """Return whether all rows ingested before ``watermark`` have already been processed."""
        return self.last_batch() >= (watermark - _EPOCH) // _TICK

    def finish_run(self, watermark: datetime, updates: DataFrame) -> None:
        """Upsert ``updates``, the state rows changed by data ingested before ``watermark``."""
        self.upsert((watermark - _EPOCH) // _TICK, updates)
