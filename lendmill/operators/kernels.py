"""Python kernel that runs on executors over bounded Arrow record batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_equal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch, adding their occurrence count as ``copies``."""
    for batch in batches:
        columns = batch.schema.names
        row_counts = (
            pa.table(batch)
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from row_counts.rename_columns([*columns, "copies"]).to_batches()
