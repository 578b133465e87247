"""Utilities for running vectorized Arrow functions on DataFrame text in size-bounded chunks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm.arrays import to_binary_array, to_flat_bytes
from lendmill.llm.corpus import sanitize_text

Built = TypeVar("Built")

# Target bytes of text per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Limits for the per-worker cache of converted pieces.
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 48


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each holding at most ``chunk_bytes`` plus one text."""
    _, offsets = to_flat_bytes(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one chunk, unless the session already configures a limit.

    Executors allocate batches off-heap and tend to retain that memory. Spark reads the setting only at execution
    time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)


def release_memory() -> None:
    """Release this worker's unused memory to the operating system.

    Workers are reused across tasks, and both the Arrow and C allocators would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition of a DataFrame with large rows, in Arrow batches of about one chunk."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of whole texts. Nulls are passed as empty strings."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                yield func(texts[chunk])
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that filter pushdown on its result does not evaluate it twice.
    return F.arrow_udf(process_chunks, return_type).asNondeterministic()(
        sanitize_text()
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that lazily builds ``factory(*args)``.

    A Python worker keeps its copy of a broadcast for as long as its tasks use it, so they share one instance.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["parts"])
        return worker_cache["built"]

    return get_or_create


class PieceCache:
    """Memoizes text conversion by piece. A piece is roughly one word, so most lookups are cache hits."""

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def convert(
        self,
        texts: pa.Array,
        mark_piece_starts: Callable[[np.ndarray], np.ndarray],
        convert_pieces: Callable[[list[str]], list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts at ``mark_piece_starts`` and return the converted pieces as flat bytes with per-text offsets."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.append(mark_piece_starts(data), True)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        results = pa.array(
            self._look_up(pieces.dictionary, convert_pieces), pa.large_binary()
        )
        result_data, result_offsets = to_flat_bytes(results.take(pieces.indices))
        return result_data, result_offsets[np.searchsorted(piece_offsets, offsets)]

    def _look_up(
        self,
        unique_pieces: pa.Array,
        convert_pieces: Callable[[list[str]], list[bytes]],
    ) -> list[bytes]:
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, convert_pieces([pieces[i].decode() for i in miss_indices])
        ):
            results[i] = result
            if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                self._known[pieces[i]] = result
        return results
