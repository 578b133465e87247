"""Store a corpus as a single stream of token ids in patched frame-of-reference blocks (see ``pfor``).

A token folder holds two tables. Parquet is only a container format that lets Spark commit them on any file system.

    segments   one row per group of whole documents (about 1 MB of text): the ``segment`` id, the ``doc_ids`` and
               their ``lengths`` in tokens, the encoded ``blocks``, and the ``block_starts`` offsets into them
    index      one row per ``segment`` with its ``n_tokens`` and its ``start`` offset in the stream; written last

Random access to any token therefore requires only one segment and one block.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm import pfor
from lendmill.llm.arrays import to_list_array, lengths_to_offsets
from lendmill.llm.corpus import sanitize_text
from lendmill.llm.tasks import chunks, map_batches, cache_per_worker
from lendmill.llm.tokenizer import Encoder, read_tokenizer
from lendmill.operators.ordered import range_partition_and_sort, running_sum

SEGMENTS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"
)
INDEX_SCHEMA = "segment long, n_tokens long, start long"
LISTING_SCHEMA = "segment long, doc_id long, offset long, length long, ids_crc32 long"

# Segment rows are large and already compressed. Small row groups bound reader memory usage.
SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the token files in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        eos_id: int,
        order_by: Sequence[str | Column] = ("doc_id",),
        tokenizer_path: str | None = None,
        percentile: float = 90,
    ) -> None:
        """Tokenize each row, append ``eos_id``, and write the ids with rows sorted ascending by ``order_by``.

        Null or empty text yields only the EOS token, and duplicate rows are kept. Nulls sort first, and ties are broken
        by a hash of id and text. Empty input produces files with no tokens. The folder must not already contain token files.
        """
        get_encoder = cache_per_worker(
            self.spark, Encoder, read_tokenizer(tokenizer_path)
        )

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch["text"]):
                    ids, offsets = get_encoder().encode(batch["text"][chunk])
                    blocks, block_starts = pfor.encode(
                        np.insert(ids, offsets[1:], eos_id), percentile
                    )
                    yield _build_segment_batch(
                        batch["doc_id"][chunk],
                        np.diff(offsets) + 1,
                        block_starts,
                        blocks,
                    )

        sort_key = F.struct(*order_by, F.xxhash64("doc_id", "text"))
        keyed = docs.select(
            sort_key.alias("place"),
            F.col("doc_id").cast("long"),
            sanitize_text().alias("text"),
        )
        # The last key is only a salt that spreads duplicate rows across range partitions.
        partitioned = keyed.withColumn(
            "repeat", F.monotonically_increasing_id()
        ).repartitionByRange("place", "repeat")
        segments = map_batches(
            partitioned.sortWithinPartitions("place").select("doc_id", "text"),
            encode_segments,
            SEGMENTS_SCHEMA,
        )
        segments_with_id = segments.withColumn(
            "segment", F.monotonically_increasing_id()
        )
        segments_with_id.write.options(**SEGMENT_OPTIONS).parquet(
            f"{self.folder}/segments"
        )

        sizes = self._segments().selectExpr(
            "segment", "aggregate(lengths, 0L, (sum, one) -> sum + one) as n_tokens"
        )
        index = (
            range_partition_and_sort(sizes, [], ["segment"])
            .scan(start=running_sum("n_tokens", include_current=False))
            .rows
        )
        index.write.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Decode the files and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        The checksum covers the token ids, including EOS, as little-endian unsigned 32-bit integers. Segments are
        decoded map-side, so only the per-document metadata is joined to the index.
        """

        def list_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, ids, offsets in _iter_decoded_segments(batches):
                yield pa.record_batch(
                    {
                        "segment": pa.repeat(segment["segment"], len(offsets) - 1),
                        "doc_id": segment["doc_ids"].values,
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                        "ids_crc32": [
                            zlib.crc32(ids[start:end])
                            for start, end in itertools.pairwise(offsets)
                        ],
                    }
                )

        doc_metadata = map_batches(
            self._segments(), list_documents, LISTING_SCHEMA
        ).join(self._index(), "segment")
        return doc_metadata.selectExpr(
            "doc_id", "start + offset as start", "length as n_tokens", "ids_crc32"
        )

    def sequences(self) -> DataFrame:
        """Return each document's ``doc_id`` and token ``ids``, including EOS. Requires no shuffle."""

        def split_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, ids, offsets in _iter_decoded_segments(batches):
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values,
                        "ids": to_list_array(np.int64(ids), offsets),
                    }
                )

        return map_batches(
            self._segments(), split_segments, "doc_id long, ids array<long>"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return tokens ``[start, end)`` as runs of ``ids`` with their ``start``, decoding only the blocks needed."""

        def decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                segment_start = segment["start"].as_py()
                ids = _decode(
                    segment,
                    max(start - segment_start, 0),
                    min(end - segment_start, segment["n_tokens"].as_py()),
                )
                yield pa.record_batch(
                    {
                        "start": [max(start, segment_start)],
                        "ids": _to_single_list_array(ids.astype(np.int64)),
                    }
                )

        overlapping = self._index().filter(
            f"greatest(start, {start}) < least(start + n_tokens, {end})"
        )
        return map_batches(
            self._segments().join(overlapping, "segment"),
            decode_runs,
            "start long, ids array<long>",
        )

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(f"{SEGMENTS_SCHEMA}, segment long").parquet(
            f"{self.folder}/segments"
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _build_segment_batch(
    doc_ids: pa.Array, lengths: np.ndarray, block_starts: np.ndarray, blocks: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_ids": _to_single_list_array(doc_ids),
            "lengths": _to_single_list_array(lengths),
            "block_starts": _to_single_list_array(block_starts),
            "blocks": pa.array([blocks.tobytes()], pa.binary()),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return itertools.chain.from_iterable(batch.to_struct_array() for batch in batches)


def _iter_decoded_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    """Yield each segment with its flat token ids and per-document offsets."""
    for segment in _iter_rows(batches):
        offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
        yield segment, _decode(segment, 0, offsets[-1]), offsets


def _decode(segment: pa.StructScalar, start: int, end: int) -> np.ndarray:
    """Return the token ids in ``[start, end)`` of a segment, decoding only the blocks that contain them."""
    first_block, offset = divmod(start, pfor.BLOCK_VALUES)
    block_starts = segment["block_starts"].values.to_numpy()[
        first_block : (end - 1) // pfor.BLOCK_VALUES + 1
    ]
    return pfor.decode(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )[offset:][: end - start]
