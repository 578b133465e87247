"""Line-level deduplication across documents.

Only line hashes are sorted: by hash, then document, then position, into range partitions of similar size. Each task
streams through its partition, where the first row of each hash identifies the owner, the document that keeps the line.
A skewed line, even one in a third of the corpus, simply spans many partitions. Each partition emits its last owner,
which is used to resolve the leading rows of the partitions that follow.

The result is a compressed bitmap per document, which can be stored and applied to the text later.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.arrays import (
    is_run_start,
    to_flat_bytes,
    to_list_array,
    spans,
    to_struct_array,
)
from lendmill.llm.corpus import document_key, pack_documents, sanitize_text
from lendmill.llm.tasks import chunks, apply_text_udf
from lendmill.operators.relational import bloom_anti_join, bloom_semi_join, union_all
from lendmill.workspace import materialize

HASH_BYTES = 16

# Substituted for a null doc_id when choosing the owner of a line.
MAX_DOC_ID = 2**63 - 1


def build_keep_bitmaps(docs: DataFrame, min_characters: int = 10) -> DataFrame:
    """Return ``key``, ``n_dropped`` and ``keep_bitmap`` (see ``encode_bitmap``) for each document with dropped lines.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_characters`` is kept only in the document with the smallest ``doc_id`` that contains it, including any repeats
    within that document. Rows that share an id count as one document, and a null id sorts last.
    """
    line_hashes = apply_text_udf(
        partial(_hash_lines, min_characters=min_characters),
        "array<struct<hash binary, line int>>",
    )
    lines = docs.select(document_key(), line_hashes.alias("hashed")).select(
        "key", F.inline("hashed")
    )
    sort_columns = ["hash", "holder", "key.text_hash", "line"]
    sorted_lines = (
        materialize(lines)
        .withColumn("holder", F.coalesce("key.doc_id", F.lit(MAX_DOC_ID)))
        .repartitionByRange(*sort_columns, "_metadata.row_index")
        .sortWithinPartitions(*sort_columns)
        .select("hash", "holder", "key", "line")
    )
    schema = sorted_lines.selectExpr(
        "*", "true as dropped", "true as opens", "true as closes"
    ).schema.toNullable()
    flagged = materialize(sorted_lines.mapInArrow(_scan_sorted_partition, schema))

    # There is one "closes" row per partition, so this is small enough to broadcast.
    owners = F.broadcast(
        flagged.filter("closes").groupBy("hash").agg(F.min("holder").alias("owner"))
    )
    boundary_duplicates = (
        flagged.filter("opens").join(owners, "hash").filter("owner < holder")
    )
    dropped = (
        flagged.filter("dropped")
        .select("key", "line")
        .union(boundary_duplicates.select("key", "line"))
    )
    by_document = dropped.groupBy("key").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )
    encode_udf = F.arrow_udf(
        lambda lines: pa.array(map(encode_bitmap, lines.to_pylist()), pa.binary()),
        "binary",
    )
    return by_document.select(
        "key",
        F.expr("bigint(size(lines)) as n_dropped"),
        encode_udf("lines").alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Null or empty text counts as one empty line and is returned empty. Existing columns with these names are replaced.
    Documents without a bitmap bypass the join, apart from a few Bloom filter false positives. This reads both inputs
    more than once, so they should be materialized.
    """
    text = sanitize_text("row.text")
    kept_text = F.arrow_udf(_kept_texts, "string")(text, "keep_bitmap")
    row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_lines", (F.regexp_count(text, F.lit("\n")) + 1).cast("long"))
        .withField("n_dropped", F.coalesce("n_dropped", F.lit(0)))
    )
    candidates = bloom_semi_join(pack_documents(docs), bitmaps, ["key.doc_id"]).join(
        bitmaps, "key", "left"
    )
    unmatched = bloom_anti_join(pack_documents(docs), bitmaps, ["key.doc_id"])
    combined = union_all(
        [
            candidates.withColumn("kept_text", kept_text),
            unmatched.withColumn("kept_text", text),
        ]
    )
    return combined.select(row.alias("row")).select("row.*")


def drop_duplicate_lines(docs: DataFrame, min_characters: int = 10) -> DataFrame:
    """Deduplicate lines across a corpus by applying the bitmaps from ``build_keep_bitmaps``."""
    return apply_bitmaps(docs, materialize(build_keep_bitmaps(docs, min_characters)))


def encode_bitmap(dropped: list[int]) -> bytes:
    """Run-length encode a document's keep bitmap, given the dropped line numbers in ascending order.

    The result holds the lengths of alternating runs, kept lines first, as LEB128 integers. The lines after the last
    run are kept.
    """
    boundaries: list[int] = []
    for line in dropped:
        if boundaries and boundaries[-1] == line:
            boundaries[-1] += 1
        else:
            boundaries += [line, line + 1]
    encoded = bytearray()
    for start, end in itertools.pairwise([0, *boundaries]):
        run_length = end - start
        while run_length >= 0x80:
            encoded.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes) -> Iterator[bool]:
    """Yield the keep flag of each line in order, then ``True`` indefinitely."""
    keep, run_length, shift = True, 0, 0
    for byte in bitmap:
        run_length |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            yield from itertools.repeat(keep, run_length)
            keep, run_length, shift = not keep, 0, 0
    yield from itertools.repeat(True)


def _hash_lines(texts: pa.Array, min_characters: int) -> pa.ListArray:
    """For each text, return the ``hash`` and ``line`` number of every line long enough to deduplicate."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    offsets = lines.offsets.to_numpy()
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    eligible = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_characters)
    hashes = map(
        xxhash.xxh3_128_digest,
        normalized.take(eligible).cast(pa.large_binary()).to_pylist(),
    )
    line_numbers = spans(0, np.diff(offsets))[eligible].astype(np.int32)
    return to_list_array(
        to_struct_array(hash=pa.array(hashes, pa.binary()), line=line_numbers),
        np.searchsorted(eligible, offsets),
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates, flagged ``dropped``, and the boundary rows needed across partitions.

    ``opens`` flags the first document's rows for the first hash, whose owner may be in an earlier partition.
    ``closes`` flags the first row of the last hash.
    """
    first_hash, last_owner = None, None
    for batch in filter(len, batches):
        rows = batch if last_owner is None else pa.concat_batches([last_owner, batch])
        hashes = to_flat_bytes(rows["hash"])[0].view(f"V{HASH_BYTES}")
        doc_ids = rows["holder"].to_numpy()
        first_hash = hashes[:1].copy() if first_hash is None else first_hash
        owner_indices = np.maximum.accumulate(
            np.arange(len(rows)) * is_run_start(hashes)
        )
        dropped = (doc_ids != doc_ids[owner_indices])[-len(batch) :]
        yield _with_flags(batch.filter(dropped), "dropped")
        yield _with_flags(
            batch.filter(~dropped & (hashes[-len(batch) :] == first_hash)), "opens"
        )
        last_owner = rows.take(owner_indices[-1:])
    if last_owner is not None:
        yield _with_flags(last_owner, "closes")


def _with_flags(batch: pa.RecordBatch, flag: str) -> pa.RecordBatch:
    for name in ("dropped", "opens", "closes"):
        batch = batch.append_column(name, pa.repeat(name == flag, len(batch)))
    return batch


def _kept_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Apply keep bitmaps to texts. Texts without a bitmap are returned unchanged."""
    for texts, bitmaps in batches:
        for chunk in chunks(texts):
            filtered_texts = [
                (
                    "\n".join(
                        itertools.compress(text.split("\n"), decode_bitmap(bitmap))
                    )
                    if bitmap
                    else text
                )
                for text, bitmap in zip(
                    texts[chunk].to_pylist(), bitmaps[chunk].to_pylist()
                )
            ]
            yield pa.array(filtered_texts, pa.string())
