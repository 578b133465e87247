from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmill.llm import line_dedup, queries
from lendmill.llm.line_dedup import (
    decode_bitmap,
    drop_duplicate_lines,
    encode_bitmap,
    build_keep_bitmaps,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    to_row_counter,
    make_corpus_df,
    make_docs,
    generate_text,
    run_reference_sql,
)


def deduplicate_lines_by_brute_force(docs: list[Doc]) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    split_docs = [
        (
            doc,
            math.inf if doc.doc_id is None else doc.doc_id,
            (doc.text or "").split("\n"),
        )
        for doc in docs
    ]
    min_rank_by_line = {
        normalize(line): rank
        for _, rank, lines in sorted(split_docs, key=lambda entry: -entry[1])
        for line in lines
    }
    expected = Counter()
    for doc, rank, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        expected[
            doc.doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            "own",
        ] += 1
    return expected


def test_dedup_matches_brute_force_when_skewed_line_spans_range_partitions(
    spark, as_on_a_cluster, spark_options
):
    spark_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    lines = [
        "Accept all cookies",
        " accept ALL cookies\r",
        "123456789",
        "1234567890",
        "ä" * 9,
        "Ä" * 10,
        "ä" * 10,
        "",
    ]
    rng = random.Random(1)
    texts = [
        "\n".join(
            [*rng.choices(lines, [20, *[1] * 7], k=30), generate_text(seed % 90, 4)]
        )
        for seed in range(120)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *make_docs([*texts, f"{LONG_TEXT}\nthe one new line\n"]),
        Doc(None, texts[3]),
        Doc(150, texts[0]),
    ]
    rng.shuffle(docs)

    deduplicated_df = drop_duplicate_lines(make_corpus_df(spark, docs))
    assert to_row_counter(
        deduplicated_df, "doc_id", "text", "n_lines", "n_dropped", "keep_bitmap"
    ) == deduplicate_lines_by_brute_force(docs)


def test_builds_bitmaps_only_for_documents_with_dropped_lines(spark):
    shared_line = "a line that they share"
    docs = make_docs(
        [f"{shared_line}\n{shared_line}", f"first\n{shared_line}\n{shared_line}\nlast"]
    )
    assert to_row_counter(
        build_keep_bitmaps(make_corpus_df(spark, docs)), "key.doc_id", "keep_bitmap"
    ) == {(101, bytes([1, 2])): 1}


def test_documents_without_bitmap_skip_line_filter_udf(spark, monkeypatch):
    def fake_filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.repeat("passed through", len(texts))

    monkeypatch.setattr(line_dedup, "_kept_texts", fake_filter_lines)
    texts = [
        "a line that they share",
        "own\na line that they share",
        "a line of its own",
    ]
    deduplicated_df = drop_duplicate_lines(make_corpus_df(spark, make_docs(texts)))
    assert to_row_counter(deduplicated_df, "text") == {
        (texts[0],): 1,
        ("passed through",): 1,
        (texts[2],): 1,
    }


@settings(max_examples=200)
@given(st.sets(st.integers(0, 20) | st.integers(0, 20_000)))
def test_bitmaps_round_trip(dropped_indices):
    keep_flags = itertools.islice(
        decode_bitmap(encode_bitmap(sorted(dropped_indices))), 20_010
    )
    assert {
        line_index for line_index, keep in enumerate(keep_flags) if not keep
    } == dropped_indices


def test_bitmap_encodes_long_runs_compactly():
    assert len(encode_bitmap(list(range(1_000, 100_000)))) == 5


def test_empty_corpus_returns_no_rows(spark):
    assert drop_duplicate_lines(make_corpus_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_lines(spark, sample_dir),
        run_reference_sql("repeated_lines", sample_dir),
    )
