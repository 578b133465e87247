from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from lendmill.llm import queries
from lendmill.llm.exact_dedup import DigestIndex, text_digest
from tests.compare import assert_same_rows, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    to_row_counter,
    make_corpus_df,
    make_docs,
    run_reference_sql,
)


def deduplicate_by_brute_force(docs: list[Doc]) -> Counter:
    digests = [
        hashlib.sha256((doc.text or "").encode().lower()).digest() for doc in docs
    ]
    expected = Counter()
    for doc, digest in zip(docs, digests):
        matching_ids = [
            other.doc_id
            for other, other_digest in zip(docs, digests)
            if other_digest == digest
        ]
        keep_id = max(
            (doc_id for doc_id in matching_ids if doc_id is not None), default=None
        )
        expected[
            doc.doc_id, keep_id, len(matching_ids), doc.doc_id == keep_id, digest
        ] += 1
    return expected


@pytest.mark.parametrize("appends", [1, 3])
def test_dedup_matches_brute_force_regardless_of_append_count(
    spark, tmp_path, as_on_a_cluster, appends
):
    docs = [
        *EDGE_CASE_DOCS,
        *make_docs(
            [
                "ä",
                "Ä",
                "one ",
                "oNe",
                LONG_TEXT.upper(),
                f"{LONG_TEXT}.",
                *["flood"] * 30,
            ]
        ),
    ]
    index = DigestIndex(spark, str(tmp_path))
    expected = deduplicate_by_brute_force(docs)
    assert to_row_counter(index.add(make_corpus_df(spark, docs), appends)) == expected
    assert to_row_counter(index.entries()) == Counter(
        {(digest, keep_id) for _, keep_id, _, _, digest in expected}
    )


def test_reopened_index_deduplicates_against_stored_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(make_corpus_df(spark, [Doc(1, "old"), Doc(2, "OLD")]))
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, str(tmp_path))
    batch_df = make_corpus_df(spark, [Doc(9, "Old"), Doc(8, "new")])
    for _ in range(2):
        assert values(reopened.add(batch_df), "doc_id", "keep_id", "kept") == [
            (8, 8, True),
            (9, 2, False),
        ]
    assert values(reopened.entries(), "keep_id") == [(2,), (8,)]
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=5)


def test_anti_join_avoids_index_shuffle_and_python_udfs(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.unseen(
        make_corpus_df(spark, EDGE_CASE_DOCS).select(text_digest().alias("digest"))
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    spark, tmp_path, spark_options, plan
):
    index = DigestIndex(spark, f"{tmp_path}/grown", buckets=2)
    assert index.compacted_into(f"{tmp_path}/empty").entries().isEmpty()
    index.add(
        make_corpus_df(spark, [Doc(doc_id, f"text {doc_id}") for doc_id in range(100)]),
        appends=3,
    )
    for _ in range(2):
        compacted = index.compacted_into(f"{tmp_path}/compact", digests_per_bucket=40)
    assert (
        compacted.buckets,
        len(compacted.entries().inputFiles()),
        len(index.entries().inputFiles()),
    ) == (3, 3, 6)
    assert to_row_counter(compacted.entries()) == to_row_counter(index.entries())

    spark_options({"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
    batch_df = make_corpus_df(spark, [Doc(200, "TEXT 7"), Doc(201, "new")])
    digests_df = batch_df.select(text_digest().alias("digest"))
    assert [
        plan(digest_index.unseen(digests_df)).count("Sort [")
        for digest_index in (index, compacted)
    ] == [2, 1]
    assert values(compacted.add(batch_df), "doc_id", "keep_id") == [
        (200, 7),
        (201, 201),
    ]


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .add(make_corpus_df(spark, []), appends=2)
        .collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_reference_sql("exact_duplicates", sample_dir),
    )
