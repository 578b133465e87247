"""The documents, insults and benchmark here are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_corpus_table,
    generate_text,
)

BENCHMARK_ITEM = f"{generate_text(901, 25)}? {generate_text(902, 5)}."
CLEAN_DOCS = [
    Doc(seed, generate_text(seed, 120), "en", f"source {seed % 3}")
    for seed in range(500, 590)
]
TOXIC_DOCS = [
    Doc(seed, f"{generate_text(seed, 100)} stupid worthless idiot", "en", "source 0")
    for seed in range(600, 630)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0]._replace(doc_id=700),
    CLEAN_DOCS[1]._replace(doc_id=701, text=f"{CLEAN_DOCS[1].text} again"),
]
CONTAMINATED_DOC = Doc(
    800, f"{generate_text(800, 90)} {BENCHMARK_ITEM}", "en", "source 1"
)


def write_inputs(folder: Path, docs: list[Doc]) -> str:
    labels = [
        {"doc_id": doc.doc_id, "toxic": int(doc in TOXIC_DOCS)}
        for doc in CLEAN_DOCS + TOXIC_DOCS
    ]
    pq.write_table(make_corpus_table(docs), folder / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_stages_drop_expected_docs_and_tokens_preserve_mix_order(
    spark, tmp_path, as_on_a_cluster
):
    folder = write_inputs(
        tmp_path,
        [*EDGE_CASE_DOCS, *CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC],
    )
    paths = [f"{folder}/documents.parquet"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, spark.read.parquet(paths[-1]), folder).write.parquet(
            f"{folder}/{name}"
        )
        paths.append(f"{folder}/{name}")

    tables = [pq.read_table(path) for path in paths[:-1]]
    assert all(table.column_names == tables[0].column_names for table in tables)
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert raw - non_toxic == Counter(doc.doc_id for doc in TOXIC_DOCS)
    assert non_toxic - deduplicated == {6: 1, 12: 1, 700: 1, 701: 1}
    assert deduplicated - decontaminated == {CONTAMINATED_DOC.doc_id: 1}
    assert mixed.keys() <= decontaminated.keys() and {
        mixed[doc.doc_id] for doc in CLEAN_DOCS
    } == {2}
    ids_in_token_order = [
        doc_id for _, doc_id in values(spark.read.parquet(paths[-1]), "start", "doc_id")
    ]
    assert ids_in_token_order == tables[-1]["doc_id"].to_pylist()


def test_token_order_is_stable_across_repartitioning_and_parquet_round_trip(
    spark, tmp_path, as_on_a_cluster
):
    mixed_df = corpus_pipeline.mix_sources(
        spark,
        make_corpus_df(spark, CLEAN_DOCS).withColumnRenamed("kind", "_metadata"),
        "",
    )
    mixed_df.write.parquet(f"{tmp_path}/mixed")
    stored_df = spark.read.parquet(f"{tmp_path}/mixed")
    expected = [row.doc_id for row in mixed_df.collect()]
    for docs_df in (mixed_df, mixed_df.repartition(5), stored_df.repartition(5)):
        doc_index_df = corpus_pipeline.write_token_files(spark, docs_df, "")
        assert [
            doc_id for _, doc_id in values(doc_index_df, "start", "doc_id")
        ] == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).collect() == []
