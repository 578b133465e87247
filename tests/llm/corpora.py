"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendmill.sql_twins import build_sql_query

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Added to every corpus to catch name collisions with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    *"key row count ticket size start end score digest hash line sketch leaks place position kind value".split(),
    *"n_lines n_dropped keep_bitmap lang_pred restored prefix_tokens toxic".split(),
    "dotted.name",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_docs(texts: Iterable[str | None], first: int = 100) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts, first)]


# Too long for a task to process in a single chunk.
LONG_TEXT = "\n".join(generate_text(seed % 400, 80) for seed in range(1000, 3000))

EDGE_CASE_DOCS = [
    *make_docs(
        [
            None,
            "",
            None,
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "12 34",
            "\0",
            "x" * 5_000,
            LONG_TEXT,
        ],
        first=1,
    ),
    Doc(11, "Äpfel İstanbul ẞ K 日本語 🙂 no break <|endoftext|>\r\n", "de", ""),
    Doc(-(2**63), "the smallest id that there is"),
    Doc(None, "a document that has no id"),
    Doc(None, "another one without any id"),
    Doc(None, None),
    *[Doc(12, "a row that was delivered twice", "en", "web")] * 2,
    Doc(13, "one of two texts under one id"),
    Doc(13, "quite a different matter here"),
]


def make_corpus_table(docs: Iterable[Doc]) -> pa.Table:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys([*Doc._fields[1:], *CLASHING_COLUMNS], pa.string()),
        }
    )
    return pa.Table.from_pylist(
        [doc._asdict() | dict.fromkeys(CLASHING_COLUMNS, "own") for doc in docs], schema
    )


def make_corpus_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(docs))


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row tuple over the given columns (all columns by default)."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def run_reference_sql(
    query_name: str, data_dir: str, table_name: str = "documents"
) -> pa.Table:
    """Run a reference SQL query in DuckDB against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(build_sql_query(query_name)).to_arrow_table()
