"""Pipeline that turns raw documents into tokenized training files.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names.

Texts are never truncated. Null or empty texts pass the three filters and are dropped during mixing because they have
no words. Exact duplicate rows are removed by near-deduplication. Documents with a null id or source are treated like
any others. Empty input produces empty output at every stage. Near-deduplication keeps the smallest id in each group,
and ties in training order are broken by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm.corpus import is_held_out, read_table
from lendmill.llm.decontamination import drop_contaminated, split_questions_and_answers
from lendmill.llm.mixing import mix, materialize_with_sort_keys
from lendmill.llm.near_dedup import drop_near_duplicates
from lendmill.llm.queries import CURRICULUM, END_OF_DOCUMENT_ID
from lendmill.llm.token_files import TokenFiles
from lendmill.llm.toxicity import fit_toxicity_model
from lendmill.workspace import materialize, make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is classified as toxic."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(docs, train_labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its target, using each document at most twice, and sort into training order."""
    return mix(docs, CURRICULUM)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in training order and return each document's location in the output ``folder``."""
    docs, sort_keys = materialize_with_sort_keys(docs)
    token_files = TokenFiles(spark, make_scratch_path(spark, "tokens"))
    token_files.write(docs, END_OF_DOCUMENT_ID, sort_keys)
    return token_files.documents().withColumn("folder", F.lit(token_files.folder))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replaces=docs)
    return docs
