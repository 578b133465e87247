"""Reports that run each operator with its production settings on a directory's ``documents`` or ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm.corpus import is_held_out, read_table, sanitize_text
from lendmill.llm.decontamination import flag_contaminated, split_questions_and_answers
from lendmill.llm.exact_dedup import DigestIndex
from lendmill.llm.language import fit_language_model
from lendmill.llm.line_dedup import drop_duplicate_lines
from lendmill.llm.mixing import Curriculum, plan_mix, explode_training_order
from lendmill.llm.near_dedup import ChosenPathConfig, find_near_duplicate_groups
from lendmill.llm.pii import find_personal_data
from lendmill.llm.pii_rules import HIGH_CONFIDENCE_KINDS
from lendmill.llm.pivot_search import build_pivot_index
from lendmill.llm.token_counts import max_prefix_length, token_count, with_prefix_counts
from lendmill.llm.token_files import TokenFiles
from lendmill.llm.toxicity import THRESHOLD, fit_toxicity_model
from lendmill.llm.vectors import quantize_embeddings
from lendmill.workspace import materialize, make_scratch_path

END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 512
QUERY_FILTER = "vec_id % 50 = 0"

# Overall source weights cycle through 3, 1 and 2. Higher-weighted sources are front-loaded; the others catch up later.
CURRICULUM = Curriculum(
    rotation=[(4, 3, 2), (0.5, 1, 1.5), (1.5, 2, 2.5)], volume=1.5, max_epochs=2
)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), ChosenPathConfig(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents contaminated with items from the ``benchmark`` table, and report the matching items."""
    items = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return flag_contaminated(read_table(spark, sf_dir, "documents"), items)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files in id order, then read them back and list their documents."""
    files = TokenFiles(spark, make_scratch_path(spark, "tokens"))
    files.write(read_table(spark, sf_dir, "documents"), END_OF_DOCUMENT_ID)
    return files.documents()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``labels`` of the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return model.predict(docs).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled word count (``taken``) and its copies' offsets in training order (``starts``)."""
    plan = materialize(plan_mix(read_table(spark, sf_dir, "documents"), CURRICULUM))
    usage_by_doc = (
        explode_training_order(plan)
        .groupBy("key")
        .agg(F.expr("sum(size) taken"), F.expr("collect_list(start) starts"))
    )
    return plan.join(usage_by_doc, "key", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) as taken",
        "source",
        "coalesce(sort_array(starts), array()) as starts",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped from each document, and a hash of the remaining text."""
    deduplicated = drop_duplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256"
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds the context window, and how much of it fits."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "n_bytes", F.octet_length(sanitize_text()).cast("long")
    )
    return with_prefix_counts(docs).select(
        "doc_id",
        "n_bytes",
        token_count().alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("characters_within_limit"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the corpus into a new digest index, and report which of each document's exact duplicates is kept."""
    dedup_results = DigestIndex(spark, make_scratch_path(spark, "digests")).add(
        read_table(spark, sf_dir, "documents"), appends=2
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) as text_sha256"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the high-confidence ones."""

    def build_span_list_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(read_table(spark, sf_dir, "documents"))
    return detections.withColumn(
        "base", F.expr("filter(spans, span -> span.certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        f"sha2({build_span_list_sql('base')}, 256) as base_sha256",
        f"{build_span_list_sql('spans')} as spans",
        "bigint(size(spans)) as n_spans",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    return build_pivot_index(vectors).top_k(vectors.filter(QUERY_FILTER), k=5)
