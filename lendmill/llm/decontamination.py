"""Detect benchmark items in training documents using BM25 retrieval followed by overlap verification.

Benchmark items are indexed, and document passages are the queries. Terms are the same word n-grams used to measure
overlap. Questions and answers are indexed separately, in chunks (the ``piece`` column) of at most half a passage.
Passages overlap by half, so a copied chunk is always fully contained in some passage. BM25 scores are normalized by
the score of the chunk's own text.

Every passage is searched, but only those that reach a chunk's *threshold* are verified. The threshold is a lower bound
on the score of a leak within the passage: the sum of the chunk's k lowest term weights, where k is the number of terms
such a leak must match.

N-grams shared by many items, such as a common instruction, do not identify any one item. They are treated as
*boilerplate* (the ``is_stock`` column) and excluded from the index like stop words.

The index is broadcast, so searching never shuffles the documents. A benchmark too large for one broadcast is split
into shards that share global BM25 statistics, and the corpus is scanned once per shard.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.llm.arrays import (
    hash_ngrams,
    hash_words,
    to_list_array,
    map_characters,
    lengths_to_offsets,
    to_struct_array,
)
from lendmill.llm.corpus import document_key, pack_documents, sanitize_text
from lendmill.llm.tasks import apply_text_udf, cache_per_worker
from lendmill.llm.wand import BlockMaxIndex
from lendmill.operators.ordered import range_partition_and_sort, running_sum
from lendmill.operators.relational import broadcast_if_small, union_all
from lendmill.workspace import materialize

log = logging.getLogger(__name__)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Code point ranges for kana and Chinese characters, which are written without spaces.
UNSPACED_SCRIPT_RANGES = [
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]

HASHED_TEXT_TYPE = "struct<words array<long>, terms array<long>>"
LEAK_ARROW_TYPE = pa.struct(
    {
        "item": pa.int64(),
        **dict.fromkeys(("score", "question_overlap", "answer_overlap"), pa.float64()),
    }
)
LEAK_ARRAY_TYPE = "array<struct<item long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Words are case-insensitive alphanumeric runs or single unspaced-script characters.

    Attributes:
        passage_words: Passage length in words.
        run_words: N-gram size. An item's word overlaps if it is in an n-gram that also occurs near the passage.
        min_overlap: Minimum fraction of overlapping words for a part (question or answer) to match.
        telling_words: An item has leaked if both parts match, or if one matches with this many overlapping words.
        shard_words: Maximum number of item words per broadcast shard, give or take one item.
        verbatim_words: An item of any length has also leaked if a document contains this many of its words in a row.
        stock_items: Minimum number of distinct items sharing an n-gram for it to be boilerplate. Boilerplate never
            counts toward ``telling_words`` or ``verbatim_words``, and a part matches only if its non-boilerplate words
            also meet ``min_overlap``. An item that is entirely boilerplate must match in full.
    """

    passage_words: int = 128
    run_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 10
    shard_words: int = 1_000_000
    verbatim_words: int = 13
    stock_items: int = 5

    def __post_init__(self) -> None:
        # A verbatim match spanning the question and the answer must contain a full n-gram from one of them.
        verbatim_covers_ngram = self.verbatim_words >= 2 * self.run_words - 1 >= 1
        if not (
            verbatim_covers_ngram
            and self.min_overlap > 0
            and self.telling_words >= 1
            and self.stock_items >= 2
        ):
            raise ValueError(f"A setting is out of range: {self}")


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id``, ``question`` and ``answer``, taking the last sentence of each ``text`` as the answer.

    A single-sentence item becomes a question with a null answer.
    """
    text = sanitize_text()
    question = F.nullif(
        F.regexp_extract(
            text, r"(?s)^(.*(?:[.?!:]\s|[\n。？！：]))(?=.*?[\p{L}\p{N}])", 1
        ),
        F.lit(""),
    )
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", F.coalesce(question, text).alias("question"), answer.alias("answer")
    )


def find_unindexable_items(items: DataFrame) -> DataFrame:
    """Return items that cannot be indexed because neither the question nor the answer has a letter or digit."""
    return items.filter(~F.concat_ws("", "question", "answer").rlike(r"[\p{L}\p{N}]"))


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each leak's document ``key``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. If a part is null or has no words, its overlap is null
    and only the other part is considered. An item shorter than ``run_words`` only matches documents with no other
    words. The number of unindexable items is logged (see ``find_unindexable_items``). Null and empty texts never match.
    Duplicate rows in either table are reported once, and score ties go to the earliest passage.
    """
    if unindexable_count := find_unindexable_items(items).count():
        log.warning("%d benchmark items have no word to search for", unindexable_count)
    prepared_items = _prepare_items(items, rules)
    postings = materialize(_build_postings(prepared_items, rules))
    last_shard = prepared_items.agg(F.max("shard")).first()[0] or 0
    leaks = union_all(
        _search_shard(
            docs,
            prepared_items.filter(f"shard = {shard}"),
            postings.filter(f"shard = {shard}"),
            rules,
        )
        for shard in range(last_shard + 1)
    )
    return (
        leaks.distinct()
        .join(prepared_items.select("item", "item_id"), "item")
        .drop("item")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the ``leaks`` from ``find_leaks`` for every row."""
    leak = F.struct("item_id", "score", "question_overlap", "answer_overlap")
    leaks = (
        find_leaks(docs, items, rules)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    joined = docs.select(document_key()).join(materialize(leaks), "key", "left")
    return joined.selectExpr(
        "key.doc_id",
        "leaks is not null as contaminated",
        "size(coalesce(leaks, array())) as n_items",
        "coalesce(leaks, array()) as leaks",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(docs, items, rules).select("key").distinct()
    )
    return (
        pack_documents(docs)
        .join(broadcast_if_small(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    symbols, offsets = map_characters(
        texts, lambda char: ord(char.lower()[0]) * char.isalnum()
    )
    max_symbol = symbols.max(initial=0)
    unspaced = [
        (start <= symbols) & (symbols <= end)
        for start, end in UNSPACED_SCRIPT_RANGES
        if start <= max_symbol
    ]
    return hash_words(
        symbols, symbols != 0, offsets, np.any(unspaced, axis=0) if unspaced else None
    )


def _hash_item_parts(
    questions: pa.Array, answers: pa.Array, ngram_size: int
) -> pa.StructArray:
    """Hash the words and n-grams of both parts. An item shorter than one n-gram is merged into its question."""
    full_texts = pc.binary_join_element_wise(
        questions, answers, pa.scalar(" ", questions.type)
    )
    is_short = np.diff(_hash_text_words(full_texts)[1]) < ngram_size

    def hash_texts(texts: pa.Array) -> pa.StructArray:
        words, offsets = _hash_text_words(texts)
        terms, term_offsets = hash_ngrams(words, offsets, ngram_size)
        return to_struct_array(
            words=to_list_array(words.view(np.int64), offsets),
            terms=to_list_array(terms.view(np.int64), term_offsets),
        )

    questions = pc.if_else(is_short, full_texts, questions)
    answers = pc.if_else(is_short, "", answers)
    return to_struct_array(question=hash_texts(questions), answer=hash_texts(answers))


def _prepare_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Hash both parts into ``words`` and ``terms``, drop empty items, and assign an ``item`` ID and a ``shard``."""
    hash_udf = F.arrow_udf(
        lambda *parts: _hash_item_parts(*parts, rules.run_words),
        f"question {HASHED_TEXT_TYPE}, answer {HASHED_TEXT_TYPE}",
    )
    indexable_items = (
        items.selectExpr(
            "item_id", "string(question) as question", "string(answer) as answer"
        )
        .distinct()
        .select(
            "item_id",
            hash_udf.asNondeterministic()(
                sanitize_text("question"), sanitize_text("answer")
            ).alias("parts"),
        )
        .selectExpr(
            "item_id",
            "parts.*",
            "size(parts.question.words) + size(parts.answer.words) as n_words",
        )
        .filter("n_words > 0")
    )
    with_ids = materialize(
        indexable_items.withColumn("item", F.monotonically_increasing_id())
    )
    with_offsets = (
        range_partition_and_sort(with_ids, [], ["item"])
        .scan(words_before=running_sum("n_words", include_current=False))
        .rows
    )
    return materialize(
        with_offsets.withColumn(
            "shard", F.expr(f"words_before div {rules.shard_words}")
        )
    )


def _extract_term_occurrences(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return a row per ``term`` occurrence: ``part``, position (``place``), length (``term_words``) and ``is_stock``.

    A part shorter than one n-gram becomes a single term, and is skipped if it cannot be a leak without the longer part.
    A short item's term is treated as a full-size n-gram, so only an equally short document can match it.
    """
    max_part_length = "greatest(size(question.words), size(answer.words))"
    terms = (
        items.selectExpr("*", "xxhash64(question, answer) as wording")
        .selectExpr("*", "posexplode(array(question, answer)) as (part, hashed)")
        .filter(
            f"size(hashed.words) >= least({rules.run_words}, {rules.telling_words}, {max_part_length})"
        )
        .selectExpr(
            "shard",
            "item",
            "wording",
            "part",
            f"least(if(n_words >= {rules.run_words}, size(hashed.words), null), {rules.run_words}) as term_words",
            "posexplode(hashed.terms) as (place, term)",
        )
    )
    term_flags = terms.groupBy("term").agg(
        F.expr(f"count(distinct wording) >= {rules.stock_items} as is_stock")
    )
    return terms.join(term_flags.filter("is_stock"), "term", "left").fillna(
        False, "is_stock"
    )


def _build_postings(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build a posting per ``item``, ``piece`` and ``term``, with its fraction of the chunk's BM25 score as ``weight``.

    The chunk's ``threshold`` uses the same scale. Excluded boilerplate terms are also returned, with a null ``piece``.
    """
    is_excluded = F.expr("is_stock and bool_or(not is_stock) over (partition by item)")
    occurrences = materialize(
        _extract_term_occurrences(items, rules).withColumn("left_out", is_excluded)
    )
    term_counts = materialize(
        occurrences.filter("not left_out")
        .withColumn(
            "place",
            F.expr("row_number() over (partition by item, part order by place) - 1"),
        )
        .withColumn("length", F.expr("count(*) over (partition by item, part)"))
        .withColumn(
            "piece",
            F.expr(
                f"2 * (place * ceil(length / {rules.passage_words // 2}) div length) + part"
            ),
        )
        .groupBy("shard", "item", "piece", "term", "term_words", "is_stock")
        .agg(F.count("*").alias("frequency"))
    )
    n_chunks, n_terms = (
        total or 1
        for total in term_counts.selectExpr(
            "count(distinct item, piece)", "sum(frequency)"
        ).first()
    )
    idf = term_counts.groupBy("term").agg(
        F.expr(f"ln(1 + ({n_chunks} - count(*) + 0.5D) / (count(*) + 0.5D)) as idf")
    )
    chunk_window = Window.partitionBy("item", "piece")
    frequency = F.col("frequency")
    length_norm = K1 * (1 - B + B * F.col("length") / (n_terms / n_chunks))

    # In the worst case, a verbatim match is split evenly between question and answer. A matching part has enough
    # n-grams to cover min_overlap of its words, and at least one chunk contains a proportional share of them.
    verbatim_terms = (rules.verbatim_words + 1) // 2 - rules.run_words + 1
    min_terms = F.least(
        F.ceil(rules.min_overlap * F.col("length") / F.col("term_words")),
        F.lit(verbatim_terms),
    )
    preceding_count = (
        F.sum(frequency).over(chunk_window.orderBy(F.col("weight") / frequency, "term"))
        - frequency
    )
    bottom_k_count = F.greatest(
        F.least(min_terms - preceding_count, frequency), F.lit(0)
    )
    postings = (
        term_counts.join(idf, "term")
        .withColumn("length", F.sum(frequency).over(chunk_window))
        .withColumn(
            "bm25", F.col("idf") * frequency * (K1 + 1) / (frequency + length_norm)
        )
        .withColumn("weight", F.col("bm25") / F.sum("bm25").over(chunk_window))
        .withColumn("threshold", F.col("weight") * bottom_k_count / frequency)
        .select(
            *term_counts.drop("frequency").columns,
            "weight",
            F.sum("threshold").over(chunk_window).alias("threshold"),
        )
    )
    return union_all(
        [
            postings,
            occurrences.filter("left_out")
            .select("shard", "term", "is_stock")
            .distinct(),
        ]
    )


def _search_shard(
    docs: DataFrame, items: DataFrame, postings: DataFrame, rules: LeakRules
) -> DataFrame:
    """Broadcast one index shard, search the documents against it, and materialize the resulting leaks."""
    item_words = items.selectExpr(
        "item", "question.words as question", "answer.words as answer"
    )
    get_shard = cache_per_worker(
        docs.sparkSession, _IndexShard, item_words.toArrow(), postings.toArrow()
    )
    leaks = apply_text_udf(
        lambda texts: get_shard().leaks(texts, rules), LEAK_ARRAY_TYPE
    )
    return materialize(
        docs.select(document_key(), leaks.alias("leaks")).select(
            "key", F.inline("leaks")
        )
    )


class _IndexShard:
    """Executor-side shard of benchmark items and their index. Weights are divided by their chunk's threshold."""

    def __init__(self, items: pa.Table, postings: pa.Table) -> None:
        self._items = items.sort_by("item").combine_chunks()
        self._stock = frozenset(
            postings["term"]
            .filter(postings["is_stock"])
            .to_numpy()
            .view(np.uint64)
            .tolist()
        )
        postings = postings.drop_null()
        chunks, first_indices, entries = np.unique(
            np.c_[postings["item"], postings["piece"]],
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        terms, weights, thresholds = (
            postings[name].to_numpy() for name in ("term", "weight", "threshold")
        )
        self._row_of_entry = np.searchsorted(
            self._items["item"].to_numpy(), chunks[:, 0]
        ).tolist()
        self._thresholds = thresholds[first_indices].tolist()
        self._term_sizes = np.unique(postings["term_words"]).tolist()
        self._index = BlockMaxIndex(
            terms.view(np.uint64), entries, weights / thresholds
        )

    def leaks(self, texts: pa.Array, rules: LeakRules) -> pa.ListArray:
        """Return the leaked items in each text, using each item's highest-scoring verified passage."""
        words, word_offsets = _hash_text_words(texts)
        leaks_by_text: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, start, entry, score in self._retrieve(words, word_offsets, rules):
            row = self._row_of_entry[entry]
            if row not in leaks_by_text[text_idx]:
                parts = [
                    self._items[part][row].values.to_numpy().view(np.uint64)
                    for part in ("question", "answer")
                ]
                margin = sum(map(len, parts))
                text_words = words[word_offsets[text_idx] : word_offsets[text_idx + 1]]
                context = text_words[
                    max(start - margin, 0) : start + rules.passage_words + margin
                ]
                if overlaps := _verify_overlaps(parts, context, self._stock, rules):
                    leaks_by_text[text_idx][row] = (
                        self._items["item"][row].as_py(),
                        min(score, 1.0),
                        *overlaps,
                    )
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text], pa.list_(LEAK_ARROW_TYPE)
        )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray, rules: LeakRules
    ) -> list[tuple[int, int, int, float]]:
        """Return (text index, start word, index entry, score) for passages reaching a threshold, best score first."""
        if not self._term_sizes:
            return []
        text_indices, positions, term_ids = self._known_terms(words, offsets)
        stride = rules.passage_words // 2
        passage_offsets = lengths_to_offsets(
            np.maximum((np.diff(offsets) - 1) // stride, 1)
        )
        first_passage = passage_offsets[text_indices]
        last_passage = passage_offsets[text_indices + 1] - 1
        current_passage = first_passage + positions // stride
        passages = np.append(
            np.maximum(current_passage - 1, first_passage),
            np.minimum(current_passage, last_passage),
        )

        hits = []
        for passage, entry, score in self._index.search(
            passages, np.tile(term_ids, 2), threshold=1
        ):
            text_idx = np.searchsorted(passage_offsets, passage, "right") - 1
            hits.append(
                (
                    text_idx,
                    (passage - passage_offsets[text_idx]) * stride,
                    entry,
                    score * self._thresholds[entry],
                )
            )
        return sorted(hits, key=lambda hit: (-hit[3], hit[1]))

    def _known_terms(self, words: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the text indices, word positions and term IDs of all n-grams present in the index."""
        matches = []
        for size in self._term_sizes:
            terms, term_offsets = hash_ngrams(words, offsets, size)
            positions, term_ids = self._index.look_up(terms)
            text_indices = np.searchsorted(term_offsets, positions, "right") - 1
            matches.append(
                (text_indices, positions - term_offsets[text_indices], term_ids)
            )
        return [np.concatenate(column) for column in zip(*matches)]


def _verify_overlaps(
    parts: list[np.ndarray],
    context: np.ndarray,
    boilerplate: frozenset[int],
    rules: LeakRules,
) -> list[float | None]:
    """Return the fraction of each part that overlaps ``context``, or an empty list if the overlap is not a leak."""
    lengths = np.array([len(part) for part in parts])
    covered, distinctive, distinctive_covered = np.transpose(
        [
            _count_overlap_words(part, context, boilerplate, rules.run_words)
            for part in parts
        ]
    )
    is_match = (covered >= rules.min_overlap * lengths) & (
        distinctive_covered >= rules.min_overlap * distinctive
    )
    if distinctive.any():
        is_strong_match = is_match & (distinctive_covered >= rules.telling_words)
        is_leak = (
            is_match.all()
            or is_strong_match.any()
            or _has_verbatim_match(np.concatenate(parts), context, boilerplate, rules)
        )
    else:
        is_leak = (covered == lengths).all()
    return (
        [count / length if length else None for count, length in zip(covered, lengths)]
        if is_leak
        else []
    )


def _count_overlap_words(
    part: np.ndarray, context: np.ndarray, boilerplate: frozenset[int], ngram_size: int
) -> list[int]:
    """Count a part's words covered by n-grams that occur in ``context``, are not boilerplate, and satisfy both."""
    size = min(ngram_size, len(part))
    if not size:
        return [0, 0, 0]
    in_context = _nearby_ngram_mask(part, context, size)
    is_distinctive = ~_boilerplate_ngram_mask(part, boilerplate, size)
    return [
        np.count_nonzero(np.convolve(mask, np.ones(size)))
        for mask in (in_context, is_distinctive, in_context & is_distinctive)
    ]


def _has_verbatim_match(
    item_words: np.ndarray,
    context: np.ndarray,
    boilerplate: frozenset[int],
    rules: LeakRules,
) -> bool:
    if len(item_words) < rules.verbatim_words:
        return False
    kernel = np.ones(rules.verbatim_words - rules.run_words + 1)
    boilerplate_counts = np.convolve(
        _boilerplate_ngram_mask(item_words, boilerplate, rules.run_words),
        kernel,
        "valid",
    )
    return (
        _nearby_ngram_mask(item_words, context, rules.verbatim_words)
        & (boilerplate_counts == 0)
    ).any()


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return hash_ngrams(words, lengths_to_offsets([len(words)]), size)[0]


def _nearby_ngram_mask(words: np.ndarray, context: np.ndarray, size: int) -> np.ndarray:
    return np.isin(_runs(words, size), _runs(context, size))


def _boilerplate_ngram_mask(
    words: np.ndarray, boilerplate: frozenset[int], size: int
) -> np.ndarray:
    return np.array([ngram in boilerplate for ngram in _runs(words, size).tolist()])
