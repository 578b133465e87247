from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendmill.llm import queries
from lendmill.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_questions_and_answers,
    find_unindexable_items,
)
from lendmill.llm.wand import BlockMaxIndex
from tests.compare import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    to_row_counter,
    make_corpus_df,
    make_docs,
    generate_text,
    read_sample_column,
    generate_words,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(501, 30)
ANSWER = generate_text(502, 6)
ESSAY = generate_text(503, 500)


@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5, 100.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_mask = rng.random((60, 500)) < 0.6 / np.arange(1, 61)[:, None] ** 0.7
    weights = term_mask * np.ceil(rng.random(term_mask.shape) ** 4 * 64) / 64
    query_mask = rng.random((80, 60)) < 0.3
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(terms.astype(np.uint64), entries, weights[terms, entries])

    query_ids, query_terms = np.nonzero(query_mask)
    positions, term_ids = index.look_up(query_terms.astype(np.uint64))

    scores = query_mask @ weights
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in zip(*np.nonzero(scores >= threshold))
    ]
    assert sorted(index.search(query_ids[positions], term_ids, threshold)) == expected


@pytest.mark.parametrize("shard_words", [LeakRules.shard_words, 300])
def test_flags_leaks_at_any_offset_without_false_positives(spark, shard_words):
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, ESSAY, None),
        (None, generate_text(504, 12), ""),
    ]
    items += [(4, None, None), (5, "one", "")]
    item_text = f"{QUESTION}? {ANSWER}."
    reworded = " ".join(
        "other" if i % 9 == 8 else word for i, word in enumerate(item_text.split())
    )
    contaminated = {
        **{
            f"{generate_text(7, offset)} {item_text} {generate_text(8, 100)}": (1,)
            for offset in range(0, 140, 7)
        },
        f"{LONG_TEXT} {item_text}": (1,),
        item_text.upper().replace(" ", ",\n"): (1,),
        reworded: (1,),
        QUESTION: (1,),
        f"{ESSAY} {item_text}": (1, 2),
        generate_text(504, 12): (None,),
        **dict.fromkeys(["one", "ONE"], (5,)),
    }
    clean = [
        ANSWER,
        generate_text(501, 8),
        " ".join(reversed(generate_words(501, 30))),
        generate_text(9, 300),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *make_docs([*contaminated, *clean]),
        *[Doc(None, QUESTION)] * 2,
    ]

    rules = LeakRules(shard_words=shard_words)
    rows = flag_contaminated(
        make_corpus_df(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA), rules
    ).collect()

    actual = Counter(
        (row.doc_id, row.contaminated, tuple(leak.item_id for leak in row.leaks))
        for row in rows
    )
    assert actual == Counter(
        (doc.doc_id, doc.text in contaminated, contaminated.get(doc.text, ()))
        for doc in docs
    )
    question_only_leak = next(
        row.leaks[0] for row in rows if row.doc_id is None and row.leaks
    )
    assert (question_only_leak.question_overlap, question_only_leak.answer_overlap) == (
        1,
        0,
    )


def detect_excerpts(spark, items: list[tuple], excerpts: list[str]) -> list[bool]:
    """Insert each excerpt into filler text at a varying offset and return whether it is flagged."""
    docs = make_docs(
        f"{generate_text(7, 11 * n % 150)} {excerpt} {generate_text(8, 200)}"
        for n, excerpt in enumerate(excerpts)
    )
    flagged_df = flag_contaminated(
        make_corpus_df(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    return [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]


def test_flags_every_13_gram_of_long_item_but_no_12_gram(spark):
    item_words = generate_words(503, 500) + generate_words(505, 40)
    contaminated = [
        generate_text(503, 249),
        *(
            " ".join(item_words[start : start + 13])
            for start in range(len(item_words) - 12)
        ),
    ]
    clean = [
        " ".join(item_words[start : start + 12])
        for start in range(len(item_words) - 11)
    ]

    flags = detect_excerpts(
        spark, [(1, ESSAY, generate_text(505, 40))], contaminated + clean
    )

    assert (sum(flags[: len(contaminated)]), sum(flags[len(contaminated) :])) == (
        len(contaminated),
        0,
    )


def test_flags_ten_word_answer_regardless_of_question_length(spark):
    items = [
        (size, generate_text(600 + size, size), generate_text(1600 + size, 10))
        for size in (5, 50, 54, 118, 500)
    ]
    assert detect_excerpts(spark, items, [answer for _, _, answer in items]) == [
        True
    ] * len(items)


def test_retrieves_minimum_qualifying_overlaps(spark):
    items = [
        (1, generate_text(506, 56), generate_text(507, 5)),
        (2, generate_text(508, 3), generate_text(509, 1)),
        (3, generate_text(510, 2), generate_text(511, 2)),
    ]
    ngrams = [
        " ".join(generate_words(506, 56)[start : start + 4])
        for start in range(0, 56, 8)
    ]
    gap = f" {generate_text(9, 20)} "
    contaminated = [
        gap.join(ngrams),
        *(gap.join([answer, question]) for _, question, answer in items[1:]),
    ]
    clean = [gap.join(ngrams[1:]), generate_text(508, 3), generate_text(511, 2)]
    assert (
        detect_excerpts(spark, items, contaminated + clean) == [True] * 3 + [False] * 3
    )


def get_ngrams(words: list[str], n: int) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(n))))


def build_reference_bm25_index(
    items: dict[int, tuple[list[str], list[str]]],
) -> list[tuple[int, dict[tuple, float], float]]:
    """Return ``(item_id, term weights, threshold)`` for each chunk of each item.

    Assumes the items have no boilerplate n-grams and no short questions or answers.
    """
    chunks = []
    for item_id, parts in items.items():
        for terms in (get_ngrams(part, 4) for part in parts):
            num_chunks = math.ceil(len(terms) / 64)
            for chunk_index in range(num_chunks):
                chunks.append(
                    (
                        item_id,
                        [
                            term
                            for i, term in enumerate(terms)
                            if i * num_chunks // len(terms) == chunk_index
                        ],
                    )
                )
    doc_freqs = Counter(term for _, terms in chunks for term in set(terms))
    mean_length = np.mean([len(terms) for _, terms in chunks])
    index = []
    for item_id, terms in chunks:
        length_norm, term_freqs = 1.2 * (
            0.25 + 0.75 * len(terms) / mean_length
        ), Counter(terms)
        idf = {
            term: math.log(
                1 + (len(chunks) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        scores = {
            term: idf[term] * count * 2.2 / (count + length_norm)
            for term, count in term_freqs.items()
        }
        weights = {term: score / sum(scores.values()) for term, score in scores.items()}
        sorted_weights = sorted(weights[term] / term_freqs[term] for term in terms)
        index.append(
            (item_id, weights, sum(sorted_weights[: min(4, math.ceil(len(terms) / 8))]))
        )
    return index


def is_leak_by_reference(
    parts: tuple[list[str], list[str]], context_words: list[str]
) -> bool:
    context_ngrams = set(get_ngrams(context_words, 4))
    starts_by_part = (
        [
            start
            for start, ngram in enumerate(get_ngrams(part, 4))
            if ngram in context_ngrams
        ]
        for part in parts
    )
    covered_counts = [
        len({start + offset for start in starts for offset in range(4)})
        for starts in starts_by_part
    ]
    qualifying_counts = [
        count for count, part in zip(covered_counts, parts) if 2 * count >= len(part)
    ]
    verbatim_matches = set(get_ngrams(parts[0] + parts[1], 13)) & set(
        get_ngrams(context_words, 13)
    )
    return (
        len(qualifying_counts) == 2
        or max(qualifying_counts, default=0) >= 10
        or bool(verbatim_matches)
    )


def test_leak_pairs_and_scores_match_brute_force_bm25(spark):
    rng = random.Random(3)
    phrases = [generate_words(seed, 3 + seed % 5) for seed in range(700, 790)]

    def generate_sentence(max_phrases: int) -> list[str]:
        return [
            word
            for phrase in rng.choices(phrases, k=rng.randint(2, max_phrases))
            for word in phrase
        ]

    items = {
        item_id: (generate_sentence(25), generate_sentence(4)) for item_id in range(30)
    }
    texts = []
    for question, answer in rng.choices(list(items.values()), k=150):
        excerpt = (question + answer)[rng.randrange(len(question)) :][
            : rng.randint(4, 60)
        ]
        texts.append(
            [
                *generate_sentence(30),
                *(word for word in excerpt if rng.random() < 0.92),
                *generate_words(len(texts), 70),
            ]
        )

    expected = {}
    index = build_reference_bm25_index(items)
    outcomes = Counter()
    for doc_id, text in enumerate(texts):
        for start in range(0, max(len(text) - 64, 1), 64):
            query_terms = set(get_ngrams(text[start : start + 131], 4))
            for item_id, weights, threshold in index:
                score = sum(weights[term] for term in query_terms & weights.keys())
                item_length = sum(map(len, items[item_id]))
                retrieved = score >= threshold - 1e-12
                leaked = retrieved and is_leak_by_reference(
                    items[item_id],
                    text[max(start - item_length, 0) : start + 128 + item_length],
                )
                outcomes[score > 0, retrieved, leaked] += 1
                if leaked:
                    expected[doc_id, item_id] = max(
                        score, expected.get((doc_id, item_id), 0)
                    )

    benchmark_df = spark.createDataFrame(
        [(item_id, *map(" ".join, parts)) for item_id, parts in items.items()],
        ITEM_SCHEMA,
    )
    leaks_df = find_leaks(
        make_corpus_df(spark, make_docs(map(" ".join, texts), 0)),
        benchmark_df,
        LeakRules(stock_items=99),
    )
    assert {
        (row.key.doc_id, row.item_id): row.score for row in leaks_df.collect()
    } == pytest.approx(expected, rel=1e-5)
    assert len(outcomes) == 4 and min(outcomes.values()) > 50


def test_boilerplate_instruction_alone_is_not_flagged(spark):
    instruction = "Please choose the single best answer from the four options given below and say why"
    items = [
        (item_id, generate_text(item_id, 8), instruction) for item_id in range(20, 26)
    ]
    items += [
        (
            item_id,
            f"{instruction}: {generate_text(item_id, 8)}",
            generate_text(item_id + 10, 5),
        )
        for item_id in range(30, 36)
    ]
    contaminated = [
        f"{generate_text(20, 8)}? {instruction}",
        f"{instruction} {generate_text(30, 8)} {generate_text(40, 5)}",
    ]
    clean = [
        instruction,
        f"{generate_words(20, 8)[-1]} {instruction}",
        f"{instruction} {generate_text(30, 2)}",
    ]
    assert (
        detect_excerpts(spark, items, contaminated + clean) == [True] * 2 + [False] * 3
    )


def test_boilerplate_only_item_requires_full_match(spark):
    items = [
        (10 * a + b, f"how much is {a} when you add {b} to it", None)
        for a in range(6)
        for b in range(6)
    ]
    excerpts = [
        "How much is 2 when you add 3 to it?",
        "How much is 2 when you add 9 to it?",
    ]
    assert detect_excerpts(spark, items, excerpts) == [True, False]


def test_detects_items_without_spaces_and_reports_unindexable_items(spark, caplog):
    item_text = "长江是亚洲最长的河流，它最终流入哪一片海域？答案是东海。"
    items_df = split_questions_and_answers(
        spark.createDataFrame(
            [(1, item_text), (2, "?!"), (3, None)], "item_id long, text string"
        )
    )
    docs = make_docs(
        [
            item_text,
            f"今天的练习如下{item_text}请大家记住",
            "黄河是中国第二长的河流，它流经九个省区。",
        ]
    )

    flagged_df = flag_contaminated(make_corpus_df(spark, docs), items_df)

    assert values(flagged_df, "doc_id", "contaminated") == [
        (100, True),
        (101, True),
        (102, False),
    ]
    assert values(items_df.filter("item_id = 1"), "answer") == [("答案是东海。",)]
    assert values(find_unindexable_items(items_df), "item_id") == [(2,), (3,)]
    assert "2 benchmark items have no word" in caplog.text


def test_split_uses_last_sentence_as_answer(spark):
    texts = [
        (1, "First. Which is it? The second.\n"),
        (2, "Only 3.5 sentences."),
        (3, None),
    ]
    items_df = split_questions_and_answers(
        spark.createDataFrame(texts, "item_id long, text string")
    )
    assert values(items_df, "item_id", "question", "answer") == [
        (1, "First. Which is it? ", "The second.\n"),
        (2, "Only 3.5 sentences.", None),
        (3, "", None),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCS)
    assert to_row_counter(
        drop_contaminated(docs_df, spark.createDataFrame([], ITEM_SCHEMA))
    ) == to_row_counter(docs_df)
    assert (
        flag_contaminated(
            make_corpus_df(spark, []),
            spark.createDataFrame([(1, QUESTION, ANSWER)], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_report_flags_documents_sharing_long_ngram_with_benchmark(spark, sample_dir):
    def get_ngram_set(text: str | None, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(get_ngram_set(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in texts.items()
            if get_ngram_set(text, n) & benchmark_ngrams
        }

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    texts = read_sample_column(sample_dir, "documents", "text")
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )
