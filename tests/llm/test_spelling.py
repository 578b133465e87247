"""The words and misspellings here are synthetic test data."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from unittest.mock import Mock

import pytest

from lendmill.llm import spelling
from lendmill.llm.spelling import (
    VariantRules,
    group_variants,
    find_one_edit_pairs,
    build_trie_edges,
    extract_word_occurrences,
)
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    to_row_counter,
    make_corpus_df,
    make_docs,
    read_sample_column,
)

VOCABULARY_SCHEMA = "word string, n long"


def extract_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def are_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_variants_by_brute_force(
    words: Iterable[str], rules: VariantRules = VariantRules()
) -> Counter:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= rules.least_letters
    }
    counts = {word: n for word, n in counts.items() if n >= rules.least_count}
    deletion_index = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for candidate, other in itertools.chain.from_iterable(
        itertools.permutations(group, 2) for group in deletion_index.values()
    ):
        if are_one_edit_apart(candidate, other):
            neighbors[candidate].add(other)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= rules.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return Counter(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def test_word_extraction_skips_short_words_without_truncating_long_words(spark):
    docs = [*EDGE_CASE_DOCS, *make_docs(["five5 fives Sixths,Sevenths×ÀÉÎÕÜÿ"])]
    expected = Counter(
        (doc.doc_id, word)
        for doc in docs
        for word in extract_words(doc.text)
        if len(word) >= 6
    )
    assert (
        to_row_counter(
            extract_word_occurrences(make_corpus_df(spark, docs), least_letters=6)
        )
        == expected
    )


def test_trie_has_nodes_only_where_words_branch_or_end(spark):
    words = spark.createDataFrame(
        [("tea", 1), ("team", 2), ("tent", 3), ("über", 4)], VOCABULARY_SCHEMA
    )
    assert values(build_trie_edges(words), "node", "label", "child", "child_n") == [
        ("", "te", "te", None),
        ("", "über", "über", 4),
        ("te", "a", "tea", 1),
        ("te", "nt", "tent", 3),
        ("tea", "m", "team", 2),
    ]


@pytest.mark.parametrize("single_levels", [1, 4, spelling.STEPWISE_TRIE_LEVELS])
def test_trie_traversal_matches_brute_force_pairs_without_duplicates(
    spark, as_on_a_cluster, single_levels
):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(900)}
    vocabulary = spark.createDataFrame(
        [(word, len(word)) for word in words], VOCABULARY_SCHEMA
    )
    actual = find_one_edit_pairs(vocabulary, single_levels).collect()

    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if are_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted([row.word, row.other])) for row in actual) == expected
    assert all(
        (row.n, row.other_n) == (len(row.word), len(row.other)) for row in actual
    )


def test_deep_trie_traversal_has_bounded_iteration_count(spark, monkeypatch):
    words = ["a" * length for length in range(1, 1_001)]
    words += [
        f"{prefix}{'a' * length}{suffix}"
        for length in range(60)
        for prefix in ("", "w")
        for suffix in ("h", "rgh")
    ]
    words += ["a" * 700] * 5
    rules = VariantRules(least_letters=1, least_count=1)
    descend_spy = Mock(wraps=spelling._one_level_down)
    monkeypatch.setattr(spelling, "_one_level_down", descend_spy)

    actual = group_variants(
        spark.createDataFrame([(word,) for word in words], "word string"), rules
    )
    assert to_row_counter(actual) == find_variants_by_brute_force(words, rules)
    assert descend_spy.call_count == spelling.STEPWISE_TRIE_LEVELS + 1


def test_preferred_forms_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "spelling": 625,
        "speling": 125,
        "spelin": 25,
        "spelün": 5,
        "spelan": 4,
        "speli": 900,
    }
    counts |= {"matter": 25, "batter": 25, "latter": 5, "ÄPFELS": 24, "äpfels": 5}
    docs = make_docs(f"{word}, " * count for word, count in counts.items())
    assert sorted(
        to_row_counter(
            group_variants(extract_word_occurrences(make_corpus_df(spark, docs)))
        )
    ) == [
        ("batter", None, "batter", 25, 2, None),
        ("latter", "batter", "batter", 5, 2, 25),
        ("matter", None, "matter", 25, 2, None),
        ("spelin", "speling", "spelling", 25, 2, 125),
        ("speling", "spelling", "spelling", 125, 2, 625),
        ("spelling", None, "spelling", 625, 1, None),
        ("spelün", "spelin", "spelling", 5, 1, 25),
        ("Äpfels", None, "Äpfels", 24, 1, None),
        ("äpfels", None, "äpfels", 5, 1, None),
    ]


def test_edge_cases_and_very_long_words_match_brute_force(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *[Doc(20, "x" * 2_500 + "y" + "x" * 2_499)] * 2,
        Doc(None, "x" * 4_999),
    ]
    rules = VariantRules(least_letters=7, least_count=1, dominance=2)
    actual = to_row_counter(
        group_variants(extract_word_occurrences(make_corpus_df(spark, docs)), rules)
    )
    assert actual == find_variants_by_brute_force(
        (word for doc in docs for word in extract_words(doc.text)), rules
    )
    assert actual["x" * 5_000, docs[-2].text, docs[-2].text, 1, 2, 2] == 1


def test_sample_corpus_variants_match_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text").values()
    actual = to_row_counter(
        group_variants(
            extract_word_occurrences(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    )
    assert actual == find_variants_by_brute_force(
        word for text in texts for word in extract_words(text)
    )


def test_empty_corpus_has_no_variants_and_rules_allowing_cycles_are_rejected(spark):
    assert (
        group_variants(extract_word_occurrences(make_corpus_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        VariantRules(dominance=1)
