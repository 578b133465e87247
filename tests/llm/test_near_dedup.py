from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from lendmill.llm import queries
from lendmill.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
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
    generate_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_by_brute_force(docs: list[Doc], threshold_percent: int) -> Counter:
    shingle_sets = [get_shingles(doc.text) for doc in docs]
    labels = list(range(len(docs)))
    for i, j in itertools.combinations(range(len(docs)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc.doc_id
            for doc, label in zip(docs, labels)
            if label == group_label and doc.doc_id is not None
        ]
        for group_label in labels
    ]
    component_ids = [min(members, default=None) for members in member_ids]
    return Counter(
        (doc.doc_id, len(shingles), component_id, doc.doc_id == component_id)
        for doc, shingles, component_id in zip(docs, shingle_sets, component_ids)
    )


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_words(seed, num_edits),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def test_groups_match_brute_force_for_threshold_boundary_transitive_chains_and_edge_cases(
    spark,
):
    at_threshold = [generate_text(1, 104), generate_text(1, 89)]
    below_threshold = [generate_text(2, 104), generate_text(2, 88)]
    chain = [
        " ".join(generate_words(3, 400)[start : start + 204])
        for start in range(180, -1, -12)
    ]
    edge_case_texts = [
        generate_text(4, 30),
        generate_text(4, 30).upper().replace(" ", "\t\n"),
        "ä b",
        "Ä b",
        f"{LONG_TEXT} and an ending",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *make_docs([*at_threshold, *below_threshold, *chain, *edge_case_texts]),
        Doc(None, generate_text(1, 103)),
    ]

    actual = to_row_counter(
        find_near_duplicate_groups(
            make_corpus_df(spark, docs), ChosenPathConfig(threshold=0.85)
        )
    )

    assert actual == cluster_by_brute_force(docs, 85)
    assert (
        actual[101, 85, 100, False]
        == actual[103, 84, 103, True]
        == actual[119, 200, 104, False]
        == 1
    )


def test_group_exceeding_node_limit_matches_brute_force(spark, as_on_a_cluster):
    original = generate_words(5, 300)
    near_duplicates = [
        replace_random_words(original, seed, 1) for seed in range(10, 70)
    ]
    outliers = [replace_random_words(original, seed, 9) for seed in range(70, 80)]
    outlier_near_duplicates = [
        replace_random_words(words, seed, 1) for seed, words in enumerate(outliers, 80)
    ]
    docs = make_docs(
        " ".join(words)
        for words in [
            *near_duplicates,
            *outliers,
            *outlier_near_duplicates,
            *[original] * 40,
        ]
    )

    actual = to_row_counter(
        find_near_duplicate_groups(
            make_corpus_df(spark, docs), ChosenPathConfig(node_limit=12)
        )
    )

    assert actual == cluster_by_brute_force(docs, 80)
    assert len({component_id for _, _, component_id, _ in actual}) > 5


def test_outlier_joins_large_group_through_near_duplicate_of_centre(
    spark, as_on_a_cluster
):
    def replace_words(words: list[str], positions: range, prefix: str) -> list[str]:
        return [
            f"{prefix}{position}" if position in positions else word
            for position, word in enumerate(words)
        ]

    centre = generate_words(7, 1004)
    near_duplicates = [
        replace_words(centre, range(10 + 6 * n, 11 + 6 * n), "close") for n in range(40)
    ]
    outliers = [
        replace_words(words, range(300 + n, 940 + n, 40), f"far{n}x")
        for n, words in enumerate(near_duplicates)
    ]
    docs = make_docs(" ".join(words) for words in [centre, *near_duplicates, *outliers])

    actual = to_row_counter(
        find_near_duplicate_groups(
            make_corpus_df(spark, docs), ChosenPathConfig(threshold=0.85, node_limit=12)
        )
    )

    assert all(
        is_kept for *_, is_kept in cluster_by_brute_force([docs[0], *docs[41:]], 85)
    )
    assert sum(is_kept for *_, is_kept in actual) == 1
    assert actual == cluster_by_brute_force(docs, 85)


def test_large_groups_of_truncated_padded_and_edited_copies_match_brute_force(
    spark, as_on_a_cluster
):
    rng = random.Random(8)
    word_lists = [generate_words(8, 200)]
    for seed in range(1000, 1150):
        words, count = rng.choice(word_lists), rng.randint(1, 35)
        variants = [
            words[count:],
            words[:-count],
            words + generate_words(seed, count),
            replace_random_words(words, seed, 1 + count // 9),
        ]
        word_lists.append(rng.choice(variants))
    docs = make_docs(" ".join(words) for words in word_lists)

    actual = to_row_counter(
        find_near_duplicate_groups(
            make_corpus_df(spark, docs), ChosenPathConfig(threshold=0.85, node_limit=4)
        )
    )

    assert actual == cluster_by_brute_force(docs, 85)


def generate_templated_docs(
    num_docs: int, num_slots: int, num_values: int
) -> tuple[list[Doc], list[tuple[int, int]]]:
    """Return documents generated from one 200-word template and their near-duplicate ID pairs.

    Near duplicates differ in at most three slots, which corresponds to a Jaccard similarity of at least 85%.
    """
    slot_values = np.random.default_rng(num_docs).integers(
        num_values, size=(num_docs, num_slots)
    )
    template = generate_words(9, 200)
    for slot in range(num_slots):
        template[10 + slot * (180 // num_slots)] = "value{}"
    neighbors = (
        np.flatnonzero((slot_values[:doc_id] != slot_values[doc_id]).sum(axis=1) <= 3)
        for doc_id in range(num_docs)
    )
    pairs = [
        (doc_id, neighbor_id)
        for doc_id, neighbor_ids in enumerate(neighbors)
        for neighbor_id in neighbor_ids.tolist()
    ]
    return (
        make_docs(
            (" ".join(template).format(*doc_values) for doc_values in slot_values),
            first=0,
        ),
        pairs,
    )


@pytest.mark.parametrize("slots, values", [(6, 60), (12, 4)])
def test_finds_near_duplicates_in_large_templated_corpus_with_default_node_limit(
    spark, slots, values
):
    docs, expected_pairs = generate_templated_docs(3_000, slots, values)
    component_by_doc = dict(
        list(
            to_row_counter(
                find_near_duplicate_groups(
                    make_corpus_df(spark, docs), ChosenPathConfig(0.85)
                ),
                "doc_id",
                "component_id",
            )
        )
    )

    assert (
        np.mean(
            [
                component_by_doc[left_id] == component_by_doc[right_id]
                for left_id, right_id in expected_pairs
            ]
        )
        >= 0.99
    )
    assert all(
        component_by_doc[doc_id] == doc_id
        for doc_id in component_by_doc.keys() - set(itertools.chain(*expected_pairs))
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_corpus_df(
        spark,
        [*EDGE_CASE_DOCS, *make_docs([generate_text(6, 99), generate_text(6, 100)])],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_counter(deduplicated_df) == Counter(
        {row for row in to_row_counter(docs_df) if row[0] not in (6, 101)}
    )


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).collect() == []


def test_tree_count_increases_with_higher_recall_and_lower_threshold():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(threshold=0.7).trees
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_reference_sql("near_duplicates", sample_dir),
    )
