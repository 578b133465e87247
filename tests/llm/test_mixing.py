from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lendmill.llm import queries
from lendmill.llm.mixing import Curriculum, mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_corpus_table,
    generate_text,
)


def compute_reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * source_sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_sources_reach_capped_targets_with_skew_and_edge_cases(
    spark, tmp_path, as_on_a_cluster
):
    sources = ["hot"] * 12 + ["Zeta", "alpha", "alpha", "～", "\U0001f600", "é"]
    docs = [*EDGE_CASE_DOCS, Doc(99, "", source="wordless")]
    docs += [
        Doc(100 + seed, generate_text(seed, 400 + seed % 50), source=sources[seed % 18])
        for seed in range(540)
    ]
    pq.write_table(make_corpus_table(docs), tmp_path / "documents.parquet")

    rows = queries.source_mix(spark, str(tmp_path)).collect()

    expected = Counter(
        (doc.doc_id, doc.source, len((doc.text or "").encode().split()))
        for doc in set(docs)
    )
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == expected
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.taken == len(row.starts) * row.size and len(row.starts) <= 2
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    spans = sorted((start, start + row.size) for row in rows for start in row.starts)
    assert [start for start, _ in spans] == [0, *(end for _, end in spans[:-1])]


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = [
        Doc(doc_id, "four words in each", source="ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    plan = plan_mix(
        make_corpus_df(spark, docs), Curriculum(schedules={"a": (0, 2), "b": (4, 0, 0)})
    ).collect()
    positions = {
        source: sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )
        for source in "ab"
    }
    quantiles = [(i + 0.5) / 10 for i in range(10)]
    assert positions["a"] == pytest.approx([quantile**0.5 for quantile in quantiles])
    assert positions["b"] == pytest.approx(
        [(1 - (1 - quantile) ** 0.5) / 2 for quantile in quantiles]
    )


def test_mix_follows_schedules_and_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    sources = ["fading", None, "unwanted"]
    docs_df = make_corpus_df(
        spark,
        [
            Doc(seed, generate_text(seed, 10), source=sources[seed % 3])
            for seed in range(240)
        ]
        * 2,
    )
    curriculum = Curriculum(
        schedules={"fading": (1, 0), None: (0, 1)},
        rotation=[(0,)],
        volume=1,
        max_epochs=2,
    )

    mixed_rows = mix(docs_df, curriculum).collect()

    assert mixed_rows == mix(docs_df.repartition(5), curriculum).collect()
    assert list(mixed_rows[0].asDict()) == docs_df.columns
    assert Counter(row.source for row in mixed_rows[:120]) == {"fading": 90, None: 30}
    assert Counter(row.source for row in mixed_rows[120:]) == {"fading": 30, None: 90}
    assert Counter(Counter(row.doc_id for row in mixed_rows).values()) == {1: 80, 2: 80}


def test_empty_corpus_returns_empty_plan(spark):
    assert plan_mix(make_corpus_df(spark, []), Curriculum()).collect() == []


@pytest.mark.parametrize(
    "settings", [{"rotation": []}, {"schedules": {"a": (1, -1)}}, {"max_epochs": 0}]
)
def test_rejects_invalid_curriculum_settings(settings):
    with pytest.raises(ValueError):
        Curriculum(**settings)
