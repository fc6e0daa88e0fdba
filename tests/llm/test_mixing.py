"""Tests for per-source mixing targets and the rounding of copy counts to meet them."""

from collections import Counter

import numpy as np
import pytest

from rillforge.llm import queries
from rillforge.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rillforge.llm.tables import DOCUMENTS
from rillforge.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, sort_rows, preserves_extra_columns


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_meets_capped_targets_with_deep_tree_regardless_of_partitioning(
    spark, docs, rows
):
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    plan_df = plan_mix(docs, weights_df, fan_in=4)
    plan_rows, (sizes, targets) = plan_df.collect(), expected_targets(rows)
    assert any(targets[source] == 3 * sizes[source] for source in sizes)
    assert sum(row.rows for row in plan_rows) == len(rows)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )

    mixed = apply_mix(docs, plan_df).collect()
    assert preserves_extra_columns(mixed) and {row.copy_no for row in mixed} == {
        1,
        2,
        3,
    }
    for source, target in targets.items():
        sampled_words = sum(
            count_words(row.text) for row in mixed if row.source == source
        )
        max_size = max(row.size * row.rows for row in plan_rows if row.source == source)
        assert abs(sampled_words - target) <= max_size / 2

    repartitioned_plan_df = plan_mix(
        make_documents_df(spark, rows[::-1]).repartition(3), weights_df, fan_in=4
    )
    assert sort_rows(repartitioned_plan_df.collect()) == sort_rows(plan_rows)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [
        (doc_id, "word " * (1, 4, 20)[doc_id % 3], "web") for doc_id in range(6_000)
    ]
    docs = make_documents_df(
        spark, [*rows, (-1, "", "unweighted"), (-2, "no weight", "unweighted")]
    )
    weights_df = create_literal_df(
        spark, [("web", 1.0)], "source string, weight double"
    )
    plan_rows = plan_mix(docs, weights_df, budget_share=0.3, fan_in=20).collect()
    assert abs(sum(row.size * row.copies for row in plan_rows) - 0.3 * 50_002) <= 10
    assert not any(row.copies for row in plan_rows if row.source == "unweighted")
    for size in (1, 4, 20):
        sampling_rate = np.mean([row.copies for row in plan_rows if row.size == size])
        assert sampling_rate == pytest.approx(0.3, abs=0.035)


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1,))).collect() == []


def test_report_meets_targets_within_tolerance(spark, sample_dir):
    rows = (
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text", "source").collect()
    )
    report = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in report} == {
        row[0]: count_words(row[1]) for row in rows
    }
    assert all(row.taken <= 3 * row.size for row in report)
    for source, target in expected_targets(rows)[1].items():
        sampled_words = sum(row.taken for row in report if row.source == source)
        assert sampled_words == pytest.approx(target, rel=0.1)
