"""Check the Jaccard join against a brute-force reference, and test LSH forest recall."""

import itertools
import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from rillforge.llm import jaccard_join, queries
from rillforge.llm.jaccard_join import SimilarityConfig, cluster_documents
from rillforge.llm.lsh_forest import LshForest
from rillforge.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    components,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_rows_from_texts,
    generate_text,
    rank,
)


def brute_force_jaccard_clusters(rows):
    rows, shingle_sets = sorted(rows, key=lambda row: rank(row[0])), []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    degrees = Counter(itertools.chain(*edges))
    roots = components(len(rows), edges)
    return [(row[0], rows[roots[i]][0], degrees[i]) for i, row in enumerate(rows)]


def test_clusters_match_brute_force_when_group_spans_many_blocks(docs, rows):
    clusters_df = cluster_documents(docs, SimilarityConfig(block_words=2_000))
    assert sort_rows(clusters_df.collect()) == sort_rows(
        brute_force_jaccard_clusters(rows)
    )


def test_prunes_candidates_that_share_only_a_template(spark, monkeypatch):
    rng = random.Random(12)
    template = generate_text(rng, 78)
    texts = [f"{template} {generate_text(rng, 26)}" for _ in range(300)]
    rows = make_rows_from_texts([*texts, replace_random_words(rng, texts[0], 1)])
    compare_spy = mock.Mock(wraps=jaccard_join._compare_blocks)
    monkeypatch.setattr(jaccard_join, "_compare_blocks", compare_spy)
    clusters_df = cluster_documents(
        make_documents_df(spark, rows), SimilarityConfig(block_words=600)
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        brute_force_jaccard_clusters(rows)
    )
    assert compare_spy.call_args.args[1].count() < 30


def test_empty_input_returns_no_clusters(no_docs):
    assert cluster_documents(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_jaccard_clusters(DOCUMENTS.read(spark, sample_dir).collect())
    report = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert sort_rows(report) == sort_rows(expected)


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_at_similarity_threshold(recall):
    forest, num_pairs = LshForest(trees=12), 4_000
    hashes = (
        np.random.default_rng(9).integers(2**63, size=(num_pairs, 50)).astype(np.uint64)
    )
    left, right = (
        forest.sign(side.ravel(), np.full(num_pairs, 45)).reshape(
            num_pairs, forest.trees, forest.depth
        )
        for side in (hashes[:, :45], hashes[:, 5:])
    )
    prefix_lengths = np.cumprod(left == right, axis=2).sum(axis=2)
    is_candidate = (prefix_lengths >= forest.shorten({}, 0, 1, 0.8, recall)).any(axis=1)
    assert is_candidate.mean() == pytest.approx(
        recall, abs=4 * math.sqrt((1 - recall) / num_pairs)
    )


def test_trees_with_large_buckets_keep_long_prefixes():
    bucket_costs = {(3, depth): 1e9 for depth in (5, 6, 7)}
    depths = LshForest().shorten(bucket_costs, 1_000, 5, 0.8, 0.9999)
    assert depths[3] == 8 and set(depths) <= {6, 7, 8}
    assert math.prod(1 - 0.8**depth for depth in depths) <= 0.0001
