"""Tests for the quality classifier, evaluated on holdout labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rillforge.llm import queries
from rillforge.llm.arrays import TextArray
from rillforge.llm.quality import drop_low_quality, fit_quality_model, score_quality
from rillforge.llm.tables import LABELS
from rillforge.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
    make_rows_from_texts,
    generate_text,
)


def test_statistics_are_computed_independently_per_text():
    texts = ["Go go GO go go!", "", "x" * 20 + " 1 #"]
    batch_stats = text_statistics(TextArray.of(pa.array(texts)))
    individual_stats = [
        text_statistics(TextArray.of(pa.array([text])))[0] for text in texts
    ]
    assert np.array_equal(batch_stats, individual_stats)
    first, empty, last = (
        dict(zip(STATISTICS, row, strict=True)) for row in batch_stats
    )
    assert (first["capitals"], first["doubled_words"]) == (3 / 35, 3 / 9)
    assert first["repeated_phrases"] == 1 / 9
    assert (last["long_words"], last["one_byte_words"], last["symbols"]) == (
        1 / 7,
        2 / 7,
        1 / 44,
    )
    assert not any(empty.values())


def test_estimates_prior_and_drops_low_quality_without_negative_labels(spark):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(900)]
    # Corrupt synthetic texts to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ~~ "),
        lambda text: text[:40] * 20,
    ]
    corrupted_texts = [
        rng.choice(corruptions)(generate_text(rng, 80)) for _ in range(600)
    ]
    docs = make_documents_df(spark, make_rows_from_texts(clean_texts + corrupted_texts))
    model = fit_quality_model(docs, spark.range(300).toDF("doc_id"), sample_rows=200)
    retained_rows = drop_low_quality(docs, model, 0.7).collect()
    assert model.prior == pytest.approx(0.6, abs=0.03)
    assert {row.doc_id for row in retained_rows} == set(range(900))
    assert preserves_extra_columns(retained_rows)


def test_training_uses_all_unlabelled_texts(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(900)]
    # Add synthetic texts with two types of corruption, one common and one rare.
    texts += [generate_text(rng, 80).upper() for _ in range(500)]
    texts += [generate_text(rng, 80).replace(".", "!") for _ in range(4)]
    docs = make_documents_df(spark, make_rows_from_texts(texts))
    trusted_df = spark.range(60).toDF("doc_id")
    model, full_model = (
        fit_quality_model(docs, trusted_df, size) for size in (60, len(texts))
    )
    assert model.prior == pytest.approx(full_model.prior)
    assert model.weights == pytest.approx(full_model.weights, abs=1e-4)

    features = model.features(text_statistics(TextArray.of(pa.array(texts))))

    def compute_risk(weights):
        scores = 1 / (1 + np.exp(-features @ weights))
        positive_term = model.prior * scores[:60].mean()
        return (
            max(scores.mean() - positive_term, 0)
            - positive_term
            + 0.2 / 60 * weights @ weights / 2
        )

    perturbations = np.random.default_rng(4).normal(0, 0.01, (500, len(model.weights)))
    assert compute_risk(model.weights) <= min(
        map(compute_risk, model.weights + perturbations)
    )


def test_scores_all_edge_case_rows(docs, rows):
    scores = score_quality(
        docs, docs.filter("length(text) > 300").select("doc_id")
    ).collect()
    assert sort_rows([row.doc_id] for row in scores) == sort_rows(
        [row[0]] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    blank_ids = {
        doc_id for doc_id, text, _ in rows[:-4] if not (text or "").encode().split()
    }
    assert {row.score for row in scores if row.doc_id in blank_ids} == {0}


def test_corpus_of_identical_rows_scores_as_high_quality(spark):
    docs = make_documents_df(spark, [(1, "The same words.", "web")] * 400)
    assert (
        score_quality(docs, docs, sample_rows=1).filter("score >= 0.7").count() == 400
    )


def test_rejects_only_blank_texts_when_trusted_set_is_empty(spark, no_docs):
    docs = make_documents_df(spark, make_rows_from_texts(["some words", None, " "]))
    assert sort_rows(score_quality(docs, no_docs).collect()) == [
        (0, 1.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert score_quality(no_docs, docs).collect() == []


def test_report_predicts_holdout_labels(spark, sample_dir):
    holdout_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    predictions = holdout_df.join(LABELS.read(spark, sample_dir), "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in predictions
                    if row.quality == quality
                ]
            )
            > 0.9
        )
