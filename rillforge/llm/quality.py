"""A positive-unlabelled (PU) quality classifier trained on trusted texts and the unlabelled corpus.

If a fraction ``prior`` of the corpus is positive (good), the negatives' contribution to the mean
score is the corpus mean minus ``prior`` times the trusted mean. The model minimises that term,
clipped at zero, plus the loss on positives: the non-negative PU risk of Kiryo et al. (2017). The
class prior is the minimum ratio of the corpus fraction to the trusted fraction above a score
threshold (Garg et al., 2021).

Features measure how far each text statistic falls outside the range of trusted texts. Only those
ranges are estimated from a sample (of trusted texts). Every iteration of both fits aggregates over
all documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.arrays import TextArray
from rillforge.llm.frames import bounded_sample, store_with_metrics, uniform
from rillforge.llm.logistic import sigmoid
from rillforge.llm.tasks import Batches, Columns, map_batches, map_texts
from rillforge.llm.text_statistics import STATISTICS, text_statistics

SAMPLE_ROWS = 10_000

_TRUSTED_RANGE = (0.02, 0.98)
_MIN_SPREAD = 0.02
# Divided by the trusted sample size to give the ridge penalty, to avoid overfitting small samples.
_PENALTY = 0.2
_RANKER_PENALTY = 0.01
# Each pass over the corpus evaluates one candidate step per multiple of the previous damping.
_DAMPINGS = 4.0 ** np.arange(-3, 3)
_MIN_DAMPING = 1e-9
_TOLERANCE = 1e-9
_MAX_PASSES = 200
_PRIOR_BINS = 1_000
_PRIOR_CONFIDENCE = 0.9

SummaryFn = Callable[[np.ndarray], np.ndarray]
# Maps margins to a function's values, first derivatives and second derivatives.
CurveFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Trusted ranges for each statistic, and weights for the intercept and out-of-range features."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    @property
    def spread(self) -> np.ndarray:
        return self.high - self.low + _MIN_SPREAD

    def features(self, statistics: np.ndarray) -> np.ndarray:
        deviations = [
            (self.low - statistics) / self.spread,
            (statistics - self.high) / self.spread,
        ]
        return np.column_stack(
            [np.ones(len(statistics)), *np.log1p(np.maximum(deviations, 0))]
        )

    def score(self, statistics: Column) -> Column:
        """Return a quality score from 0 to 1 (higher is better). A text without words scores 0."""
        values = [statistics[index] for index in range(len(STATISTICS))]
        deviations = [
            *(
                low - value
                for low, value in zip(self.low.tolist(), values, strict=True)
            ),
            *(
                value - high
                for high, value in zip(self.high.tolist(), values, strict=True)
            ),
        ]
        intercept, *weights = self.weights.tolist()
        terms = zip(weights, deviations, 2 * self.spread.tolist(), strict=True)
        margin = sum(
            w * F.log1p(F.greatest(deviation / spread, F.lit(0.0)))
            for w, deviation, spread in terms
        )
        return F.when(values[0] > 0, 1 / (1 + F.exp(-intercept - margin))).otherwise(
            0.0
        )


def statistics_column(text: Column) -> Column:
    """Compute an array of statistics over the full text. Null is treated as empty."""

    def compute_statistics(texts: TextArray) -> pa.Array:
        values = text_statistics(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(STATISTICS)), values
        )

    return map_texts(text, compute_statistics, "array<double>")


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Fit a model as in :func:`fit_quality_model` and return each row's ``doc_id`` and ``score``."""
    doc_stats, model = _fit(docs, trusted, sample_rows)
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model with all ``docs`` as unlabelled and those with ids in ``trusted`` as positives.

    Scores depend only on ``text``. At most ``sample_rows`` trusted rows are collected to estimate
    the ranges; the prior and the weights are fitted on all rows. Texts without words, including
    nulls, are excluded. A row without an id is unlabelled, and rows are not deduplicated. If there
    are no trusted texts to train on, every text with words scores 1.
    """
    return _fit(docs, trusted, sample_rows)[1]


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged and without a shuffle."""
    docs_with_stats = docs.select(
        F.struct("*").alias("row"), statistics_column(F.col("text")).alias("values")
    )
    return docs_with_stats.filter(model.score(F.col("values")) >= min_score).select(
        "row.*"
    )


def _fit(
    docs: DataFrame, trusted: DataFrame, sample_rows: int
) -> tuple[DataFrame, QualityModel]:
    trusted_flags = (
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    has_words = F.col("statistics")[0] > 0
    doc_stats, counts = store_with_metrics(
        docs.select("doc_id", statistics_column(F.col("text")).alias("statistics"))
        .join(trusted_flags, "doc_id", "left")
        .fillna({"trusted": False}),
        good=F.count_if(has_words & F.col("trusted")),
        corpus=F.count_if(has_words),
    )
    zeros = np.zeros(len(STATISTICS))
    model = QualityModel(
        zeros, zeros, np.concatenate([[np.inf], zeros, zeros]), prior=1.0
    )
    if not counts["good"]:
        return doc_stats, model

    corpus = doc_stats.filter(has_words)
    draw = uniform("doc_id", "statistics")
    sample_df = bounded_sample(
        corpus.filter("trusted"), draw, sample_rows, counts["good"]
    )
    sample_stats = _to_feature_matrix(
        sample_df.toArrow()["statistics"].combine_chunks()
    )
    low, high = np.quantile(sample_stats, _TRUSTED_RANGE, axis=0)
    model = replace(model, low=low, high=high)

    def compute_means(summary_fn: SummaryFn) -> np.ndarray:
        totals = _aggregate_summary(
            corpus, lambda statistics: summary_fn(model.features(statistics))
        )
        return totals / [[counts["good"]], [counts["corpus"]]]

    ranker_weights = _fit_ranker(compute_means, len(model.weights))
    prior = _estimate_prior(ranker_weights, compute_means, counts["good"])
    weights = _minimise_risk(
        ranker_weights, compute_means, prior, _PENALTY / len(sample_stats)
    )
    return doc_stats, replace(model, weights=weights, prior=prior)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _aggregate_summary(corpus: DataFrame, summary_fn: SummaryFn) -> np.ndarray:
    """Aggregate a fixed-length additive summary over trusted texts (row 0) and all texts (row 1)."""

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        trusted_sum, corpus_sum = 0, 0
        for batch in batches:
            statistics = _to_feature_matrix(batch["statistics"])
            trusted_sum += summary_fn(statistics[np.asarray(batch["trusted"])])
            corpus_sum += summary_fn(statistics)
        if np.ndim(corpus_sum):
            yield np.arange(len(corpus_sum)), trusted_sum, corpus_sum

    partial_sums = map_batches(
        corpus, compute_partial_sums, "place bigint, good double, corpus double"
    )
    totals = partial_sums.groupBy("place").sum("good", "corpus").collect()
    return np.array(sorted(totals))[:, 1:].T


def _fit_ranker(
    compute_means: Callable[[SummaryFn], np.ndarray], num_features: int
) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted texts against the corpus."""

    def loss(weights: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A trusted text's cross-entropy equals that of an unlabelled text minus its margin.
        margin = _pack_taylor_terms(
            trusted_mean @ weights, trusted_mean, np.zeros((num_features, num_features))
        )
        return means.sum(axis=0) - margin + _ridge(
            weights, _RANKER_PENALTY
        ), np.zeros_like(margin)

    trusted_mean = compute_means(lambda features: features.sum(axis=0))[0]
    return _minimise(loss, _softplus, compute_means, np.zeros(num_features))


def _estimate_prior(
    ranker_weights: np.ndarray,
    compute_means: Callable[[SummaryFn], np.ndarray],
    trusted_count: int,
) -> float:
    """Estimate the class prior from the corpus and trusted fractions above each ranker threshold."""

    def histogram(features: np.ndarray) -> np.ndarray:
        return np.histogram(sigmoid(-features @ ranker_weights), _PRIOR_BINS, (0, 1))[0]

    cumulative_fractions = np.cumsum(compute_means(histogram), axis=1)
    trusted_fraction, corpus_fraction = cumulative_fractions[
        :, cumulative_fractions[0] > 0
    ]
    sampling_error = np.sqrt(2 * np.log(4 / (1 - _PRIOR_CONFIDENCE)) / trusted_count)
    best_bin = np.argmin((corpus_fraction + sampling_error) / trusted_fraction)
    return float(min(1, corpus_fraction[best_bin] / trusted_fraction[best_bin]))


def _minimise_risk(
    initial_weights: np.ndarray,
    compute_means: Callable[[SummaryFn], np.ndarray],
    prior: float,
    penalty: float,
) -> np.ndarray:
    def risk(weights: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _ridge(weights, penalty) - prior * means[0], means[1] - prior * means[0]

    return _minimise(risk, _score, compute_means, initial_weights)


def _softplus(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), *_score(margins)[:2]


def _score(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(margins)
    derivatives = scores * (1 - scores)
    return scores, derivatives, derivatives * (1 - 2 * scores)


def _pack_taylor_terms(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a second-order Taylor expansion into a single vector that can be summed."""
    return np.concatenate([[value], gradient, hessian.ravel()])


def _ridge(weights: np.ndarray, penalty: float) -> np.ndarray:
    return penalty * _pack_taylor_terms(
        weights @ weights / 2, weights, np.eye(len(weights))
    )


def _make_curve_summary(curve_fn: CurveFn, candidates: list[np.ndarray]) -> SummaryFn:
    """Build a function that sums Taylor terms of ``curve_fn`` over rows for each weight vector."""

    def sum_taylor_terms(features: np.ndarray) -> np.ndarray:
        curves = (curve_fn(features @ weights) for weights in candidates)
        return np.concatenate(
            [
                _pack_taylor_terms(
                    values.sum(),
                    first_derivs @ features,
                    (features.T * second_derivs) @ features,
                )
                for values, first_derivs, second_derivs in curves
            ]
        )

    return sum_taylor_terms


def _minimise(
    objective_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    curve_fn: CurveFn,
    compute_means: Callable[[SummaryFn], np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Take full-batch damped Newton steps until the predicted decrease is below the tolerance.

    ``objective_fn`` maps the weights and the trusted and corpus means of ``curve_fn`` to two Taylor
    expansions. The objective is their sum, with the second clipped at zero.
    """

    def select_best(
        candidates: list[np.ndarray],
    ) -> tuple[int, float, tuple[np.ndarray, np.ndarray]]:
        # Round so that floating-point summation order across tasks does not affect the model.
        means = compute_means(_make_curve_summary(curve_fn, candidates)).round(11)
        expansions = list(
            map(objective_fn, candidates, np.hsplit(means, len(candidates)))
        )
        losses = [smooth[0] + max(clipped[0], 0) for smooth, clipped in expansions]
        best_index = int(np.argmin(losses))
        return best_index, losses[best_index], expansions[best_index]

    _, loss, terms = select_best([weights])
    damping = 0.01
    for _ in range(_MAX_PASSES):
        dampings = np.maximum(damping * _DAMPINGS, _MIN_DAMPING)
        steps, predicted_decreases = zip(
            *(_newton_step(*terms, len(weights), d) for d in dampings), strict=True
        )
        if max(predicted_decreases) < _TOLERANCE:
            return weights
        best_index, new_loss, new_terms = select_best(
            [weights + step for step in steps]
        )
        if new_loss < loss:
            weights, loss, terms, damping = (
                weights + steps[best_index],
                new_loss,
                new_terms,
                dampings[best_index],
            )
        else:
            damping = dampings[-1] / _DAMPINGS[0]
    warnings.warn(
        f"The quality weights still moved after {_MAX_PASSES} passes", stacklevel=2
    )
    return weights


def _newton_step(
    smooth: np.ndarray, clipped: np.ndarray, num_features: int, damping: float
) -> tuple[np.ndarray, float]:
    """Return a descent step for ``smooth + max(clipped, 0)`` and its first-order predicted decrease.

    The minimum often lies where the clipped term is exactly zero, so that term is weighted by a
    ``multiplier`` from 0 to 1, chosen to make the step end on that boundary.
    """
    (_, gradient, hessian), ((clipped_value,), clipped_gradient, clipped_hessian) = (
        np.split(term, [1, num_features + 1]) for term in (smooth, clipped)
    )
    hessian = hessian.reshape(num_features, num_features)
    clipped_hessian = clipped_hessian.reshape(num_features, num_features)

    def solve_step(clipped_value: float) -> tuple[float, np.ndarray]:
        max_correction = max(
            clipped_gradient @ inv_hessian @ clipped_gradient, np.finfo(float).tiny
        )
        multiplier = (
            np.clip(
                clipped_value - clipped_gradient @ inv_hessian @ gradient,
                0,
                max_correction,
            )
            / max_correction
        )
        return multiplier, -inv_hessian @ (gradient + multiplier * clipped_gradient)

    # The multiplier and the Hessian depend on each other and converge within a few iterations.
    multiplier = 1.0
    for _ in range(3):
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian + multiplier * clipped_hessian
        )
        inv_hessian = eigenvectors / (np.abs(eigenvalues) + damping) @ eigenvectors.T
        multiplier, step = solve_step(clipped_value)
    predicted_decrease = (
        max(clipped_value, 0)
        - max(clipped_value + clipped_gradient @ step, 0)
        - gradient @ step
    )
    return (
        solve_step(clipped_value + step @ clipped_hessian @ step / 2)[1],
        predicted_decrease,
    )
