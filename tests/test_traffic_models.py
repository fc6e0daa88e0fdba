"""Tests that the traffic random forest models outperform simple baselines on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from rillforge.plans.traffic import models, queries
from rillforge.plans.traffic.schema import MEASURES, OBSERVATION
from tests.support import brute_force as exact
from tests.support.compare import (
    collect_answered_requests,
    collect_by_key,
    collect_dicts,
    read_table_rows,
)


@pytest.fixture(scope="module")
def usable(data_dir):
    finite_rows = exact.filter_finite_rows(
        read_table_rows(data_dir, "traffic"), MEASURES
    )
    return [row for row in finite_rows if row["is_peak_hour"] in (0, 1)]


def filter_in_range_requests(requests, predictions):
    """Return requests and their predictions, excluding outliers too large for a linear model."""
    in_range = np.abs(exact.to_matrix(requests, MEASURES)).max(axis=1) < 1000
    return [
        request for request, keep in zip(requests, in_range, strict=True) if keep
    ], predictions[in_range]


def assert_correlates_with_least_squares(train_rows, endpoint, requests, predictions):
    labels = exact.to_vector(train_rows, endpoint.model.label)
    assert labels.min() <= predictions.min() and predictions.max() <= labels.max()
    assert predictions == pytest.approx(predictions.round(4), abs=1e-12)
    linear_predictions = exact.linear_predictions(train_rows, endpoint.model, requests)
    assert np.corrcoef(predictions, linear_predictions)[0, 1] >= 0.75


def assert_matches_hourly_pattern(train_rows, requests, predictions):
    votes_by_hour = Counter()
    for row in train_rows:
        votes_by_hour[row["hour_of_day"]] += 1 if row["is_peak_hour"] == 1 else -1
    majority_labels = [
        votes_by_hour[request["hour_of_day"]] > 0 for request in requests
    ]
    assert np.mean(predictions == majority_labels) >= 0.7


def test_splits_are_deterministic_complete_and_match_weights(spark, data_dir):
    rows = collect_by_key(queries.disjoint_parts(spark, data_dir), "row_no")
    assert rows == collect_by_key(queries.disjoint_parts(spark, data_dir), "row_no")
    assert len(rows) == len(read_table_rows(data_dir, "traffic"))
    for city in {row["city"] for row in rows.values()}:
        split_ids = np.array(
            [row["part_no"] for row in rows.values() if row["city"] == city]
        )
        fractions = [np.mean(split_ids == split_id) for split_id in (1, 2, 3)]
        assert fractions == pytest.approx(
            models.SPLIT_WEIGHTS, abs=2.5 / math.sqrt(len(split_ids))
        )


def test_forests_trained_on_batch_files_generalize_to_held_out_splits(
    spark, data_dir, usable
):
    result = collect_by_key(queries.train_per_target(spark, data_dir), "row_no")
    rows = [row | result.pop(row["row_no"]) for row in usable]
    assert not result
    for split_id, spec in enumerate(models.FORESTS, start=1):
        test_rows = [row for row in rows if row["part_no"] != split_id]
        labels = exact.to_vector(test_rows, spec.label)
        errors = exact.to_vector(test_rows, f"predicted_{spec.label}") - labels
        if spec is models.PEAK_HOUR:
            assert np.mean(errors != 0) <= 0.5 * min(labels.mean(), 1 - labels.mean())
        else:
            assert np.sqrt(np.mean(errors**2)) <= 0.6 * labels.std()


def test_each_forest_outperforms_constant_baseline(spark, data_dir, usable):
    result = collect_by_key(queries.forest_evaluation(spark, data_dir), "model")
    assert sum(row["train_rows"] for row in result.values()) == len(usable)
    tolerance = 5 / math.sqrt(len(usable))
    for spec in models.FORESTS:
        row, labels = result[spec.name], exact.to_vector(usable, spec.label)
        assert row["used_rows"] == row["train_rows"] + row["test_rows"] == len(usable)
        if spec is models.PEAK_HOUR:
            majority_fraction = max(labels.mean(), 1 - labels.mean())
            assert row["baseline_value"] == pytest.approx(
                majority_fraction, rel=tolerance
            )
            assert 1 - row["metric_value"] <= 0.5 * (1 - row["baseline_value"])
        else:
            assert row["baseline_value"] == pytest.approx(labels.std(), rel=tolerance)
            assert row["metric_value"] <= 0.6 * row["baseline_value"]


def test_importances_cover_all_features_and_rank_informative_features_first(
    spark, odd_dir
):
    rows = collect_dicts(queries.feature_importance(spark, odd_dir))
    informative_features = {
        "hour_of_day",
        "is_peak_hour",
        "traffic_density",
        "speed",
        "energy_consumption",
    }
    for spec in models.FORESTS:
        ranked = sorted(
            (r for r in rows if r["model"] == spec.name), key=lambda r: r["place"]
        )
        importances = exact.to_vector(ranked, "importance")
        assert {row["feature"] for row in ranked} == set(
            OBSERVATION.without(spec.label).names
        )
        assert (
            importances.sum() == pytest.approx(1) and (np.diff(importances) <= 0).all()
        )
        assert {row["feature"] for row in ranked[:3]} <= informative_features


@pytest.mark.parametrize(
    ("query", "endpoint"),
    [
        (queries.score_density, models.DENSITY_ENDPOINT),
        (queries.score_energy, models.ENERGY_ENDPOINT),
    ],
)
def test_regression_predictions(spark, data_dir, query, endpoint):
    train_rows = exact.filter_finite_rows(
        read_table_rows(data_dir, "traffic"), MEASURES
    )
    result = collect_by_key(query(spark, data_dir), "request_id")
    requests, responses = collect_answered_requests(
        result, data_dir, endpoint, endpoint.answer_column
    )
    predictions = exact.to_vector(responses, endpoint.answer_column)
    assert_correlates_with_least_squares(
        train_rows, endpoint, *filter_in_range_requests(requests, predictions)
    )


def test_peak_hour_predictions(spark, data_dir, usable):
    result = collect_by_key(queries.score_peak_hour(spark, data_dir), "request_id")
    requests, responses = collect_answered_requests(
        result, data_dir, models.PEAK_HOUR_ENDPOINT, "label"
    )
    assert_matches_hourly_pattern(
        usable, requests, exact.to_vector(responses, "predicted_is_peak_hour")
    )
    labels = {
        (response["predicted_is_peak_hour"], response["label"])
        for response in responses
    }
    assert labels == {(0, "Not Peak Hour"), (1, "Peak Hour")}
    confidences = exact.to_vector(responses, "probability_of_predicted_class")
    assert confidences == pytest.approx(confidences.round(4).clip(0.5, 1), abs=1e-12)


def test_only_messages_with_valid_features_are_scored(spark, data_dir):
    result = collect_by_key(queries.stream_scoring(spark, data_dir), "msg_offset")
    pairs = []
    for message in read_table_rows(data_dir, "traffic_messages"):
        row = result.pop(message["msg_offset"])
        record = exact.parse_message(message["payload"], OBSERVATION) or {}
        has_features = all(
            record.get(name) is not None for name in models.DENSITY.features.numeric
        )
        assert (
            row["scored"]
            == has_features
            == (row["predicted_traffic_density"] is not None)
        )
        assert row["traffic_density"] == record.get("traffic_density")
        if has_features and 0 <= (record["traffic_density"] or -1) < 2:
            pairs.append((row["predicted_traffic_density"], row["traffic_density"]))
    assert not result
    predicted, actual = np.array(pairs).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) <= 0.6 * actual.std()


def test_end_to_end_predicts_from_streamed_records(spark, sample_dir):
    records = exact.parse_ordered_records(
        read_table_rows(sample_dir, "traffic_messages"), OBSERVATION
    )
    train_rows = exact.filter_finite_rows(records, MEASURES)
    result = collect_by_key(queries.end_to_end(spark, sample_dir), "request_id")
    assert {(r["record_count"], r["batch_count"]) for r in result.values()} == {
        (len(records), 1)
    }
    for endpoint in models.ENDPOINTS:
        requests, responses = collect_answered_requests(
            result, sample_dir, endpoint, "answer"
        )
        if endpoint is models.PEAK_HOUR_ENDPOINT:
            assert_matches_hourly_pattern(
                train_rows, requests, exact.to_vector(responses, "answer")
            )
        else:
            assert_correlates_with_least_squares(
                train_rows, endpoint, requests, exact.to_vector(responses, "answer")
            )


def test_end_to_end_handles_edge_case_messages_and_requests(spark, odd_dir):
    result = collect_by_key(queries.end_to_end(spark, odd_dir), "request_id")
    for endpoint in models.ENDPOINTS:
        collect_answered_requests(result, odd_dir, endpoint, "answer")
