"""Test the device models against NumPy reference implementations."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from rillforge.plans.devices import equivalent_sql, models, queries
from rillforge.plans.devices.schema import (
    DEVICE,
    MEASURES,
    REPORTED_CATEGORIES,
    REPORTED_MEASURES,
)
from tests.support import brute_force as exact
from tests.support.compare import (
    collect_answered_requests,
    collect_by_key,
    collect_dicts,
    sql_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def devices(data_dir):
    complete_rows = exact.filter_finite_rows(
        read_table_rows(data_dir, "devices"), MEASURES
    )
    return sorted(complete_rows, key=lambda row: row["row_no"])


def test_holdout_split_is_deterministic_and_20_percent_per_type(spark, data_dir):
    rows = collect_by_key(queries.holdout_split(spark, data_dir), "row_no")
    assert rows == collect_by_key(queries.holdout_split(spark, data_dir), "row_no")
    assert len(rows) == len(read_table_rows(data_dir, "devices"))
    for device_type in {row["device_type"] for row in rows.values()}:
        is_holdout = [
            row["split"] == "test"
            for row in rows.values()
            if row["device_type"] == device_type
        ]
        assert abs(np.mean(is_holdout) - 0.2) <= 2 / math.sqrt(len(is_holdout))


def test_efficiency_fit_matches_maximum_likelihood_on_train_split(
    spark, data_dir, devices
):
    result = collect_by_key(queries.fit_efficiency(spark, data_dir), "row_no")
    rows = [
        r | result.pop(r["row_no"])
        for r in devices
        if r["smart_home_efficiency"] in (0, 1)
    ]
    assert not result
    train_rows = [row for row in rows if row["split"] == "train"]
    # A device type whose training rows all share one label has no finite coefficient.
    type_label_pairs = {
        (row["device_type"], row["smart_home_efficiency"]) for row in train_rows
    }
    label_counts = Counter(device_type for device_type, _ in type_label_pairs)
    comparable_rows = [row for row in rows if label_counts[row["device_type"]] == 2]
    expected = exact.logistic_probabilities(
        train_rows, models.EFFICIENCY, comparable_rows
    )
    assert exact.to_vector(comparable_rows, "probability") == pytest.approx(
        expected, abs=1e-3
    )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)
    is_correct = [
        r["prediction"] == r["smart_home_efficiency"]
        for r in rows
        if r["split"] == "test"
    ]
    assert exact.to_vector(rows, "accuracy") == pytest.approx(np.mean(is_correct))


def test_malfunction_fit_matches_least_squares_on_train_split(spark, data_dir, devices):
    result = collect_by_key(queries.fit_malfunctions(spark, data_dir), "row_no")
    rows = [row | result.pop(row["row_no"]) for row in devices]
    assert not result
    train_rows = [row for row in rows if row["split"] == "train"]
    seen_types = {row["device_type"] for row in train_rows}
    comparable_rows = [row for row in rows if row["device_type"] in seen_types]
    expected = exact.linear_predictions(train_rows, models.MALFUNCTION, comparable_rows)
    assert exact.to_vector(comparable_rows, "prediction") == pytest.approx(
        expected, abs=1e-4
    )
    errors = [
        r["prediction"] - r["malfunction_incidents"]
        for r in rows
        if r["split"] == "test"
    ]
    assert exact.to_vector(rows, "rmse") == pytest.approx(
        np.sqrt(np.mean(np.square(errors)))
    )


def test_efficiency_effects_match_maximum_likelihood_coefficients(
    spark, data_dir, devices
):
    labelled_rows = [row for row in devices if row["smart_home_efficiency"] in (0, 1)]
    expected = exact.fit_logistic(
        exact.to_matrix(labelled_rows, MEASURES),
        exact.to_vector(labelled_rows, "smart_home_efficiency"),
    )
    result = collect_by_key(queries.efficiency_effects(spark, data_dir), "term")
    terms = [result[term] for term in ("intercept", *MEASURES)]
    assert exact.to_vector(terms, "coefficient") == pytest.approx(
        expected, rel=1e-6, abs=1e-7
    )
    assert exact.to_vector(terms, "odds_ratio") == pytest.approx(
        np.exp(expected), rel=1e-6
    )
    assert {term["train_rows"] for term in terms} == {len(labelled_rows)}


def test_efficiency_scoring_matches_reference(spark, data_dir, devices):
    result = collect_by_key(queries.score_efficiency(spark, data_dir), "request_id")
    requests, responses = collect_answered_requests(
        result, data_dir, models.EFFICIENCY_ENDPOINT, "label"
    )
    expected = exact.logistic_probabilities(devices, models.EFFICIENCY, requests)
    top_types = {
        device_type
        for device_type, _ in Counter(r["device_type"] for r in devices).most_common(5)
    }
    for request, response, positive_prob in zip(
        requests, responses, expected, strict=True
    ):
        predicted = response["predicted_efficiency_class"]
        confidence = response["probability_of_predicted_class"]
        assert response["label"] == ("Efisien" if predicted else "Tidak Efisien")
        assert confidence >= 0.5
        if request["device_type"] in top_types:
            assert confidence == pytest.approx(
                positive_prob if predicted else 1 - positive_prob, abs=1e-3
            )


def test_malfunction_scoring_matches_reference(spark, sample_dir):
    train_rows = exact.filter_finite_rows(
        read_table_rows(sample_dir, "devices"), MEASURES
    )
    result = collect_by_key(queries.score_malfunctions(spark, sample_dir), "request_id")
    column = "predicted_malfunctions"
    requests, responses = collect_answered_requests(
        result, sample_dir, models.MALFUNCTION_ENDPOINT, column
    )
    expected = exact.linear_predictions(train_rows, models.MALFUNCTION, requests)
    assert exact.to_vector(responses, column) == pytest.approx(expected.round(2))


def test_segment_scoring_assigns_devices_and_requests(spark, data_dir, devices):
    result = collect_dicts(queries.score_segments(spark, data_dir))
    device_results = {
        row["source_id"]: row for row in result if row["origin"] == "device"
    }
    request_results = {
        row["source_id"]: row for row in result if row["origin"] == "request"
    }
    requests, responses = collect_answered_requests(
        request_results, data_dir, models.SEGMENT_ENDPOINT, "description"
    )
    assert len(device_results) == len(devices)

    encoder = exact.ReferenceEncoder(devices, models.FEATURES)
    segments = np.array(
        [device_results[row["row_no"]]["segment_no"] for row in devices]
    )
    assert set(segments) == {0, 1, 2, 3}
    x = encoder.encode(devices)
    request_segments = exact.to_vector(responses, "segment_no")
    assert exact.nearest_centroid_agreement(x, segments, x, segments) > 0.95
    request_x = encoder.encode(requests)
    assert (
        exact.nearest_centroid_agreement(request_x, request_segments, x, segments) > 0.9
    )

    descriptions = {
        row["segment_no"]: row["description"]
        for row in read_table_rows(data_dir, "segment_notes")
    }
    for row in [*device_results.values(), *responses]:
        assert row["description"] == (
            descriptions.get(row["segment_no"]) or "unknown segment"
        )


def assert_routed_answers(result, data_dir, train_rows):
    top_types = {
        device_type
        for device_type, _ in Counter(r["device_type"] for r in train_rows).most_common(
            5
        )
    }
    checks = [
        (models.EFFICIENCY_ENDPOINT, exact.logistic_probabilities, 1e-3),
        (models.MALFUNCTION_ENDPOINT, exact.linear_predictions, 0.0051),
    ]
    for endpoint, predict, tolerance in checks:
        requests, responses = collect_answered_requests(
            result, data_dir, endpoint, "answer"
        )
        expected = predict(train_rows, endpoint.model, requests)
        is_top_type = np.array(
            [request["device_type"] in top_types for request in requests]
        )
        actual = exact.to_vector(responses, "answer")
        assert actual[is_top_type] == pytest.approx(
            expected[is_top_type], abs=tolerance, rel=1e-4
        )
    _, responses = collect_answered_requests(
        result, data_dir, models.SEGMENT_ENDPOINT, "answer"
    )
    assert set(exact.to_vector(responses, "answer")) <= {0, 1, 2, 3}


def test_stream_scoring_routes_requests_by_endpoint(spark, data_dir, devices):
    result = collect_by_key(queries.stream_scoring(spark, data_dir), "request_id")
    assert_routed_answers(result, data_dir, devices)


def test_end_to_end_scores_with_models_trained_on_streamed_records(spark, data_dir):
    records = exact.parse_ordered_records(
        read_table_rows(data_dir, "device_messages"), DEVICE
    )
    result = collect_by_key(queries.end_to_end(spark, data_dir), "request_id")
    totals = {(row["record_count"], row["batch_count"]) for row in result.values()}
    assert totals == {(len(records), math.ceil(len(records) / 1000))}
    # The models are trained on the batch files, where empty strings are read as null.
    landed_records = [
        record | {"device_type": record["device_type"] or None} for record in records
    ]
    assert_routed_answers(
        result, data_dir, exact.filter_finite_rows(landed_records, MEASURES)
    )


def assert_valid_clustering(rows, devices, k):
    encoder = exact.ReferenceEncoder(devices, models.FEATURES)
    rows_by_key = {(row["segment_no"], row["feature"]): row for row in rows}
    assert len(rows_by_key) == len(rows) == k * len(encoder.labels)
    centers = [
        [rows_by_key[segment_no, feature]["center"] for feature in encoder.labels]
        for segment_no in range(k)
    ]
    x = encoder.encode(devices)
    assignments = exact.squared_distances(x, centers).argmin(axis=1)
    assert all(
        row["segment_size"] == np.sum(assignments == row["segment_no"]) > 0
        for row in rows
    )
    assert exact.nearest_centroid_agreement(x, assignments, x, assignments) > 0.95
    silhouette = exact.silhouette_scores(x, assignments).mean()
    assert exact.to_vector(rows, "silhouette") == pytest.approx(silhouette, abs=1e-9)


def test_segment_centers_are_consistent_with_sizes_and_silhouette(
    spark, data_dir, devices
):
    assert_valid_clustering(
        collect_dicts(queries.segment_centers(spark, data_dir)), devices, 4
    )


def test_sweep_flags_k_with_highest_silhouette(spark, data_dir, devices):
    rows = collect_dicts(queries.segment_count_sweep(spark, data_dir))
    for k in range(2, 7):
        assert_valid_clustering([row for row in rows if row["k"] == k], devices, k)
    best_k = max(rows, key=lambda row: (row["silhouette"], -row["k"]))["k"]
    assert all(row["is_best"] == (row["k"] == best_k) for row in rows)


def test_renumbering_maximizes_unchanged_assignments(spark, data_dir, devices):
    result = collect_by_key(queries.segment_renumbering(spark, data_dir), "row_no")
    rows = [result[row["row_no"]] for row in devices]
    old, new = (
        exact.to_vector(rows, name).astype(int)
        for name in ("old_segment", "new_segment")
    )
    assert [row["moved"] for row in rows] == list(old != new)
    unchanged_counts = [
        np.sum(np.array(mapping)[new] == old) for mapping in permutations(range(4))
    ]
    assert np.sum(old == new) == max(unchanged_counts)
    x = exact.ReferenceEncoder(devices, models.FEATURES).encode(devices)
    midpoint = (len(devices) + 1) // 2
    assert exact.nearest_centroid_agreement(x, old, x[:midpoint], old[:midpoint]) > 0.95
    assert exact.nearest_centroid_agreement(x, new, x, new) > 0.95


def test_usage_segments_match_lloyds_algorithm(spark, data_dir, devices):
    x = exact.to_matrix(devices, MEASURES)
    x /= x.std(axis=0, ddof=1)
    device_types = np.array([row["device_type"] for row in devices], dtype=object)
    counts = Counter(
        device_type for device_type in device_types if device_type is not None
    )
    top_types = sorted(
        counts, key=lambda device_type: (-counts[device_type], device_type)
    )[:4]
    centers = [x[device_types == device_type].mean(axis=0) for device_type in top_types]
    for _ in range(20):
        assignments = exact.squared_distances(x, centers).argmin(axis=1)
        centers = [x[assignments == segment_no].mean(axis=0) for segment_no in range(4)]
    distances = exact.squared_distances(x, centers)

    result = collect_by_key(queries.usage_segments(spark, data_dir), "row_no")
    rows = [result[row["row_no"]] for row in devices]
    assert [row["segment_no"] for row in rows] == list(distances.argmin(axis=1))
    assert exact.to_vector(rows, "squared_distance") == pytest.approx(
        distances.min(axis=1), rel=1e-9
    )


def test_type_silhouette_matches_pairwise_definition(spark, data_dir, devices):
    rows_with_type = [row for row in devices if row["device_type"] is not None]
    x = exact.to_matrix(rows_with_type, MEASURES)
    device_types = np.array([row["device_type"] for row in rows_with_type])
    scores = exact.silhouette_scores(x / x.std(axis=0, ddof=1), device_types)
    result = collect_by_key(queries.type_silhouette(spark, data_dir), "device_type")
    assert set(result) == set(device_types)
    for device_type, row in result.items():
        assert row["row_count"] == np.sum(device_types == device_type)
        assert row["silhouette"] == pytest.approx(
            scores[device_types == device_type].mean(), abs=1e-9
        )
        assert row["overall_silhouette"] == pytest.approx(scores.mean(), abs=1e-9)


def test_cumulative_training_adds_one_third_of_files_per_version(spark, data_dir):
    snapshot_sizes = sql_rows(
        f"{equivalent_sql.SNAPSHOT_SIZES} ORDER BY version", data_dir
    )
    files = [row["file_name"] for row in snapshot_sizes]
    aligned_rows = sql_rows(equivalent_sql.ALIGNED_ROWS, data_dir)
    result = collect_by_key(
        queries.train_cumulative(spark, data_dir), "version", "model"
    )
    for version in (1, 2, 3):
        snapshot_files = files[: math.ceil(version * len(files) / 3)]
        snapshot = [row for row in aligned_rows if row["file_name"] in snapshot_files]
        if len(snapshot) < 50:
            continue
        train_rows = exact.filter_finite_rows(snapshot, MEASURES)
        labelled_rows = [
            row for row in train_rows if row["smart_home_efficiency"] in (0, 1)
        ]
        predictions = (
            exact.logistic_probabilities(train_rows, models.EFFICIENCY, labelled_rows)
            > 0.5
        )
        errors = exact.linear_predictions(
            train_rows, models.MALFUNCTION, train_rows
        ) - exact.to_vector(train_rows, "malfunction_incidents")
        accuracy = np.mean(
            predictions == exact.to_vector(labelled_rows, "smart_home_efficiency")
        )
        tolerance = 8 / math.sqrt(len(train_rows))
        expected = {
            "efficiency": (
                len(labelled_rows),
                "accuracy",
                pytest.approx(accuracy, rel=tolerance),
            ),
            "malfunction": (
                len(train_rows),
                "rmse",
                pytest.approx(errors.std(), rel=tolerance),
            ),
            "segments": (len(train_rows), "silhouette", pytest.approx(0.5, abs=0.5)),
        }
        for model, values in expected.items():
            row = result.pop((version, model))
            assert row["snapshot_rows"] == len(snapshot)
            assert (row["used_rows"], row["metric"], row["metric_value"]) == values
            assert row["metric_value"] > 0
    assert not result


def test_segment_report_reconciles_with_input(spark, data_dir):
    input_rows = exact.filter_finite_rows(
        sql_rows(equivalent_sql.ALIGNED_ROWS, data_dir), MEASURES
    )
    report = collect_dicts(queries.segment_report(spark, data_dir))
    for feature in REPORTED_CATEGORIES:
        counts = Counter()
        for row in report:
            if row["feature"] == feature:
                counts[row["category"]] += row["row_count"]
        assert counts == Counter(
            None if r[feature] is None else str(r[feature]) for r in input_rows
        )
    for feature in REPORTED_MEASURES:
        rows = [r for r in report if r["feature"] == feature]
        values = exact.to_vector(input_rows, feature)
        sizes = exact.to_vector(rows, "segment_size")
        assert (len(rows), sizes.sum()) == (4, len(input_rows))
        mean = np.average(exact.to_vector(rows, "mean_value"), weights=sizes)
        assert mean == pytest.approx(values.mean(), abs=0.005)
        quantiles = exact.to_matrix(
            rows, ["min_value", "p25", "median", "p75", "max_value"]
        )
        assert (quantiles.min(), quantiles.max()) == (values.min(), values.max())
        assert np.isin(quantiles, values).all() and (np.diff(quantiles) >= 0).all()


def test_stream_retrain_versions_match_independent_fits(spark, data_dir):
    records = exact.parse_ordered_records(
        read_table_rows(data_dir, "device_messages"), DEVICE
    )
    result = collect_by_key(queries.stream_retrain(spark, data_dir), "version")
    assert sorted(result) == list(range(1, math.ceil(len(records) / 1000) + 1))
    for version, row in result.items():
        snapshot = records[: 1000 * version]
        train_rows = exact.filter_finite_rows(snapshot, MEASURES)
        labels = exact.to_vector(train_rows, "malfunction_incidents")
        errors = (
            exact.linear_predictions(train_rows, models.MALFUNCTION, train_rows)
            - labels
        )
        assert (row["snapshot_rows"], row["used_rows"]) == (
            len(snapshot),
            len(train_rows),
        )
        assert row["train_rmse"] == pytest.approx(errors.std(), rel=1e-9)
