"""Test the health models against NumPy reference implementations."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from rillforge.plans.health import equivalent_sql, models, queries
from rillforge.plans.health.schema import FACTORS, HEALTH_STATS, OUTCOMES, REPORT
from tests.support import brute_force as exact
from tests.support import odd_tables
from tests.support.compare import (
    collect_answered_requests,
    assert_same_rows,
    collect_by_key,
    sql_rows,
    read_table_rows,
    collect_tuples,
)


def reports(data_dir, *outcomes):
    """Return deduplicated reports with finite factors and the given outcomes in range."""
    deduplicated_rows = {
        row["record_id"]: row for row in read_table_rows(data_dir, "health_stats")
    }.values()
    upper_bounds = {"mortality_rate": 100, "dalys": np.inf}
    complete_rows = exact.filter_finite_rows(deduplicated_rows, [*FACTORS, *outcomes])
    return [
        row
        for row in complete_rows
        if all(0 <= row[name] <= upper_bounds[name] for name in outcomes)
    ]


def fit(rows, outcome="mortality_rate"):
    """Fit a least-squares model and return its coefficients and fitted values."""
    x = exact.to_matrix(rows, FACTORS)
    coefficients = exact.fit_least_squares(x, exact.to_vector(rows, outcome))
    return coefficients, exact.with_intercept(x) @ coefficients


def trim_name(text):
    return text.strip(" ") if text and text.strip() else None


def test_factor_effects_match_per_disease_regressions(spark, data_dir):
    rows_by_disease = defaultdict(list)
    for row in reports(data_dir, *OUTCOMES):
        rows_by_disease[trim_name(row["disease"])].append(row)
    expected = []
    for disease, rows in rows_by_disease.items():
        rank = np.linalg.matrix_rank(
            exact.with_intercept(exact.to_matrix(rows, FACTORS))
        )
        if disease is None or len(rows) < 50 or rank < 5:
            continue
        for outcome in OUTCOMES:
            (coefficients, fitted), y = fit(rows, outcome), exact.to_vector(
                rows, outcome
            )
            r_squared = 1 - (y - fitted).var() / y.var() if np.ptp(y) else None
            terms = zip(("intercept", *FACTORS), coefficients, strict=True)
            expected += [
                (disease, outcome, *term, len(rows), r_squared) for term in terms
            ]
    assert_same_rows(queries.factor_effects(spark, data_dir), expected, tolerance=1e-7)


def test_mortality_model_matches_least_squares_on_silver(spark, data_dir):
    rows = exact.filter_finite_rows(sql_rows(equivalent_sql.SILVER, data_dir), FACTORS)
    coefficients, fitted = fit(rows)
    rmse = (fitted - exact.to_vector(rows, "mortality_rate")).std()
    terms = zip(("intercept", *FACTORS), coefficients, strict=True)
    expected = [(*term, len(rows), rmse) for term in terms]
    assert_same_rows(queries.train_mortality(spark, data_dir), expected, tolerance=1e-7)


def test_mortality_scoring_matches_reference(spark, data_dir):
    coefficients, _ = fit(reports(data_dir, "mortality_rate"))
    result = collect_by_key(queries.score_mortality(spark, data_dir), "request_id")
    column = "predicted_mortality_rate"
    requests, responses = collect_answered_requests(
        result, data_dir, models.MORTALITY_ENDPOINT, column
    )
    expected = exact.with_intercept(exact.to_matrix(requests, FACTORS)) @ coefficients
    assert exact.to_vector(responses, column) == pytest.approx(expected, rel=1e-8)


def test_mortality_gap_compares_observed_and_predicted_per_country(spark, data_dir):
    rows = reports(data_dir, "mortality_rate")
    rates_by_country = defaultdict(list)
    for row, fitted in zip(rows, fit(rows)[1], strict=True):
        rates_by_country[trim_name(row["country"])].append(
            (row["mortality_rate"], fitted)
        )
    expected = []
    for country, pairs in rates_by_country.items():
        observed, predicted = np.mean(pairs, axis=0)
        expected.append(
            (country, len(pairs), observed, predicted, observed / predicted)
        )
    assert_same_rows(queries.mortality_gap(spark, data_dir), expected)


def test_dalys_forest_beats_mean_baseline_on_holdout(spark, data_dir):
    result = collect_by_key(queries.fit_dalys(spark, data_dir), "record_id")
    assert set(result) == {row["record_id"] for row in reports(data_dir, "dalys")}
    holdout_rows = [row for row in result.values() if row["split"] == "test"]
    assert len(holdout_rows) / len(result) == pytest.approx(
        0.2, abs=2 / np.sqrt(len(result))
    )
    labels = exact.to_vector(holdout_rows, "dalys")
    rmse = np.sqrt(
        np.mean((exact.to_vector(holdout_rows, "predicted_dalys") - labels) ** 2)
    )
    assert exact.to_vector(result.values(), "rmse") == pytest.approx(rmse)
    assert rmse <= 0.95 * labels.std()


def test_collinear_factors_yield_no_coefficients_and_null_predictions(spark, tmp_path):
    # The factors are collinear: access to care is twice the number of doctors in every report.
    rows = [
        (
            n,
            "Aland",
            "Pox",
            None,
            2000,
            n * n * 1.0,
            1 / n,
            n * 0.1,
            n * 0.2,
            n % 7 * 1.0,
            1.0,
        )
        for n in range(1, 40)
    ]
    messages = [
        (0, row[0], odd_tables.START, odd_tables.to_payload(REPORT, row))
        for row in rows
    ]
    request = (1, odd_tables.START, "mortality", '{"Access Pct": 50}')
    odd_tables.write_rows(tmp_path / "health_stats.parquet", HEALTH_STATS.ddl, rows)
    odd_tables.write_rows(
        tmp_path / "score_requests.parquet", odd_tables.REQUEST_LOG_DDL, [request]
    )
    odd_tables.write_rows(
        tmp_path / "health_messages.parquet", odd_tables.PARTITIONED_TOPIC_DDL, messages
    )
    assert collect_tuples(queries.train_mortality(spark, str(tmp_path))) == []
    assert collect_tuples(queries.score_mortality(spark, str(tmp_path))) == [
        (1, True, None)
    ]


def test_gap_attribution_matches_pooled_regression_over_known_countries(
    spark, data_dir
):
    income_groups = {
        row["country"]: row["income_group"]
        for row in read_table_rows(data_dir, "countries")
    }
    matched_rows = [
        row
        for row in reports(data_dir, *OUTCOMES)
        if trim_name(row["country"]) in income_groups
    ]
    grouped_rows = defaultdict(list)
    for row in matched_rows:
        country = trim_name(row["country"])
        grouped_rows[None if income_groups[country] == "high" else country].append(row)
    baseline, expected = grouped_rows.pop(None), []
    for outcome in OUTCOMES:
        columns, (_, *slopes) = [*FACTORS, outcome], fit(matched_rows, outcome)[0]
        for country, rows in grouped_rows.items():
            *factor_gaps, outcome_gap = exact.to_matrix(rows, columns).mean(
                0
            ) - exact.to_matrix(baseline, columns).mean(0)
            contributions = dict(
                zip(FACTORS, np.multiply(slopes, factor_gaps), strict=True)
            )
            contributions["unexplained"] = outcome_gap - sum(contributions.values())
            common_fields = income_groups[country], len(rows), outcome_gap
            expected += [
                (country, outcome, term, *common_fields, value)
                for term, value in contributions.items()
            ]
    assert_same_rows(queries.gap_attribution(spark, data_dir), expected, tolerance=1e-6)


def test_end_to_end_enriches_predictions_with_country_history(spark, data_dir):
    source_rows = read_table_rows(data_dir, "health_stats")
    silver_rows = [
        row
        for row in exact.filter_finite_rows(
            {row["record_id"]: row for row in source_rows}.values(), OUTCOMES
        )
        if trim_name(row["country"]) and trim_name(row["disease"])
        if 0 <= row["mortality_rate"] <= 100 and row["dalys"] >= 0
    ]
    coefficients = fit(exact.filter_finite_rows(silver_rows, FACTORS))[0]
    history = defaultdict(list)
    for row in silver_rows:
        history[trim_name(row["country"])].append([row[name] for name in OUTCOMES])

    def build_response(fields):
        if not fields:
            return False, None, None, None, None
        country = fields["country"] and fields["country"].strip(" ")
        country_history = np.array(history[country])
        aggregates = (
            (country_history[:, 0].mean(), country_history[:, 1].sum())
            if len(country_history)
            else (None, None)
        )
        return (
            True,
            coefficients @ [1, *(fields[name] for name in FACTORS)],
            country,
            *aggregates,
        )

    endpoint = replace(
        models.MORTALITY_ENDPOINT, fields=REPORT.only("country", *FACTORS)
    )
    requests = exact.parse_endpoint_requests(
        read_table_rows(data_dir, "score_requests"), endpoint
    )
    expected = [
        (key, len(source_rows), len(silver_rows), *build_response(fields))
        for key, fields in requests.items()
    ]
    assert_same_rows(queries.end_to_end(spark, data_dir), expected, tolerance=1e-7)
