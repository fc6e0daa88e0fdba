"""Plain Python and NumPy reference implementations for testing the library on small datasets."""

import json
import math
import re
from collections import Counter

import numpy as np

PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
INTEGER_BITS = {"int": 32, "bigint": 64}


def parse_record(payload):
    """Parse the payload into a dict, or return None if it is not a single JSON object."""
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _to_text(value):
    if value is None or isinstance(value, str):
        return value
    return None if value != value else json.dumps(value, separators=(",", ":"))


def _to_number(value, dtype):
    if isinstance(value, str) and PLAIN_DECIMAL.fullmatch(value):
        value = float(value) if "." in value else int(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if dtype == "double":
        return float(value)
    limit = 2 ** (INTEGER_BITS[dtype] - 1)
    return int(value) if value == int(value) and -limit <= value < limit else None


def parse_message(payload, schema):
    """Parse the payload into typed fields, or return None if it is not a JSON object."""
    record = parse_record(payload)
    if record is None:
        return None
    values = {field: record.get(field.source_name) for field in schema}
    return {
        f.name: _to_text(v) if f.is_text else _to_number(v, f.dtype)
        for f, v in values.items()
    }


def _coerce_value(value, dtype):
    if isinstance(value, bool):
        value = int(value)
    if dtype == "int" and isinstance(value, str) and "." in value:
        return None
    if dtype == "int" and isinstance(value, float) and math.isfinite(value):
        value = int(value)
    return _to_number(value, dtype)


def parse_request(body, schema):
    """Parse a request body into typed fields, or return None if it is invalid."""
    record = parse_record(body)
    if not record:
        return None
    numbers = {
        field.name: _coerce_value(record.get(field.source_name, 0), field.dtype)
        for field in schema
        if not field.is_text
    }
    return None if None in numbers.values() else parse_message(body, schema) | numbers


def parse_endpoint_requests(requests, endpoint):
    """Map the ID of each request to the endpoint to its typed fields, or None if invalid."""
    matching = (request for request in requests if request["endpoint"] == endpoint.name)
    return {
        r["request_id"]: parse_request(r["body"], endpoint.fields) for r in matching
    }


def parse_ordered_records(messages, schema):
    """Return the typed records of a single-partition topic in offset order."""
    ordered = sorted(messages, key=lambda message: message["msg_offset"])
    return [
        *filter(
            None, (parse_message(message["payload"], schema) for message in ordered)
        )
    ]


def filter_finite_rows(rows, columns):
    """Return the rows in which all the given columns are non-null and finite."""
    return [
        r
        for r in rows
        if all(r[c] is not None and math.isfinite(r[c]) for c in columns)
    ]


def to_matrix(rows, columns):
    return np.array([[row[column] for column in columns] for row in rows], dtype=float)


def to_vector(rows, column):
    return to_matrix(rows, [column])[:, 0]


class ReferenceEncoder:
    """One-hot encode categories (no unknown slot), append numerics and scale by training stddev."""

    def __init__(self, training, features):
        self.slots = []
        for name in features.categorical:
            counts = Counter(row[name] for row in training if row[name] is not None)
            self.slots += [
                (name, value) for value in sorted(counts, key=lambda v: (-counts[v], v))
            ]
        self.slots += [(name, None) for name in features.numeric]
        self.labels = [
            name if value is None else f"{name}={value}" for name, value in self.slots
        ]
        stddevs = self._unscaled(training).std(axis=0, ddof=1)
        self._deviations = np.where(stddevs > 0, stddevs, np.inf)

    def _unscaled(self, rows):
        return np.array(
            [
                [row[n] if v is None else row[n] == v for n, v in self.slots]
                for row in rows
            ],
            float,
        )

    def encode(self, rows):
        return self._unscaled(rows) / self._deviations


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(x, y):
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(with_intercept(x), y, rcond=None)[0]


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(x, y):
    """Return the maximum-likelihood intercept and coefficients, fitted with Newton's method."""
    design = with_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = sigmoid(design @ weights)
        hessian = design.T @ (design * (p * (1 - p))[:, None])
        weights += np.linalg.lstsq(hessian, design.T @ (y - p), rcond=None)[0]
    return weights


def linear_predictions(training, spec, rows):
    """Fit exact least squares on the spec's features and return predictions for the rows."""
    encoder = ReferenceEncoder(training, spec.features)
    weights = fit_least_squares(
        encoder.encode(training), to_vector(training, spec.label)
    )
    return with_intercept(encoder.encode(rows)) @ weights


def logistic_probabilities(training, spec, rows):
    """Fit maximum-likelihood logistic regression and return each row's class 1 probability."""
    labelled = [row for row in training if row[spec.label] in (0, 1)]
    encoder = ReferenceEncoder(labelled, spec.features)
    weights = fit_logistic(encoder.encode(labelled), to_vector(labelled, spec.label))
    return sigmoid(with_intercept(encoder.encode(rows)) @ weights)


def squared_distances(x, centroids):
    return np.array([((x - centroid) ** 2).sum(axis=1) for centroid in centroids]).T


def nearest_centroid_agreement(x, segments, training_x, training_segments):
    """Return the fraction of rows whose nearest training centroid matches their segment."""
    segment_ids = range(training_segments.max() + 1)
    centroids = [
        training_x[training_segments == segment].mean(axis=0) for segment in segment_ids
    ]
    return (squared_distances(x, centroids).argmin(axis=1) == segments).mean()


def silhouette_scores(x, clusters):
    """Compute each row's silhouette score from pairwise squared Euclidean distances."""
    _, labels, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    scores = np.zeros(len(x))
    for index, label in enumerate(labels):
        if sizes[label] > 1:
            totals = np.bincount(labels, ((x - x[index]) ** 2).sum(axis=1))
            a = totals[label] / (sizes[label] - 1)
            b = np.delete(totals / sizes, label).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores
