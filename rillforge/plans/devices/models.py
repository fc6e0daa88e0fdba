"""Specs for the three device models and their scoring endpoints."""

from rillforge.ml.scoring import Endpoint
from rillforge.ml.specs import K_MEANS, LEAST_SQUARES, LOGISTIC, Features, ModelSpec
from rillforge.plans.devices.schema import MEASURES, REQUEST_FIELDS

# Minimum number of rows required to train a model set.
MIN_ROWS = 50

FEATURES = Features(("device_type",), MEASURES)

EFFICIENCY = ModelSpec(
    "efficiency", LOGISTIC, FEATURES, "smart_home_efficiency", seed=100
)
MALFUNCTION = ModelSpec(
    "malfunction",
    LEAST_SQUARES,
    Features(
        ("device_type",), REQUEST_FIELDS.without("malfunction_incidents").numeric_names
    ),
    "malfunction_incidents",
    seed=200,
)
SEGMENTS = ModelSpec("segments", K_MEANS, FEATURES, seed=300)
MODEL_SET = (EFFICIENCY, MALFUNCTION, SEGMENTS)

# Fit to convergence on unscaled features, because the coefficients are reported directly.
EFFICIENCY_ODDS = ModelSpec(
    "efficiency_odds",
    LOGISTIC,
    Features(numeric=MEASURES, scaled=False),
    "smart_home_efficiency",
).with_params(maxIter=1000, tol=1e-15)

EFFICIENCY_ENDPOINT = Endpoint(
    "efficiency",
    REQUEST_FIELDS,
    EFFICIENCY,
    "predicted_efficiency_class",
    # Clients expect these labels for classes 0 and 1.
    class_labels=("Tidak Efisien", "Efisien"),
    headline="probability",
)
MALFUNCTION_ENDPOINT = Endpoint(
    "malfunction", REQUEST_FIELDS, MALFUNCTION, "predicted_malfunctions", places=2
)
SEGMENT_ENDPOINT = Endpoint("segment", REQUEST_FIELDS, SEGMENTS, "segment_no")
ENDPOINTS = (EFFICIENCY_ENDPOINT, MALFUNCTION_ENDPOINT, SEGMENT_ENDPOINT)
