"""Model specs and scoring endpoints for the three traffic random forests."""

from rillforge.ml.scoring import Endpoint
from rillforge.ml.specs import (
    CLASSIFICATION_FOREST,
    REGRESSION_FOREST,
    Algorithm,
    Features,
    ModelSpec,
)
from rillforge.plans.traffic.schema import CATEGORIES, OBSERVATION

# Minimum number of rows required to train a model.
MIN_ROWS = 100

# Sampling weights for the per-model training splits, in the same order as FORESTS.
SPLIT_WEIGHTS = (0.33, 0.33, 0.34)
SPLIT_SEED = 12345


def features_for(label: str, scaled: bool) -> Features:
    """Build a feature spec from all non-label columns, reserving slots for unknown categories."""
    numeric_cols = OBSERVATION.without(label).numeric_names
    return Features(CATEGORIES, numeric_cols, unknown_slot=True, scaled=scaled)


def _build_forest_spec(name: str, algorithm: Algorithm, label: str) -> ModelSpec:
    # Tree splits are scale-invariant, so skip the extra scan needed to fit a scaler.
    return ModelSpec(name, algorithm, features_for(label, scaled=False), label, seed=42)


DENSITY = _build_forest_spec("density", REGRESSION_FOREST, "traffic_density")
PEAK_HOUR = _build_forest_spec("peak_hour", CLASSIFICATION_FOREST, "is_peak_hour")
ENERGY = _build_forest_spec("energy", REGRESSION_FOREST, "energy_consumption")
FORESTS = (DENSITY, PEAK_HOUR, ENERGY)

DENSITY_ENDPOINT = Endpoint(
    "density", OBSERVATION, DENSITY, "predicted_traffic_density", places=4
)
PEAK_HOUR_ENDPOINT = Endpoint(
    "peak_hour",
    OBSERVATION,
    PEAK_HOUR,
    "predicted_is_peak_hour",
    places=4,
    # The labels that clients expect for classes 0 and 1.
    class_labels=("Not Peak Hour", "Peak Hour"),
)
ENERGY_ENDPOINT = Endpoint(
    "energy", OBSERVATION, ENERGY, "predicted_energy_consumption", places=4
)
ENDPOINTS = (DENSITY_ENDPOINT, PEAK_HOUR_ENDPOINT, ENERGY_ENDPOINT)
