"""Model specifications: the algorithm, feature columns and label column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillforge.functions.values import all_finite


class Task(Enum):
    """An ML task type. The value is the name of its evaluation metric."""

    CLASSIFICATION = "accuracy"
    REGRESSION = "rmse"
    CLUSTERING = "silhouette"


@dataclass(frozen=True)
class Algorithm:
    """An MLlib estimator with its parameters."""

    task: Task
    estimator: type[Estimator]
    params: Mapping[str, object]

    @property
    def is_forest(self) -> bool:
        return self.estimator in (RandomForestClassifier, RandomForestRegressor)


_FOREST_PARAMS = {"numTrees": 20, "maxDepth": 5, "maxBins": 32}

LOGISTIC = Algorithm(
    Task.CLASSIFICATION, LogisticRegression, {"family": "binomial", "maxIter": 100}
)
# Solved directly for at most one categorical column. With more, MLlib uses an iterative solver.
LEAST_SQUARES = Algorithm(
    Task.REGRESSION, LinearRegression, {"maxIter": 1000, "tol": 1e-12}
)
K_MEANS = Algorithm(Task.CLUSTERING, KMeans, {"k": 4, "maxIter": 20})
REGRESSION_FOREST = Algorithm(Task.REGRESSION, RandomForestRegressor, _FOREST_PARAMS)
CLASSIFICATION_FOREST = Algorithm(
    Task.CLASSIFICATION, RandomForestClassifier, _FOREST_PARAMS
)


@dataclass(frozen=True)
class Features:
    """Feature vector layout: one-hot encoded ``categorical`` columns, then ``numeric`` columns.

    Each encoding has one slot per training category, in descending frequency order. Null and unseen
    values use an extra last slot if ``unknown_slot`` is set, and encode as all zeros otherwise. If
    ``scaled`` is set, every slot is divided by its sample standard deviation without centring, and
    zero-variance slots become 0.
    """

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    unknown_slot: bool = False
    scaled: bool = True


@dataclass(frozen=True)
class ModelSpec:
    """Config for a model stored under ``name``. Class labels are 0 and 1; clustering has none."""

    name: str
    algorithm: Algorithm
    features: Features
    label: str | None = None
    seed: int = 0

    @property
    def task(self) -> Task:
        return self.algorithm.task

    def is_usable(self) -> Column:
        """Return a predicate that matches the rows that are valid for training."""
        if self.task is Task.CLASSIFICATION:
            return all_finite(self.features.numeric) & F.col(self.label).isin(0, 1)
        label_cols = [self.label] if self.label else []
        return all_finite([*self.features.numeric, *label_cols])

    def with_params(self, **params: object) -> ModelSpec:
        """Return a copy with the given estimator parameters overridden."""
        algorithm = replace(self.algorithm, params={**self.algorithm.params, **params})
        return replace(self, algorithm=algorithm)

    def with_seed(self, seed: int) -> ModelSpec:
        """Return a copy that uses ``seed`` for the holdout split and the estimator."""
        return replace(self, seed=seed)

    def new_estimator(self) -> Estimator:
        """Create an estimator that reads the ``features`` and ``label`` columns."""
        estimator = self.algorithm.estimator(**self.algorithm.params)
        return estimator.setSeed(self.seed) if estimator.hasParam("seed") else estimator
