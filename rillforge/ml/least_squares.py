"""Single-scan least squares for numeric features and one categorical feature of any cardinality.

MLlib switches to an iterative solver once a vector has more than 4,096 slots. One-hot slots only
give each category its own intercept, so the slopes can be computed from the within-category
scatter matrix, and each intercept from its category's means.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml.common import callJavaFunc
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.ml.specs import Features
from rillforge.operators.regression import LeastSquares


def fit_least_squares(
    df: DataFrame, features: Features, levels: Sequence[str | None], scales: np.ndarray
) -> LinearRegressionModel:
    """Fit a linear regression model that predicts ``label``.

    The model expects vectors with one slot per level, then the numeric features, all divided by
    ``scales``. Rows with a null category determine the intercept. If there are none, it is the
    weighted average of the per-level intercepts.
    """
    level = F.col(features.categorical[0]) if features.categorical else F.lit(None)
    regression = LeastSquares(features.numeric, "label")
    # Safe to collect: there is one row per level, and the encoder has checked the cardinality.
    moments = regression.moments(
        df.withColumn("_level", level.cast("string")), ["_level"]
    )
    moments = moments.toArrow().sort_by("_level")
    slopes, intercepts = regression.solve_levels(moments)

    level_intercepts = dict(zip(moments["_level"].to_pylist(), intercepts, strict=True))
    intercept = float(
        level_intercepts.get(None, np.average(intercepts, weights=moments["n"]))
    )
    coefficients = np.array(
        [
            *(level_intercepts.get(name, intercept) - intercept for name in levels),
            *slopes,
        ]
    )

    sc = df.sparkSession.sparkContext
    constructor = sc._jvm.org.apache.spark.ml.regression.LinearRegressionModel
    uid = f"LinearRegression_{uuid.uuid4().hex[:12]}"
    java_model = callJavaFunc(
        sc, constructor, uid, Vectors.dense(coefficients * scales), intercept
    )
    return LinearRegressionModel(java_model)._resetUid(uid)
