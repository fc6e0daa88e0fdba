"""Coefficients, feature importances and cluster centers of fitted models, as small DataFrames."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from rillforge.ml.models import Model
from rillforge.sources.tables import create_literal_df

COEFFICIENT_SCHEMA = "term string, coefficient double"


def get_feature_names(model: Model) -> list[str]:
    """Return each vector slot's column name, suffixed with ``=<category>`` for known categories."""
    return [
        name if category is None else f"{name}={category}"
        for name, category in model.slots()
    ]


def coefficients(spark: SparkSession, model: Model) -> DataFrame:
    """Return a linear model's intercept and coefficients, in original units unless it is scaled."""
    slopes = zip(
        get_feature_names(model),
        model.estimator.coefficients.toArray().tolist(),
        strict=True,
    )
    terms = [("intercept", model.estimator.intercept), *slopes]
    return create_literal_df(spark, terms, COEFFICIENT_SCHEMA)


def feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return a forest's importances per input column, summed over one-hot slots. They total 1."""
    totals = Counter()
    importances = model.estimator.featureImportances.toArray().tolist()
    for (name, _), importance in zip(model.slots(), importances, strict=True):
        totals[name] += importance
    ranked = [
        (model.spec.name, rank, name, importance)
        for rank, (name, importance) in enumerate(totals.most_common(), start=1)
    ]
    schema = "model string, place int, feature string, importance double"
    return create_literal_df(spark, ranked, schema)


def segment_centers(
    spark: SparkSession, model: Model, original_units: bool = False
) -> DataFrame:
    """Return the cluster centers, one row per segment and slot, in model units by default.

    If there were fewer distinct rows than segments, the unused segments repeat the first center.
    """
    feature_names = get_feature_names(model)
    k = model.estimator.getK()
    centers = model.estimator.clusterCenters()
    centers += centers[:1] * (k - len(centers))
    scale, offset = model.scaling() if original_units else (1, 0)
    segment_numbers = [segment.number for segment in model.segments] or range(k)
    coordinates = [
        (segment_no, name, value)
        for segment_no, center in zip(segment_numbers, centers, strict=True)
        for name, value in zip(
            feature_names, (center * scale + offset).tolist(), strict=True
        )
    ]
    return create_literal_df(
        spark, coordinates, "segment_no int, feature string, center double"
    )
