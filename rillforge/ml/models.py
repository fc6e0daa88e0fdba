"""Fit MLlib pipelines from model specs and apply them to batch and streaming DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.errors import NotEnoughRows, TooManyCategories
from rillforge.functions.values import all_finite, column
from rillforge.ml.forests import add_forest_predictions, build_vote_sum_exprs
from rillforge.ml.least_squares import fit_least_squares
from rillforge.ml.specs import LEAST_SQUARES, Features, ModelSpec, Task
from rillforge.session import cached, map_concurrently

# A fitted model stores every category and is sent to every task, so cardinality is checked first.
MAX_CATEGORIES = 2**20

# MLlib names vector slots after their categories and rejects empty names.
_CATEGORY_PREFIX = "="
_INDEX_PREFIX = "_index_"
# Declaring both classes saves the forest a scan and lets it train on data with only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Segment:
    """A cluster's segment number, description and row count at training time.

    ``kept_rows`` counts the rows that had the same segment number in the previous model.
    """

    number: int
    description: str | None
    size: int
    kept_rows: int | None


@dataclass(frozen=True)
class Model:
    """A fitted pipeline of feature encoding stages followed by the estimator.

    A clustering model may have ``segments``, one per cluster. If so, it predicts segment numbers.
    """

    spec: ModelSpec
    pipeline: PipelineModel
    segments: tuple[Segment, ...] = ()

    @property
    def estimator(self) -> Transformer:
        return self.pipeline.stages[-1]

    def slots(self) -> list[tuple[str, str | None]]:
        """Return each vector slot's column and category (None for numeric and unknown slots)."""
        features = self.spec.features
        slots = []
        for stage in self.pipeline.stages:
            if isinstance(stage, StringIndexerModel):
                for index_col, labels in zip(
                    stage.getOutputCols(), stage.labelsArray, strict=True
                ):
                    categories = [
                        label.removeprefix(_CATEGORY_PREFIX) for label in labels
                    ]
                    unknown = [None] if features.unknown_slot else []
                    slots += [
                        (index_col.removeprefix(_INDEX_PREFIX), value)
                        for value in categories + unknown
                    ]
        return slots + [(name, None) for name in features.numeric]

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scale and offset that convert each vector slot back to original units."""
        for stage in self.pipeline.stages:
            if isinstance(stage, StandardScalerModel):
                stddevs = stage.std.toArray()
                return stddevs, np.where(stddevs == 0, stage.mean.toArray(), 0)
        return np.ones(1), np.zeros(1)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, the ``probability`` of class 1.

        Classes and segments are integers. Rows with a null or non-finite numeric feature are kept,
        with null outputs.
        """
        features = self.spec.features
        is_complete = F.col("_complete")
        # Zero-fill incomplete rows so that they can pass through the model in the same scan.
        filled_cols = [
            F.when(is_complete, F.col(name)).otherwise(0).alias(name)
            for name in features.numeric
        ]
        input_df = df.select(
            "*",
            F.struct("*").alias("_row"),
            all_finite(features.numeric).alias("_complete"),
        ).select("_row", is_complete, *features.categorical, *filled_cols)

        dtype = "double" if self.spec.task is Task.REGRESSION else "int"
        outputs = {"prediction": F.col("prediction").cast(dtype)}
        if self.spec.task is Task.CLASSIFICATION:
            outputs["probability"] = F.col("probability")
        if self.segments:
            segment_numbers = F.lit([segment.number for segment in self.segments])
            outputs["prediction"] = F.get(segment_numbers, "prediction")
        output_cols = [
            F.when(is_complete, value).alias(name) for name, value in outputs.items()
        ]
        return self._score(input_df).select("_row.*", *output_cols)

    def _score(self, df: DataFrame) -> DataFrame:
        """Add the estimator's ``prediction``, and a classifier's ``probability`` of class 1."""
        if self.spec.algorithm.is_forest and not self.spec.features.scaled:
            for stage in self.pipeline.stages:
                if isinstance(stage, (SQLTransformer, StringIndexerModel)):
                    df = stage.transform(df)
            return add_forest_predictions(
                df, self._vote_sums, self.estimator.getNumTrees
            )
        scored_df = self.pipeline.transform(df)
        if self.spec.task is not Task.CLASSIFICATION:
            return scored_df
        return scored_df.withColumn(
            "probability", F.get(vector_to_array(F.col("probability")), 1)
        )

    @cached_property
    def _vote_sums(self) -> list[str]:
        """SQL expressions for a forest's vote sums, over category indexes and numeric columns."""
        features = self.spec.features
        widths = Counter(name for name, _ in self.slots()) - Counter(features.numeric)
        one_hot_exprs = [
            f"`{_INDEX_PREFIX}{name}` = {i}D"
            for name in widths
            for i in range(widths[name])
        ]
        numeric_exprs = [f"CAST(`{name}` AS double)" for name in features.numeric]
        return build_vote_sum_exprs(self.estimator, one_hot_exprs + numeric_exprs)


def fit_encoder(
    df: DataFrame, features: Features, max_categories: int = MAX_CATEGORIES
) -> PipelineModel:
    """Fit the stages that build the ``features`` vector column. Numeric features must be finite.

    Each category gets its own slot. If the total exceeds ``max_categories``, ``TooManyCategories``
    is raised before any are collected to the driver.
    """
    row_count, *cardinalities = df.agg(
        F.count("*"), *(F.count_distinct(name) for name in features.categorical)
    ).first()
    if row_count == 0:
        raise NotEnoughRows(f"No usable row has all of {list(features.numeric)}")
    if sum(cardinalities) > max_categories:
        raise TooManyCategories(
            f"{list(features.categorical)} hold {sum(cardinalities)} values, and a model has room for "
            f"{max_categories}; clean these columns or leave one out"
        )

    # Skip all-null columns: they carry no information, and MLlib cannot encode them.
    input_cols = [
        name
        for name, count in zip(features.categorical, cardinalities, strict=True)
        if count
    ]
    one_hot_cols = [f"_one_hot_{name}" for name in input_cols]
    stages = (
        _one_hot_stages(input_cols, one_hot_cols, features.unknown_slot)
        if input_cols
        else []
    )
    vector_col = "_unscaled" if features.scaled else "features"
    stages.append(
        VectorAssembler(
            inputCols=[*one_hot_cols, *features.numeric], outputCol=vector_col
        )
    )
    if features.scaled:
        stages.append(StandardScaler(inputCol=vector_col, outputCol="features"))
    return Pipeline(stages=stages).fit(df)


def _one_hot_stages(
    input_cols: Sequence[str], output_cols: list[str], unknown_slot: bool
) -> list:
    prefixed_cols = [f"_category_{name}" for name in input_cols]
    index_cols = [f"{_INDEX_PREFIX}{name}" for name in input_cols]
    prefix_sql = ", ".join(
        f"concat('{_CATEGORY_PREFIX}', `{name}`) AS `{alias}`"
        for name, alias in zip(input_cols, prefixed_cols, strict=True)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {prefix_sql} FROM __THIS__"),
        # Null and unseen values get the last index, so dropping that slot makes them all zeros.
        StringIndexer(
            inputCols=prefixed_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=output_cols, dropLast=not unknown_slot
        ),
    ]


def fit_model(
    df: DataFrame, spec: ModelSpec, encoder: PipelineModel | None = None
) -> Model:
    """Fit a model on the usable rows, fitting an encoder first unless one is provided."""
    columns = [*spec.features.categorical, *spec.features.numeric]
    if spec.label:
        is_forest_classifier = (
            spec.algorithm.is_forest and spec.task is Task.CLASSIFICATION
        )
        metadata = _BINARY_LABEL_METADATA if is_forest_classifier else None
        columns.append(
            F.col(spec.label).cast("double").alias("label", metadata=metadata)
        )
    usable_df = df.filter(spec.is_usable())
    train_df = usable_df.select(*columns)
    encoder = encoder or fit_encoder(train_df, spec.features)
    if spec.algorithm == LEAST_SQUARES and len(spec.features.categorical) <= 1:
        encoding = Model(spec, encoder)
        levels = [
            level
            for name, level in encoding.slots()
            if name in spec.features.categorical
        ]
        estimator = fit_least_squares(
            train_df, spec.features, levels, encoding.scaling()[0]
        )
    elif spec.algorithm.is_forest:
        repartitioned_df = _repartition_by_row_hash(usable_df).select(*columns)
        # Cache the input because a forest scans it three times before persisting its own copy.
        with cached(
            encoder.transform(repartitioned_df).select("features", "label")
        ) as encoded_df:
            estimator = spec.new_estimator().fit(encoded_df)
    else:
        estimator = spec.new_estimator().fit(encoder.transform(train_df))
    return Model(spec, PipelineModel([*encoder.stages, estimator]))


def _repartition_by_row_hash(df: DataFrame) -> DataFrame:
    """Repartition and sort rows by a hash of all their columns, including keys.

    Bootstrap sampling depends on row order, so this makes it independent of file layout and core
    count.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.withColumn("_hash", F.xxhash64(*map(column, df.columns)))
    return hashed_df.repartition(num_partitions, "_hash").sortWithinPartitions("_hash")


def fit_models(df: DataFrame, specs: Sequence[ModelSpec]) -> list[Model]:
    """Fit several models concurrently on the same DataFrame."""
    return map_concurrently(df.sparkSession, lambda spec: fit_model(df, spec), specs)
