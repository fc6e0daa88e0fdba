"""Train, evaluate and explain the traffic random forests, each trained on a separate split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import NotEnoughRows
from rillforge.functions.values import make_struct
from rillforge.ml.evaluation import baseline_prediction, supervised_metric
from rillforge.ml.explanations import feature_importances
from rillforge.ml.models import Model, fit_model
from rillforge.ml.specs import ModelSpec
from rillforge.ml.store import ModelStore
from rillforge.operators.splits import assign_split
from rillforge.plans.traffic.models import (
    FORESTS,
    MIN_ROWS,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    PEAK_HOUR,
)
from rillforge.plans.traffic.schema import (
    BATCH_PREFIX,
    NUMBERED_OBSERVATION,
    OBSERVATION,
)
from rillforge.session import map_concurrently
from rillforge.sources.csv_files import read_batches
from rillforge.sources.scratch import materialize

log = logging.getLogger(__name__)


def assign_training_splits(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``part_no`` (1, 2 or 3), which assigns each row to one forest's training split."""
    return df.withColumn(
        "part_no", assign_split(key_columns, SPLIT_WEIGHTS, SPLIT_SEED)
    )


def _filter_usable_rows(split_df: DataFrame) -> DataFrame:
    """Filter to the rows that the peak-hour classifier can use.

    Each label is a feature of the other forests, so the same filter applies to all of them.
    """
    return split_df.filter(PEAK_HOUR.is_usable())


def _select_training_split(split_df: DataFrame, spec: ModelSpec) -> DataFrame:
    return _filter_usable_rows(split_df).filter(
        F.col("part_no") == FORESTS.index(spec) + 1
    )


def fit_forests(split_df: DataFrame) -> list[Model]:
    """Fit each forest and its feature encoding on its own training split."""
    return map_concurrently(
        split_df.sparkSession,
        lambda spec: fit_model(_select_training_split(split_df, spec), spec),
        FORESTS,
    )


def train_forests(
    spark: SparkSession, batch_folder: str, model_folder: str, has_row_no: bool = False
) -> DataFrame:
    """Split the rows of a batch folder three ways, then train and save one forest per split.

    The new forests replace those in the model folder. The split key is the row number if the files
    have one, otherwise the file name and row values. Returns each usable row with its split number
    and the predictions of all three forests.
    """
    schema = NUMBERED_OBSERVATION if has_row_no else OBSERVATION
    observations_df = read_batches(spark, batch_folder, BATCH_PREFIX, schema)
    key_columns = ["row_no"] if has_row_no else observations_df.columns
    split_df = materialize(assign_training_splits(observations_df, key_columns))
    split_counts = dict(sorted(split_df.groupBy("part_no").count().collect()))
    log.info("Rows in each part of %s: %s", batch_folder, split_counts)
    if sum(split_counts.values()) < MIN_ROWS:
        raise NotEnoughRows(
            f"Training needs {MIN_ROWS} rows, and the parts hold {split_counts}"
        )

    forests = fit_forests(split_df)
    store = ModelStore(spark, model_folder)
    store.save(store.next_version(), forests)
    return predict_all(_filter_usable_rows(split_df).drop("file_name"), forests)


def predict_all(df: DataFrame, forests: Sequence[Model]) -> DataFrame:
    """Add each forest's prediction as ``predicted_<label>`` in a single scan."""
    for forest in forests:
        df = forest.predict(df).drop("probability")
        df = df.withColumnRenamed("prediction", f"predicted_{forest.spec.label}")
    return df


def evaluate_forests(split_df: DataFrame, forests: Sequence[Model]) -> DataFrame:
    """Evaluate each forest on its held-out splits against a constant baseline.

    One scan computes the baselines for all splits, and a second computes every metric.
    """
    baselines = [
        baseline_prediction(forest.spec).alias(forest.spec.name) for forest in forests
    ]
    stats_df = (
        _filter_usable_rows(split_df)
        .groupBy("part_no")
        .agg(F.count("*").alias("rows"), *baselines)
    )
    stats_by_split = {row.part_no: row for row in stats_df.collect()}

    def build_metrics(spec: ModelSpec) -> Column:
        train_stats = stats_by_split[FORESTS.index(spec) + 1]
        is_test = F.col("part_no") != train_stats.part_no
        return make_struct(
            model=F.lit(spec.name),
            metric=F.lit(spec.task.value),
            used_rows=F.count("*"),
            train_rows=F.lit(train_stats.rows).cast("bigint"),
            test_rows=F.count_if(is_test),
            metric_value=supervised_metric(
                spec, F.when(is_test, F.col(f"predicted_{spec.label}"))
            ),
            baseline_value=supervised_metric(
                spec, F.when(is_test, train_stats[spec.name])
            ),
        )

    metrics = F.array(*(build_metrics(forest.spec) for forest in forests)).alias(
        "models"
    )
    return (
        predict_all(_filter_usable_rows(split_df), forests)
        .agg(metrics)
        .select(F.inline("models"))
    )


def compute_feature_importances(
    spark: SparkSession, forests: Sequence[Model]
) -> DataFrame:
    """Return each forest's feature importances by original input column."""
    return reduce(
        DataFrame.unionByName,
        (feature_importances(spark, forest) for forest in forests),
    )
