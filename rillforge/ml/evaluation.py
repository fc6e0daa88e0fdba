"""Model metrics, holdout evaluation and naive baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.functions.values import finite_or_null, make_struct
from rillforge.ml.models import Model, fit_model
from rillforge.ml.specs import ModelSpec, Task
from rillforge.operators.splits import TEST, TRAIN, assign_train_test
from rillforge.sources.scratch import materialize


def supervised_metric(spec: ModelSpec, prediction: Column) -> Column:
    """Return an aggregate expression for accuracy (classification) or RMSE (regression)."""
    label = F.col(spec.label)
    if spec.task is Task.CLASSIFICATION:
        return F.avg((prediction == label).cast("double"))
    return F.sqrt(F.avg(F.pow(prediction - label, 2)))


def baseline_prediction(spec: ModelSpec) -> Column:
    """Return an aggregate expression for the baseline: the majority class or the mean label."""
    mean = F.avg(spec.label)
    return (mean > 0.5).cast("int") if spec.task is Task.CLASSIFICATION else mean


def evaluate_model(model: Model, df: DataFrame) -> float | None:
    """Compute the model's metric on usable rows, or return None if it is undefined.

    Clustering models use the mean silhouette (squared Euclidean distance) on their training rows.
    """
    usable_df = df.filter(model.spec.is_usable())
    if model.spec.task is not Task.CLUSTERING:
        metric = supervised_metric(model.spec, F.col("prediction"))
        return model.predict(usable_df).agg(metric).first()[0]
    if len(model.estimator.clusterCenters()) < 2:
        return None
    return ClusteringEvaluator().evaluate(model.pipeline.transform(usable_df))


def fit_and_evaluate(
    df: DataFrame, spec: ModelSpec, key_cols: Sequence[str]
) -> tuple[Model, float | None]:
    """Fit and evaluate on a seeded 80/20 train/test split. Clustering uses all rows for both."""
    train_df = test_df = df
    if spec.task is not Task.CLUSTERING:
        split = assign_train_test(key_cols, spec.seed)
        train_df = df.filter(split == TRAIN)
        test_df = df.filter(split == TEST)
    model = fit_model(train_df, spec)
    return model, evaluate_model(model, test_df)


def holdout_predictions(
    df: DataFrame, spec: ModelSpec, key_cols: Sequence[str]
) -> DataFrame:
    """Fit on the training split and return every usable row with its ``split`` and prediction.

    The test metric is added to every row as ``accuracy`` or ``rmse``.
    """
    usable_df = df.filter(spec.is_usable()).withColumn(
        "split", assign_train_test(key_cols, spec.seed)
    )
    model, metric = fit_and_evaluate(usable_df, spec, key_cols)
    return model.predict(usable_df).withColumn(
        spec.task.value, F.lit(metric).cast("double")
    )


def majority_baseline(
    df: DataFrame, label_col: str, feature_col: str, group_col: str
) -> DataFrame:
    """Compute confusion counts and accuracy per ``group_col`` for a majority-class baseline.

    The baseline predicts the most frequent label for each ``feature_col`` value, or 0 on a tie.
    Only rows with a non-null feature and a label of 0 or 1 are included.
    """
    counts_df = materialize(
        df.filter(F.isnotnull(feature_col) & F.col(label_col).isin(0, 1))
        .groupBy(group_col, feature_col)
        .agg(
            F.sum(label_col).alias("ones"),
            F.count_if(F.col(label_col) == 0).alias("zeros"),
        )
    )
    majority_df = counts_df.groupBy(feature_col).agg(
        (F.sum("ones") > F.sum("zeros")).alias("guess")
    )

    def sum_counts(count_col: str, prediction: bool) -> Column:
        return F.sum(
            F.when(F.col("guess") == prediction, F.col(count_col)).otherwise(0)
        )

    return (
        counts_df.join(majority_df, feature_col)
        .groupBy(group_col)
        .agg(
            F.sum(F.col("ones") + F.col("zeros")).alias("row_count"),
            sum_counts("ones", True).alias("true_pos"),
            sum_counts("zeros", True).alias("false_pos"),
            sum_counts("zeros", False).alias("true_neg"),
            sum_counts("ones", False).alias("false_neg"),
        )
        .withColumn(
            "accuracy", (F.col("true_pos") + F.col("true_neg")) / F.col("row_count")
        )
    )


def group_mean_baseline(
    df: DataFrame, targets: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the RMSE of the group-mean and overall-mean baselines for each target.

    These are the square roots of the within-group variance and the total variance. Both are derived
    from each group's count, mean and variance, which avoids joining the means back to the input.
    """

    def group_moments(target: str) -> Column:
        value = finite_or_null(F.col(target))
        return make_struct(
            n=F.count(value), mean=F.avg(value), variance=F.var_pop(value)
        )

    stats_df = materialize(
        df.groupBy(*group_cols).agg(*(group_moments(t).alias(t) for t in targets))
    )

    def build_metrics(target: str) -> Column:
        n, mean, variance = (
            F.col(f"{target}.{name}") for name in ("n", "mean", "variance")
        )
        overall_mean = stats_df.agg(F.try_divide(F.sum(n * mean), F.sum(n))).scalar()
        within_variance = F.try_divide(F.sum(n * variance), F.sum(n))
        between_variance = F.try_divide(
            F.sum(n * F.pow(mean - overall_mean, 2)), F.sum(n)
        )
        return make_struct(
            target=F.lit(target),
            row_count=F.zeroifnull(F.sum(n)),
            rmse=F.sqrt(within_variance),
            constant_rmse=F.sqrt(within_variance + between_variance),
        )

    return stats_df.agg(F.array(*map(build_metrics, targets)).alias("targets")).select(
        F.inline("targets")
    )
