"""Grouped means, counts and statistics, each computed for all columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.functions.values import (
    is_finite,
    nan_to_null,
    make_struct,
    explode_structs,
    has_multiple_values,
)
from rillforge.operators.ordering import number_rows
from rillforge.operators.quantiles import estimated_quartiles


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    value_col: str,
    dtype: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, cast to ``dtype`` with NaN as null."""
    structs = [
        make_struct(
            feature=F.lit(feature), **{value_col: nan_to_null(df, feature).cast(dtype)}
        )
        for feature in features
    ]
    return df.select(*id_cols, explode_structs(structs))


def value_counts(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count rows per group, ``feature`` and ``category``, treating null as its own category."""
    values = melt(df, by, features, "category", "string")
    return values.groupBy(*by, "feature", "category").agg(
        F.count("*").alias("row_count")
    )


def rank_by_frequency(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank categories per group and feature as ``place``, by descending count, then code point."""
    order = [F.desc("row_count"), F.asc_nulls_last("category")]
    ranked = number_rows(counts, order, "place", within=[*by, "feature"])
    return ranked.withColumn("place", F.col("place").cast("int"))


def group_statistics(
    df: DataFrame, by: Sequence[str], features: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute size, mean, population stddev, range and approximate quartiles per group and feature.

    Missing values only count towards ``group_size``. Mean and standard deviation are rounded to
    ``decimals`` places. Statistics that the caller does not select are pruned from the plan.
    """
    value = F.col("value")
    return (
        melt(df, by, features, "value", "double")
        .groupBy(*by, "feature")
        .agg(
            F.count("*").alias("group_size"),
            F.count(value).alias("value_count"),
            F.round(F.avg(value), decimals).alias("mean_value"),
            F.round(F.stddev_pop(value), decimals).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                quartile.alias(name)
                for name, quartile in estimated_quartiles(value).items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def correlations(
    df: DataFrame, by: Sequence[str], factors: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` per group, ``factor`` and ``outcome`` over finite pairs.

    The result is null if either variable is constant, including when there is only one pair.
    """
    pairs = [
        make_struct(
            factor=F.lit(factor),
            outcome=F.lit(outcome),
            x=F.col(factor),
            y=F.col(outcome),
        )
        for factor in factors
        for outcome in outcomes
    ]
    x, y = F.col("x"), F.col("y")
    both_finite = is_finite(x) & is_finite(y)
    # Unlike ``corr``, this does not raise on a constant column in ANSI mode.
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        df.select(*by, explode_structs(pairs))
        .withColumns({"x": F.when(both_finite, x), "y": F.when(both_finite, y)})
        .groupBy(*by, "factor", "outcome")
        .agg(
            F.count(x).alias("pair_count"),
            F.when(has_multiple_values(x) & has_multiple_values(y), pearson).alias(
                "correlation"
            ),
        )
    )
