"""Clustering utilities on numeric columns, for cases that MLlib does not support.

MLlib's k-means does not accept initial centers, and its silhouette evaluator requires numeric
cluster IDs and returns only an overall score. All distances here are squared Euclidean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.ml.feature_tables import compute_sample_stddevs
from rillforge.session import cached
from rillforge.sources.scratch import materialize

Center = Sequence[float]

# Target number of cluster centers sent to the tasks in each pass.
CENTERS_PER_PASS = 20_000
# In scaled units, distances below this are floating-point error and are treated as 0.
_DISTANCE_EPSILON = 1e-20


def scale_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each column by its sample standard deviation. Constant columns become 0."""
    _, stddevs = compute_sample_stddevs(df, columns)
    return df.withColumns(
        {
            name: F.col(name) / stddev if stddev else F.lit(0.0)
            for name, stddev in stddevs.items()
        }
    )


def get_largest_group_means(
    df: DataFrame, group_col: str, columns: Sequence[str], k: int
) -> list[Center]:
    """Return the mean vectors of the ``k`` largest non-null groups, largest first, ties by name."""
    groups_df = (
        df.filter(F.isnotnull(group_col))
        .groupBy(group_col)
        .agg(F.count("*").alias("size"), F.array(*map(F.avg, columns)).alias("center"))
    )
    return [row.center for row in groups_df.orderBy(F.desc("size"), group_col).take(k)]


def _squared_distance_sql(columns: Sequence[str], coordinates: Sequence[str]) -> str:
    pairs = zip(columns, coordinates, strict=True)
    return " + ".join(f"pow(`{name}` - {value}, 2)" for name, value in pairs)


def assign_nearest_center(
    df: DataFrame, columns: Sequence[str], centers: Sequence[Center]
) -> DataFrame:
    """Add the nearest center's ``segment_no`` (the lowest on a tie) and ``squared_distance``."""
    distances = [
        F.expr(_squared_distance_sql(columns, [f"{x!r}D" for x in center]))
        for center in centers
    ]
    return (
        df.withColumn("_distances", F.array(*distances).cast("array<double>"))
        .withColumn("squared_distance", F.array_min("_distances"))
        .withColumn(
            "segment_no",
            F.expr("int(array_position(_distances, squared_distance)) - 1"),
        )
        .drop("_distances")
    )


def refine_centers(
    df: DataFrame,
    columns: Sequence[str],
    centers: Sequence[Center],
    max_iterations: int = 20,
) -> list[Center]:
    """Run Lloyd's k-means from the given initial centers. Empty clusters keep their center.

    Each iteration runs one aggregation that returns a row per non-empty cluster.
    """
    centers = list(centers)
    mean_vector = F.array(*map(F.avg, columns))
    with cached(df.select(*columns)) as points_df:
        for _ in range(max_iterations):
            assigned_df = assign_nearest_center(points_df, columns, centers)
            means = dict(assigned_df.groupBy("segment_no").agg(mean_vector).collect())
            new_centers = [
                means.get(index, center) for index, center in enumerate(centers)
            ]
            if new_centers == centers:
                break
            centers = new_centers
    return centers


def compute_silhouette_scores(
    df: DataFrame,
    cluster_col: str,
    columns: Sequence[str],
    centers_per_pass: int = CENTERS_PER_PASS,
) -> DataFrame:
    """Return each non-null cluster's ``row_count`` and mean ``silhouette``, plus the overall mean.

    A point's mean squared distance to a cluster's points equals its squared distance to the center
    plus the cluster variance, so the result is exact without computing pairwise distances.
    Singleton clusters score 0. If there is only one cluster, the scores are null.
    """
    points_df = df.filter(F.isnotnull(cluster_col)).select(
        F.col(cluster_col).alias("_cluster"), *columns
    )
    clusters_df = materialize(
        points_df.groupBy("_cluster").agg(
            F.count("*").alias("_size"),
            F.array(*map(F.avg, columns)).alias("_center"),
            sum(map(F.var_pop, columns)).alias("_variance"),
        )
    )
    size, inter_dist = F.col("_size"), F.col("_other")
    intra_dist = F.expr(_mean_squared_distance_sql(columns)) * F.try_divide(
        size, size - 1
    )
    max_dist = F.greatest(intra_dist, inter_dist)
    score = F.when((size == 1) | (max_dist < _DISTANCE_EPSILON), 0.0).otherwise(
        (inter_dist - intra_dist) / max_dist
    )
    scores_df = materialize(
        _with_nearest_cluster_distance(
            points_df, clusters_df, columns, centers_per_pass
        )
        .join(clusters_df, "_cluster")
        .groupBy(F.col("_cluster").alias(cluster_col))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.when(F.isnotnull(inter_dist), score)).alias("silhouette"),
        )
    )
    overall_df = scores_df.agg(
        F.sum(F.col("silhouette") * F.col("row_count")) / F.sum("row_count")
    )
    return scores_df.withColumn("overall_silhouette", overall_df.scalar())


def _mean_squared_distance_sql(columns: Sequence[str], qualifier: str = "") -> str:
    center = [f"{qualifier}_center[{index}]" for index in range(len(columns))]
    return f"{_squared_distance_sql(columns, center)} + {qualifier}_variance"


def _with_nearest_cluster_distance(
    points_df: DataFrame,
    clusters_df: DataFrame,
    columns: Sequence[str],
    centers_per_pass: int,
) -> DataFrame:
    """Add ``_other``, the minimum mean distance to another cluster, checking centers in batches."""
    num_passes = max(1, math.ceil(clusters_df.count() / centers_per_pass))
    distance_sql = (
        f"if(c._cluster = _cluster, NULL, {_mean_squared_distance_sql(columns, 'c.')})"
    )
    min_dist: Column = F.expr(f"array_min(transform(_candidates, c -> {distance_sql}))")
    points_df = points_df.withColumn("_other", F.lit(None).cast("double"))
    for pass_idx in range(num_passes):
        batch_df = clusters_df.filter(
            F.pmod(F.xxhash64("_cluster"), F.lit(num_passes)) == pass_idx
        )
        points_df = (
            (materialize(points_df) if pass_idx else points_df)
            .withColumn(
                "_candidates", batch_df.agg(F.collect_list(F.struct("*"))).scalar()
            )
            .withColumn("_other", F.least("_other", min_dist))
            .drop("_candidates")
        )
    return points_df
