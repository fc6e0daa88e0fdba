"""Model selection, profiling and label alignment for k-means segments."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.ml.evaluation import evaluate_model
from rillforge.ml.explanations import segment_centers
from rillforge.ml.models import Model, Segment, fit_encoder, fit_model
from rillforge.ml.specs import ModelSpec
from rillforge.operators.quantiles import QUARTILES
from rillforge.operators.summaries import group_statistics, value_counts
from rillforge.session import map_concurrently
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import create_literal_df

SEGMENT_PROFILE_SCHEMA = (
    "segment_no int, feature string, category string, segment_size bigint, row_count bigint, "
    "mean_value double, std_value double, min_value double, p25 double, median double, "
    "p75 double, max_value double"
)


def assign_segments(
    model: Model, df: DataFrame, output_col: str = "segment_no"
) -> DataFrame:
    """Add a column with the segment number of each row's nearest centroid."""
    return model.predict(df).withColumnRenamed("prediction", output_col)


def with_descriptions(
    assigned_df: DataFrame, lookup_df: DataFrame, default: str
) -> DataFrame:
    """Join each segment's ``description`` from ``lookup_df``. Rows without a segment get null."""
    description = F.when(
        F.isnotnull("segment_no"), F.coalesce("description", F.lit(default))
    )
    return assigned_df.join(lookup_df, "segment_no", "left").withColumn(
        "description", description
    )


def attach_descriptions(model: Model, lookup_df: DataFrame | None = None) -> Model:
    """Initialize a newly fitted model's segment metadata, with descriptions from ``lookup_df``."""
    sizes, descriptions = model.estimator.summary.clusterSizes, {}
    if lookup_df is not None:
        valid_df = lookup_df.filter(F.col("segment_no").between(0, len(sizes) - 1))
        descriptions = dict(
            valid_df.groupBy("segment_no").agg(F.max("description")).collect()
        )
    segments = (
        Segment(n, descriptions.get(n), size, None) for n, size in enumerate(sizes)
    )
    return replace(model, segments=tuple(segments))


def align_with_previous_segments(
    model: Model, previous_model: Model, df: DataFrame
) -> Model:
    """Renumber a refitted model's segments so the most rows keep their segment and description."""
    valid_df = df.filter(model.spec.is_usable())
    k = model.estimator.getK()
    assigned_df = assign_segments(
        model, assign_segments(previous_model, valid_df, "_old"), "_new"
    )
    overlaps = _count_overlaps(assigned_df, "_old", "_new")
    descriptions = {
        segment.number: segment.description for segment in previous_model.segments
    }
    sizes = Counter()
    for (cluster, _), count in overlaps.items():
        sizes[cluster] += count
    segments = (
        Segment(
            label,
            descriptions.get(label),
            sizes[cluster],
            overlaps.get((cluster, label), 0),
        )
        for cluster, label in enumerate(find_best_segment_mapping(overlaps, k))
    )
    return replace(model, segments=tuple(segments))


def segment_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return a model's segment metadata as a lookup table for :func:`with_descriptions`."""
    ddl = "segment_no int, description string, segment_size bigint, kept_rows bigint"
    return create_literal_df(spark, map(astuple, model.segments), ddl)


def compare_segment_counts(
    df: DataFrame, spec: ModelSpec, k_values: Sequence[int]
) -> DataFrame:
    """Fit one model per ``k`` and return its centroids, segment sizes and mean ``silhouette``.

    ``is_best`` marks the ``k`` with the highest silhouette score. Ties go to the smallest ``k``.
    """
    spark = df.sparkSession
    valid_df = df.filter(spec.is_usable())
    encoder = fit_encoder(valid_df, spec.features)

    def fit_and_evaluate(k: int) -> tuple[DataFrame, float | None]:
        model = fit_model(valid_df, spec.with_params(k=k), encoder)
        silhouette = evaluate_model(model, valid_df)
        sizes = F.lit(model.estimator.summary.clusterSizes)
        summary_df = segment_centers(spark, model).select(
            F.lit(k).alias("k"),
            "*",
            F.get(sizes, "segment_no").cast("bigint").alias("segment_size"),
            F.lit(silhouette).cast("double").alias("silhouette"),
        )
        return summary_df, silhouette

    sorted_ks = sorted(k_values)
    summaries, silhouettes = zip(
        *map_concurrently(spark, fit_and_evaluate, sorted_ks), strict=True
    )
    scores_by_k = {
        k: s for k, s in zip(sorted_ks, silhouettes, strict=True) if s is not None
    }
    best_k = max(scores_by_k, key=scores_by_k.get, default=sorted_ks[0])
    combined_df = functools.reduce(DataFrame.unionByName, summaries)
    return combined_df.withColumn("is_best", F.col("k") == best_k)


def profile_segments(
    assigned_df: DataFrame,
    k: int,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Profile segments 0 to ``k`` - 1 in original units, with ``segment_size`` on every row.

    A categorical feature produces one row per category with its count. A numeric feature produces
    one row of summary statistics, even for an empty segment.
    """
    expected_df = create_literal_df(
        assigned_df.sparkSession,
        [(segment_no, feature) for segment_no in range(k) for feature in numeric_cols],
        "segment_no int, feature string",
    )
    observed_df = group_statistics(assigned_df, ["segment_no"], numeric_cols)
    stats_df = expected_df.join(observed_df, expected_df.columns, "left").withColumn(
        "row_count", F.zeroifnull("value_count")
    )
    sizes_df = assigned_df.groupBy("segment_no").count()
    return (
        value_counts(assigned_df, ["segment_no"], categorical_cols)
        .unionByName(stats_df, allowMissingColumns=True)
        .join(sizes_df, "segment_no", "left")
        .select(
            "segment_no",
            "feature",
            "category",
            F.zeroifnull("count").alias("segment_size"),
            "row_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def renumber_to_match(
    assigned_df: DataFrame, old_col: str, new_col: str, k: int
) -> DataFrame:
    """Renumber the segments in ``new_col`` to match ``old_col`` on as many rows as possible."""
    assigned_df = materialize(assigned_df)
    mapping = find_best_segment_mapping(
        _count_overlaps(assigned_df, old_col, new_col), k
    )
    return assigned_df.withColumn(new_col, F.get(F.lit(mapping), new_col))


def _count_overlaps(
    df: DataFrame, old_col: str, new_col: str
) -> dict[tuple[int, int], int]:
    """Count the rows for each (new, old) segment pair. At most k * k pairs are collected."""
    return {
        (row[0], row[1]): row[2]
        for row in df.groupBy(new_col, old_col).count().collect()
    }


def find_best_segment_mapping(
    overlaps: Mapping[tuple[int, int], int], k: int
) -> list[int]:
    """Map each new segment to an old number, maximizing the total (new, old) row overlap."""

    @functools.cache
    def solve_assignment(available: frozenset[int]) -> tuple[int, tuple[int, ...]]:
        segment = k - len(available)
        candidates = []
        for label in available:
            overlap, mapping = solve_assignment(available - {label})
            candidates.append(
                (overlap + overlaps.get((segment, label), 0), (label, *mapping))
            )
        return max(candidates, default=(0, ()))

    return list(solve_assignment(frozenset(range(k)))[1])
