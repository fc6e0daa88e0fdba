"""Approximate and exact quartiles that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.operators.ordering import sums_before

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# The guaranteed rank error is at most n / 10,000. Using four times that accuracy leaves a margin
# for rank rounding when sketches from many tasks are merged.
SKETCH_ACCURACY = 40_000


def estimated_quartiles(value: Column) -> dict[str, Column]:
    """Build approximate quartile aggregates that share one sketch and return observed values."""
    estimates = F.percentile_approx(value, [*QUARTILES.values()], SKETCH_ACCURACY)
    return {name: F.get(estimates, index) for index, name in enumerate(QUARTILES)}


def exact_quartiles(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    interpolate: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quartiles per group from the ``row_count`` of each distinct value.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This function instead
    derives each value's rank range from a distributed running sum and selects the values at the
    target ranks. Without ``interpolate``, a quartile is the first value whose cumulative fraction
    reaches the quantile. The ``by`` columns must be non-null. ``sizes`` optionally supplies each
    group's precomputed ``size``.
    """
    if sizes is None:
        sizes = counts.groupBy(*by).agg(F.sum("row_count").alias("size"))
    ranked = sums_before(counts, [value_col], {"below": F.col("row_count")}, by).join(
        sizes, [*by]
    )
    size, start = F.col("size"), F.col("below")

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (start <= rank) & (rank < start + F.col("row_count")), F.col(value_col)
            )
        )

    def build_quartile(fraction: float) -> Column:
        if not interpolate:
            return value_at(F.ceil(size * fraction) - 1)
        rank = (size - 1) * fraction
        low = value_at(F.floor(rank))
        high = value_at(F.ceil(rank))
        weight = rank % 1
        return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    aggregates = [
        build_quartile(fraction).alias(name) for name, fraction in QUARTILES.items()
    ]
    return ranked.groupBy(*by, "size").agg(*aggregates).drop("size")
