"""Row deduplication. Both operators use map-side partial aggregation, so hot keys are cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key and a ``copies`` count.

    Null equals null and NaN equals NaN, but they differ from each other.
    """
    value_cols = [name for name in df.columns if name != key]
    grouped_df = df.groupBy(*value_cols).agg(
        F.min(key).alias(key), F.count("*").alias("copies")
    )
    return grouped_df.select(key, "copies", *value_cols)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``sum_cols`` summed over the key."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *sum_cols)]
    grouped_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return grouped_df.select(*key_cols, "_latest.*", *sum_cols).select(*df.columns)
