"""Model feature encodings as DataFrames, for inspection or use by other tools.

Unlike a fitted model, the slot table stays distributed, so there is no limit on cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.errors import SchemaMismatch
from rillforge.functions.values import (
    all_finite,
    make_struct,
    explode_structs,
    has_multiple_values,
)
from rillforge.ml.specs import Features
from rillforge.operators.ordering import number_rows
from rillforge.operators.summaries import melt
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import create_literal_df


def filter_finite_rows(
    df: DataFrame, numeric_cols: Sequence[str], strict: bool = False
) -> DataFrame:
    """Keep rows where all ``numeric_cols`` are finite. If ``strict``, raise on any other row."""
    is_valid = all_finite(numeric_cols)
    invalid_row = (
        df.filter(~F.coalesce(is_valid, F.lit(False))).first() if strict else None
    )
    if invalid_row:
        raise SchemaMismatch(
            f"A row lacks one of {list(numeric_cols)}: {invalid_row.asDict()}"
        )
    return df.filter(is_valid)


def compute_sample_stddevs(
    df: DataFrame, numeric_cols: Sequence[str]
) -> tuple[int, dict[str, float]]:
    """Return the row count and each column's sample standard deviation (exactly 0 if constant)."""
    stddevs = [
        F.when(has_multiple_values(F.col(name)), F.stddev_samp(name))
        for name in numeric_cols
    ]
    row_count, *values = df.agg(F.count("*"), *stddevs).first()
    return row_count, {
        name: value or 0.0 for name, value in zip(numeric_cols, values, strict=True)
    }


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per feature and category, including a null category even if its count is 0."""
    unknown_df = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "feature string, category string, row_count int",
    )
    return (
        melt(df, [], columns, "category", "string")
        .withColumn("row_count", F.lit(1))
        .unionByName(unknown_df)
        .groupBy("feature", "category")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _slot_order() -> list:
    """Return sort keys: descending frequency, ties by code point, and the unknown category last."""
    return [F.isnull("category"), F.desc("row_count"), "category"]


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0. The last index (null category) is for unknowns."""
    counts_df = _category_counts(df, columns)
    indexed_df = number_rows(
        counts_df, _slot_order(), "category_index", within=["feature"], start=0
    )
    return indexed_df.select(
        "feature", F.col("category_index").cast("int"), "category", "row_count"
    )


def fit_slots(df: DataFrame, features: Features) -> DataFrame:
    """Build a table of each vector slot's feature, category and sample standard deviation.

    Numeric features must be finite. ``kind`` is ``known`` for a category seen in training,
    ``unknown`` for a categorical column's fallback slot, and ``measure`` for a numeric feature.
    """
    row_count, stddevs = compute_sample_stddevs(df, features.numeric)
    slots_df = create_literal_df(
        df.sparkSession,
        [
            (name, None, row_count, "measure", stddev)
            for name, stddev in stddevs.items()
        ],
        "feature string, category string, row_count bigint, kind string, std_value double",
    )
    if features.categorical:
        # The standard deviation of a binary indicator can be derived from its count of ones.
        num_ones = F.col("row_count")
        variance = (
            num_ones
            / max(row_count, 1)
            * (row_count - num_ones)
            / max(row_count - 1, 1)
        )
        kind = F.when(F.isnull("category"), "unknown").otherwise("known")
        one_hot_df = _category_counts(df, features.categorical).withColumns(
            {"kind": kind, "std_value": F.sqrt(variance)}
        )
        slots_df = slots_df.unionByName(one_hot_df)
    if not features.unknown_slot:
        slots_df = slots_df.filter(F.col("kind") != "unknown")
    feature_order = F.array_position(
        F.lit([*features.categorical, *features.numeric]), F.col("feature")
    )
    indexed_df = number_rows(slots_df, [feature_order, *_slot_order()], "slot", start=0)
    return indexed_df.select(
        F.col("slot").cast("int"), "feature", "kind", "category", "std_value"
    )


def encode_sparse_vectors(
    df: DataFrame, key_col: str, features: Features, slots_df: DataFrame
) -> DataFrame:
    """Encode with fitted slots, giving one row per key and ``slot`` with nonzero ``scaled_value``."""
    slots_df = materialize(slots_df)
    slot_info = F.struct("slot", "category", "std_value")
    has_category = F.isnotnull("category")
    known_df = slots_df.filter(has_category).select(
        "feature", "category", slot_info.alias("known")
    )
    fallback_df = slots_df.filter(~has_category).select(
        "feature", slot_info.alias("fallback")
    )

    null_category = F.lit(None).cast("string")
    entries = [
        make_struct(
            feature=F.lit(name), category=F.col(name).cast("string"), value=F.lit(1.0)
        )
        for name in features.categorical
    ] + [
        make_struct(
            feature=F.lit(name),
            category=null_category,
            value=F.col(name).cast("double"),
        )
        for name in features.numeric
    ]
    scale = F.col("target.std_value") if features.scaled else F.lit(1.0)
    return (
        df.select(key_col, explode_structs(entries))
        .join(known_df, ["feature", "category"], "left")
        .join(fallback_df, "feature", "left")
        .withColumn("target", F.coalesce("known", "fallback"))
        .select(
            key_col,
            "target.slot",
            "feature",
            "target.category",
            F.try_divide("value", scale).alias("scaled_value"),
        )
        .filter(F.isnotnull("slot") & (F.col("scaled_value") != 0))
    )
