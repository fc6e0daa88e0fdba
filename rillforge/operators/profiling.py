"""Column-level data profiling, with results returned as DataFrames.

Each profile scans its input. To reuse scans across profiles, pass the result of
:func:`distinct_values` as ``values`` and the result of :func:`column_totals` as ``totals``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from rillforge.functions.values import column, nan_to_null, make_struct, explode_structs
from rillforge.operators.ordering import number_by_key, top_rows
from rillforge.operators.quantiles import (
    QUARTILES,
    estimated_quartiles,
    exact_quartiles,
)
from rillforge.operators.summaries import melt
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import create_literal_df
from rillforge.sources.text_files import line_position

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The quantile sketch uses doubles, which represent integers exactly up to this limit.
_MAX_SAFE_INTEGER = 2**53


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per ``column_name`` in a single scan, even for empty input."""
    summaries = [
        make_struct(column_name=F.lit(name), **build_aggs(name)) for name in columns
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def _text_and_numeric_exprs(df: DataFrame, name: str) -> dict[str, Column]:
    value, null = nan_to_null(df, name), F.lit(None)
    text, number = (null, value) if _is_numeric(df, name) else (value, null)
    return {"text_value": text.cast("string"), "num_value": number.cast("double")}


def _aggregate_per_value(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize aggregates per column and distinct value (both value fields null if missing)."""

    def build_value_struct(name: str) -> Column:
        # Group by the exact value too: distinct 64-bit integers can cast to the same double.
        long_val = (
            column(name)
            if isinstance(df.schema[name].dataType, LongType)
            else F.lit(None)
        )
        # The column index is a smaller grouping key than the column name.
        index = F.lit(columns.index(name))
        return make_struct(
            _column=index, whole=long_val, **_text_and_numeric_exprs(df, name)
        )

    values = df.select(*keep, explode_structs(map(build_value_struct, columns)))
    grouped = values.groupBy("_column", "text_value", "num_value", "whole").agg(
        *aggregates
    )
    column_name = F.get(F.lit([*columns]), "_column").alias("column_name")
    return materialize(grouped.select(column_name, "*").drop("_column", "whole"))


def distinct_values(df: DataFrame, order_key: str) -> DataFrame:
    """Materialize each column's distinct values with their ``row_count`` and ``first_seen`` key."""
    columns = [name for name in df.columns if name != order_key]
    aggregates = F.count("*").alias("row_count"), F.min(order_key).alias("first_seen")
    return _aggregate_per_value(df, columns, *aggregates, keep=[order_key])


def _column_info(df: DataFrame, name: str) -> dict[str, Column]:
    return {
        "column_no": F.lit(df.columns.index(name) + 1),
        "data_type": F.lit(df.schema[name].dataType.simpleString()),
        "present_count": F.count(nan_to_null(df, name)),
        "row_count": F.count("*"),
        "column_count": F.lit(len(df.columns)),
    }


def column_totals(df: DataFrame) -> DataFrame:
    """Compute each column's position, type and counts, plus mean, stddev and range if numeric."""

    def build_aggs(name: str) -> dict[str, Column]:
        number = _text_and_numeric_exprs(df, name)["num_value"]
        return {
            **_column_info(df, name),
            "is_text": F.lit(not _is_numeric(df, name)),
            "mean_value": F.avg(number),
            "std_value": F.stddev_samp(number),
            "min_value": F.min(number),
            "max_value": F.max(number),
        }

    summary = _aggregate_per_column(df, df.columns, build_aggs)
    return create_literal_df(
        df.sparkSession, summary.collect(), summary.schema.toDDL()
    ).coalesce(1)


def preview(df: DataFrame, order_key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in file order, as given by ``order_key``."""
    return df.orderBy(order_key).limit(num_rows)


def table_info(df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return each column's position, type and non-missing count, plus the table dimensions."""
    if totals is None:
        totals = _aggregate_per_column(
            df, df.columns, lambda name: _column_info(df, name)
        )
    return totals.select(
        "column_name",
        "column_no",
        "data_type",
        "present_count",
        "row_count",
        "column_count",
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values for each column that has any."""
    missing_count = F.col("row_count") - F.col("present_count")
    return (
        table_info(df)
        .filter(missing_count > 0)
        .select(
            "column_name",
            missing_count.alias("missing_count"),
            "row_count",
            (missing_count / F.col("row_count")).alias("missing_share"),
        )
    )


def describe(
    df: DataFrame, values: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Compute exact summary statistics over non-missing values, with one row per column.

    Numeric columns report mean, sample standard deviation, range and interpolated quartiles. Other
    columns report distinct count and mode, with ties going to the smallest value by code point.
    """
    if values is None:
        values = _aggregate_per_value(df, df.columns, F.count("*").alias("row_count"))
    if totals is None:
        totals = column_totals(df)
    numeric = values.filter(F.isnotnull("num_value")).select(
        "column_name", "num_value", "row_count"
    )
    sizes = totals.select("column_name", F.col("present_count").alias("size"))
    quartiles = exact_quartiles(numeric, ["column_name"], "num_value", sizes=sizes)
    frequency_order = F.struct(-F.col("row_count"), "text_value")
    text_stats = (
        values.filter(F.isnotnull("text_value"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_count"),
            F.min_by("text_value", frequency_order).alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    return (
        totals.join(quartiles, "column_name", "left")
        .join(text_stats, "column_name", "left")
        .select(
            "column_name",
            "data_type",
            "present_count",
            (F.col("row_count") - F.col("present_count")).alias("missing_count"),
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
            F.when(F.col("is_text"), F.zeroifnull("distinct_count")).alias(
                "distinct_count"
            ),
            "top_value",
            "top_count",
        )
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Profile integer columns in one scan, approximating distinct counts and quartiles.

    Counts and ranges are exact. Columns with values too large for the quantile sketch fall back to
    exact quartiles, which requires a second scan.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        value = column(name).cast("bigint")
        hll_sketch = F.hll_sketch_agg(value, _DISTINCT_SKETCH_BITS)
        return {
            "present_count": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "distinct_estimate": F.hll_sketch_estimate(hll_sketch),
            **estimated_quartiles(value),
        }

    profile = materialize(_aggregate_per_column(df, df.columns, build_aggs))
    too_large = (F.col("min_value") < -_MAX_SAFE_INTEGER) | (
        F.col("max_value") > _MAX_SAFE_INTEGER
    )
    unsafe_cols = [row.column_name for row in profile.filter(too_large).collect()]
    if not unsafe_cols:
        return profile
    values = melt(df, [], unsafe_cols, "value", "bigint").withColumnRenamed(
        "feature", "column_name"
    )
    counts = (
        values.groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    quartiles = exact_quartiles(counts, ["column_name"], "value", interpolate=False)
    corrected = profile.drop(*QUARTILES).join(quartiles, "column_name")
    return profile.filter(~F.col("column_name").isin(unsafe_cols)).unionByName(
        corrected
    )


def _first_occurrences(
    df: DataFrame, columns: Sequence[str], order_key: str
) -> DataFrame:
    return _aggregate_per_value(
        df, columns, F.min(order_key).alias("first_seen"), keep=[order_key]
    )


def column_domains(
    df: DataFrame,
    order_key: str,
    max_listed: int = 20,
    num_examples: int = 5,
    values: DataFrame | None = None,
) -> DataFrame:
    """List each column's distinct values by first occurrence, counting missing as one value.

    Text columns, and numeric columns with at most ``max_listed`` distinct values, are ``listed`` in
    full. Other columns report their first ``num_examples`` values and their range. ``order_key``
    must be a unique integer column.
    """
    columns = [name for name in df.columns if name != order_key]
    if values is None:
        values = _first_occurrences(df, columns, order_key)
    stats = values.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"),
        F.min("num_value").alias("min_value"),
        F.max("num_value").alias("max_value"),
    )
    is_numeric = F.col("column_name").isin(
        [name for name in columns if _is_numeric(df, name)]
    )
    limit = max(max_listed, num_examples)
    numeric_df = top_rows(
        values.filter(is_numeric), ["first_seen"], limit, ["column_name"]
    )
    text_df = number_by_key(
        values.filter(~is_numeric), ["first_seen"], "place", ["column_name"]
    )
    is_fully_listed = ~is_numeric | (F.col("distinct_count") <= max_listed)
    return (
        text_df.unionByName(numeric_df)
        .join(stats, "column_name")
        .filter(is_fully_listed | (F.col("place") <= num_examples))
        .select(
            "column_name",
            "place",
            is_fully_listed.alias("listed"),
            "distinct_count",
            "text_value",
            "num_value",
            F.when(~is_fully_listed, F.col("min_value")).alias("min_value"),
            F.when(~is_fully_listed, F.col("max_value")).alias("max_value"),
        )
    )


def first_distinct(
    df: DataFrame, columns: Sequence[str], order_key: str, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` distinct values and the distinct count of each given column.

    Null is included in the values but excluded from the count. A column that does not exist
    produces a single row with ``found`` set to false.
    """
    missing_df = create_literal_df(
        df.sparkSession,
        [(name, 0, False, None, None) for name in columns if name not in df.columns],
        "column_name string, place int, found boolean, text_value string, distinct_count bigint",
    )
    existing_cols = [name for name in columns if name in df.columns]
    if not existing_cols:
        return missing_df
    text_df = df.select(
        F.col(order_key).alias("_order"),
        *(column(name).cast("string") for name in existing_cols),
    )
    values = _first_occurrences(text_df, existing_cols, "_order")
    counts = values.groupBy("column_name").agg(
        F.count("text_value").alias("distinct_count")
    )
    return (
        top_rows(values, ["first_seen", "text_value"], limit, ["column_name"])
        .join(counts, "column_name")
        .withColumn("found", F.lit(True))
        .select(*missing_df.columns)
        .unionByName(missing_df)
    )


def audit_files(lines: DataFrame, head_lines: int = 10) -> DataFrame:
    """Return the ``line_count``, ``size_bytes`` and first lines (``head``) of each scanned file."""
    file_sizes = (
        lines.groupBy("file_name", "path", "size_bytes")
        .agg(F.count("line_text").alias("count"))
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("line_count"), F.sum("size_bytes").alias("size_bytes")
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))
    previews = (
        top_rows(lines, [line_position(lines)], head_lines, ["file_name"])
        .groupBy("file_name")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("head"))
    )
    return file_sizes.join(previews, "file_name")
