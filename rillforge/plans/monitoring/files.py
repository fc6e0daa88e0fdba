"""Exploratory profiling of CSV files with an unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.operators import profiling
from rillforge.session import map_concurrently
from rillforge.sources import storage
from rillforge.sources.csv_files import ROW_ORDER, read_csv_inferred
from rillforge.sources.scratch import write_and_read

_PREVIEW_ROWS = 5


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema of CSV files with a header and profile every column."""
    return profiling.describe(read_csv_inferred(spark, path).drop(ROW_ORDER))


def explore_csv(
    spark: SparkSession, path: str, output_folder: str, columns: str = ""
) -> DataFrame:
    """Infer the schema of a CSV file or folder and return each column's domain or first values.

    Writes ``domains``, the source ``size``, a five-row ``preview`` and per-column ``statistics`` to
    ``output_folder``, which must not exist. If ``columns`` (comma-separated) is given, also writes
    ``first_values``, which lists their first ten distinct values and flags any missing columns.
    """
    storage.require_path_absent(spark, output_folder)
    indexed_df = read_csv_inferred(spark, path)
    df = indexed_df.drop(ROW_ORDER)
    preview_df = indexed_df.filter(indexed_df[ROW_ORDER] < _PREVIEW_ROWS)
    distinct_values = profiling.distinct_values(indexed_df, ROW_ORDER)
    totals = profiling.column_totals(df)
    report_builders = {
        "domains": lambda: profiling.column_domains(
            indexed_df, ROW_ORDER, values=distinct_values
        ),
        "statistics": lambda: profiling.describe(df, distinct_values, totals),
        "size": lambda: profiling.table_info(df, totals),
        "preview": lambda: profiling.preview(preview_df, ROW_ORDER, _PREVIEW_ROWS).drop(
            ROW_ORDER
        ),
    }
    if columns:
        names = columns.split(",")
        report_builders["first_values"] = lambda: profiling.first_distinct(
            indexed_df, names, ROW_ORDER
        )

    def write_report(name: str) -> DataFrame:
        return write_and_read(
            report_builders[name](), storage.join(output_folder, name)
        )

    # Run sequentially: only short stages remain after the scans, so concurrency just costs memory.
    domains, statistics, *_ = map_concurrently(
        spark, write_report, report_builders, at_once=1
    )
    column_stats = statistics.drop("distinct_count").withColumnRenamed(
        "data_type", "inferred_type"
    )
    profile = domains.drop("min_value", "max_value").join(column_stats, "column_name")
    return profile.select(
        "column_name",
        "place",
        "inferred_type",
        "missing_count",
        "distinct_count",
        "listed",
        "text_value",
        "num_value",
        "min_value",
        "max_value",
    )
