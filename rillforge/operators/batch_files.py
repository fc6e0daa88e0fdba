"""Read and profile a folder of CSV batches whose file names and headers may be invalid.

Spark's CSV reader maps the columns of every file by position, using a single header. This module
instead joins a per-file header table to the lines, so one query plan handles any number of files
and headers, and no list of files or headers is collected to the driver. One scan finds the headers
and another reads the rows; the lines are never materialized.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import SchemaMismatch, SourceNotFound
from rillforge.functions.csv_lines import split_line
from rillforge.functions.numbers import (
    PLAIN_DECIMAL,
    TYPES_BY_WIDTH,
    parse_number,
    type_width,
)
from rillforge.functions.values import is_blank
from rillforge.operators.ordering import number_rows, sums_before
from rillforge.schema import RecordSchema
from rillforge.sources.scratch import materialize
from rillforge.sources.text_files import line_position, scan_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchFormat:
    """The expected file naming convention and schema of a batch folder.

    A *batch file* is named ``<prefix>_<run>_<number>.csv``. It is *valid* (flagged ``fitting``) if
    its header, excluding ``ignored``, has exactly the source names of ``schema``, in any order.
    """

    prefix: str
    schema: RecordSchema
    ignored: tuple[str, ...] = ()


class BatchFiles:
    """CSV files in a DataFrame of lines. Line 1 is the header; later non-blank lines are rows."""

    def __init__(self, df: DataFrame, batch_format: BatchFormat) -> None:
        self._format = batch_format
        self._lines = df.select(
            "file_name", line_position(df).alias("position"), "line_text"
        )
        self._files = materialize(self._summarize_files())

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, batch_format: BatchFormat
    ) -> BatchFiles:
        """Scan a folder, raising ``SourceNotFound`` if it contains no valid batch file."""
        batches = cls(scan_lines(spark, folder), batch_format)
        valid_count = batches.fitting_count
        log.info("%s holds %d fitting batch files", folder, valid_count)
        if valid_count == 0:
            raise SourceNotFound(
                f"No file in {folder} is named {batch_format.prefix}_<run>_<number>.csv "
                f"and has the columns {list(batch_format.schema.source_names)}"
            )
        return batches

    def _summarize_files(self) -> DataFrame:
        pattern = rf"\A{re.escape(self._format.prefix)}_([0-9]+)_([0-9]+)\.csv\z"
        is_batch = F.col("file_name").rlike(pattern)
        header_line = F.col("first.line_text")
        header = split_line(header_line)
        actual_cols = F.sort_array(
            F.filter(header, lambda name: ~name.isin(*self._format.ignored))
        )
        expected_cols = F.lit(sorted(self._format.schema.source_names))
        # Group lines that could be a valid header separately, to count repeated headers.
        text = F.col("line_text")
        header_candidate = F.when(
            text.contains(self._format.schema.source_names[0]), text
        )
        return (
            self._lines.groupBy("file_name", header_candidate)
            .agg(
                F.min(F.struct("position", "line_text")).alias("first"),
                F.count_if(~is_blank(text)).alias("lines"),
            )
            .groupBy("file_name")
            .agg(
                F.min("first").alias("first"),
                F.sum("lines").alias("filled_lines"),
                F.min_by("lines", "first").alias("header_count"),
            )
            .select(
                "file_name",
                is_batch.alias("is_batch"),
                F.regexp_extract("file_name", pattern, 1)
                .try_cast("bigint")
                .alias("run_epoch"),
                F.regexp_extract("file_name", pattern, 2)
                .try_cast("bigint")
                .alias("batch_no"),
                header_line.alias("header_line"),
                "header_count",
                header.alias("header"),
                F.array_distinct(actual_cols).alias("name_set"),
                (is_batch & actual_cols.eqNullSafe(expected_cols)).alias("fitting"),
                (F.col("filled_lines") - (~is_blank(header_line)).cast("int")).alias(
                    "row_count"
                ),
            )
        )

    @staticmethod
    def _batch_order() -> list[Column]:
        """Return sort keys that order batches numerically, so batch 2 precedes batch 10."""
        return [
            F.asc_nulls_last(name) for name in ("run_epoch", "batch_no", "file_name")
        ]

    @cached_property
    def fitting_count(self) -> int:
        """The number of valid batch files."""
        return self._files.filter("fitting").count()

    def inventory(self) -> DataFrame:
        """List every file with its position in batch order (``place``), row count and ``status``.

        A batch is ``ok`` if it has the same set of columns as the first batch with no duplicates,
        and a ``mismatch`` otherwise. Non-batch files are marked ``stray``.
        """
        has_unique_cols = F.size(F.array_distinct("header")) == F.size("header")
        batches_df = self._files.filter("is_batch").withColumn(
            "distinct", has_unique_cols
        )
        batches_df = batches_df.drop("header", "header_line")
        first_cols = (
            batches_df.orderBy(*self._batch_order())
            .limit(1)
            .select("name_set")
            .scalar()
        )
        header_matches = F.col("distinct") & (F.col("name_set") == first_cols)
        numbered_df = number_rows(batches_df, self._batch_order(), "place").withColumn(
            "status", F.when(header_matches, "ok").otherwise("mismatch")
        )
        non_batch_df = self._files.filter("NOT is_batch").withColumn(
            "status", F.lit("stray")
        )
        return numbered_df.unionByName(non_batch_df, allowMissingColumns=True).select(
            "file_name", "run_epoch", "batch_no", "place", "status", "row_count"
        )

    def skipped(self) -> DataFrame:
        """List the files that :meth:`rows` skips, with the ``reason`` and mismatched columns."""
        expected_cols = F.lit([*self._format.schema.source_names])
        is_batch = F.col("is_batch")
        missing_cols = F.array_join(F.array_except(expected_cols, "name_set"), ",")
        unexpected_cols = F.array_join(F.array_except("name_set", expected_cols), ",")
        reason = F.when(F.isnull("header"), "empty").when(is_batch, "other_columns")
        return self._files.filter("NOT fitting").select(
            "file_name",
            reason.otherwise("other_name").alias("reason"),
            F.when(is_batch, missing_cols).alias("lacking_columns"),
            F.when(is_batch, unexpected_cols).alias("unexpected_columns"),
            "row_count",
        )

    def snapshots(self, min_rows: int) -> DataFrame:
        """Return a ``version`` and cumulative row count for each valid file, by batch order."""
        valid_files_df = self._files.filter("fitting").select(
            "file_name", "run_epoch", "batch_no", "row_count"
        )
        sums = {"earlier_files": F.lit(1), "earlier_rows": F.col("row_count")}
        snapshot_rows = F.col("earlier_rows") + F.col("row_count")
        return sums_before(valid_files_df, self._batch_order(), sums).select(
            (F.col("earlier_files") + 1).alias("version"),
            "file_name",
            F.col("row_count").alias("batch_rows"),
            snapshot_rows.alias("snapshot_rows"),
            (snapshot_rows >= min_rows).alias("eligible"),
        )

    def rows(self, strict: bool = False, files: DataFrame | None = None) -> DataFrame:
        """Read typed rows from all valid files, resolving columns by each file's own header.

        Empty, missing and unparseable fields are null. With ``strict``, a batch with mismatched
        columns raises ``SchemaMismatch`` instead of being skipped. ``files`` restricts the read to
        its file names and joins its other columns onto the rows.
        """
        invalid = (
            self._files.filter("is_batch AND NOT fitting").first() if strict else None
        )
        if invalid:
            raise SchemaMismatch(
                f"The batch {invalid.file_name} has the columns {invalid.header}"
            )
        typed_cols = []
        for field in self._format.schema:
            index = F.array_position("header", field.source_name).cast("int")
            text = F.try_element_at("fields", index)
            value = (
                F.nullif(text, F.lit(""))
                if field.is_text
                else parse_number(text, field.dtype)
            )
            typed_cols.append(value.alias(field.name))
        headers_df = self._headers("fitting")
        file_cols = ["file_name"]
        if files is not None:
            headers_df = materialize(headers_df.join(files, "file_name"))
            file_cols = files.columns
        return self._split_rows(headers_df).select(*file_cols, *typed_cols)

    def _headers(self, condition: str) -> DataFrame:
        files_df = self._files.filter(condition)
        return files_df.select("file_name", "header", "header_line", "header_count")

    def _split_rows(self, headers_df: DataFrame) -> DataFrame:
        """Split rows into ``fields``. Match headers by text, as line numbers vary between scans."""
        text = F.col("line_text")
        repeat_count = (F.col("header_count") - 1).cast("int")
        joined_df = self._lines.drop("position").join(headers_df, "file_name")
        header_copies = F.explode(F.array_repeat("header_line", repeat_count))
        repeated_headers_df = headers_df.withColumn("line_text", header_copies)
        lines_df = joined_df.filter(text != F.col("header_line")).unionByName(
            repeated_headers_df
        )
        return lines_df.filter(~is_blank(text)).withColumn("fields", split_line(text))

    @staticmethod
    def _columns(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("header").alias("index", "column_name"))

    def _cells(self, headers_df: DataFrame) -> DataFrame:
        """Explode each row by header column; ``value`` is null for empty or missing fields."""
        value = F.nullif(F.get("fields", "index"), F.lit(""))
        return (
            self._columns(self._split_rows(headers_df))
            .withColumn("value", value)
            .drop("fields")
        )

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type of each column, per valid file and across all valid files."""
        value = F.col("value")
        headers_df = self._headers("fitting")
        width = type_width(value, PLAIN_DECIMAL)
        per_file_df = materialize(
            self._cells(headers_df)
            .unionByName(self._columns(headers_df), allowMissingColumns=True)
            .groupBy("file_name", "column_name")
            .agg(F.count(value).alias("value_count"), F.max(width).alias("width"))
        )
        overall_df = per_file_df.groupBy("column_name").agg(
            F.max("width").alias("overall_width")
        )

        def get_type_name(width_col: str) -> Column:
            return F.coalesce(F.get(F.lit(TYPES_BY_WIDTH), width_col), F.lit("string"))

        return per_file_df.join(overall_df, "column_name").select(
            "file_name",
            "column_name",
            "value_count",
            get_type_name("width").alias("inferred_type"),
            get_type_name("overall_width").alias("overall_type"),
        )

    def header_echoes(self) -> DataFrame:
        """Profile the columns of non-empty batches, flagging those that only repeat their header.

        Mean, minimum and maximum are reported only if all non-empty fields are plain decimals.
        """
        value, number = F.col("value"), F.col("number")
        header_match_count = F.count_if(value == F.col("column_name"))
        is_numeric = F.count(number) == F.count(value)
        headers_df = self._headers("is_batch").drop("header_count")
        header_lines_df = self._lines.join(headers_df, "file_name").filter(
            "line_text = header_line"
        )
        counts_df = header_lines_df.groupBy("file_name").agg(
            F.count("*").alias("header_count")
        )
        return (
            self._cells(materialize(headers_df.join(counts_df, "file_name")))
            .withColumn("number", parse_number(value, "double"))
            .groupBy(
                "file_name", (F.col("index") + 1).alias("column_no"), "column_name"
            )
            .agg(
                F.count("*").alias("row_count"),
                header_match_count.alias("echo_count"),
                (header_match_count == F.count("*")).alias("is_echo"),
                F.when(is_numeric, F.avg(number)).alias("mean_value"),
                F.when(is_numeric, F.min(number)).alias("min_value"),
                F.when(is_numeric, F.max(number)).alias("max_value"),
            )
        )
