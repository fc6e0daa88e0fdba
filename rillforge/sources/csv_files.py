"""Typed readers and writers for CSV files with headers, including numbered fixed-size batches."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rillforge.errors import SchemaMismatch, SourceNotFound, UnreadableSource
from rillforge.functions.csv_lines import (
    ends_inside_quotes,
    format_field,
    join_fields,
    split_line,
)
from rillforge.functions.numbers import (
    SCIENTIFIC,
    TYPES_BY_WIDTH,
    parse_number,
    type_width,
)
from rillforge.functions.values import column, is_blank, make_struct
from rillforge.schema import RecordSchema
from rillforge.sources import storage
from rillforge.sources.scratch import materialize

log = logging.getLogger(__name__)

# Row index column added by :func:`read_csv_inferred`: zero-based, consecutive and in file order.
ROW_ORDER = "_row_order"

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
_CSV_NAME = re.compile(r"\.csv(\.gz|\.bz2)?(/|$)", re.IGNORECASE)
_DOUBLE_PATTERN = rf"{SCIENTIFIC}|\A(?:NaN|[+-]?(?i:inf|infinity))\z"
_CORRUPT_RECORD_COLUMN = "_unparsed_row"
# Number of low bits in a monotonically increasing ID that hold the row index within a task.
_TASK_ROW_BITS = 33

# Relative batch paths: a plain file, the output of write_batches, or a consumer's output.
_BATCH_LOCATIONS = ("{name}", "file_name={name}", "increment=*/file_name={name}")


def is_csv(spark: SparkSession, source: str) -> bool:
    """Return whether a file, or the first file in a folder, is CSV based on its extension."""
    path = storage.find_first_file(spark, source) or source
    return bool(_CSV_NAME.search(path)) and not path.endswith(".parquet")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether there are multiline records, which prevent splitting files across tasks."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    is_multiline = not lines_df.filter(ends_inside_quotes(F.col("value"))).isEmpty()
    if is_multiline:
        log.warning(
            "%s has line breaks within quotes, so each file is read by one task", path
        )
    return is_multiline


def _file_order_columns() -> list[Column]:
    start = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    return [
        F.col("_metadata.file_path"),
        make_struct(start=start, row=row_id).alias("file_position"),
    ]


def _parse_fields(raw_columns: Sequence[Column], schema: RecordSchema) -> list[Column]:
    return [
        (text if field.is_text else parse_number(text, field.dtype, SCIENTIFIC)).alias(
            field.name
        )
        for text, field in zip(raw_columns, schema, strict=True)
    ]


def read_csv(spark: SparkSession, path: str, schema: RecordSchema) -> DataFrame:
    """Read typed rows from a CSV file, or a folder of files with the same header of source names.

    Values that cannot be parsed as their type become null. A file with a different header fails
    the read, whereas Spark by default would map its fields to the wrong columns. The added
    ``file_path`` and ``file_position`` columns sort rows in file order. An initial scan checks for
    multiline records.
    """
    raw_df = spark.read.csv(
        path, multiLine=_has_quoted_line_breaks(spark, path), **_READ_OPTIONS
    )
    missing_columns = [
        name for name in schema.source_names if name not in raw_df.columns
    ]
    if missing_columns:
        raise SchemaMismatch(
            f"The header of {path} lacks the columns {missing_columns}"
        )
    return raw_df.select(
        *_file_order_columns(),
        *_parse_fields([*map(column, schema.source_names)], schema),
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the same header, inferring the narrowest type that fits each column.

    Empty fields become null, and all-null columns are typed as strings. A row with more or fewer
    fields than the header fails the read.
    """
    storage.require_source_exists(spark, path)
    options = {**_READ_OPTIONS, "multiLine": _has_quoted_line_breaks(spark, path)}
    schema = (
        spark.read.csv(path, **options).schema
        if storage.find_first_file(spark, path)
        else None
    )
    if not schema:
        raise UnreadableSource(f"{path} has no header")
    names = schema.fieldNames()
    schema.add(_CORRUPT_RECORD_COLUMN, "string")
    source_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )
    raw_df = materialize(
        source_df.withColumn(ROW_ORDER, F.struct(*_file_order_columns()))
    )
    splits_df = materialize(_summarise_splits(raw_df, names))

    max_width_exprs = (F.max(f"width_{index}") for index in range(len(names)))
    corrupt_count, *widths = (
        splits_df.coalesce(1).agg(F.sum("unparsed_count"), *max_width_exprs).first()
    )
    if corrupt_count:
        corrupt_sample = raw_df.agg(
            F.min(F.left(_CORRUPT_RECORD_COLUMN, F.lit(200)))
        ).first()[0]
        raise UnreadableSource(
            f"A row of {path} does not have {len(names)} fields: {corrupt_sample!r}"
        )
    dtypes = ("string" if width is None else TYPES_BY_WIDTH[width] for width in widths)
    typed_columns = (
        column(name).cast(dtype) for name, dtype in zip(names, dtypes, strict=True)
    )
    return materialize(_numbered(raw_df, splits_df).select(ROW_ORDER, *typed_columns))


def _summarise_splits(raw_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per file split with its row counts, row offset and required type widths."""
    position = F.col(ROW_ORDER)["file_position"]
    widths = (F.max(type_width(column(name), _DOUBLE_PATTERN)) for name in names)
    split_key = F.col(ROW_ORDER)["file_path"].alias("file_path"), position[
        "start"
    ].alias("start")
    splits_df = raw_df.groupBy(*split_key).agg(
        F.min(position["row"]).alias("first_id"),
        F.count("*").alias("row_count"),
        F.count(_CORRUPT_RECORD_COLUMN).alias("unparsed_count"),
        *(width.alias(f"width_{index}") for index, width in enumerate(widths)),
    )
    preceding_window = Window.orderBy("file_path", "start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = F.zeroifnull(F.sum("row_count").over(preceding_window))
    return splits_df.withColumn("rows_before", rows_before).drop("file_path", "start")


def _numbered(raw_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Convert file positions to row numbers.

    IDs are consecutive within a split, so the rows do not need to be sorted.
    """
    row_id = raw_df[ROW_ORDER]["file_position"]["row"]
    first_id = splits_df["first_id"]
    same_task = F.shiftright(row_id, _TASK_ROW_BITS) == F.shiftright(
        first_id, _TASK_ROW_BITS
    )
    index = row_id - first_id
    return (
        raw_df.join(
            splits_df, same_task & (index >= 0) & (index < splits_df["row_count"])
        )
        .withColumn(ROW_ORDER, splits_df["rows_before"] + index)
        .drop(*(splits_df[name] for name in splits_df.columns))
    )


def read_batches(
    spark: SparkSession, folder: str, prefix: str, schema: RecordSchema
) -> DataFrame:
    """The rows and ``file_name`` of all batches ``<prefix>_<run>_<number>.csv``, bound by name.

    The batches have to have the same columns, in any order. For a folder that cannot be trusted
    that far, see :class:`rillforge.operators.batch_files.BatchFiles`.
    """
    file_glob = f"{prefix}_[0-9]*_[0-9]*.csv"
    patterns = [
        storage.join(folder, location.format(name=file_glob))
        for location in _BATCH_LOCATIONS
    ]
    matched_patterns = [
        pattern for pattern in patterns if storage.matches_any(spark, pattern)
    ]
    headers_df = (
        materialize(_headers(spark, matched_patterns, schema))
        if matched_patterns
        else None
    )
    distinct_headers = (
        headers_df.select("header").distinct().take(2) if matched_patterns else []
    )
    if not distinct_headers:
        raise SourceNotFound(
            f"No file in {folder} is named {prefix}_<run>_<number>.csv"
        )
    header = distinct_headers[0].header
    if missing_columns := [name for name in schema.source_names if name not in header]:
        raise SchemaMismatch(f"A batch in {folder} lacks the columns {missing_columns}")

    positional_schema = StructType([StructField(name, StringType()) for name in header])
    options = {**_READ_OPTIONS, "enforceSchema": True, "multiLine": True}
    df = spark.read.csv(matched_patterns, positional_schema, **options)
    df = df.select("_metadata.file_path", F.array(*map(column, header)).alias("fields"))
    if len(distinct_headers) == 1:
        df = df.withColumn("header", F.lit(header))
    elif mismatch := headers_df.filter(
        F.sort_array("header") != F.lit(sorted(header))
    ).first():
        raise SchemaMismatch(
            f"{mismatch.file_path} has the columns {mismatch.header}, not {header}"
        )
    else:
        df = df.join(headers_df, "file_path")
    positions = (
        F.array_position("header", name).cast("int") for name in schema.source_names
    )
    fields = _parse_fields(
        [F.get("fields", position - 1) for position in positions], schema
    )
    file_name = F.regexp_extract("file_path", rf".*({re.escape(prefix)}_[^/]*\.csv)", 1)
    return df.select(file_name.alias("file_name"), *fields)


def _headers(spark: SparkSession, paths: list[str], schema: RecordSchema) -> DataFrame:
    """Parse each file's first non-blank line into a ``header`` array.

    A line that lacks the schema's first source name yields no column names.
    """
    line = F.col("value")
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    lines_df = lines_df.filter(
        (F.col("_metadata.file_block_start") == 0) & ~is_blank(line)
    ).select(
        "_metadata.file_path",
        F.when(line.contains(schema.source_names[0]), line).otherwise("").alias("line"),
        F.monotonically_increasing_id().alias("place"),
    )
    candidates_df = lines_df.groupBy("file_path", "line").agg(
        F.min("place").alias("place")
    )
    return candidates_df.groupBy("file_path").agg(
        split_line(F.min_by("line", "place")).alias("header")
    )


def format_source_fields(schema: RecordSchema) -> dict[str, Column]:
    """Map each field's source name to an expression that formats its value for CSV."""
    return {
        field.source_name: format_field(F.col(field.name), field.dtype)
        for field in schema
    }


def _format_header_line(fields: Mapping[str, Column]) -> Column:
    return join_fields([format_field(F.lit(name), "string") for name in fields])


def write_csv(df: DataFrame, folder: str, schema: RecordSchema, order_by: str) -> None:
    """Write typed rows to a new folder as CSV files whose names sort in row order."""
    storage.require_path_absent(df.sparkSession, folder)
    fields = format_source_fields(schema)
    header = _format_header_line(fields)
    if df.isEmpty():
        df.sparkSession.range(1).select(header).write.text(folder)
        return
    # The low 33 bits of this ID are the row index within a task, and each task writes one file.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    line = F.concat_ws(
        "\n", F.when(is_first_row, header), join_fields([*fields.values()])
    )
    df.orderBy(order_by).select(line).write.option("maxRecordsPerFile", 0).text(folder)


def write_batches(
    df: DataFrame, folder: str, prefix: str, run_no: int, fields: Mapping[str, Column]
) -> None:
    """Write one CSV file per ``batch_id``, with rows sorted by the 1-based ``place`` column.

    ``fields`` maps each header name to its formatted field. Each batch is written by a single
    task, so the batch size bounds that task's work per file.
    """
    header = _format_header_line(fields)
    line = F.concat_ws(
        "\n", F.when(F.col("place") == 1, header), join_fields([*fields.values()])
    )
    file_name = F.concat(F.lit(f"{prefix}_{run_no}_"), F.col("batch_id"), F.lit(".csv"))
    (
        df.select(file_name.alias("file_name"), "place", line.alias("line"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "place")
        .drop("place")
        .write.partitionBy("file_name")
        .text(folder)
    )
