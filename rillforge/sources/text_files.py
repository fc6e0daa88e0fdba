"""Readers and writers for line-oriented text files and headerless delimited files.

A *line table* has the columns ``file_name``, ``line_no`` and ``line_text``. On disk, a file is
either a plain file or a ``file_name=<name>`` partition folder split into sections, which lets Spark
write files too large for one task. The readers accept both layouts in the same folder. Like all
Spark readers, they skip plain files whose names start with a dot or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillforge.functions.numbers import SCIENTIFIC, parse_number, parse_whole_number
from rillforge.functions.values import is_blank, make_struct
from rillforge.schema import Field, RecordSchema
from rillforge.sources import storage
from rillforge.sources.tables import create_literal_df

LINE_TABLE_DDL = "file_name string, line_no bigint, line_text string"

LINES_PER_SECTION = 1_000_000

_FILE_PARTITION_PREFIX = "file_name="
# The partition value Spark writes for an empty file name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\ufeff"


def write_lines(
    lines_df: DataFrame, folder: str, lines_per_section: int = LINES_PER_SECTION
) -> None:
    """Write a line table to a new folder as text files, splitting long files across tasks."""
    storage.require_path_absent(lines_df.sparkSession, folder)
    # Escape a trailing underscore, because Spark hides some names that end in one.
    escaped_name = F.regexp_replace(
        F.replace("file_name", F.lit("%"), F.lit("%25")), r"_\z", "%5F"
    )
    section = F.expr(f"line_no div {lines_per_section:d}")
    # Readers strip a byte-order mark (BOM) at the start of a file. Write each affected line to its
    # own file, flagged by the ``marked`` partition value so the BOM can be restored on read.
    section_window = Window.partitionBy("file_name", "section").orderBy("line_no")
    has_leading_bom = F.bool_and(F.col("line_text").startswith(_BYTE_ORDER_MARK)).over(
        section_window
    )
    (
        lines_df.withColumns({"file_name": escaped_name, "section": section})
        .withColumn(
            "marked",
            F.when(has_leading_bom, F.col("line_no").cast("string")).otherwise("no"),
        )
        .sortWithinPartitions("file_name", "section", "marked", "line_no")
        .select("file_name", "section", "marked", "line_text")
        .write.partitionBy("file_name", "section", "marked")
        .text(folder)
    )


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under a folder, with the ``path`` and ``size_bytes`` of their physical file.

    A plain file is named by its path relative to the folder. An empty one yields a single row with
    a null ``line_text``. Long files are read in splits, and a task cannot know how many lines
    precede its split. A file's lines are therefore ordered by ``piece`` and then ``line_no``, and
    these values are only valid within a single scan.
    """
    storage.require_source_exists(spark, folder)
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )
    empty_paths = storage.find_empty_files(
        spark, folder, lambda name: not name.startswith(_FILE_PARTITION_PREFIX)
    )
    empty_files_df = create_literal_df(
        spark, ((path, 0) for path in empty_paths), "path string, size_bytes bigint"
    )

    path = F.col("path")
    needs_bom = path.contains("/marked=") & ~path.contains("/marked=no/")
    section = F.when(
        path.contains("/section="),
        _extract_partition_value("section=").try_cast("bigint"),
    )
    start = F.when(
        needs_bom, _extract_partition_value("marked=").try_cast("bigint")
    ).otherwise(F.col("start"))
    text = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "value")).otherwise(
        F.col("value")
    )
    return lines_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        _extract_file_name(storage.uri_path(spark, folder)).alias("file_name"),
        make_struct(section=section, later=~needs_bom, start=start).alias("piece"),
        "line_no",
        text.alias("line_text"),
        "path",
        "size_bytes",
    )


def _extract_partition_value(prefix: str) -> Column:
    """Extract the partition value from the last folder in ``path`` that starts with ``prefix``."""
    return F.substring_index(F.substring_index("path", f"/{prefix}", -1), "/", 1)


def _extract_file_name(root: str) -> Column:
    def decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = F.col("path")
    partition_value = _extract_partition_value(_FILE_PARTITION_PREFIX)
    relative_path = F.when(
        path.contains(f"{root}/"), F.substring_index(path, f"{root}/", -1)
    )
    plain_file_name = F.coalesce(relative_path, F.substring_index(path, "/", -1))
    # Partition values are escaped three times: by write_lines, as a folder name, and in the URI.
    return (
        F.when(~path.contains(f"/{_FILE_PARTITION_PREFIX}"), decode(plain_file_name))
        .when(partition_value.contains("%"), decode(decode(decode(partition_value))))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition_value)
    )


def line_position(lines_df: DataFrame) -> Column:
    """Return the sort key for lines within a file, for both stored line tables and scans."""
    return F.struct(
        *(name for name in ("piece", "line_no") if name in lines_df.columns)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: RecordSchema, separator: str = "\t"
) -> DataFrame:
    """Read typed rows from delimited files without headers or quoting.

    Fields are matched by position, and missing or unparsable values become null. Extra fields and
    blank lines are ignored.
    """
    storage.require_source_exists(spark, path)
    line = F.col("value")
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(~is_blank(line))
    fields = [
        _parse_field(
            F.split_part(line, F.lit(separator), F.lit(position)), field
        ).alias(field.name)
        for position, field in enumerate(schema, start=1)
    ]
    return lines_df.select(*fields)


def _parse_field(text: Column, field: Field) -> Column:
    if field.is_text:
        return F.nullif(text, F.lit(""))
    if field.dtype == "double":
        return parse_number(text, field.dtype, SCIENTIFIC)
    return parse_whole_number(text, field.dtype)


def write_delimited(df: DataFrame, folder: str, separator: str = "\t") -> None:
    """Write headerless delimited files to a new folder, failing if it already exists."""
    storage.require_path_absent(df.sparkSession, folder)
    df.write.csv(folder, sep=separator, mode="errorifexists")
