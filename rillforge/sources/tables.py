"""Batch and streaming Parquet readers with explicit schemas, and small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillforge.sources import storage

BYTES_PER_INCREMENT = 500 * 2**30


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as a file or folder named ``<name>.parquet``."""

    name: str
    ddl: str

    def path(self, data_dir: str) -> str:
        return storage.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet(spark, self.path(data_dir), self.ddl)


def read_parquet(
    spark: SparkSession, path: str, ddl: str, **options: object
) -> DataFrame:
    """Read the columns declared in ``ddl`` from a Parquet file or folder."""
    storage.require_source_exists(spark, path)
    return spark.read.options(**options).schema(ddl).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    ddl: str,
    max_files_per_trigger: int | None = None,
    **options: object,
) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream.

    A backlog is processed in micro-batches limited by size or file count, so that a restart
    reprocesses little data.
    """
    storage.require_source_exists(spark, path)
    # By default Spark ignores new files with a timestamp over a week older than the newest file.
    reader = spark.readStream.options(maxFileAge="36500d", **options).schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_INCREMENT)
    if storage.is_file(spark, path):
        # The file source only accepts folders and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid running Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
