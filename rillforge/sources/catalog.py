"""Catalog tables for SQL users. All tables are external, so the catalog never owns their files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillforge.errors import SchemaMismatch
from rillforge.schema import RecordSchema
from rillforge.sources import storage

# If nulls were written as empty fields, an all-null row would be a blank line, which readers skip.
NULL_FIELD = r"\N"


def generate_unique_name(prefix: str) -> str:
    """Generate a database or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _location_clause(spark: SparkSession, folder: str) -> str:
    escaped = (
        storage.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at ``folder`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {_location_clause(spark, folder)}",
        args={"name": name},
    )


def create_delimited_table(
    spark: SparkSession,
    name: str,
    schema: RecordSchema,
    folder: str,
    separator: str = "\t",
) -> None:
    """Create a typed table backed by headerless delimited files if it does not already exist."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name,
            path=storage.qualify_path(spark, folder),
            source="csv",
            schema=StructType.fromDDL(schema.ddl),
            sep=separator,
            nullValue=NULL_FIELD,
        )


def publish_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Create or update a table so that its location is a fully written Parquet folder.

    Replacing a table takes a single catalog update. The table stays available throughout, and
    running queries finish on the previous files.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, storage.qualify_path(spark, folder), "parquet", schema
        )
        return
    if spark.table(name).schema.simpleString() != schema.simpleString():
        raise SchemaMismatch(f"The table {name} exists with other columns")
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET {_location_clause(spark, folder)}",
        args={"name": name},
    )
    spark.catalog.refreshTable(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name through Spark SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})
