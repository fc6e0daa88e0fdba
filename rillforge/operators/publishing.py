"""Load a source in file order and publish its rows to a topic."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import SchemaMismatch
from rillforge.operators.messages import encode_payload
from rillforge.operators.ordering import number_by_key, number_rows
from rillforge.schema import RecordSchema
from rillforge.sources import storage
from rillforge.sources.csv_files import is_csv, read_csv
from rillforge.sources.topics import append_messages


def load_source(
    spark: SparkSession, source: str, schema: RecordSchema, order_key: str | None = None
) -> DataFrame:
    """Load typed rows from a catalog table, or a Parquet or CSV (with header) file or directory.

    ``order_key`` names a unique integer column that defines the file order. Catalog tables and
    Parquet sources must already contain it; for CSV it is generated from the row positions.
    """
    required_cols = [order_key, *schema.names] if order_key else [*schema.names]
    if _is_table(spark, source):
        df = spark.table(source)
    else:
        storage.require_source_exists(spark, source)
        if is_csv(spark, source):
            df = read_csv(spark, source, schema)
            if order_key:
                df = number_rows(df, ["file_path", "file_position"], order_key)
        else:
            df = spark.read.parquet(source)
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise SchemaMismatch(f"The source {source} lacks the columns {missing_cols}")
    return df.select(*required_cols)


def _is_table(spark: SparkSession, source: str) -> bool:
    try:
        return "/" not in source and spark.catalog.tableExists(source)
    except ParseException:
        return False


def publish_rows(
    df: DataFrame,
    schema: RecordSchema,
    topic: str,
    order_key: str | None = None,
    delivery_id: str | None = None,
) -> None:
    """Append one JSON message per row to a topic, naming the write ``delivery_id`` if given.

    With ``order_key``, messages go to a single partition with consecutive offsets in key order.
    Without it there is no shuffle, and each task writes its own partition.
    """
    if order_key:
        numbered = number_by_key(df, [order_key], "msg_offset", start=0)
        messages = numbered.withColumn("partition_id", F.lit(0))
    else:
        # The lower 33 bits of this ID are the row index within the partition.
        offset = F.monotonically_increasing_id() % 2**33
        messages = df.withColumns(
            {"partition_id": F.spark_partition_id(), "msg_offset": offset}
        )
    append_messages(
        messages.withColumn("payload", encode_payload(schema)), topic, delivery_id
    )
