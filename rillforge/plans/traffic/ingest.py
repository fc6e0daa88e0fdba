"""Publish traffic observations to a topic and ingest a topic or table into batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.operators.batching import assign_batches
from rillforge.operators.publishing import load_source, publish_rows
from rillforge.plans.traffic.schema import (
    BATCH_PREFIX,
    BATCH_SIZE,
    NUMBERED_OBSERVATION,
    OBSERVATION,
)
from rillforge.sources import storage
from rillforge.sources.csv_files import format_source_fields, write_batches
from rillforge.sources.scratch import materialize
from rillforge.sources.topics import subscribe
from rillforge.streaming.consumer import BatchConsumer


def publish(spark: SparkSession, source: str, topic: str) -> None:
    """Publish each row of a table or CSV file to a topic as a JSON object, in source order."""
    publish_rows(
        load_source(spark, source, OBSERVATION, "row_no"), OBSERVATION, topic, "row_no"
    )


def create_consumer(
    spark: SparkSession,
    output_folder: str,
    batch_size: int = BATCH_SIZE,
    fixed_header: bool = False,
) -> BatchConsumer:
    """Create a traffic consumer that stores its checkpoint and outputs in ``output_folder``."""
    header = OBSERVATION.source_names if fixed_header else None
    return BatchConsumer(
        spark, output_folder, OBSERVATION, BATCH_PREFIX, batch_size, header
    )


def consume(
    spark: SparkSession, topic: str, output_folder: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Ingest new records from the topic into numbered CSV batches and return the audit report."""
    consumer = create_consumer(spark, output_folder, batch_size)
    consumer.run(subscribe(spark, topic))
    return consumer.audit()


def backfill(
    spark: SparkSession,
    source: str,
    batch_folder: str,
    batch_size: int = BATCH_SIZE,
    keep_row_no: bool = False,
) -> DataFrame:
    """Split a table or CSV file into numbered CSV batches in source order, bypassing the topic.

    ``batch_folder`` must not exist. With ``keep_row_no``, the files include the source row number
    for downstream lineage. Returns each row's batch ID and position within the batch.
    """
    storage.require_path_absent(spark, batch_folder)
    df = load_source(spark, source, OBSERVATION, "row_no")
    df = materialize(assign_batches(df, ["row_no"], batch_size))
    fields = format_source_fields(NUMBERED_OBSERVATION if keep_row_no else OBSERVATION)
    write_batches(df, batch_folder, BATCH_PREFIX, 1, fields)
    return df.select("row_no", "batch_id", "place")
