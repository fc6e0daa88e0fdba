"""Publish device readings to a topic and ingest them from the topic into batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.operators.batch_files import BatchFiles
from rillforge.operators.publishing import load_source, publish_rows
from rillforge.plans.devices.schema import BATCH_FORMAT, BATCH_SIZE, DEVICE
from rillforge.sources import storage
from rillforge.sources.topics import subscribe
from rillforge.streaming.consumer import BatchConsumer


def publish(spark: SparkSession, source: str, topic: str) -> None:
    """Publish each reading in a table or CSV file to a topic as a JSON message, in file order."""
    publish_rows(load_source(spark, source, DEVICE, "row_no"), DEVICE, topic, "row_no")


def create_consumer(
    spark: SparkSession,
    folder: str,
    batch_size: int = BATCH_SIZE,
    fixed_header: bool = False,
) -> BatchConsumer:
    """Create a device consumer that stores its checkpoint and outputs in ``folder``."""
    header = DEVICE.source_names if fixed_header else None
    return BatchConsumer(spark, folder, DEVICE, BATCH_FORMAT.prefix, batch_size, header)


def consume(
    spark: SparkSession, topic: str, output_folder: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write new device topic records to numbered CSV batches and return the audit table."""
    consumer = create_consumer(spark, output_folder, batch_size)
    consumer.run(subscribe(spark, topic))
    return consumer.audit()


def read_aligned(
    spark: SparkSession, batch_folder: str, skipped_folder: str, strict: bool = False
) -> DataFrame:
    """Read a folder of batch files into one typed DataFrame, aligning columns by name.

    Skipped files are recorded with a reason in ``skipped_folder``, which must not exist yet. With
    ``strict``, a batch with mismatched columns fails the job instead.
    """
    storage.require_path_absent(spark, skipped_folder)
    batch_files = BatchFiles.in_folder(spark, batch_folder, BATCH_FORMAT)
    aligned_df = batch_files.rows(strict)
    batch_files.skipped().write.parquet(skipped_folder)
    return aligned_df
