"""Streaming sinks that write to persistent tables.

Each function processes the data available when it is called, then returns. The checkpoint is stored
under the output folder, so the next call resumes from it after either a clean exit or a crash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rillforge.sources import storage
from rillforge.streaming.tables import KeyedTable


def _run_to_completion(writer: DataStreamWriter, folder: str) -> None:
    checkpoint_path = storage.join(folder, "_checkpoint")
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_increment(
    stream_df: DataFrame,
    folder: str,
    process_increment: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch and its ID to ``process_increment``, which must be idempotent."""
    _run_to_completion(stream_df.writeStream.foreachBatch(process_increment), folder)


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append every row exactly once to a Parquet table and return that table."""
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", folder), folder
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(folder)


def maintain_aggregate(
    aggregate_df: DataFrame, key_columns: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return its current rows.

    There is no watermark, so late rows are always included. Each increment writes only changed groups.
    """
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in aggregate_df.dtypes)
    table = KeyedTable(aggregate_df.sparkSession, folder, ddl, key_columns)
    writer = aggregate_df.writeStream.outputMode("update")
    _run_to_completion(
        writer.foreachBatch(lambda df, increment: table.upsert(increment, df)), folder
    )
    return table.read()
