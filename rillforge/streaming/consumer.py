"""Consume a topic into numbered, fixed-size CSV batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.functions.csv_lines import format_field
from rillforge.operators.batching import assign_batches
from rillforge.operators.messages import (
    decode_messages,
    first_record_keys,
    reject_reason,
)
from rillforge.schema import Field, RecordSchema
from rillforge.session import cached, spread
from rillforge.sources import storage
from rillforge.sources.csv_files import format_source_fields, write_batches
from rillforge.sources.topics import MESSAGE_TABLE_DDL, POSITION_COLUMNS
from rillforge.streaming.ordered import MESSAGES_PER_STEP, OrderedFeed
from rillforge.streaming.tables import IncrementFolder, IncrementTable

_AUDIT_DDL = (
    "run_no int, batch_id bigint, header array<string>, seen bigint, saved bigint, "
    "first_offset bigint, last_offset bigint"
)


@dataclass(frozen=True)
class _RunProgress:
    """Checkpointed run state. The open batch has no records before increment ``open_since``."""

    run_no: int
    open_since: int
    records: int = 0
    header: list[str] | None = None


class IngestTotals(NamedTuple):
    """Total records and batches ingested across all of a consumer's runs."""

    records: int
    batches: int


class BatchConsumer:
    """Writes a topic's records to ``<prefix>_<run>_<batch>.csv`` under :attr:`batch_folder`.

    A *run* consumes all new messages in offset order, writes each batch once it is full, and
    flushes the final partial batch. An interrupted run resumes on the next call and produces the
    same files as an uninterrupted one, provided ``batch_size`` is unchanged. Once a run completes,
    the next run starts again from batch 1.

    The CSV columns come from ``header`` if given, otherwise from the keys of the run's first record.
    Messages that are not JSON objects go to :attr:`rejects`, and those that arrive after a higher
    offset has been ingested go to :attr:`late`. Progress is committed every ``step_size`` messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: RecordSchema,
        prefix: str,
        batch_size: int,
        header: Sequence[str] | None = None,
        step_size: int = MESSAGES_PER_STEP,
    ) -> None:
        self._feed = OrderedFeed(spark, folder, step_size)
        self._schema = schema
        self._prefix = prefix
        self._size = batch_size
        self._header = None if header is None else [*header]
        journal_ddl = (
            "partition_id int, msg_offset bigint, is_record boolean, run_no int, batch_id bigint, "
            f"place bigint, {schema.ddl}, other_fields array<string>"
        )
        # The journal tracks each message's batch position and buffers records until the batch is full.
        self._journal = IncrementTable(
            spark, storage.join(folder, "journal"), journal_ddl
        )
        self._audit = IncrementTable(spark, storage.join(folder, "audit"), _AUDIT_DDL)
        self._progress = IncrementFolder(spark, storage.join(folder, "progress"))
        self._batches = IncrementFolder(spark, storage.join(folder, "batches"))
        self.batch_folder = self._batches.folder
        self.late = self._feed.late
        self.rejects = IncrementTable(
            spark,
            storage.join(folder, "rejects"),
            f"{MESSAGE_TABLE_DDL}, reason string",
        )

    def run(self, stream_df: DataFrame) -> None:
        """Consume all available messages and flush the final batch to complete the run."""
        self._feed.drain(stream_df, self._consume)
        for last_increment in self._progress.increments()[-1:]:
            progress = self._read_progress(last_increment)
            open_batch_id = progress.records // self._size + 1
            self._write_batches(
                _final_batch_folder(last_increment),
                progress,
                range(open_batch_id, open_batch_id + 1),
            )

    def records(self) -> DataFrame:
        """Return all accepted records with their position, run and batch, typed as in the files."""
        columns = [
            *POSITION_COLUMNS,
            "run_no",
            "batch_id",
            "place",
            *self._schema.names,
        ]
        return self._journal.read().filter("is_record").select(*columns)

    def audit(self) -> DataFrame:
        """Return the header, messages ``seen``, records ``saved`` and offset range per run and batch."""
        return (
            self._audit.read()
            .groupBy("run_no", "batch_id")
            .agg(
                F.max("header").alias("header"),
                F.sum("seen").alias("seen"),
                F.sum("saved").alias("saved"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )

    def totals(self) -> IngestTotals:
        """Return the record and batch counts across all runs."""
        record_count, batch_count = (
            self.audit().filter("saved > 0").agg(F.sum("saved"), F.count("*")).first()
        )
        return IngestTotals(record_count or 0, batch_count)

    def _consume(self, messages_df: DataFrame, increment: int) -> None:
        progress = self._progress_before(increment)
        if progress.header is None:
            header = first_record_keys(messages_df, self._feed.start_of(increment))
            progress = replace(progress, header=header)

        with cached(
            self._decode(spread(messages_df), progress.header or [])
        ) as decoded_df:
            self.rejects.write(increment, decoded_df.filter("NOT is_record"))
            batched_df = assign_batches(
                decoded_df,
                POSITION_COLUMNS,
                self._size,
                progress.records,
                counted=F.col("is_record"),
            )
            self._journal.write(
                increment, batched_df.withColumn("run_no", F.lit(progress.run_no))
            )

        self._audit.write(
            increment, _count_per_batch(self._journal.read([increment]), progress)
        )
        saved_count = self._audit.read([increment]).agg(F.sum("saved")).first()[0] or 0
        new_progress = replace(progress, records=progress.records + saved_count)

        full_batch_ids = range(
            progress.records // self._size + 1, new_progress.records // self._size + 1
        )
        if full_batch_ids:
            self._write_batches(increment, progress, full_batch_ids)
            new_progress = replace(new_progress, open_since=increment)
        self._progress.write_note(increment, asdict(new_progress))

    def _progress_before(self, increment: int) -> _RunProgress:
        if increment == 0:
            return _RunProgress(1, increment, header=self._header)
        previous = self._read_progress(increment - 1)
        if self._batches.has(_final_batch_folder(increment - 1)):
            return _RunProgress(previous.run_no + 1, increment, header=self._header)
        return previous

    def _read_progress(self, increment: int) -> _RunProgress:
        return _RunProgress(**self._progress.read_note(increment))

    def _other_keys(self, header: Sequence[str]) -> list[str]:
        return [key for key in header if key not in self._schema.source_names]

    def _decode(self, messages_df: DataFrame, header: Sequence[str]) -> DataFrame:
        """Decode messages to match the CSV output, nulling empty strings and fields not in the header."""
        extra_fields = [
            Field(f"_other_{index}", "string", key)
            for index, key in enumerate(self._other_keys(header))
        ]
        column_exprs = {
            "other_fields": F.array(*(field.name for field in extra_fields)).cast(
                "array<string>"
            ),
            "reason": reject_reason(),
            "payload": F.when(~F.col("is_record"), F.col("payload")),
        }
        for field in self._schema:
            if field.source_name not in header:
                column_exprs[field.name] = F.lit(None).cast(field.dtype)
            elif field.is_text:
                column_exprs[field.name] = F.nullif(F.col(field.name), F.lit(""))
        decoded_df = decode_messages(
            messages_df, RecordSchema(*self._schema, *extra_fields)
        )
        return decoded_df.withColumns(column_exprs).drop(
            *(field.name for field in extra_fields)
        )

    def _write_batches(
        self, increment: int | str, progress: _RunProgress, batch_ids: range
    ) -> None:
        header = progress.header or []
        formatted_fields = format_source_fields(self._schema)
        for index, key in enumerate(self._other_keys(header)):
            formatted_fields[key] = format_field(F.get("other_fields", index), "string")
        fields = {key: formatted_fields[key] for key in header}
        recent_increments = [
            n for n in self._journal.increments() if n >= progress.open_since
        ]
        batch_filter = F.col("is_record") & F.col("batch_id").between(
            batch_ids[0], batch_ids[-1]
        )
        records_df = self._journal.read(recent_increments).filter(batch_filter)
        self._batches.write_once(
            increment,
            lambda path: write_batches(
                records_df, path, self._prefix, progress.run_no, fields
            ),
        )


def _final_batch_folder(last_increment: int) -> str:
    """Return the folder ID of a run's final partial batch. Even if empty, it marks the run complete."""
    return f"{last_increment}-last"


def _count_per_batch(journal_df: DataFrame, progress: _RunProgress) -> DataFrame:
    record_offset = F.when(F.col("is_record"), F.col("msg_offset"))
    return journal_df.groupBy("run_no", "batch_id").agg(
        F.lit(progress.header).cast("array<string>").alias("header"),
        F.count("*").alias("seen"),
        F.count(record_offset).alias("saved"),
        F.min(record_offset).alias("first_offset"),
        F.max(record_offset).alias("last_offset"),
    )
