"""Process a topic in offset order, in bounded steps, regardless of micro-batch boundaries.

Files in a message folder have no ordering guarantee, so messages can only be ordered once the whole
backlog is known. The stream is therefore first staged as it arrives, in its own bounded increments.
The backlog is then split into (partition, offset) ranges, each processed and committed in turn.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillforge.operators.batching import assign_batches
from rillforge.sources import storage
from rillforge.sources.topics import MESSAGE_TABLE_DDL, POSITION_COLUMNS
from rillforge.streaming.sinks import for_each_increment
from rillforge.streaming.tables import IncrementFolder, IncrementTable

log = logging.getLogger(__name__)

MESSAGES_PER_STEP = 500_000_000

_SUMMARY = "_summary.json"


@dataclass(frozen=True)
class _IncrementSummary:
    """Message count and minimum position of a staged increment."""

    messages: int
    partition_id: int | None
    msg_offset: int | None

    @staticmethod
    def aggregates() -> list[Column]:
        min_position = F.min(F.struct(*POSITION_COLUMNS))
        return [
            F.count("*").alias("messages"),
            *(min_position[name].alias(name) for name in POSITION_COLUMNS),
        ]


@dataclass(frozen=True)
class _Backlog:
    """Plan for the staged increments before ``arrivals_end``, as steps numbered from ``first_step``.

    Each step lists the increments it reads and, unless it is the only step, its position bounds.
    """

    arrivals_end: int = 0
    first_step: int = 0
    steps: tuple = ()


class OrderedFeed:
    """Delivers a stream's messages to a job in partition and offset order.

    A message is late if its offset is at or below the highest one that an earlier drain processed
    for its partition. Late messages are written to the :attr:`late` table and a warning is logged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, step_size: int = MESSAGES_PER_STEP
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._step_size = step_size
        arrivals_ddl = f"{MESSAGE_TABLE_DDL}, arrival bigint"
        max_offsets_ddl = "partition_id int, highest bigint"
        self._arrivals = IncrementTable(
            spark, storage.join(folder, "arrivals"), arrivals_ddl
        )
        self._placed_before = IncrementTable(
            spark, storage.join(folder, "highest"), max_offsets_ddl
        )
        self._backlogs = IncrementFolder(spark, storage.join(folder, "backlogs"))
        self._done = IncrementFolder(spark, storage.join(folder, "steps"))
        self.late = IncrementTable(
            spark, storage.join(folder, "late"), MESSAGE_TABLE_DDL
        )

    def drain(
        self, stream_df: DataFrame, process_step: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each new step's messages and ID to ``process_step``, which must be idempotent."""
        for_each_increment(stream_df, self._folder, self._store)
        backlog_id = max(self._backlogs.increments(), default=-1)
        backlog = (
            _Backlog(**self._backlogs.read_note(backlog_id))
            if backlog_id >= 0
            else _Backlog()
        )
        self._work_off(backlog_id, backlog, process_step)
        if arrival_ids := [
            n for n in self._arrivals.increments() if n >= backlog.arrivals_end
        ]:
            self._work_off(
                backlog_id + 1,
                self._plan(backlog_id + 1, backlog, arrival_ids),
                process_step,
            )

    def start_of(self, step_id: int) -> tuple[int, int] | None:
        """Return a lower bound on the positions in the step being processed, if there is one."""
        backlog = _Backlog(**self._backlogs.read_note(self._backlogs.increments()[-1]))
        arrival_ids, *bounds = backlog.steps[step_id - backlog.first_step]
        if bounds:
            return tuple(bounds[0])
        summaries = map(self._summary, arrival_ids)
        min_positions = [
            (summary.partition_id, summary.msg_offset)
            for summary in summaries
            if summary.messages
        ]
        return (
            None
            if any(None in position for position in min_positions)
            else min(min_positions, default=None)
        )

    def _store(self, messages_df: DataFrame, arrival_id: int) -> None:
        """Atomically write an increment and its summary, which is computed during the write."""

        def write_with_summary(path: str) -> None:
            # An Observation makes its session unserializable, which breaks MLlib. This DataFrame
            # belongs to the stream's cloned session, so the caller's session is not affected.
            observation = Observation()
            staged_df = messages_df.withColumn("arrival", F.lit(arrival_id)).to(
                self._arrivals.schema
            )
            staged_df.observe(
                observation, *_IncrementSummary.aggregates()
            ).write.parquet(path)
            storage.write_json(
                self._spark, storage.join(path, _SUMMARY), observation.get
            )

        self._arrivals.write_once(arrival_id, write_with_summary)

    def _summary(self, arrival_id: int) -> _IncrementSummary:
        """Read an increment's summary, falling back to a scan if the summary file is missing."""
        path = storage.join(self._arrivals.path(arrival_id), _SUMMARY)
        if storage.exists(self._spark, path):
            return _IncrementSummary(**storage.read_json(self._spark, path))
        return _IncrementSummary(
            *self._arrivals.read([arrival_id])
            .agg(*_IncrementSummary.aggregates())
            .first()
        )

    def _work_off(
        self,
        backlog_id: int,
        backlog: _Backlog,
        process_step: Callable[[DataFrame, int], None],
    ) -> None:
        for step_id, (arrival_ids, *bounds) in enumerate(
            backlog.steps, backlog.first_step
        ):
            if not self._done.has(step_id):
                messages_df = self._in_time(backlog_id, arrival_ids).drop("arrival")
                process_step(
                    (
                        messages_df.filter(_position_between(*bounds))
                        if bounds
                        else messages_df
                    ),
                    step_id,
                )
                self._done.write_note(step_id, bounds)

    def _plan(
        self, backlog_id: int, previous: _Backlog, arrival_ids: list[int]
    ) -> _Backlog:
        message_count = sum(
            self._summary(arrival_id).messages for arrival_id in arrival_ids
        )
        if backlog_id:
            message_count -= self._set_late_aside(backlog_id, previous, arrival_ids)
        positions_df = self._in_time(backlog_id, arrival_ids).select(
            *POSITION_COLUMNS, "arrival"
        )
        steps = [(arrival_ids,)]
        if message_count > self._step_size:
            position = F.struct(*POSITION_COLUMNS)
            ranges = assign_batches(
                positions_df, POSITION_COLUMNS, self._step_size
            ).groupBy("batch_id")
            ranges = ranges.agg(
                F.collect_set("arrival"), F.min(position), F.max(position)
            )
            steps = [row[1:] for row in sorted(ranges.collect())]
        backlog = _Backlog(
            arrival_ids[-1] + 1, previous.first_step + len(previous.steps), (*steps,)
        )
        self._backlogs.write_note(backlog_id, vars(backlog))
        return backlog

    def _set_late_aside(
        self, backlog_id: int, previous: _Backlog, arrival_ids: list[int]
    ) -> int:
        """Write late-arriving messages to :attr:`late` and return their count."""
        processed_df = self._arrivals.read(
            {arrival_id for ids, *_ in previous.steps for arrival_id in ids}
        )
        offsets_df = self._placed_before.latest(before=backlog_id).union(
            processed_df.select(*POSITION_COLUMNS)
        )
        max_offsets_df = offsets_df.groupBy("partition_id").agg(
            F.max("highest").alias("highest")
        )
        self._placed_before.write(backlog_id, max_offsets_df)
        self.late.write(
            backlog_id,
            self._with_highest(backlog_id, arrival_ids).filter("msg_offset <= highest"),
        )
        if late_count := self.late.read([backlog_id]).count():
            log.warning(
                "%d messages came after later ones; see %s",
                late_count,
                self.late.path(backlog_id),
            )
        return late_count

    def _with_highest(self, backlog_id: int, arrival_ids: list[int]) -> DataFrame:
        max_offsets_df = self._placed_before.read([backlog_id])
        return self._arrivals.read(arrival_ids).join(
            max_offsets_df, "partition_id", "left"
        )

    def _in_time(self, backlog_id: int, arrival_ids: list[int]) -> DataFrame:
        if not backlog_id:
            return self._arrivals.read(arrival_ids)
        messages_df = self._with_highest(backlog_id, arrival_ids)
        return messages_df.filter("highest IS NULL OR msg_offset > highest").drop(
            "highest"
        )


def _position_between(start: tuple[int, int], end: tuple[int, int]) -> Column:
    """Build an inclusive range filter from simple comparisons to allow Parquet predicate pushdown."""
    partition, offset = map(F.col, POSITION_COLUMNS)
    return (
        partition.between(start[0], end[0])
        & ((partition > start[0]) | (offset >= start[1]))
        & ((partition < end[0]) | (offset <= end[1]))
    )
