"""Bronze layer: store raw messages from an at-least-once topic exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.sources import storage
from rillforge.sources.scratch import materialize
from rillforge.sources.topics import MESSAGE_TABLE_DDL, POSITION_COLUMNS
from rillforge.streaming.sinks import for_each_increment
from rillforge.streaming.tables import IncrementTable

_DELIVERIES_DDL = "partition_id int, stored_in bigint, delivered bigint, first_offset bigint, last_offset bigint"


class BronzeTables:
    """A topic's deduplicated ``messages`` and its ``deliveries`` counts per increment and partition.

    Each delivery row also records the first and last offset stored by its increment.
    Redeliveries are detected by a lookup against the table itself. Streaming deduplication would
    either keep every position in state indefinitely or miss redeliveries past the watermark.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self.messages = IncrementTable(
            spark, storage.join(folder, "messages"), MESSAGE_TABLE_DDL
        )
        self.deliveries = IncrementTable(
            spark, storage.join(folder, "deliveries"), _DELIVERIES_DDL
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Ingest all available messages and return the full messages table."""
        for_each_increment(stream_df, self._folder, self.land)
        return self.messages.read()

    def land(self, delivered_df: DataFrame, increment: int) -> None:
        """Deduplicate an increment and write the messages not stored by an earlier one."""
        new_df = delivered_df.distinct()
        if prior_increments := self.messages.increments(before=increment):
            new_df = new_df.join(
                self.stored_among(delivered_df, prior_increments),
                [*POSITION_COLUMNS],
                "left_anti",
            )
        self.messages.write(increment, new_df.sortWithinPartitions(*POSITION_COLUMNS))

        stored_df = self.messages.read([increment]).select(*POSITION_COLUMNS)
        combined_df = delivered_df.select("partition_id").unionByName(
            stored_df, allowMissingColumns=True
        )
        delivery_stats_df = combined_df.groupBy("partition_id").agg(
            F.lit(increment).alias("stored_in"),
            F.count_if(F.isnull("msg_offset")).alias("delivered"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.deliveries.write(increment, delivery_stats_df)

    def stored_among(self, delivered_df: DataFrame, increments: list[int]) -> DataFrame:
        """Return the delivered positions that are already stored in the given increments.

        An increment is scanned only if a delivered offset falls within its stored offset range for
        that partition. There are usually few such offsets, which avoids a large shuffle.
        """
        delivery_stats_df = self.deliveries.read(increments)
        max_offsets_df = delivery_stats_df.groupBy("partition_id").agg(
            F.max("last_offset").alias("highest")
        )
        positions_df = delivered_df.select(*POSITION_COLUMNS).join(
            max_offsets_df, "partition_id"
        )
        candidates_df = materialize(
            positions_df.filter("msg_offset <= highest").drop("highest").distinct()
        )
        # Collects at most one row per increment.
        scan_ranges = (
            candidates_df.join(delivery_stats_df, "partition_id")
            .filter("msg_offset BETWEEN first_offset AND last_offset")
            .groupBy("stored_in")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        scans = [
            self.messages.read([increment]).filter(
                F.col("msg_offset").between(min_offset, max_offset)
            )
            for increment, min_offset, max_offset in scan_ranges
        ]
        stored_df = reduce(DataFrame.unionByName, scans, self.messages.read([]))
        return stored_df.select(*POSITION_COLUMNS).join(
            candidates_df, [*POSITION_COLUMNS], "left_semi"
        )
