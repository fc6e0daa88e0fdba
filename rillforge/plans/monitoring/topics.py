"""Audits of message topics. Each function takes messages with a ``topic`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.operators.messages import flag_records, reject_reason
from rillforge.sources.scratch import write_and_read
from rillforge.streaming.sinks import maintain_aggregate


def collect_rejects(messages: DataFrame, folder: str) -> DataFrame:
    """Write messages that are not JSON objects to a new dead-letter table for repair and replay."""
    rejects = flag_records(messages).filter("NOT is_record")
    columns = ["topic", "msg_offset", reject_reason().alias("reason"), "payload"]
    return write_and_read(rejects.select(*columns), folder)


def track_daily_counts(message_stream: DataFrame, folder: str) -> DataFrame:
    """Maintain a table of seen, accepted and rejected message counts per topic and send date."""
    daily_counts = (
        flag_records(message_stream)
        .groupBy("topic", F.to_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("seen"),
            F.count_if("is_record").alias("accepted"),
            F.count_if(~F.col("is_record")).alias("rejected"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    return maintain_aggregate(daily_counts, ["topic", "sent_date"], folder)
