"""Readers and writers for topics of keyless messages.

A topic is either ``kafka://<servers>/<topic>``, which requires Spark's Kafka connector on the
classpath, or the path of a message folder: Parquet files with the schema :data:`MESSAGE_TABLE_DDL`,
where ``partition_id`` is optional.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.sources import storage
from rillforge.sources.tables import Table, read_parquet, stream_parquet

MESSAGE_TABLE_DDL = (
    "partition_id int, msg_offset bigint, sent_at timestamp_ntz, payload string"
)
POSITION_COLUMNS = ("partition_id", "msg_offset")

_KAFKA_SCHEME = "kafka://"
_KAFKA_MESSAGES_PER_INCREMENT = 2_000_000_000


@dataclass(frozen=True)
class TopicTable(Table):
    """A file-backed topic stored alongside the other tables in a data folder."""

    ddl: str = MESSAGE_TABLE_DDL

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_topic(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return subscribe(spark, self.path(data_dir))


def is_kafka(topic: str) -> bool:
    """Return whether the topic is a Kafka URI rather than a folder path."""
    return topic.startswith(_KAFKA_SCHEME)


def kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Build Kafka options. ``topic_option`` is ``subscribe`` for reads and ``topic`` for writes."""
    servers, _, topic_name = topic.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<servers>/<topic>, not {topic}")
    return {"kafka.bootstrap.servers": servers, topic_option: topic_name}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return kafka_df.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Each record has a ``source_position`` header containing ``<partition>:<offset>``.
    """
    position = F.concat_ws(":", *POSITION_COLUMNS).cast("binary")
    header = F.struct(F.lit("source_position").alias("key"), position.alias("value"))
    return messages_df.select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def _folder_options(spark: SparkSession, topic: str) -> dict[str, bool]:
    """Return read options that disable partition discovery if ``delivery=*`` folders exist.

    Treating those folders as partitions would hide any plain files next to them.
    """
    return {
        "recursiveFileLookup": storage.matches_any(
            spark, storage.join(topic, "delivery=*")
        )
    }


def _from_folder(df: DataFrame) -> DataFrame:
    partition_id = F.coalesce("partition_id", F.lit(0)).alias("partition_id")
    return df.select(partition_id, "msg_offset", "sent_at", "payload")


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if is_kafka(topic):
        return from_kafka(
            spark.read.load(format="kafka", **kafka_options(topic, "subscribe"))
        )
    return _from_folder(
        read_parquet(spark, topic, MESSAGE_TABLE_DDL, **_folder_options(spark, topic))
    )


def subscribe(
    spark: SparkSession, topic: str, increment_size: int | None = None
) -> DataFrame:
    """Stream the topic from its earliest message, in micro-batches of bounded size.

    ``increment_size`` limits the messages (Kafka) or files (folder) per micro-batch. File order is
    not guaranteed; see :class:`rillforge.streaming.ordered.OrderedFeed`.
    """
    if not is_kafka(topic):
        options = _folder_options(spark, topic)
        stream_df = stream_parquet(
            spark, topic, MESSAGE_TABLE_DDL, increment_size, **options
        )
        return _from_folder(stream_df)
    kafka_df = spark.readStream.load(
        format="kafka",
        startingOffsets="earliest",
        maxOffsetsPerTrigger=increment_size or _KAFKA_MESSAGES_PER_INCREMENT,
        **kafka_options(topic, "subscribe"),
    )
    return from_kafka(kafka_df)


def has_delivery(spark: SparkSession, topic: str, delivery_id: str) -> bool:
    """Return whether a message folder contains a delivery with this ID."""
    return storage.matches_any(spark, storage.join(topic, f"delivery=*-{delivery_id}"))


def append_messages(
    messages_df: DataFrame, topic: str, delivery_id: str | None = None
) -> None:
    """Append rows with ``partition_id``, zero-based ``msg_offset`` and ``payload`` to a topic.

    For a folder, offsets continue after the highest existing offset and the delivery is published
    atomically; concurrent writers are not supported. Kafka assigns its own offsets, so the source
    position is sent as a record header.
    """
    spark = messages_df.sparkSession
    if is_kafka(topic):
        to_kafka(messages_df).write.save(
            format="kafka", **kafka_options(topic, "topic")
        )
        return
    first_offset = _next_offset(spark, topic)
    output_df = messages_df.select(
        "partition_id",
        (F.col("msg_offset") + first_offset).alias("msg_offset"),
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("sent_at"),
        "payload",
    )
    folder = storage.join(
        topic, f"delivery={first_offset}-{delivery_id or uuid.uuid4().hex}"
    )
    storage.write_atomically(spark, folder, output_df.write.parquet)


def _next_offset(spark: SparkSession, topic: str) -> int:
    if not any(storage.list_child_names(spark, topic)):
        return 0
    max_offset = read_topic(spark, topic).agg(F.max("msg_offset")).first()[0]
    return 0 if max_offset is None else max_offset + 1
