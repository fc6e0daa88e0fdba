"""Pipeline steps shared by jobs across domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.ml.models import fit_models
from rillforge.ml.scoring import SCORE_REQUESTS, Endpoint, score_requests
from rillforge.ml.specs import ModelSpec
from rillforge.ml.store import ModelStore
from rillforge.operators.messages import decode_messages
from rillforge.schema import RecordSchema
from rillforge.sources import storage
from rillforge.sources.csv_files import write_csv
from rillforge.sources.scratch import new_scratch_folder
from rillforge.sources.tables import Table
from rillforge.sources.text_files import write_lines
from rillforge.sources.topics import read_topic
from rillforge.streaming.consumer import IngestTotals

PIPELINE_RESPONSE_SCHEMA = (
    "request_id bigint, endpoint string, valid boolean, answer double, "
    "record_count bigint, batch_count bigint"
)


def stage_text_files(spark: SparkSession, data_dir: str, line_table: Table) -> str:
    """Write a table of lines as text files to a scratch directory and return its path."""
    staging_dir = new_scratch_folder(spark, line_table.name)
    write_lines(line_table.read(spark, data_dir), staging_dir)
    return staging_dir


def stage_csv(
    spark: SparkSession, data_dir: str, table: Table, schema: RecordSchema
) -> str:
    """Write a table as CSV, sorted by its first column, and return the scratch directory path."""
    df = table.read(spark, data_dir)
    staging_dir = storage.join(
        new_scratch_folder(spark, "delivery"), f"{table.name}.csv"
    )
    write_csv(df, staging_dir, schema, order_by=df.columns[0])
    return staging_dir


def read_topic_records(
    spark: SparkSession, topic: str, schema: RecordSchema
) -> DataFrame:
    """Read a topic and return each message's offset, payload and decoded fields."""
    decoded = decode_messages(read_topic(spark, topic), schema)
    return decoded.select("msg_offset", "payload", *schema.names)


def train_model_store(df: DataFrame, specs: Sequence[ModelSpec]) -> ModelStore:
    """Fit the models on ``df`` and return a scratch model store with them saved as version 1."""
    store = ModelStore(df.sparkSession, new_scratch_folder(df.sparkSession, "models"))
    store.save(1, fit_models(df, specs))
    return store


def train_and_score(
    spark: SparkSession, data_dir: str, training_table: Table, endpoint: Endpoint
) -> DataFrame:
    """Fit and save an endpoint's model, then reload it and score the endpoint's requests."""
    store = train_model_store(training_table.read(spark, data_dir), [endpoint.model])
    requests = SCORE_REQUESTS.read(spark, data_dir)
    return score_requests(requests, endpoint, store.load_model(endpoint.model))


def with_ingest_totals(responses: DataFrame, totals: IngestTotals) -> DataFrame:
    """Add the number of records and batches ingested to train the scoring models."""
    counts = {"record_count": totals.records, "batch_count": totals.batches}
    return responses.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in counts.items()}
    )
