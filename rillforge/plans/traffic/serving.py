"""Batch and streaming scoring with the saved traffic models, and the end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import NotEnoughRows
from rillforge.ml.scoring import SCORE_REQUESTS, route_requests
from rillforge.ml.store import ModelStore
from rillforge.operators.messages import decode_messages
from rillforge.plans.common import with_ingest_totals
from rillforge.plans.traffic import ingest
from rillforge.plans.traffic.models import (
    DENSITY,
    DENSITY_ENDPOINT,
    ENDPOINTS,
    FORESTS,
    MIN_ROWS,
)
from rillforge.plans.traffic.schema import BATCH_SIZE, OBSERVATION
from rillforge.plans.traffic.training import train_forests
from rillforge.sources import storage
from rillforge.sources.tables import read_parquet
from rillforge.sources.topics import POSITION_COLUMNS, subscribe
from rillforge.streaming.sinks import append_rows


def answer(spark: SparkSession, requests_path: str, model_folder: str) -> DataFrame:
    """Score a table of traffic requests with the latest saved models."""
    models = ModelStore(spark, model_folder).load_latest(FORESTS)
    requests = read_parquet(spark, requests_path, SCORE_REQUESTS.ddl)
    return route_requests(requests, ENDPOINTS, models)


def watch_density(
    spark: SparkSession, topic: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Append the predicted and reported density of each new message to the output table.

    A message is only ``scored`` if all of its numeric features can be parsed, because imputing 0
    would show up as model error.
    """
    model = ModelStore(spark, model_folder).load_model(DENSITY)
    predictions = model.predict(
        decode_messages(subscribe(spark, topic), OBSERVATION)
    ).select(
        *POSITION_COLUMNS,
        F.isnotnull("prediction").alias("scored"),
        DENSITY.label,
        DENSITY_ENDPOINT.shortened(F.col("prediction")).alias(
            DENSITY_ENDPOINT.answer_column
        ),
    )
    return append_rows(predictions, output_folder)


def run_flow(
    spark: SparkSession,
    topic: str,
    requests_path: str,
    folder: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Ingest the traffic topic into batch files, train the three models and score the requests."""
    # Use a fixed header so that an incomplete first record cannot drop a training column.
    consumer = ingest.create_consumer(
        spark, storage.join(folder, "ingest"), batch_size, fixed_header=True
    )
    consumer.run(subscribe(spark, topic))
    totals = consumer.totals()
    if totals.records < MIN_ROWS:
        raise NotEnoughRows(
            f"Training needs {MIN_ROWS} records, and {totals.records} have arrived"
        )

    model_folder = storage.join(folder, "models")
    train_forests(spark, consumer.batch_folder, model_folder)
    return with_ingest_totals(answer(spark, requests_path, model_folder), totals)
