"""Score device requests with saved models and run the end-to-end device pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.errors import NotEnoughRows
from rillforge.ml.models import fit_models
from rillforge.ml.scoring import RESPONSE_SCHEMA, SCORE_REQUESTS, route_requests
from rillforge.ml.segments import attach_descriptions, align_with_previous_segments
from rillforge.ml.store import ModelStore
from rillforge.plans.common import with_ingest_totals
from rillforge.plans.devices import ingest
from rillforge.plans.devices.models import ENDPOINTS, MIN_ROWS, MODEL_SET, SEGMENTS
from rillforge.plans.devices.schema import BATCH_FORMAT, BATCH_SIZE
from rillforge.sources import storage
from rillforge.sources.csv_files import read_batches
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import read_parquet, stream_parquet
from rillforge.sources.topics import subscribe
from rillforge.streaming.sinks import for_each_increment
from rillforge.streaming.tables import IncrementTable


def answer(spark: SparkSession, requests_path: str, model_folder: str) -> DataFrame:
    """Score a table of device requests with the latest complete model set."""
    models = ModelStore(spark, model_folder).load_latest(MODEL_SET)
    return route_requests(
        read_parquet(spark, requests_path, SCORE_REQUESTS.ddl), ENDPOINTS, models
    )


def answer_stream(
    spark: SparkSession, requests_path: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Append one response per new device request to the output table and return the table.

    Each micro-batch is scored with the latest model set that is complete when it starts. Responses
    record their ``model_version`` and are never updated after retraining.
    """
    store = ModelStore(spark, model_folder)
    response_table = IncrementTable(spark, output_folder, RESPONSE_SCHEMA)
    models = store.load_latest(MODEL_SET)

    def score_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal models
        if store.next_version() > models.version + 1:
            models = store.load_latest(MODEL_SET)
        response_table.write(batch_id, route_requests(batch_df, ENDPOINTS, models))

    requests_df = stream_parquet(spark, requests_path, SCORE_REQUESTS.ddl)
    for_each_increment(requests_df, output_folder, score_micro_batch)
    return response_table.read()


def run_flow(
    spark: SparkSession,
    topic: str,
    requests_path: str,
    folder: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Ingest the device topic into batches, train a new model set on them and score the requests.

    Segment IDs and descriptions are preserved from the previous model set.
    """
    # Use a fixed header so an atypical first record cannot drop a column the models need.
    consumer = ingest.create_consumer(
        spark, storage.join(folder, "ingest"), batch_size, fixed_header=True
    )
    consumer.run(subscribe(spark, topic))
    totals = consumer.totals()
    if totals.records < MIN_ROWS:
        raise NotEnoughRows(
            f"Training needs {MIN_ROWS} records, and {totals.records} have arrived"
        )

    batch_df = read_batches(
        spark, consumer.batch_folder, BATCH_FORMAT.prefix, BATCH_FORMAT.schema
    )
    train_df = materialize(batch_df.drop("file_name"))
    efficiency_model, malfunction_model, segment_model = fit_models(train_df, MODEL_SET)
    store = ModelStore(spark, storage.join(folder, "models"))
    if (version := store.next_version()) == 1:
        segment_model = attach_descriptions(segment_model)
    else:
        segment_model = align_with_previous_segments(
            segment_model, store.load_model(SEGMENTS), train_df
        )
    store.save(version, [efficiency_model, malfunction_model, segment_model])
    return with_ingest_totals(answer(spark, requests_path, store.folder), totals)
