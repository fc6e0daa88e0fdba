"""End-to-end health pipeline, from source file ingestion to request scoring."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import UnderdeterminedFit
from rillforge.ml.scoring import SCORE_REQUESTS, parse_requests
from rillforge.ml.store import ModelStore
from rillforge.operators.publishing import load_source, publish_rows
from rillforge.plans.health.jobs import DATABASE
from rillforge.plans.health.lakehouse import Lakehouse
from rillforge.plans.health.models import MORTALITY, MORTALITY_ENDPOINT, train_mortality
from rillforge.plans.health.schema import COUNTRIES, FACTORS, REPORT
from rillforge.sources import storage
from rillforge.sources.tables import read_parquet
from rillforge.sources.topics import has_delivery, subscribe

log = logging.getLogger(__name__)

_ENDPOINT_WITH_COUNTRY = replace(
    MORTALITY_ENDPOINT, fields=REPORT.only("country", *FACTORS)
)


def run_flow(
    spark: SparkSession,
    source: str,
    countries_path: str,
    requests_path: str,
    lake_folder: str,
    database: str = DATABASE,
) -> DataFrame:
    """Ingest reports, train the mortality model, and return scored requests with country history.

    Publishing is idempotent per source path, so an interrupted job is safe to rerun. To add a new
    delivery, run the job with its path. If the fit is underdetermined, predictions are null but
    requests are still joined to their country's history.
    """
    requests = read_parquet(spark, requests_path, SCORE_REQUESTS.ddl)
    lake = Lakehouse(
        spark, lake_folder, read_parquet(spark, countries_path, COUNTRIES.ddl)
    )
    topic = storage.join(lake_folder, "topic")
    delivery_id = hashlib.sha256(
        storage.qualify_path(spark, source).encode()
    ).hexdigest()
    if not has_delivery(spark, topic, delivery_id):
        reports = load_source(spark, source, REPORT, "row_no")
        publish_rows(reports, REPORT, topic, "row_no", delivery_id)
    gold = lake.add_gold(database, "gold_country_history", ["country"])
    lake.drain(subscribe(spark, topic))

    silver = lake.silver.reports.read()
    store = ModelStore(spark, storage.join(lake_folder, "models"))
    scored = _predict_mortality(
        parse_requests(requests, [_ENDPOINT_WITH_COUNTRY]), silver, store
    )
    return (
        scored.withColumn("country", F.when(F.col("valid"), F.trim("country")))
        .join(gold.read(), "country", "left")
        .select(
            "request_id",
            F.lit(lake.bronze.messages.read().count())
            .cast("bigint")
            .alias("bronze_rows"),
            F.lit(silver.count()).cast("bigint").alias("silver_rows"),
            "valid",
            F.col("prediction").alias(MORTALITY_ENDPOINT.answer_column),
            "country",
            "avg_mortality_rate",
            "total_dalys",
        )
    )


def _predict_mortality(
    requests: DataFrame, silver: DataFrame, store: ModelStore
) -> DataFrame:
    try:
        train_mortality(silver, store)
    except UnderdeterminedFit as error:
        log.warning("%s, so no request gets a prediction", error)
        return requests.withColumn("prediction", F.lit(None).cast("double"))
    return store.load_model(MORTALITY).predict(requests)
