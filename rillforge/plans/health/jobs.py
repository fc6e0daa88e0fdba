"""Entry points for the health jobs. Inputs and outputs are passed as paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.ml.scoring import SCORE_REQUESTS, score_requests
from rillforge.ml.store import ModelStore
from rillforge.operators.publishing import load_source, publish_rows
from rillforge.plans.health import dashboard, models
from rillforge.plans.health.lakehouse import Lakehouse
from rillforge.plans.health.layers import Warehouse
from rillforge.plans.health.schema import COUNTRIES, REPORT
from rillforge.sources.tables import read_parquet
from rillforge.sources.topics import read_topic, subscribe
from rillforge.streaming.bronze import BronzeTables

DATABASE = "health"


def publish(spark: SparkSession, source: str, topic: str) -> None:
    """Publish each report in a table or CSV file to a topic as JSON. Order is not guaranteed."""
    publish_rows(load_source(spark, source, REPORT), REPORT, topic)


def land_bronze(spark: SparkSession, topic: str, bronze_folder: str) -> DataFrame:
    """Append new messages from the health topic to a Bronze table and return the table."""
    return BronzeTables(spark, bronze_folder).drain(subscribe(spark, topic))


def run_lakehouse(
    spark: SparkSession,
    topic: str,
    countries_path: str,
    lake_folder: str,
    database: str = DATABASE,
) -> DataFrame:
    """Load new messages into Bronze, Silver and Gold; return cumulative reconciliation counts."""
    lake = Lakehouse(
        spark, lake_folder, read_parquet(spark, countries_path, COUNTRIES.ddl)
    )
    lake.add_gold(database, "gold_live_burden", ["country", "disease"])
    lake.drain(subscribe(spark, topic))
    return lake.account()


def rebuild_warehouse(
    spark: SparkSession,
    bronze_path: str,
    countries_path: str,
    warehouse_folder: str,
    database: str = DATABASE,
) -> DataFrame:
    """Rebuild Silver and Gold from stored messages, publish them, and return Gold."""
    warehouse = Warehouse(spark, warehouse_folder, database)
    countries = read_parquet(spark, countries_path, COUNTRIES.ddl)
    warehouse.build_silver(read_topic(spark, bronze_path), countries)
    return warehouse.build_gold()


def answer_sql(
    spark: SparkSession,
    warehouse_folder: str,
    query: str = dashboard.BURDEN_MAP,
    database: str = DATABASE,
) -> DataFrame:
    """Run a SQL query against ``silver`` and ``gold_burden``. Defaults to the burden map query."""
    return dashboard.run_sql(Warehouse(spark, warehouse_folder, database), query)


def train_mortality(
    spark: SparkSession,
    warehouse_folder: str,
    model_folder: str,
    database: str = DATABASE,
) -> DataFrame:
    """Fit and save the mortality model on the stored Silver table, and return its coefficients."""
    silver = Warehouse(spark, warehouse_folder, database).table("silver")
    return models.train_mortality(silver, ModelStore(spark, model_folder))


def answer(spark: SparkSession, requests_path: str, model_folder: str) -> DataFrame:
    """Score a table of mortality requests with the saved model."""
    model = ModelStore(spark, model_folder).load_model(models.MORTALITY)
    requests = read_parquet(spark, requests_path, SCORE_REQUESTS.ddl)
    return score_requests(requests, models.MORTALITY_ENDPOINT, model)
