"""Queries that run the health jobs on a data directory and write outputs to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import UnderdeterminedFit
from rillforge.ml.evaluation import holdout_predictions
from rillforge.ml.explanations import COEFFICIENT_SCHEMA
from rillforge.ml.models import fit_model
from rillforge.ml.scoring import SCORE_REQUESTS, parse_requests
from rillforge.ml.store import ModelStore
from rillforge.operators import profiling
from rillforge.plans.common import stage_csv, read_topic_records
from rillforge.plans.health import analytics, dashboard, flow, jobs, models
from rillforge.plans.health.lakehouse import Lakehouse
from rillforge.plans.health.layers import Warehouse
from rillforge.plans.health.schema import (
    COUNTRIES,
    HEALTH_MESSAGES,
    HEALTH_STATS,
    OUTCOMES,
    REPORT,
)
from rillforge.sources.catalog import generate_unique_name
from rillforge.sources.scratch import new_scratch_folder
from rillforge.sources.tables import create_literal_df


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the disease reports to a topic and return the resulting messages."""
    topic = new_scratch_folder(spark, "health-topic")
    jobs.publish(spark, HEALTH_STATS.path(data_dir), topic)
    return read_topic_records(spark, topic, REPORT).drop("msg_offset")


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the health topic into Bronze and return the deduplicated raw messages."""
    return jobs.land_bronze(
        spark, HEALTH_MESSAGES.path(data_dir), new_scratch_folder(spark, "bronze")
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark,
        new_scratch_folder(spark, "warehouse"),
        generate_unique_name(jobs.DATABASE),
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from each report's latest valid message, typed and joined to country data."""
    bronze = HEALTH_MESSAGES.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return _create_warehouse(spark).build_silver(bronze, countries)


def gold_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the Gold table of burden by country and disease."""
    warehouse = _create_warehouse(spark)
    warehouse.build_silver(HEALTH_MESSAGES.read(spark, data_dir))
    return warehouse.build_gold()


def dashboard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard's burden map query against the published Silver and Gold tables."""
    warehouse = _create_warehouse(spark)
    warehouse.build_silver(
        HEALTH_MESSAGES.read(spark, data_dir), COUNTRIES.read(spark, data_dir)
    )
    warehouse.build_gold()
    return dashboard.run_sql(warehouse, dashboard.BURDEN_MAP)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed reports and their corrections into Silver and return the table."""
    lake = Lakehouse(spark, new_scratch_folder(spark, "lake"))
    lake.drain(HEALTH_MESSAGES.stream(spark, data_dir))
    columns = ["record_id", "country", "disease", *OUTCOMES, "sent_at", "version_count"]
    return lake.silver.reports.read().select(*columns)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the Gold table of burden by disease and year from the stream."""
    lake = Lakehouse(spark, new_scratch_folder(spark, "lake"))
    gold = lake.add_gold(
        generate_unique_name(jobs.DATABASE), "gold_yearly", ["disease", "report_year"]
    )
    lake.drain(HEALTH_MESSAGES.stream(spark, data_dir))
    return gold.read()


def lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze, Silver and Gold, and return reconciliation counts per topic partition."""
    topic = HEALTH_MESSAGES.path(data_dir)
    countries_path = COUNTRIES.path(data_dir)
    lake_folder = new_scratch_folder(spark, "lake")
    return jobs.run_lakehouse(
        spark, topic, countries_path, lake_folder, generate_unique_name(jobs.DATABASE)
    )


def first_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten values and cardinality of candidate categorical columns, if present."""
    candidate_cols = ["country", "disease", "disease_class", "summary"]
    return profiling.first_distinct(
        HEALTH_STATS.read(spark, data_dir), candidate_cols, "record_id"
    )


def income_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mortality and burden in lower- and higher-income countries by disease class."""
    stats = HEALTH_STATS.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return analytics.income_disparity(stats, countries)


def double_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare communicable and noncommunicable disease burden for each country."""
    stats = HEALTH_STATS.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return analytics.double_burden(stats, countries)


def top_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten diseases by DALYs for each country."""
    return analytics.top_diseases(HEALTH_STATS.read(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mortality and burden year over year by region and disease."""
    stats = HEALTH_STATS.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return analytics.yearly_trend(stats, countries)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's correlation with mortality and with burden, per disease."""
    return analytics.factor_correlations(HEALTH_STATS.read(spark, data_dir))


def factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of the four factors on mortality and on burden, per disease."""
    return analytics.factor_effects(HEALTH_STATS.read(spark, data_dir))


def train_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the mortality model on Silver and return coefficients (empty if underdetermined)."""
    silver = _create_warehouse(spark).build_silver(
        HEALTH_MESSAGES.read(spark, data_dir)
    )
    try:
        return models.train_mortality(
            silver, ModelStore(spark, new_scratch_folder(spark, "models"))
        )
    except UnderdeterminedFit:
        return create_literal_df(
            spark, [], f"{COEFFICIENT_SCHEMA}, train_rows bigint, rmse double"
        )


def score_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the mortality model and score requests. Predictions are null if underdetermined."""
    store = ModelStore(spark, new_scratch_folder(spark, "models"))
    reports = models.prepare_training_reports(
        HEALTH_STATS.read(spark, data_dir), models.MORTALITY
    )
    try:
        models.train_mortality(reports, store)
    except UnderdeterminedFit:
        null_prediction = (
            F.lit(None).cast("double").alias(models.MORTALITY_ENDPOINT.answer_column)
        )
        requests = parse_requests(
            SCORE_REQUESTS.read(spark, data_dir), models.ENDPOINTS
        )
        return requests.select("request_id", "valid", null_prediction)
    return jobs.answer(spark, SCORE_REQUESTS.path(data_dir), store.folder)


def mortality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted mortality for each country."""
    reports = models.prepare_training_reports(
        HEALTH_STATS.read(spark, data_dir), models.MORTALITY
    )
    return models.mortality_gap(reports, fit_model(reports, models.MORTALITY))


def fit_dalys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a DALYs random forest on 80% of the reports and return predictions with holdout RMSE."""
    reports = models.prepare_training_reports(
        HEALTH_STATS.read(spark, data_dir), models.DALYS
    )
    scored = holdout_predictions(reports, models.DALYS, ["record_id"])
    return scored.selectExpr(
        "record_id", "dalys", "split", "prediction AS predicted_dalys", "rmse"
    )


def gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's gap to high-income countries into per-factor contributions."""
    stats = HEALTH_STATS.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return analytics.gap_attribution(stats, countries)


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV and return mortality predictions with country history."""
    source = stage_csv(spark, data_dir, HEALTH_STATS, REPORT)
    countries_path = COUNTRIES.path(data_dir)
    requests_path = SCORE_REQUESTS.path(data_dir)
    lake_folder = new_scratch_folder(spark, "lake")
    database = generate_unique_name(jobs.DATABASE)
    return flow.run_flow(
        spark, source, countries_path, requests_path, lake_folder, database
    )
