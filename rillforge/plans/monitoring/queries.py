"""Queries that audit the tables in a data directory and write outputs to scratch space."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.ml.scoring import SCORE_REQUESTS
from rillforge.operators.messages import key_drift
from rillforge.operators.profiling import missing_counts
from rillforge.plans.common import stage_csv
from rillforge.plans.devices import models as device_models
from rillforge.plans.devices.schema import DEVICE, DEVICE_MESSAGES, DEVICES
from rillforge.plans.health import models as health_models
from rillforge.plans.health.schema import HEALTH_STATS, REPORT
from rillforge.plans.monitoring.files import explore_csv
from rillforge.plans.monitoring.requests import daily_quality, unseen_categories
from rillforge.plans.monitoring.topics import collect_rejects, track_daily_counts
from rillforge.plans.ratings.schema import RATINGS
from rillforge.plans.traffic import models as traffic_models
from rillforge.plans.traffic.schema import OBSERVATION, TRAFFIC, TRAFFIC_MESSAGES
from rillforge.session import map_concurrently
from rillforge.sources.scratch import new_scratch_folder
from rillforge.sources.tables import Table

_TOPICS = {"device": DEVICE_MESSAGES, "traffic": TRAFFIC_MESSAGES}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topic_dfs = {name: topic.read(spark, data_dir) for name, topic in _TOPICS.items()}
    return _labelled_union("topic", topic_dfs)


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys are kept or dropped if a topic's first record defines the schema."""
    return key_drift(_read_messages(spark, data_dir), ["topic"])


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages that are not JSON objects, with their reject reason."""
    return collect_rejects(
        _read_messages(spark, data_dir), new_scratch_folder(spark, "rejects")
    )


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics and count messages seen, accepted and rejected per topic and day."""
    streams = {name: topic.stream(spark, data_dir) for name, topic in _TOPICS.items()}
    return track_daily_counts(
        _labelled_union("topic", streams), new_scratch_folder(spark, "audit")
    )


def request_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and defaulted requests per endpoint and day."""
    requests = SCORE_REQUESTS.read(spark, data_dir)
    endpoint_groups = (
        device_models.ENDPOINTS,
        traffic_models.ENDPOINTS,
        health_models.ENDPOINTS,
    )
    return _union(daily_quality(requests, endpoints) for endpoints in endpoint_groups)


def request_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that appear in requests but not in the training tables."""
    requests = SCORE_REQUESTS.read(spark, data_dir)
    endpoint_groups = (
        (device_models.ENDPOINTS, DEVICES),
        (traffic_models.ENDPOINTS, TRAFFIC),
    )
    return _union(
        unseen_categories(requests, endpoints, table.read(spark, data_dir))
        for endpoints, table in endpoint_groups
    )


def source_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the four typed sources, omitting complete columns."""
    sources = (RATINGS, DEVICES, TRAFFIC, HEALTH_STATS)
    counts = {
        table.name: missing_counts(table.read(spark, data_dir)) for table in sources
    }
    return _labelled_union("table_name", counts)


def csv_source_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three typed sources as CSV and profile their columns using schema inference."""
    schemas = {DEVICES: DEVICE, TRAFFIC: OBSERVATION, HEALTH_STATS: REPORT}

    def profile_table(table: Table) -> tuple[str, DataFrame]:
        csv_path = stage_csv(spark, data_dir, table, schemas[table])
        return table.name, explore_csv(
            spark, csv_path, new_scratch_folder(spark, "exploration")
        )

    return _labelled_union(
        "table_name", dict(map_concurrently(spark, profile_table, schemas))
    )
