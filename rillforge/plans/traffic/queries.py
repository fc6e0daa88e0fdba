"""Queries that run the traffic jobs on a data directory and write outputs to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.errors import NotEnoughRows, SourceNotFound
from rillforge.ml import feature_tables
from rillforge.ml.evaluation import group_mean_baseline, majority_baseline
from rillforge.ml.scoring import SCORE_REQUESTS, parse_requests
from rillforge.operators import profiling, summaries
from rillforge.operators.deduplication import deduplicate_with_counts
from rillforge.operators.quantiles import QUARTILES
from rillforge.plans import common
from rillforge.plans.traffic import (
    conditions,
    ingest,
    models,
    quality,
    serving,
    training,
)
from rillforge.plans.traffic.schema import (
    CATEGORIES,
    MEASURES,
    OBSERVATION,
    TRAFFIC,
    TRAFFIC_MESSAGES,
)
from rillforge.sources.scratch import new_scratch_folder
from rillforge.sources.tables import create_literal_df

_DENSITY_FEATURES = models.features_for(models.DENSITY.label, scaled=True)
_SPLIT_PREDICTIONS_SCHEMA = (
    "row_no bigint, part_no int, predicted_traffic_density double, "
    "predicted_is_peak_hour int, predicted_energy_consumption double"
)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observations to a topic in source order and return the messages."""
    topic = new_scratch_folder(spark, "traffic-topic")
    ingest.publish(spark, TRAFFIC.path(data_dir), topic)
    return common.read_topic_records(spark, topic, OBSERVATION)


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into CSV batches of 100,000 and return each record with its batch ID."""
    consumer = ingest.create_consumer(
        spark, new_scratch_folder(spark, "traffic-ingest")
    )
    consumer.run(TRAFFIC_MESSAGES.stream(spark, data_dir))
    return consumer.records().select("msg_offset", "batch_id", *OBSERVATION.names)


def write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the table into CSV batches of 100,000 and return each row's batch ID and position."""
    return ingest.backfill(
        spark, TRAFFIC.path(data_dir), new_scratch_folder(spark, "traffic-batches")
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row and column counts, and each column's type and non-missing count."""
    return profiling.table_info(TRAFFIC.read(spark, data_dir).drop("row_no"))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, missing count, and exact statistics or most frequent value."""
    return quality.profile_source(
        spark, TRAFFIC.path(data_dir), new_scratch_folder(spark, "profile")
    )


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's value domain, for configuring input forms and validation rules."""
    return profiling.column_domains(TRAFFIC.read(spark, data_dir), "row_no")


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return rule violation counts per column."""
    return quality.check_source(
        spark, TRAFFIC.path(data_dir), new_scratch_folder(spark, "checked")
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the traffic stream and return each message's status and violations."""
    topic = TRAFFIC_MESSAGES.path(data_dir)
    return quality.validate_stream(spark, topic, new_scratch_folder(spark, "validated"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical observations, keeping the first row and an occurrence count."""
    return deduplicate_with_counts(TRAFFIC.read(spark, data_dir), "row_no")


def city_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categorical values per city and rank them by descending frequency."""
    features = [*OBSERVATION.without("city").text_names, "is_peak_hour"]
    counts = summaries.value_counts(TRAFFIC.read(spark, data_dir), ["city"], features)
    return summaries.rank_by_frequency(counts, ["city"])


def city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of speed, energy and density per city."""
    features = ["speed", "energy_consumption", "traffic_density"]
    statistics = summaries.group_statistics(
        TRAFFIC.read(spark, data_dir), ["city"], features
    )
    return statistics.select("city", "feature", "value_count", *QUARTILES)


def busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten (day, hour) time slots by mean traffic density."""
    return conditions.busiest_slots(TRAFFIC.read(spark, data_dir))


def stream_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available traffic messages and return the running means per city and hour."""
    topic = TRAFFIC_MESSAGES.path(data_dir)
    return conditions.track_conditions(
        spark, topic, new_scratch_folder(spark, "conditions")
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column by frequency, reserving an index for unknown values."""
    return feature_tables.index_categories(TRAFFIC.read(spark, data_dir), CATEGORIES)


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and standard deviation of each slot in the density feature vector."""
    finite_df = feature_tables.filter_finite_rows(
        TRAFFIC.read(spark, data_dir), MEASURES
    )
    return feature_tables.fit_slots(finite_df, _DENSITY_FEATURES)


def request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training encoding to valid density requests and return the non-zero entries."""
    requests = parse_requests(
        SCORE_REQUESTS.read(spark, data_dir), [models.DENSITY_ENDPOINT]
    )
    vectors = feature_tables.encode_sparse_vectors(
        requests.filter("valid"),
        "request_id",
        _DENSITY_FEATURES,
        feature_scales(spark, data_dir),
    )
    return vectors.select("request_id", "slot", "scaled_value")


def _read_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.assign_training_splits(TRAFFIC.read(spark, data_dir), ["row_no"])


def disjoint_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign all rows to three disjoint training splits, one per model."""
    return _read_with_splits(spark, data_dir).select("row_no", "city", "part_no")


def peak_hour_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-city accuracy of a peak-hour baseline that predicts each hour's majority class."""
    return majority_baseline(
        TRAFFIC.read(spark, data_dir), "is_peak_hour", "hour_of_day", "city"
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of a group-mean baseline for density and energy."""
    targets = [models.DENSITY.label, models.ENERGY.label]
    group_cols = ["city", "vehicle_type", "is_peak_hour"]
    return group_mean_baseline(TRAFFIC.read(spark, data_dir), targets, group_cols)


def train_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on batch files and return each row's split and predictions (empty if too few rows)."""
    batch_folder = new_scratch_folder(spark, "batches")
    model_folder = new_scratch_folder(spark, "models")
    ingest.backfill(spark, TRAFFIC.path(data_dir), batch_folder, keep_row_no=True)
    try:
        predictions = training.train_forests(
            spark, batch_folder, model_folder, has_row_no=True
        )
    except (SourceNotFound, NotEnoughRows):
        return create_literal_df(spark, [], _SPLIT_PREDICTIONS_SCHEMA)
    return predictions.drop(*OBSERVATION.names)


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each random forest on held-out rows against a constant baseline."""
    split_df = _read_with_splits(spark, data_dir)
    return training.evaluate_forests(split_df, training.fit_forests(split_df))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances by source column for each of the three random forests."""
    return training.compute_feature_importances(
        spark, training.fit_forests(_read_with_splits(spark, data_dir))
    )


def coerce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse traffic requests into typed rows with defaults, flagging invalid ones with an error."""
    parsed_df = parse_requests(SCORE_REQUESTS.read(spark, data_dir), models.ENDPOINTS)
    return parsed_df.select("request_id", "error", "error_field", *OBSERVATION.names)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the density model, then score each density request."""
    return common.train_and_score(spark, data_dir, TRAFFIC, models.DENSITY_ENDPOINT)


def score_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the peak-hour model, then return each request's class, label and confidence."""
    return common.train_and_score(spark, data_dir, TRAFFIC, models.PEAK_HOUR_ENDPOINT)


def score_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the energy model, then score each energy request."""
    return common.train_and_score(spark, data_dir, TRAFFIC, models.ENERGY_ENDPOINT)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then return predicted and reported density per streamed message."""
    store = common.train_model_store(TRAFFIC.read(spark, data_dir), [models.DENSITY])
    topic = TRAFFIC_MESSAGES.path(data_dir)
    output_folder = new_scratch_folder(spark, "predictions")
    return serving.watch_density(spark, topic, store.folder, output_folder).drop(
        "partition_id"
    )


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, training and scoring, and return the responses (empty if too few records)."""
    topic = TRAFFIC_MESSAGES.path(data_dir)
    requests_path = SCORE_REQUESTS.path(data_dir)
    try:
        responses = serving.run_flow(
            spark, topic, requests_path, new_scratch_folder(spark, "traffic-flow")
        )
    except NotEnoughRows:
        return create_literal_df(spark, [], common.PIPELINE_RESPONSE_SCHEMA)
    return responses.drop("model_version")
