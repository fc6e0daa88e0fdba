"""Device jobs that read tables from a data directory and write outputs to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import NotEnoughRows, SourceNotFound
from rillforge.ml import geometry
from rillforge.ml.evaluation import holdout_predictions
from rillforge.ml.feature_tables import (
    filter_finite_rows,
    fit_slots,
    encode_sparse_vectors,
)
from rillforge.ml.scoring import SCORE_REQUESTS, parse_requests
from rillforge.ml.segments import SEGMENT_PROFILE_SCHEMA, compare_segment_counts
from rillforge.ml.store import ModelStore
from rillforge.operators.batch_files import BatchFiles
from rillforge.operators.ordering import in_first_half
from rillforge.operators.quantiles import QUARTILES
from rillforge.operators.splits import assign_train_test
from rillforge.operators.summaries import group_statistics
from rillforge.operators.validation import list_violations
from rillforge.plans import common
from rillforge.plans.devices import catalog, ingest, models, segments, serving, training
from rillforge.plans.devices.schema import (
    BATCH_FORMAT,
    DEVICE,
    DEVICE_BATCH_LINES,
    DEVICE_MESSAGES,
    DEVICES,
    MEASURES,
    REPORTED_MEASURES,
    REQUEST_FIELDS,
    RULES,
    SEGMENT_NOTES,
)
from rillforge.plans.devices.snapshots import Snapshot, build_snapshots
from rillforge.sources.scratch import materialize, new_scratch_folder
from rillforge.sources.tables import create_literal_df


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings to a topic in file order and return the resulting messages."""
    topic = new_scratch_folder(spark, "device-topic")
    ingest.publish(spark, DEVICES.path(data_dir), topic)
    return common.read_topic_records(spark, topic, DEVICE)


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device topic in CSV batches of 1,000 and return each record with its batch ID."""
    consumer = ingest.create_consumer(spark, new_scratch_folder(spark, "device-ingest"))
    consumer.run(DEVICE_MESSAGES.stream(spark, data_dir))
    return consumer.records().select("msg_offset", "batch_id", *DEVICE.names)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device consumer's audit of messages consumed and records written per batch."""
    topic = DEVICE_MESSAGES.path(data_dir)
    output = new_scratch_folder(spark, "device-ingest")
    return ingest.consume(spark, topic, output).drop("run_no", "header")


def _read_batch_files(spark: SparkSession, data_dir: str) -> BatchFiles:
    return BatchFiles(DEVICE_BATCH_LINES.read(spark, data_dir), BATCH_FORMAT)


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify batch files and report their numeric order, sizes and schema compatibility."""
    return _read_batch_files(spark, data_dir).inventory()


def batches_read_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all compatible batch files into one typed DataFrame, aligning columns by name."""
    batch_folder = common.stage_text_files(spark, data_dir, DEVICE_BATCH_LINES)
    return ingest.read_aligned(
        spark, batch_folder, new_scratch_folder(spark, "skipped")
    )


def batches_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files skipped by an aligned read, with the reason and dropped row count."""
    return _read_batch_files(spark, data_dir).skipped()


def batch_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per batch file and across all files to detect schema drift."""
    return _read_batch_files(spark, data_dir).inferred_types()


def batch_header_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batch columns that only repeat their header, and report numeric column ranges."""
    return _read_batch_files(spark, data_dir).header_echoes()


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative row count after each batch file and whether it is enough to retrain."""
    return _read_batch_files(spark, data_dir).snapshots(models.MIN_ROWS)


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that are missing or violate the device form's validation rules."""
    return list_violations(DEVICES.read(spark, data_dir), RULES, "row_no")


def type_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and range of each measure by device type."""
    devices_df = DEVICES.read(spark, data_dir)
    return group_statistics(devices_df, ["device_type"], REPORTED_MEASURES).drop(
        *QUARTILES
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the non-zero entries of each reading's scaled feature vector.

    Readings with a missing measure are skipped, or fail the job if ``strict`` is set.
    """
    df = filter_finite_rows(DEVICES.read(spark, data_dir), MEASURES, strict)
    return encode_sparse_vectors(
        df, "row_no", models.FEATURES, fit_slots(df, models.FEATURES)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the readings to a deterministic 80/20 train/test split."""
    split = assign_train_test(["row_no"], models.EFFICIENCY.seed)
    return DEVICES.read(spark, data_dir).select(
        "row_no", "device_type", split.alias("split")
    )


def fit_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the efficiency classifier on 80% of rows and return predictions and holdout accuracy."""
    scored_df = holdout_predictions(
        DEVICES.read(spark, data_dir), models.EFFICIENCY, ["row_no"]
    )
    return scored_df.select(
        "row_no",
        "smart_home_efficiency",
        "split",
        "probability",
        "prediction",
        "accuracy",
    )


def fit_malfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the malfunction regression on 80% of rows and return predictions and holdout RMSE."""
    scored_df = holdout_predictions(
        DEVICES.read(spark, data_dir), models.MALFUNCTION, ["row_no"]
    )
    return scored_df.select(
        "row_no", "malfunction_incidents", "split", "prediction", "rmse"
    )


def efficiency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's effect on the odds that a device is efficient."""
    return training.efficiency_effects(DEVICES.read(spark, data_dir))


def _build_cumulative_snapshots(spark: SparkSession, data_dir: str) -> list[Snapshot]:
    batch_folder = common.stage_text_files(spark, data_dir, DEVICE_BATCH_LINES)
    return build_snapshots(
        BatchFiles.in_folder(spark, batch_folder, BATCH_FORMAT), versions=3
    )


def train_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for model sets trained on one third, two thirds and all of the batch files."""
    store = ModelStore(spark, new_scratch_folder(spark, "models"))
    return training.train_versions(
        spark, _build_cumulative_snapshots(spark, data_dir), store
    )


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the segments of three cumulative snapshots, keeping IDs and descriptions stable."""
    store = ModelStore(spark, new_scratch_folder(spark, "models"))
    notes_df = SEGMENT_NOTES.read(spark, data_dir)
    catalog.save_segment_versions(
        _build_cumulative_snapshots(spark, data_dir), notes_df, store
    )
    return catalog.read_catalog(spark, store.folder)


def stream_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the malfunction model every 1,000 streamed records and return its training RMSE."""
    topic = DEVICE_MESSAGES.path(data_dir)
    return training.retrain_from_stream(
        spark, topic, new_scratch_folder(spark, "models")
    )


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the batch data's segments in original units; empty if there are no usable rows."""
    batch_folder = common.stage_text_files(spark, data_dir, DEVICE_BATCH_LINES)
    try:
        devices_df = materialize(
            BatchFiles.in_folder(spark, batch_folder, BATCH_FORMAT).rows()
        )
        store = common.train_model_store(devices_df, [models.SEGMENTS])
    except (SourceNotFound, NotEnoughRows):
        return create_literal_df(spark, [], SEGMENT_PROFILE_SCHEMA)
    return segments.describe_segments(
        devices_df, store, new_scratch_folder(spark, "segments")
    )


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled centroids, sizes and silhouette score of four device segments."""
    devices_df = DEVICES.read(spark, data_dir)
    return compare_segment_counts(devices_df, models.SEGMENTS, [4]).drop("k", "is_best")


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silhouette scores for k = 2 to 6 to select the number of device segments."""
    return compare_segment_counts(
        DEVICES.read(spark, data_dir), models.SEGMENTS, range(2, 7)
    )


def segment_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices that change segment between models fit on the first half and on all readings."""
    df = filter_finite_rows(DEVICES.read(spark, data_dir), MEASURES)
    return segments.compare_retrained(df.filter(in_first_half(df, "row_no")), df)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings on their numeric measures only.

    Centroids are initialized to the means of the most frequent device types for reproducibility.
    """
    df = geometry.scale_columns(
        filter_finite_rows(DEVICES.read(spark, data_dir), MEASURES), MEASURES
    )
    initial_centers = geometry.get_largest_group_means(df, "device_type", MEASURES, 4)
    centers = geometry.refine_centers(df, MEASURES, initial_centers)
    assigned_df = geometry.assign_nearest_center(df, MEASURES, centers)
    return assigned_df.select("row_no", "segment_no", "squared_distance")


def type_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on the scaled measures, treating device types as clusters."""
    labeled_df = DEVICES.read(spark, data_dir).filter(F.isnotnull("device_type"))
    scaled_df = geometry.scale_columns(
        filter_finite_rows(labeled_df, MEASURES), MEASURES
    )
    return geometry.compute_silhouette_scores(scaled_df, "device_type", MEASURES)


def coerce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse device requests into typed rows with defaults, marking invalid ones with an error."""
    parsed_df = parse_requests(SCORE_REQUESTS.read(spark, data_dir), models.ENDPOINTS)
    return parsed_df.select("request_id", "error", "error_field", *REQUEST_FIELDS.names)


def score_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's class, label and confidence for each efficiency request."""
    return common.train_and_score(spark, data_dir, DEVICES, models.EFFICIENCY_ENDPOINT)


def score_malfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved regression model's prediction for each malfunction request."""
    return common.train_and_score(spark, data_dir, DEVICES, models.MALFUNCTION_ENDPOINT)


def score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's segment and its description for known devices and new requests."""
    devices_df = DEVICES.read(spark, data_dir)
    model = common.train_model_store(devices_df, [models.SEGMENTS]).load_model(
        models.SEGMENTS
    )
    requests_df = SCORE_REQUESTS.read(spark, data_dir)
    notes_df = SEGMENT_NOTES.read(spark, data_dir)
    return segments.label_segments(model, devices_df, requests_df, notes_df)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a mixed stream of device requests, routing each to its model in the saved set."""
    store = common.train_model_store(DEVICES.read(spark, data_dir), models.MODEL_SET)
    requests_path = SCORE_REQUESTS.path(data_dir)
    output = new_scratch_folder(spark, "answers")
    return serving.answer_stream(spark, requests_path, store.folder, output).drop(
        "model_version"
    )


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, train and score, returning the responses; empty if there are too few records."""
    topic = DEVICE_MESSAGES.path(data_dir)
    requests_path = SCORE_REQUESTS.path(data_dir)
    try:
        df = serving.run_flow(
            spark, topic, requests_path, new_scratch_folder(spark, "device-flow")
        )
    except NotEnoughRows:
        return create_literal_df(spark, [], common.PIPELINE_RESPONSE_SCHEMA)
    return df.drop("model_version")
