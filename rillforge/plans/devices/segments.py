"""Profile device segments and keep segment IDs stable across retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import NotEnoughRows
from rillforge.ml.explanations import segment_centers
from rillforge.ml.models import Model, fit_encoder, fit_model
from rillforge.ml.scoring import score_requests
from rillforge.ml.segments import (
    assign_segments,
    profile_segments,
    renumber_to_match,
    segment_table,
    with_descriptions,
)
from rillforge.ml.store import ModelStore
from rillforge.operators.batch_files import BatchFiles
from rillforge.plans.devices.models import SEGMENT_ENDPOINT, SEGMENTS
from rillforge.plans.devices.schema import (
    BATCH_FORMAT,
    REPORTED_CATEGORIES,
    REPORTED_MEASURES,
)
from rillforge.session import map_concurrently
from rillforge.sources import storage
from rillforge.sources.scratch import write_and_read

UNKNOWN_SEGMENT = "unknown segment"


def report_segments(
    spark: SparkSession, batch_folder: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Assign a batch folder's rows to segments with the latest model and profile each segment.

    Writes each row's segment to ``assignments`` and the centroids to ``centers``, both under
    ``output_folder``.
    """
    devices_df = BatchFiles.in_folder(spark, batch_folder, BATCH_FORMAT).rows()
    return describe_segments(devices_df, ModelStore(spark, model_folder), output_folder)


def describe_segments(
    df: DataFrame, store: ModelStore, output_folder: str
) -> DataFrame:
    """Profile segments like :func:`report_segments`, given a DataFrame of typed readings."""
    model = store.load_model(SEGMENTS)
    assigned_df = write_and_read(
        assign_segments(model, df.filter(SEGMENTS.is_usable())),
        storage.join(output_folder, "assignments"),
    )
    if assigned_df.isEmpty():
        raise NotEnoughRows(
            "No reading has all five measures, so there is nothing to describe"
        )
    segment_centers(df.sparkSession, model).write.parquet(
        storage.join(output_folder, "centers")
    )
    k = model.estimator.getK()
    return profile_segments(assigned_df, k, REPORTED_CATEGORIES, REPORTED_MEASURES)


def label_segments(
    model: Model,
    devices_df: DataFrame,
    requests_df: DataFrame,
    notes_df: DataFrame | None = None,
) -> DataFrame:
    """Assign a segment and its description to each known device and segment request.

    If ``notes_df`` is omitted, the descriptions saved with the model are used.
    """
    if notes_df is None:
        notes_df = segment_table(devices_df.sparkSession, model)
    assigned_df = assign_segments(
        model, devices_df.filter(SEGMENTS.is_usable())
    ).selectExpr(
        "'device' AS origin", "row_no AS source_id", "true AS valid", "segment_no"
    )
    scored_df = score_requests(requests_df, SEGMENT_ENDPOINT, model).selectExpr(
        "'request' AS origin", "request_id AS source_id", "valid", "segment_no"
    )
    labeled_df = with_descriptions(
        assigned_df.unionByName(scored_df), notes_df, UNKNOWN_SEGMENT
    )
    return labeled_df.select(*assigned_df.columns, "description")


def compare_retrained(baseline_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Cluster ``baseline_df`` and the full ``devices_df``, flagging segment changes as ``moved``.

    Both models share one feature encoder. New segments are mapped to the best-matching old segment
    IDs, so descriptions written for the old model remain usable.
    """
    valid_df = devices_df.filter(SEGMENTS.is_usable())
    encoder = fit_encoder(valid_df, SEGMENTS.features)
    fit_args = [
        (baseline_df, SEGMENTS),
        (valid_df, SEGMENTS.with_seed(SEGMENTS.seed + 1)),
    ]
    old, new = map_concurrently(
        devices_df.sparkSession, lambda args: fit_model(*args, encoder), fit_args
    )
    assigned_df = assign_segments(
        new, assign_segments(old, valid_df, "old_segment"), "new_segment"
    )
    matched_df = renumber_to_match(
        assigned_df.select("row_no", "old_segment", "new_segment"),
        "old_segment",
        "new_segment",
        new.estimator.getK(),
    )
    return matched_df.withColumn("moved", F.col("old_segment") != F.col("new_segment"))
