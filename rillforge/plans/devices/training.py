"""Train and version the device models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.ml.evaluation import fit_and_evaluate
from rillforge.ml.explanations import coefficients
from rillforge.ml.models import fit_model
from rillforge.ml.store import ModelStore
from rillforge.plans.devices.models import (
    EFFICIENCY_ODDS,
    MALFUNCTION,
    MIN_ROWS,
    MODEL_SET,
)
from rillforge.plans.devices.schema import BATCH_SIZE, DEVICE
from rillforge.plans.devices.snapshots import Snapshot, read_snapshots
from rillforge.session import map_concurrently
from rillforge.sources.tables import create_literal_df
from rillforge.sources.topics import subscribe
from rillforge.streaming.ordered import MESSAGES_PER_STEP
from rillforge.streaming.retraining import ExpandingWindowRegression

_METRICS_SCHEMA = (
    "version int, model string, snapshot_rows bigint, used_rows bigint, "
    "metric string, metric_value double"
)


def train_cumulative(
    spark: SparkSession, batch_folder: str, model_folder: str, versions: int
) -> DataFrame:
    """Retrain, evaluate and save the model set on cumulative snapshots of a batch folder.

    Compatible files are added in numeric order in ``versions`` equal increments, at most one per
    file. Each version is fitted from scratch, so cost grows with the number of versions. A snapshot
    with too few rows is skipped and its version number is not reused. Returns one row per saved
    version and model.
    """
    snapshots = read_snapshots(spark, batch_folder, versions)
    return train_versions(spark, snapshots, ModelStore(spark, model_folder))


def train_versions(
    spark: SparkSession, snapshots: Sequence[Snapshot], store: ModelStore
) -> DataFrame:
    """Train, evaluate and save a model set per snapshot, as in :func:`train_cumulative`.

    Duplicate rows within a file are assigned to the same side of the train/test split.
    """

    def train_snapshot(snapshot: Snapshot) -> list[tuple]:
        version = snapshot.version
        df = snapshot.rows
        row_counts = snapshot.sizes
        specs = [spec.with_seed(spec.seed + version - 1) for spec in MODEL_SET]
        split_keys = df.columns
        fits = map_concurrently(
            spark, lambda spec: fit_and_evaluate(df, spec, split_keys), specs
        )
        store.save(version, [model for model, _ in fits])
        return [
            (
                version,
                spec.name,
                row_counts["rows"],
                row_counts[spec.name],
                spec.task.value,
                metric,
            )
            for spec, (_, metric) in zip(specs, fits, strict=True)
        ]

    metrics = map_concurrently(spark, train_snapshot, snapshots, at_once=3)
    return create_literal_df(spark, chain(*metrics), _METRICS_SCHEMA)


def malfunction_history(
    spark: SparkSession,
    folder: str,
    batch_size: int = BATCH_SIZE,
    step_size: int = MESSAGES_PER_STEP,
) -> ExpandingWindowRegression:
    """Create the streaming malfunction regression that stores its model versions in ``folder``."""
    return ExpandingWindowRegression(
        spark, folder, DEVICE, MALFUNCTION, batch_size, MIN_ROWS, step_size
    )


def retrain_from_stream(
    spark: SparkSession, topic: str, model_folder: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Refit the malfunction model after each batch from the topic and list the model versions."""
    regression = malfunction_history(spark, model_folder, batch_size)
    versions_df = regression.drain(subscribe(spark, topic))
    return versions_df.select("version", "snapshot_rows", "used_rows", "train_rmse")


def efficiency_effects(devices_df: DataFrame) -> DataFrame:
    """Return each measure's per-unit log-odds coefficient and odds ratio for device efficiency."""
    valid_df = devices_df.filter(EFFICIENCY_ODDS.is_usable())
    coefficients_df = coefficients(
        devices_df.sparkSession, fit_model(valid_df, EFFICIENCY_ODDS)
    )
    return coefficients_df.withColumns(
        {
            "odds_ratio": F.exp("coefficient"),
            "train_rows": F.lit(valid_df.count()).cast("bigint"),
        }
    )
