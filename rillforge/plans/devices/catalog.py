"""Train and catalog segment models, keeping segment IDs and descriptions stable across versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.ml.explanations import segment_centers
from rillforge.ml.models import Model, fit_model
from rillforge.ml.segments import (
    attach_descriptions,
    align_with_previous_segments,
    segment_table,
    with_descriptions,
)
from rillforge.ml.store import ModelStore
from rillforge.plans.devices.models import SEGMENTS
from rillforge.plans.devices.schema import SEGMENT_NOTES
from rillforge.plans.devices.segments import UNKNOWN_SEGMENT
from rillforge.plans.devices.snapshots import Snapshot, read_snapshots
from rillforge.session import map_concurrently
from rillforge.sources.tables import create_literal_df, read_parquet

_CATALOG_SCHEMA = (
    "version int, segment_no int, feature string, center double, segment_size bigint, "
    "kept_rows bigint, description string"
)


def train_segments(
    spark: SparkSession,
    batch_folder: str,
    notes_path: str,
    model_folder: str,
    versions: int,
) -> DataFrame:
    """Cluster cumulative snapshots of a batch folder and return the catalog of all versions.

    The notes describe the first version's segments. Each later version is relabeled to maximize the
    number of rows that keep their segment ID, then saved with those IDs and their descriptions.
    """
    store = ModelStore(spark, model_folder)
    notes = read_parquet(spark, notes_path, SEGMENT_NOTES.ddl)
    save_segment_versions(read_snapshots(spark, batch_folder, versions), notes, store)
    return read_catalog(spark, store.folder)


def save_segment_versions(
    snapshots: Sequence[Snapshot], notes: DataFrame, store: ModelStore
) -> None:
    """Fit one model per snapshot concurrently, then align segment IDs and save in version order."""

    def fit(snapshot: Snapshot) -> Model:
        return fit_model(
            snapshot.rows, SEGMENTS.with_seed(SEGMENTS.seed + snapshot.version - 1)
        )

    fitted_models = map_concurrently(notes.sparkSession, fit, snapshots)
    model = None
    for snapshot, new_model in zip(snapshots, fitted_models, strict=True):
        model = (
            align_with_previous_segments(new_model, model, snapshot.rows)
            if model
            else attach_descriptions(new_model, notes)
        )
        store.save(snapshot.version, [model])


def read_catalog(spark: SparkSession, model_folder: str) -> DataFrame:
    """List each stored version's segments with their unscaled centers, sizes and descriptions."""
    store = ModelStore(spark, model_folder)

    def load_entries(version: int) -> DataFrame:
        model = store.load_version(version, [SEGMENTS])[SEGMENTS]
        centers = segment_centers(spark, model, original_units=True)
        entries = with_descriptions(
            centers, segment_table(spark, model), UNKNOWN_SEGMENT
        )
        return entries.withColumn("version", F.lit(version))

    version_dfs = map_concurrently(spark, load_entries, store.versions())
    return reduce(
        DataFrame.unionByName,
        version_dfs,
        create_literal_df(spark, [], _CATALOG_SCHEMA),
    )
