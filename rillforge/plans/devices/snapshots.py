"""Cumulative snapshots of a batch folder, one per model version."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import InvalidArgument
from rillforge.operators.batch_files import BatchFiles
from rillforge.plans.devices.models import MIN_ROWS, MODEL_SET
from rillforge.plans.devices.schema import BATCH_FORMAT
from rillforge.sources.scratch import materialize


@dataclass(frozen=True)
class Snapshot:
    """Training data for one model version.

    ``sizes`` maps ``"rows"`` to the total row count and each model name to its usable row count.
    """

    version: int
    rows: DataFrame
    sizes: Counter


def read_snapshots(
    spark: SparkSession, batch_folder: str, versions: int
) -> list[Snapshot]:
    """Build snapshots from a folder, which must have at least one compatible file per version."""
    batch_files = BatchFiles.in_folder(spark, batch_folder, BATCH_FORMAT)
    if not 1 <= versions <= batch_files.fitting_count:
        raise InvalidArgument(
            f"{batch_folder} allows 1 to {batch_files.fitting_count} versions"
        )
    return build_snapshots(batch_files, versions)


def build_snapshots(batch_files: BatchFiles, versions: int) -> list[Snapshot]:
    """Build cumulative snapshots by adding compatible files in numeric order, in equal increments.

    A snapshot with too few rows is skipped and its version number is not reused. Rows are cast and
    materialized once, partitioned by ``first_version``, so each snapshot reads only the partitions
    it needs.
    """
    # Version v covers the first ceil(v * files / versions) files.
    version_expr = f"(version - 1) * {versions:d} div {batch_files.fitting_count:d} + 1"
    files_df = batch_files.snapshots(MIN_ROWS).selectExpr(
        "file_name", f"{version_expr} AS first_version"
    )
    devices_df = materialize(
        batch_files.rows(files=files_df), partition_by="first_version"
    )

    usable_counts = [
        F.count_if(spec.is_usable()).alias(spec.name) for spec in MODEL_SET
    ]
    counts = F.struct(F.count("*").alias("rows"), *usable_counts)
    counts_by_version = dict(devices_df.groupBy("first_version").agg(counts).collect())
    snapshots, cumulative_counts = [], Counter()
    for version in range(1, versions + 1):
        if version in counts_by_version:
            cumulative_counts = cumulative_counts + Counter(
                counts_by_version[version].asDict()
            )
        if cumulative_counts["rows"] >= MIN_ROWS:
            snapshot_df = devices_df.filter(F.col("first_version") <= version).drop(
                "first_version"
            )
            snapshots.append(Snapshot(version, snapshot_df, cumulative_counts))
    return snapshots
