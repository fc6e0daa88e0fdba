"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rillforge.errors import SharedFolderNotConfigured
from rillforge.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rillforge-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temp folder only in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not context.master.startswith("local"):
        raise SharedFolderNotConfigured(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def get_job_folder(spark: SparkSession) -> str:
    """Return this Spark application's scratch root, which is safe to delete after it ends."""
    return storage.join(
        get_shared_folder(spark), f"rillforge-{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the job folder."""
    return storage.join(get_job_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def write_and_read(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    storage.require_path_absent(df.sparkSession, folder)
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared folder, so it is computed once and survives executor loss.

    The written table also has a known size, so a join broadcasts it only if it is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return write_and_read(
        df, new_scratch_folder(df.sparkSession, "table"), partition_by
    )
