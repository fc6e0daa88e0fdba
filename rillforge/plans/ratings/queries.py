"""Queries that run the rating jobs on a data directory and write outputs to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.operators.profiling import audit_files, estimate_profile
from rillforge.plans.common import stage_text_files
from rillforge.plans.ratings import jobs
from rillforge.plans.ratings.schema import RATING_LINES, RATINGS
from rillforge.sources.catalog import generate_unique_name
from rillforge.sources.scratch import new_scratch_folder
from rillforge.sources.text_files import scan_lines


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rating files and report each file's size, line count and first ten lines."""
    return audit_files(
        scan_lines(spark, stage_text_files(spark, data_dir, RATING_LINES))
    )


def favourites_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export items with a mean rating of at least 4.0 to a new folder and return them."""
    staging_path = stage_text_files(spark, data_dir, RATING_LINES)
    return jobs.export_favourites(
        spark, staging_path, new_scratch_folder(spark, "favourites")
    )


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed table in a new database and return its rows."""
    staging_path = stage_text_files(spark, data_dir, RATING_LINES)
    return jobs.load_ratings(
        spark,
        staging_path,
        generate_unique_name("films"),
        new_scratch_folder(spark, "films"),
    )


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each item."""
    return jobs.item_means(RATINGS.read(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by mean rating."""
    return jobs.top_items(RATINGS.read(spark, data_dir))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact count and range, and approximate distinct count and quartiles."""
    return estimate_profile(RATINGS.read(spark, data_dir))


def stream_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings and return items with a mean rating of at least 4.0."""
    return jobs.track_favourites(
        spark, RATINGS.path(data_dir), new_scratch_folder(spark, "means")
    )
