"""Film rating jobs. Duplicate and out-of-range ratings are kept; null item IDs form one group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.operators.ordering import top_rows
from rillforge.plans.ratings.schema import RATING
from rillforge.sources import catalog, storage
from rillforge.sources.tables import stream_parquet
from rillforge.sources.text_files import read_delimited, write_delimited
from rillforge.streaming.sinks import maintain_aggregate

FAVOURITE_MIN_AVG_RATING = 4.0


def item_means(ratings: DataFrame) -> DataFrame:
    """Compute the count and mean of non-null ratings per item, for batch or streaming input."""
    return ratings.groupBy("item_id").agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by mean rating, then lowest ID, with no minimum rating count."""
    order_by = [F.desc_nulls_last("avg_rating"), F.asc_nulls_last("item_id")]
    return top_rows(item_means(ratings), order_by, k).select(
        "place", "item_id", "avg_rating"
    )


def export_favourites(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = FAVOURITE_MIN_AVG_RATING,
) -> DataFrame:
    """Read rating files and export items with a mean rating of at least ``threshold`` as TSV.

    The output folder must not exist. Returns the rows read back from the exported files.
    """
    avg_ratings = item_means(read_delimited(spark, input_path, RATING))
    favourites = avg_ratings.filter(F.col("avg_rating") >= threshold).select(
        "item_id", "avg_rating"
    )
    write_delimited(favourites, output_path)
    return spark.read.csv(output_path, schema=favourites.schema, sep="\t")


def load_ratings(
    spark: SparkSession, input_path: str, database: str, database_folder: str
) -> DataFrame:
    """Append rating files to the tab-delimited table ``<database>.ratings``, creating it if needed.

    The source files are left in place. Returns the full table, read from the catalog.
    """
    ratings = read_delimited(spark, input_path, RATING)
    table_name = f"{database}.ratings"
    catalog.create_database(spark, database, database_folder)
    catalog.create_delimited_table(
        spark, table_name, RATING, storage.join(database_folder, "ratings")
    )
    ratings.write.insertInto(table_name)
    return catalog.read_catalog_table(spark, table_name)


def track_favourites(
    spark: SparkSession,
    ratings_path: str,
    output_folder: str,
    threshold: float = FAVOURITE_MIN_AVG_RATING,
) -> DataFrame:
    """Incrementally update the stored mean ratings and return items at or above ``threshold``.

    The filter uses each item's latest mean, so new ratings can add or remove items from the result.
    """
    ratings = stream_parquet(spark, ratings_path, RATING.ddl)
    avg_ratings = maintain_aggregate(item_means(ratings), ["item_id"], output_folder)
    return avg_ratings.filter(F.col("avg_rating") >= threshold)
