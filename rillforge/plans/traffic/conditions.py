"""Aggregations of traffic conditions by city and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.functions.values import is_finite
from rillforge.operators.messages import decode_messages
from rillforge.operators.ordering import top_rows
from rillforge.plans.traffic.schema import OBSERVATION
from rillforge.sources.topics import subscribe
from rillforge.streaming.sinks import maintain_aggregate

# Round means before ranking so that floating-point summation order does not affect ties.
_COMPARISON_DECIMALS = 9

_RUNNING_MEANS = {
    "speed": "avg_speed",
    "energy_consumption": "avg_energy",
    "traffic_density": "avg_density",
}


def busiest_slots(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return each city's top ``k`` (day, hour) time slots by mean traffic density."""
    group_cols = ["city", "day_of_week", "hour_of_day"]
    density_by_slot = (
        traffic.filter(is_finite(F.col("traffic_density")))
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("traffic_density").alias("avg_density"),
        )
    )
    order_by = [
        F.round("avg_density", _COMPARISON_DECIMALS).desc(),
        "day_of_week",
        "hour_of_day",
    ]
    return top_rows(density_by_slot, order_by, k, within=["city"]).select(
        "city", "place", "day_of_week", "hour_of_day", "row_count", "avg_density"
    )


def track_conditions(spark: SparkSession, topic: str, output_folder: str) -> DataFrame:
    """Incrementally update the stored means per city and hour from the topic and return them."""
    group_cols = ["city", "hour_of_day"]
    avg_exprs = [F.avg(column).alias(alias) for column, alias in _RUNNING_MEANS.items()]
    summary = (
        decode_messages(
            subscribe(spark, topic), OBSERVATION.only(*group_cols, *_RUNNING_MEANS)
        )
        .filter("is_record")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("record_count"), *avg_exprs)
    )
    return maintain_aggregate(summary, group_cols, output_folder)
