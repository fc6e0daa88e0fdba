"""Data quality audits for the scoring request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.ml.scoring import Endpoint, parse_requests
from rillforge.operators.messages import decode_messages
from rillforge.operators.summaries import melt


def daily_quality(requests: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Count valid, invalid and defaulted requests per endpoint and day.

    The endpoints must share a request schema. A missing label field does not count as defaulted.
    """
    labels = [
        F.when(F.col("endpoint") == ep.name, ep.model.label or "") for ep in endpoints
    ]
    defaulted_features = F.array_remove("defaulted", F.coalesce(*labels))
    return (
        parse_requests(requests, endpoints)
        .groupBy("endpoint", F.to_date("received_at").alias("request_date"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("error") == "bad_body").alias("bad_body"),
            F.count_if(F.col("error") == "bad_field").alias("bad_field"),
            F.count_if("valid").alias("well_formed"),
            F.count_if(F.size(defaulted_features) > 0).alias("defaulted"),
        )
    )


def unseen_categories(
    requests: DataFrame, endpoints: Sequence[Endpoint], training_df: DataFrame
) -> DataFrame:
    """Find categorical values sent to these endpoints that are absent from the training data."""
    text_fields = endpoints[0].fields.only(*endpoints[0].fields.text_names)
    filtered = requests.filter(
        F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )
    decoded = decode_messages(
        filtered.withColumnRenamed("body", "payload"), text_fields
    )
    request_categories = (
        melt(decoded, ["request_id"], text_fields.names, "category", "string")
        .filter(F.isnotnull("category"))
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    training_categories = melt(
        training_df, [], text_fields.names, "category", "string"
    ).distinct()
    return request_categories.join(
        training_categories, ["feature", "category"], "left_anti"
    )
