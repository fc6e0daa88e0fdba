"""Batch and streaming scoring of prediction requests.

A request has a ``request_id``, the ``endpoint`` that it was sent to, and a JSON ``body``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.ml.models import Model
from rillforge.ml.specs import ModelSpec, Task
from rillforge.ml.store import ModelSet, ModelStore
from rillforge.operators.requests import coerce_requests
from rillforge.schema import RecordSchema
from rillforge.sources.tables import Table

SCORE_REQUESTS = Table(
    "score_requests",
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
)
RESPONSE_SCHEMA = "request_id bigint, endpoint string, model_version int, valid boolean, answer double"


@dataclass(frozen=True)
class Endpoint:
    """A scoring endpoint: its request schema, model and response format.

    Numeric outputs are rounded to ``places`` decimals, if set. ``class_labels`` names classes 0
    and 1. ``headline`` is the model output used as the ``answer`` when responses from several
    endpoints share one column.
    """

    name: str
    fields: RecordSchema
    model: ModelSpec
    answer_column: str
    places: int | None = None
    class_labels: tuple[str, str] | None = None
    headline: str = "prediction"

    def shortened(self, value: Column) -> Column:
        """Round a value to the endpoint's number of decimal places, if set."""
        return value if self.places is None else F.round(value, self.places)


def score_with_latest(store: ModelStore, spec: ModelSpec, df: DataFrame) -> DataFrame:
    """Score typed rows with the latest complete model version and add a ``version`` column."""
    models = store.load_latest([spec])
    return models[spec].predict(df).withColumn("version", F.lit(models.version))


def parse_requests(requests_df: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Parse the requests to endpoints that share a schema, flagging well-formed ones ``valid``."""
    filtered_df = requests_df.filter(
        F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )
    return coerce_requests(filtered_df, endpoints[0].fields).withColumn(
        "valid", F.isnull("error")
    )


def score_requests(
    requests_df: DataFrame, endpoint: Endpoint, model: Model
) -> DataFrame:
    """Score each request to the endpoint. Requests that are not ``valid`` get null outputs.

    Classifiers also return the ``label`` and probability of the predicted class.
    """
    prediction = F.col("prediction")
    output_cols = [endpoint.shortened(prediction).alias(endpoint.answer_column)]
    if model.spec.task is Task.CLASSIFICATION:
        neg_label, pos_label = endpoint.class_labels
        pos_prob = F.col("probability")
        predicted_class_prob = F.when(prediction == 1, pos_prob).otherwise(1 - pos_prob)
        output_cols += [
            F.when(prediction == 1, pos_label)
            .when(prediction == 0, neg_label)
            .alias("label"),
            endpoint.shortened(predicted_class_prob).alias(
                "probability_of_predicted_class"
            ),
        ]
    scored_df = model.predict(parse_requests(requests_df, [endpoint]))
    return scored_df.select("request_id", "valid", *output_cols)


def route_requests(
    requests_df: DataFrame, endpoints: Sequence[Endpoint], models: ModelSet
) -> DataFrame:
    """Score each request with its endpoint's model, returning a single numeric ``answer``.

    ``model_version`` records which version of the models produced each response.
    """
    parsed_df = parse_requests(requests_df, endpoints)
    version = F.lit(models.version).alias("model_version")

    def score_endpoint(endpoint: Endpoint) -> DataFrame:
        scored_df = models[endpoint.model].predict(
            parsed_df.filter(F.col("endpoint") == endpoint.name)
        )
        answer = endpoint.shortened(F.col(endpoint.headline).cast("double"))
        return scored_df.select(
            "request_id", "endpoint", version, "valid", answer.alias("answer")
        )

    return reduce(DataFrame.unionByName, map(score_endpoint, endpoints))
