"""Parse the JSON bodies of prediction requests into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.functions.json_objects import read_request
from rillforge.functions.values import names_where
from rillforge.operators.messages import with_parsed
from rillforge.schema import RecordSchema


def coerce_requests(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse ``body`` into typed columns for batch or streaming requests, without dropping rows.

    Missing numeric fields default to 0 and are listed in ``defaulted``; missing text fields are
    null. ``error`` is ``bad_body`` unless the body is a non-empty JSON object, and ``bad_field`` if
    a numeric field is null or cannot be cast, with the first such column in ``error_field``. All
    typed fields are null when ``error`` is set.
    """
    error = F.when(F.isnull("parsed"), "bad_body").when(
        F.isnotnull("parsed.failed"), "bad_field"
    )
    parsed = with_parsed(requests, read_request(F.col("body"), schema)).withColumn(
        "error", error
    )

    fields = {name: F.col(f"parsed.fields.{name}") for name in schema.names}
    is_missing = {name: F.isnull(fields[name]) for name in schema.numeric_names}
    filled = fields | {
        name: F.zeroifnull(fields[name]) for name in schema.numeric_names
    }
    outputs = {"defaulted": names_where(is_missing), **filled}
    return parsed.select(
        *requests.columns,
        "error",
        F.col("parsed.failed").alias("error_field"),
        *(
            F.when(F.isnull("error"), value).alias(name)
            for name, value in outputs.items()
        ),
    )
