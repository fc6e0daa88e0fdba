"""Profile and validate traffic data, and quarantine invalid observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.operators import profiling
from rillforge.operators.messages import decode_messages, reject_reason
from rillforge.operators.publishing import load_source
from rillforge.operators.validation import count_violations, with_violations
from rillforge.plans.traffic.schema import OBSERVATION, RULES
from rillforge.session import cached, spread
from rillforge.sources import storage
from rillforge.sources.scratch import write_and_read
from rillforge.sources.topics import MESSAGE_TABLE_DDL, subscribe
from rillforge.streaming.sinks import for_each_increment
from rillforge.streaming.tables import IncrementTable

_CLEAN_SCHEMA = (
    f"partition_id int, msg_offset bigint, sent_at timestamp_ntz, {OBSERVATION.ddl}"
)
_QUARANTINE_SCHEMA = f"{MESSAGE_TABLE_DDL}, status string, reason string"


def profile_source(spark: SparkSession, source: str, output_folder: str) -> DataFrame:
    """Profile each column of a traffic table or CSV file before modelling.

    Writes ``profile``, ``preview`` (first rows) and ``size`` (table shape) to the output folder.
    """
    storage.require_path_absent(spark, output_folder)
    df = load_source(spark, source, OBSERVATION, "row_no")
    profiling.preview(df, "row_no").write.parquet(
        storage.join(output_folder, "preview")
    )
    profile_df = write_and_read(
        profiling.describe(df.drop("row_no")), storage.join(output_folder, "profile")
    )
    size_df = profile_df.selectExpr(
        "max(present_count + missing_count) AS row_count", "count(*) AS column_count"
    )
    size_df.write.parquet(storage.join(output_folder, "size"))
    return profile_df


def check_source(spark: SparkSession, source: str, output_folder: str) -> DataFrame:
    """Validate a traffic table or CSV file against ``RULES`` and count violations per column.

    Writes valid rows to the ``verdict=clean`` partition of the output folder, and invalid rows to
    ``verdict=quarantined`` with the names of the columns that failed validation.
    """
    storage.require_path_absent(spark, output_folder)
    df = load_source(spark, source, OBSERVATION, "row_no")
    status = F.when(F.size("violations") == 0, "clean").otherwise("quarantined")
    validated_df = with_violations(df, RULES).withColumn("verdict", status)
    validated_df.write.partitionBy("verdict").parquet(output_folder)

    # Clean rows pass every rule, so count them without revalidating.
    stored_df = spark.read.schema(validated_df.schema).parquet(output_folder)
    is_clean = F.col("verdict") == "clean"
    counts_df = count_violations(stored_df.filter(~is_clean), RULES, "row_no")
    return counts_df.withColumn(
        "passed_count", F.col("passed_count") + stored_df.filter(is_clean).count()
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add typed fields, ``status`` and ``reason``, and null out the payload of clean messages.

    The status is ``rejected`` if the payload is not a JSON object, ``invalid`` if any field is
    missing, unparseable or violates ``RULES`` (``reason`` lists them), and ``clean`` otherwise.
    """
    has_violations = F.size("violations") > 0
    status = (
        F.when(~F.col("is_record"), "rejected")
        .when(has_violations, "invalid")
        .otherwise("clean")
    )
    result_cols = {
        "status": status,
        "reason": F.coalesce(reject_reason(), F.array_join("violations", ",")),
        "payload": F.when(has_violations, F.col("payload")),
    }
    validated_df = with_violations(decode_messages(messages, OBSERVATION), RULES)
    return validated_df.withColumns(result_cols).drop("violations")


def validate_stream(spark: SparkSession, topic: str, output_folder: str) -> DataFrame:
    """Validate new traffic messages and route them to the ``clean`` or ``quarantine`` table.

    Returns the status of every message processed so far, with violations for the invalid ones.
    """
    clean_table = IncrementTable(
        spark, storage.join(output_folder, "clean"), _CLEAN_SCHEMA
    )
    quarantine_table = IncrementTable(
        spark, storage.join(output_folder, "quarantine"), _QUARANTINE_SCHEMA
    )

    def route_micro_batch(messages: DataFrame, micro_batch_id: int) -> None:
        with cached(validate_messages(spread(messages))) as validated_df:
            clean_table.write(
                micro_batch_id, validated_df.filter(F.col("status") == "clean")
            )
            quarantine_table.write(
                micro_batch_id, validated_df.filter(F.col("status") != "clean")
            )

    for_each_increment(subscribe(spark, topic), output_folder, route_micro_batch)
    quarantined_df = quarantine_table.read().selectExpr(
        "msg_offset", "status", "if(status = 'invalid', reason, NULL) AS violations"
    )
    clean_df = clean_table.read().selectExpr("msg_offset", "'clean' AS status")
    return quarantined_df.unionByName(clean_df, allowMissingColumns=True)
