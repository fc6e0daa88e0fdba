"""Serialize typed rows to JSON messages, deserialize them, and diagnose invalid payloads.

A *record* is a payload that is exactly one JSON object. Unquoted ``NaN`` is allowed, keys are
case-sensitive, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.functions.json_objects import (
    is_object,
    object_keys,
    read_record,
    invalid_object_reason,
)
from rillforge.functions.values import finite_or_null, sanitize_name
from rillforge.schema import RecordSchema
from rillforge.sources.scratch import materialize
from rillforge.sources.topics import POSITION_COLUMNS

# The first record is nearly always within this many messages, which avoids parsing the rest.
_INITIAL_SCAN_MESSAGES = 100


def with_parsed(df: DataFrame, parse_expr: Column) -> DataFrame:
    """Add ``parse_expr`` as the ``parsed`` column, evaluated once per row.

    Predicate pushdown inlines a projected expression at every reference, which would repeat the
    parse many times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn("parsed", F.explode(F.array(parse_expr)))


def encode_payload(schema: RecordSchema) -> Column:
    """Serialize a row to strict JSON using source names. Null, NaN and infinities become null."""
    values = []
    for field in schema:
        value = (
            finite_or_null(F.col(field.name))
            if field.dtype == "double"
            else F.col(field.name)
        )
        values.append(value.alias(field.source_name))
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def decode_messages(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``is_record`` and the typed fields of ``payload`` to a batch or streaming DataFrame.

    Numeric strings and integers written as ``3.0`` are coerced. Missing and unparseable fields are
    null, as are all fields of a message that is not a record.
    """
    parsed_df = with_parsed(df, read_record(F.col("payload"), schema))
    return parsed_df.select(
        *df.columns, F.isnotnull("parsed").alias("is_record"), "parsed.*"
    )


def flag_records(messages_df: DataFrame) -> DataFrame:
    """Add ``is_record`` without extracting any fields."""
    flagged_df = with_parsed(messages_df, is_object(F.col("payload")))
    return flagged_df.withColumnRenamed("parsed", "is_record")


def reject_reason() -> Column:
    """Return ``empty``, ``not_object`` or ``malformed`` where ``is_record`` is false, else null."""
    return F.when(~F.col("is_record"), invalid_object_reason(F.col("payload")))


def first_record_keys(
    messages_df: DataFrame, start: tuple[int, int] | None = None
) -> list[str] | None:
    """Return the keys of the earliest record in order, or None if there are no records.

    ``start`` is an optional (partition, offset) lower bound on all messages. It lets the scan skip
    all but the first few.
    """
    search_dfs = [
        messages_df.orderBy(*POSITION_COLUMNS).limit(_INITIAL_SCAN_MESSAGES),
        messages_df,
    ]
    if start:
        partition, offset = map(F.col, POSITION_COLUMNS)
        end_offset = F.try_add(
            F.lit(start[1]).cast("bigint"), F.lit(_INITIAL_SCAN_MESSAGES)
        )
        search_dfs.insert(
            0, messages_df.filter((partition == start[0]) & (offset < end_offset))
        )
    for candidates_df in search_dfs:
        records_df = candidates_df.filter(is_object(F.col("payload")))
        row = (
            records_df.orderBy(*POSITION_COLUMNS)
            .select(object_keys(F.col("payload")))
            .first()
        )
        if row:
            return row[0]
    return None


def key_drift(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Report schema drift by counting how often each JSON key occurs in each group's records.

    Each group must have a single offset sequence. ``column_no`` is the key's position in the
    group's first record. It is null for keys missing from that record, which are dropped by a
    consumer that infers its schema from the first record.
    """
    # A null sentinel key at position 0 represents the record, so one pass also counts the records.
    keys = F.concat(F.array(F.lit(None)), object_keys(F.col("payload")))
    counts_df = materialize(
        df.select(
            *group_by, "msg_offset", F.posexplode(keys).alias("position", "key_name")
        )
        .groupBy(*group_by, "key_name")
        .agg(
            F.count("*").alias("present_count"),
            F.min("msg_offset").alias("first_offset"),
            F.min_by("position", "msg_offset").alias("position"),
        )
    )
    totals_df = counts_df.filter(F.isnull("key_name")).select(
        *group_by,
        F.col("present_count").alias("records"),
        F.col("first_offset").alias("opening_offset"),
    )
    in_first_record = F.col("first_offset") == F.col("opening_offset")
    return (
        counts_df.filter(F.isnotnull("key_name"))
        .join(totals_df, [*group_by])
        .select(
            *group_by,
            "key_name",
            "present_count",
            (F.col("records") - F.col("present_count")).alias("absent_count"),
            "first_offset",
            F.when(in_first_record, F.col("position")).alias("column_no"),
            sanitize_name(F.col("key_name")).alias("safe_name"),
        )
    )
