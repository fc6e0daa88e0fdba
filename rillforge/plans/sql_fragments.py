"""SQL fragments shared by the ``equivalent_sql`` modules.

Those modules define each query's expected result in DuckDB SQL, over views named after the tables.
They favour clarity over scalability, and the tests use them as a reference for the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from rillforge.schema import Field, RecordSchema

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def is_blank(expr: str) -> str:
    """Build a predicate that matches null, empty or ASCII whitespace-only strings."""
    return rf"regexp_full_match(coalesce({expr}, ''), '[ \t\n\v\f\r]*')"


def number_or_null(column: str) -> str:
    """Build an expression that casts a numeric column to double and replaces NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that checks that all the given columns are finite."""
    return " AND ".join(f"isfinite({column}::DOUBLE)" for column in columns)


def is_json(expr: str) -> str:
    """Build a predicate for a single JSON value, rejecting the trailing commas DuckDB allows."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_trailing_comma = rf"regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"coalesce(json_valid({expr}) AND NOT {has_trailing_comma}, false)"


def with_entries(table: str, json_col: str = "payload") -> str:
    """Build a query that flags JSON objects as ``is_record`` and adds their ordered ``entries``."""
    return rf"""
        SELECT *, coalesce((
            SELECT list({{key: key, kind: type, text: value ->> '$'}} ORDER BY id)
            FROM json_each(CASE WHEN is_record THEN {json_col} END)), []) AS entries
        FROM (SELECT *, {is_json(json_col)} AND regexp_matches({json_col}, '^\s*\{{') AS is_record
              FROM {table})"""


def _with_fields(table: str, json_col: str, schema: RecordSchema) -> str:
    last_entries = ", ".join(
        f"[e FOR e IN entries IF e.key = '{field.source_name}'][-1] AS raw_{field.name}"
        for field in schema
    )
    return f"SELECT *, {last_entries} FROM ({with_entries(table, json_col)})"


def _text(raw_col: str) -> str:
    formatted_number = (
        f"nullif(replace({raw_col}.text::DOUBLE::VARCHAR, 'inf', 'Infinity'), 'nan')"
    )
    return f"if({raw_col}.kind = 'DOUBLE', {formatted_number}, {raw_col}.text)"


def _numeric_text(raw_col: str, string_pattern: str = DECIMAL_PATTERN) -> str:
    return f"""CASE WHEN {raw_col}.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR {raw_col}.kind = 'VARCHAR' AND regexp_full_match({raw_col}.text, {string_pattern})
        THEN {raw_col}.text END"""


def lossless_cast(expr: str, dtype: str) -> str:
    """Build a cast from a numeric string to a finite double or exact in-range integer, or null."""
    as_double = f"TRY_CAST({expr} AS DOUBLE)"
    integer_check = "" if dtype == "double" else f"AND {as_double} = trunc({as_double})"
    return f"CASE WHEN isfinite({as_double}) {integer_check} THEN TRY_CAST({expr} AS {dtype}) END"


def typed_messages(table: str, schema: RecordSchema) -> str:
    """Build a query that parses topic messages into typed fields and an ``is_record`` flag."""

    def cast_field(field: Field) -> str:
        raw_col = f"raw_{field.name}"
        value_expr = (
            _text(raw_col)
            if field.is_text
            else lossless_cast(_numeric_text(raw_col), field.dtype)
        )
        return f"{value_expr} AS {field.name}"

    field_exprs = ", ".join(map(cast_field, schema))
    return f"SELECT *, {field_exprs} FROM ({_with_fields(table, 'payload', schema)})"


def batched_records(table: str, schema: RecordSchema, batch_size: int) -> str:
    """Build a query that batches topic records and nulls fields absent from the first record."""
    field_exprs = ", ".join(
        f"""CASE WHEN '{field.source_name}' IN header AND {field.name}::VARCHAR <> ''
            THEN {field.name} END AS {field.name}""" for field in schema
    )
    return f"""
        SELECT msg_offset, batch_id, {field_exprs}
        FROM (SELECT *, (row_number() OVER arrival - 1) // {batch_size} + 1 AS batch_id,
                     first([e.key FOR e IN entries]) OVER arrival AS header
              FROM ({typed_messages(table, schema)}) WHERE is_record
              WINDOW arrival AS (ORDER BY msg_offset))"""


def typed_requests(endpoints: Iterable[str], schema: RecordSchema) -> str:
    """Build a query that coerces requests to ``endpoints``, adding ``error`` and ``error_field``."""

    def coerce_field(field: Field) -> str:
        raw_col = f"raw_{field.name}"
        if field.is_text:
            return f"{_text(raw_col)} AS {field.name}"
        if field.dtype == "double":
            numeric_expr = lossless_cast(_numeric_text(raw_col), "double")
        else:
            numeric_expr = f"TRY_CAST(trunc(TRY_CAST({_numeric_text(raw_col, INTEGER_PATTERN)} AS DOUBLE)) AS INT)"
        return f"""CASE WHEN {raw_col} IS NULL THEN 0
            WHEN {raw_col}.kind = 'BOOLEAN' THEN ({raw_col}.text = 'true')::INT
            ELSE {numeric_expr} END AS {field.name}"""

    endpoint_requests = f"(FROM score_requests WHERE endpoint IN {[*endpoints]})"
    error_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in schema.numeric_names
    )
    masked_fields = ", ".join(
        f"if(error IS NULL, {name}, NULL) AS {name}" for name in schema.names
    )
    return f"""
        SELECT * REPLACE ({masked_fields}) FROM (
            SELECT *,
                   CASE WHEN len(entries) = 0 THEN NULL {error_field_cases} END AS error_field,
                   CASE WHEN len(entries) = 0 THEN 'bad_body'
                        WHEN error_field IS NOT NULL THEN 'bad_field' END AS error
            FROM (SELECT *, {", ".join(map(coerce_field, schema))}
                  FROM ({_with_fields(endpoint_requests, "body", schema)})))"""


def vector_slots(
    table: str,
    categorical_cols: Iterable[str],
    numeric_cols: Iterable[str],
    spare: bool,
) -> str:
    """Build a query listing feature vector slots and their standard deviations over all rows."""
    feature_queries = []
    for name in categorical_cols:
        categories_query = (
            f"SELECT DISTINCT {name} AS category FROM {table} WHERE {name} IS NOT NULL"
        )
        feature_queries.append(
            f"""
            SELECT {len(feature_queries)} AS block, '{name}' AS feature, category,
                   if(category IS NULL, 'unknown', 'known') AS kind,
                   count(*) FILTER ({name} = category) AS frequency,
                   stddev_samp(({name} IS NOT DISTINCT FROM category)::INT) AS deviation
            FROM ({categories_query} {"UNION SELECT NULL" if spare else ""}), {table} GROUP BY category"""
        )
    for name in numeric_cols:
        feature_queries.append(
            f"SELECT {len(feature_queries)}, '{name}', NULL, 'measure', 0, stddev_samp({name}) FROM {table}"
        )
    return f"""
        SELECT (row_number() OVER (ORDER BY block, frequency DESC, category) - 1)::INT AS slot,
               feature, kind, category, coalesce(deviation, 0) AS std_value
        FROM ({union_all(feature_queries)})"""
