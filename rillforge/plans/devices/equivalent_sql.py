"""DuckDB SQL equivalents of the device queries."""

from rillforge.plans import sql_fragments as sql
from rillforge.plans.devices.schema import (
    BATCH_FORMAT,
    DEVICE,
    MEASURES,
    REPORTED_MEASURES,
    REQUEST_FIELDS,
)

BATCHED_RECORDS = sql.batched_records("device_messages", DEVICE, 1_000)

INGEST_AUDIT = f"""
SELECT batch_id, count(*) AS seen, count(*) FILTER (is_record) AS saved,
       min(msg_offset) FILTER (is_record) AS first_offset,
       max(msg_offset) FILTER (is_record) AS last_offset
FROM (SELECT *, count(*) FILTER (is_record) OVER earlier // 1000 + 1 AS batch_id
      FROM ({sql.with_entries("device_messages")})
      WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY batch_id"""

_BATCH_FILE_PATTERN = r"'^device_batch_([0-9]+)_([0-9]+)\.csv$'"
_BATCH_FILE_CTES = rf"""
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           NOT is_header AND NOT {sql.is_blank("line_text")} AS is_row,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM device_batch_lines),
files AS (
    SELECT *, regexp_matches(file_name, {_BATCH_FILE_PATTERN}) AS is_batch,
           TRY_CAST(regexp_extract(file_name, {_BATCH_FILE_PATTERN}, 1) AS BIGINT) AS run_epoch,
           TRY_CAST(regexp_extract(file_name, {_BATCH_FILE_PATTERN}, 2) AS BIGINT) AS batch_no,
           list_sort([name FOR name IN header IF name <> 'UserID']) AS compared,
           is_batch AND compared = {sorted(BATCH_FORMAT.schema.source_names)} AS fitting
    FROM (SELECT file_name, any_value(fields) FILTER (is_header) AS header,
                 count(*) FILTER (is_row) AS row_count
          FROM lines GROUP BY file_name)),
cells AS (
    SELECT *, CASE WHEN is_row THEN nullif(fields[column_no], '') END AS cell
    FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
          FROM files) JOIN lines USING (file_name))"""
_BATCH_ORDER = "ORDER BY run_epoch, batch_no, file_name"

BATCH_INVENTORY = f"""{_BATCH_FILE_CTES}
SELECT file_name, run_epoch, batch_no, row_number() OVER batches AS place,
       if(compared @> first(compared) OVER batches AND compared <@ first(compared) OVER batches
          AND list_unique(header) = len(header), 'ok', 'mismatch') AS status,
       row_count
FROM files WHERE is_batch WINDOW batches AS ({_BATCH_ORDER})
UNION ALL SELECT file_name, NULL, NULL, NULL, 'stray', row_count FROM files WHERE NOT is_batch"""

SKIPPED_BATCHES = f"""{_BATCH_FILE_CTES}
SELECT file_name, if(is_batch, 'other_columns', 'other_name') AS reason,
       CASE WHEN is_batch THEN array_to_string([n FOR n IN expected IF n NOT IN header], ',')
       END AS lacking_columns,
       CASE WHEN is_batch THEN array_to_string(
           list_sort(list_distinct([n FOR n IN compared IF n NOT IN expected])), ',')
       END AS unexpected_columns,
       row_count
FROM (SELECT *, {[*BATCH_FORMAT.schema.source_names]} AS expected FROM files) WHERE NOT fitting"""

SNAPSHOT_SIZES = f"""{_BATCH_FILE_CTES}
SELECT row_number() OVER batches AS version, file_name, row_count AS batch_rows,
       (sum(row_count) OVER batches)::BIGINT AS snapshot_rows, snapshot_rows >= 50 AS eligible
FROM files WHERE fitting WINDOW batches AS ({_BATCH_ORDER})"""


def _aligned_column_sql(name: str, dtype: str, source_name: str) -> str:
    text = f"fields[list_position(header, '{source_name}')]"
    if dtype == "string":
        return f"nullif({text}, '') AS {name}"
    numeric_text = (
        f"CASE WHEN regexp_full_match({text}, {sql.DECIMAL_PATTERN}) THEN {text} END"
    )
    return f"{sql.lossless_cast(numeric_text, dtype)} AS {name}"


ALIGNED_ROWS = f"""{_BATCH_FILE_CTES}
SELECT file_name, {", ".join(_aligned_column_sql(f.name, f.dtype, f.source_name) for f in BATCH_FORMAT.schema)}
FROM files JOIN lines USING (file_name) WHERE fitting AND is_row"""

_NARROWEST_TYPE = f"""CASE
    WHEN bool_and(is_digits AND TRY_CAST(cell AS INT) IS NOT NULL) FILTER (cell IS NOT NULL)
    THEN 'int'
    WHEN bool_and(is_digits AND TRY_CAST(cell AS BIGINT) IS NOT NULL) FILTER (cell IS NOT NULL)
    THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, {sql.DECIMAL_PATTERN})) THEN 'double' ELSE 'string' END"""

INFERRED_TYPES = f"""{_BATCH_FILE_CTES},
used AS (SELECT *, regexp_full_match(cell, {sql.INTEGER_PATTERN}) AS is_digits FROM cells WHERE fitting)
SELECT file_name, column_name, value_count, inferred_type, overall_type
FROM (SELECT file_name, column_name, count(cell) AS value_count, {_NARROWEST_TYPE} AS inferred_type
      FROM used GROUP BY ALL)
JOIN (SELECT column_name, {_NARROWEST_TYPE} AS overall_type FROM used GROUP BY ALL)
USING (column_name)"""

REPEATED_HEADERS = f"""{_BATCH_FILE_CTES}
SELECT file_name, column_no, column_name, row_count, echo_count, echo_count = row_count AS is_echo,
       if(is_numeric, mean, NULL) AS mean_value, if(is_numeric, low, NULL) AS min_value,
       if(is_numeric, high, NULL) AS max_value
FROM (SELECT file_name, column_no, column_name, row_count,
             count(*) FILTER (cell = column_name) AS echo_count,
             bool_and(regexp_full_match(cell, {sql.DECIMAL_PATTERN})) AS is_numeric,
             avg(TRY_CAST(cell AS DOUBLE)) AS mean, min(TRY_CAST(cell AS DOUBLE)) AS low,
             max(TRY_CAST(cell AS DOUBLE)) AS high
      FROM cells WHERE is_batch AND is_row GROUP BY ALL)"""

_RULE_PREDICATES = {
    "device_type": "IN ('Lamp Array', 'Heat Dial', 'Voice Hub', 'Door Cam', 'Alarm Panel')",
    "usage_hours_per_day": "BETWEEN 0 AND 24",
    "energy_consumption": ">= 0",
    "user_preferences": "IN (0, 1)",
    "device_age_months": "BETWEEN 0 AND 60",
    "malfunction_incidents": ">= 0",
    "smart_home_efficiency": "IN (0, 1)",
}

VIOLATIONS = sql.union_all(
    f"""SELECT row_no, '{name}' AS column_name, if(v IS NULL, 'missing', 'out_of_domain') AS problem
        FROM (SELECT row_no, {name if name == "device_type" else sql.number_or_null(name)} AS v
              FROM devices)
        WHERE v IS NULL OR NOT v {predicate}"""
    for name, predicate in _RULE_PREDICATES.items()
)

TYPE_MOMENTS = sql.union_all(
    f"""SELECT device_type, '{name}' AS feature, count(*) AS group_size, count(v) AS value_count,
               round(avg(v), 2) AS mean_value, round(stddev_pop(v), 2) AS std_value,
               min(v) AS min_value, max(v) AS max_value
        FROM (SELECT device_type, {sql.number_or_null(name)} AS v FROM devices) GROUP BY ALL"""
    for name in REPORTED_MEASURES
)

_VECTOR_ENTRIES = sql.union_all(
    [
        "SELECT row_no, 'device_type' AS name, device_type AS text, 1::DOUBLE AS v FROM complete"
    ]
    + [f"SELECT row_no, '{name}', NULL, {name} FROM complete" for name in MEASURES]
)

FEATURE_VECTORS = f"""
WITH complete AS (FROM devices WHERE {sql.all_finite(MEASURES)})
SELECT row_no, slot, feature, category, v / std_value AS scaled_value
FROM ({_VECTOR_ENTRIES})
JOIN ({sql.vector_slots("complete", ["device_type"], MEASURES, spare=False)})
ON name = feature AND text IS NOT DISTINCT FROM category
WHERE std_value > 0 AND v <> 0"""

COERCED_REQUESTS = f"""
SELECT request_id, error, error_field, {", ".join(REQUEST_FIELDS.names)}
FROM ({sql.typed_requests(["efficiency", "malfunction", "segment"], REQUEST_FIELDS)})"""
