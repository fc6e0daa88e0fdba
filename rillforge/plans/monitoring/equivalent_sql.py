"""DuckDB SQL equivalents of the monitoring queries."""

from rillforge.plans import sql_fragments as sql
from rillforge.plans.devices.schema import DEVICE, REQUEST_FIELDS
from rillforge.plans.health.schema import FACTORS, REPORT
from rillforge.plans.ratings.schema import RATING
from rillforge.plans.traffic.schema import OBSERVATION

_MESSAGES = sql.with_entries(
    "(SELECT 'device' AS topic, * FROM device_messages "
    "UNION ALL SELECT 'traffic', * FROM traffic_messages)"
)

KEY_DRIFT = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS record_count,
           first([name FOR name, i IN names IF list_position(names, name) = i])
               OVER (PARTITION BY topic ORDER BY msg_offset) AS header
    FROM (SELECT topic, msg_offset, [e.key FOR e IN entries] AS names
          FROM ({_MESSAGES}) WHERE is_record))
SELECT topic, key_name, count(*) AS present_count, record_count - count(*) AS absent_count,
       min(msg_offset) AS first_offset, list_position(header, key_name) AS column_no,
       regexp_replace(replace(key_name, ' ', '_'), '[^A-Za-z0-9_]', '', 'g') AS safe_name
FROM (SELECT *, unnest(list_distinct(names)) AS key_name FROM records)
GROUP BY topic, key_name, record_count, header"""

REJECTS = f"""
SELECT topic, msg_offset,
       CASE WHEN {sql.is_blank("payload")} THEN 'empty'
            WHEN {sql.is_json("payload")} THEN 'not_object' ELSE 'malformed' END AS reason,
       payload
FROM ({_MESSAGES}) WHERE NOT is_record"""

DAILY_MESSAGE_COUNTS = f"""
SELECT topic, sent_at::DATE AS sent_date, count(*) AS seen, count(*) FILTER (is_record) AS accepted,
       count(*) FILTER (NOT is_record) AS rejected, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM ({_MESSAGES}) GROUP BY ALL"""

# Map each endpoint to its request schema and its label field, if the schema includes one.
_ENDPOINTS = {
    "efficiency": (REQUEST_FIELDS, None),
    "malfunction": (REQUEST_FIELDS, "malfunction_incidents"),
    "segment": (REQUEST_FIELDS, None),
    "density": (OBSERVATION, "traffic_density"),
    "peak_hour": (OBSERVATION, "is_peak_hour"),
    "energy": (OBSERVATION, "energy_consumption"),
    "mortality": (REPORT.only(*FACTORS), None),
}

DAILY_REQUEST_QUALITY = sql.union_all(
    f"""SELECT endpoint, received_at::DATE AS request_date, count(*) AS request_count,
               count(*) FILTER (error = 'bad_body') AS bad_body,
               count(*) FILTER (error = 'bad_field') AS bad_field,
               count(*) FILTER (error IS NULL) AS well_formed,
               count(*) FILTER (error IS NULL AND (
                   {" OR ".join(f"raw_{n} IS NULL" for n in fields.without(label).numeric_names)}
               )) AS defaulted
        FROM ({sql.typed_requests([endpoint], fields)}) GROUP BY ALL"""
    for endpoint, (fields, label) in _ENDPOINTS.items()
)

UNSEEN_CATEGORIES = sql.union_all(
    f"""WITH bodies AS (
            SELECT request_id, body AS payload FROM score_requests WHERE endpoint IN {endpoints})
        SELECT '{name}' AS feature, {name} AS category, count(*) AS request_count,
               min(request_id) AS first_request_id
        FROM ({sql.typed_messages("bodies", fields.only(name))}) ANTI JOIN {table} USING ({name})
        WHERE {name} IS NOT NULL GROUP BY ALL"""
    for table, fields, endpoints in (
        ("devices", REQUEST_FIELDS, ["efficiency", "malfunction", "segment"]),
        ("traffic", OBSERVATION, ["density", "peak_hour", "energy"]),
    )
    for name in fields.text_names
)

_SOURCES = {
    "ratings": RATING,
    "devices": DEVICE,
    "traffic": OBSERVATION,
    "health_stats": REPORT,
}

MISSING_COUNTS = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               count(*) - count({field.name if field.is_text else sql.number_or_null(field.name)})
                   AS missing_count,
               count(*) AS row_count, missing_count / row_count AS missing_share
        FROM {table} HAVING missing_count > 0"""
    for table, schema in _SOURCES.items()
    for field in schema
)
