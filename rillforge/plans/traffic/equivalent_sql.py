"""DuckDB reference SQL that defines the expected results of the traffic queries."""

from rillforge.plans import sql_fragments as sql
from rillforge.plans.traffic.schema import CATEGORIES, MEASURES, OBSERVATION

_MESSAGES = sql.typed_messages("traffic_messages", OBSERVATION)
_COLUMNS = ", ".join(OBSERVATION.names)

BATCHED_RECORDS = sql.batched_records("traffic_messages", OBSERVATION, 100_000)

BATCH_POSITIONS = """
SELECT row_no, earlier // 100000 + 1 AS batch_id, earlier % 100000 + 1 AS place
FROM (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS earlier FROM traffic)"""

_CELLS = sql.union_all(
    f"""SELECT row_no, '{field.name}' AS column_name, {position} AS column_no,
               '{field.dtype}' AS data_type,
               {field.name if field.is_text else "NULL"} AS text_value,
               {"NULL::DOUBLE" if field.is_text else sql.number_or_null(field.name)} AS num_value
        FROM traffic""" for position, field in enumerate(OBSERVATION, start=1)
)

TABLE_INFO = f"""
SELECT column_name, column_no, data_type, count(text_value) + count(num_value) AS present_count,
       count(*) AS row_count, 11 AS column_count
FROM ({_CELLS}) GROUP BY ALL"""

COLUMN_PROFILES = f"""
WITH cells AS ({_CELLS})
FROM (SELECT column_name, data_type, count(text_value) + count(num_value) AS present_count,
             count(*) - present_count AS missing_count, avg(num_value) AS mean_value,
             stddev_samp(num_value) AS std_value, min(num_value) AS min_value,
             quantile_cont(num_value, 0.25) AS p25, quantile_cont(num_value, 0.5) AS median,
             quantile_cont(num_value, 0.75) AS p75, max(num_value) AS max_value,
             if(data_type = 'string', count(DISTINCT text_value), NULL) AS distinct_count
      FROM cells GROUP BY column_name, data_type)
LEFT JOIN (SELECT column_name, text_value AS top_value, count(*) AS top_count
           FROM cells WHERE text_value IS NOT NULL GROUP BY column_name, text_value
           QUALIFY row_number() OVER (
               PARTITION BY column_name ORDER BY top_count DESC, top_value) = 1)
USING (column_name)"""

COLUMN_DOMAINS = f"""
SELECT column_name, place, data_type = 'string' OR distinct_count <= 20 AS listed, distinct_count,
       text_value, num_value, if(listed, NULL, low) AS min_value,
       if(listed, NULL, high) AS max_value
FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_seen) AS place,
             count(*) OVER whole AS distinct_count, min(num_value) OVER whole AS low,
             max(num_value) OVER whole AS high
      FROM (SELECT column_name, data_type, text_value, num_value, min(row_no) AS first_seen
            FROM ({_CELLS}) GROUP BY ALL)
      WINDOW whole AS (PARTITION BY column_name))
WHERE listed OR place <= 5"""

_RULE_PREDICATES = {
    "city": "IN ('Varnoth', 'Quillmere', 'Ostrelle', 'Brénvik', 'Tesk Harbor', 'Yarrowgate')",
    "vehicle_type": "IN ('Pod', 'Shuttle', 'Cargo Glider', 'Trike')",
    "weather": "IN ('Fair', 'Drizzle', 'Dust Haze', 'Sleet', 'Gale')",
    "economic_condition": "IN ('Steady', 'Upswing', 'Slump')",
    "day_of_week": "SIMILAR TO '(Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day'",
    "hour_of_day": "BETWEEN 0 AND 23",
    "speed": ">= 0",
    "is_peak_hour": "IN (0, 1)",
    "random_event_occurred": "IN (0, 1)",
    "energy_consumption": ">= 0",
    "traffic_density": ">= 0",
}

VIOLATION_COUNTS = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (v {predicate}) AS passed_count,
               count(*) - count(v) AS missing_count, count(v) - passed_count AS invalid_count,
               min(row_no) FILTER (v IS NULL OR NOT v {predicate}) AS first_bad_row
        FROM (SELECT row_no, {name if name in CATEGORIES else sql.number_or_null(name)} AS v
              FROM traffic)""" for name, predicate in _RULE_PREDICATES.items()
)

_VIOLATION_EXPRS = ", ".join(
    f"if({name} {predicate}, NULL, '{name}')"
    for name, predicate in _RULE_PREDICATES.items()
)

MESSAGE_VALIDATION_RESULTS = f"""
SELECT msg_offset,
       CASE WHEN NOT is_record THEN 'rejected' WHEN broken = '' THEN 'clean' ELSE 'invalid'
       END AS status,
       if(status = 'invalid', broken, NULL) AS violations
FROM (SELECT *, concat_ws(',', {_VIOLATION_EXPRS}) AS broken FROM ({_MESSAGES}))"""

DISTINCT_OBSERVATIONS = f"""
SELECT min(row_no) AS row_no, count(*) AS copies, {_COLUMNS} FROM traffic GROUP BY ALL"""

_CITY_VALUES = sql.union_all(
    f"SELECT city, '{name}' AS feature, {name}::VARCHAR AS category FROM traffic"
    for name in (*CATEGORIES[1:], "is_peak_hour")
)

CITY_VALUE_COUNTS = f"""
SELECT *, row_number() OVER (
           PARTITION BY city, feature ORDER BY row_count DESC, category NULLS LAST)::INT AS place
FROM (SELECT *, count(*) AS row_count FROM ({_CITY_VALUES}) GROUP BY ALL)"""

BUSIEST_SLOTS = """
SELECT city, row_number() OVER (
           PARTITION BY city ORDER BY round(avg_density, 9) DESC, day_of_week, hour_of_day
       )::INT AS place,
       day_of_week, hour_of_day, row_count, avg_density
FROM (SELECT city, day_of_week, hour_of_day, count(*) AS row_count,
             avg(traffic_density) AS avg_density
      FROM traffic
      WHERE city IS NOT NULL AND day_of_week IS NOT NULL AND hour_of_day IS NOT NULL
        AND isfinite(traffic_density)
      GROUP BY ALL)
QUALIFY place <= 10"""

CITY_HOUR_MEANS = f"""
SELECT city, hour_of_day, count(*) AS record_count, avg(speed) AS avg_speed,
       avg(energy_consumption) AS avg_energy, avg(traffic_density) AS avg_density
FROM ({_MESSAGES}) WHERE is_record GROUP BY ALL"""

CATEGORY_INDEX = sql.union_all(
    f"""SELECT '{name}' AS feature,
               (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS category_index,
               {name} AS category, count(*) AS row_count
        FROM traffic WHERE {name} IS NOT NULL GROUP BY {name}
        UNION ALL
        SELECT '{name}', count(DISTINCT {name})::INT, NULL, count(*) - count({name}) FROM traffic"""
    for name in CATEGORIES
)

_DENSITY_MEASURES = OBSERVATION.without("traffic_density").numeric_names

FEATURE_SCALES = f"""
WITH complete AS (FROM traffic WHERE {sql.all_finite(MEASURES)})
{sql.vector_slots("complete", CATEGORIES, _DENSITY_MEASURES, spare=True)}"""

_REQUEST_ENTRIES = sql.union_all(
    [
        f"""SELECT request_id, '{name}' AS name, category AS text, 1::DOUBLE AS v
            FROM requests LEFT JOIN slots ON feature = '{name}' AND category = {name}"""
        for name in CATEGORIES
    ]
    + [
        f"SELECT request_id, '{name}', NULL, {name} FROM requests"
        for name in _DENSITY_MEASURES
    ]
)

REQUEST_VECTORS = f"""
WITH slots AS ({FEATURE_SCALES}),
requests AS (FROM ({sql.typed_requests(["density"], OBSERVATION)}) WHERE error IS NULL)
SELECT request_id, slot, v / std_value AS scaled_value
FROM ({_REQUEST_ENTRIES}) JOIN slots ON name = feature AND text IS NOT DISTINCT FROM category
WHERE std_value > 0 AND v <> 0"""

COERCED_REQUESTS = f"""
SELECT request_id, error, error_field, {_COLUMNS}
FROM ({sql.typed_requests(["density", "peak_hour", "energy"], OBSERVATION)})"""

PEAK_HOUR_BASELINE = """
SELECT city, count(*) AS row_count, count(*) FILTER (guess AND peak) AS true_pos,
       count(*) FILTER (guess AND NOT peak) AS false_pos,
       count(*) FILTER (NOT guess AND NOT peak) AS true_neg,
       count(*) FILTER (NOT guess AND peak) AS false_neg, avg((guess = peak)::INT) AS accuracy
FROM (SELECT city, is_peak_hour = 1 AS peak,
             avg(is_peak_hour) OVER (PARTITION BY hour_of_day) > 0.5 AS guess
      FROM traffic WHERE hour_of_day IS NOT NULL AND is_peak_hour IN (0, 1))
GROUP BY city"""

GROUP_MEAN_BASELINE = sql.union_all(
    f"""SELECT '{name}' AS target, count(*) AS row_count, sqrt(avg(from_group ** 2)) AS rmse,
               sqrt(avg(from_all ** 2)) AS constant_rmse
        FROM (SELECT {name} - avg({name}) OVER (PARTITION BY city, vehicle_type, is_peak_hour)
                         AS from_group,
                     {name} - avg({name}) OVER () AS from_all
              FROM traffic WHERE isfinite({name}))"""
    for name in ("traffic_density", "energy_consumption")
)
