"""DuckDB SQL equivalents of the health queries."""

from rillforge.plans import sql_fragments as sql
from rillforge.plans.health.schema import FACTORS, OUTCOMES, REPORT

BRONZE = (
    "SELECT DISTINCT partition_id, msg_offset, sent_at, payload FROM health_messages"
)

_LAYER_CTES = f"""
WITH judged AS (
    SELECT * REPLACE (trim(country, ' ') AS country, trim(disease, ' ') AS disease,
                      trim(disease_class, ' ') AS disease_class),
           coalesce(record_id IS NOT NULL AND NOT {sql.is_blank("country")}
                    AND NOT {sql.is_blank("disease")} AND mortality_rate BETWEEN 0 AND 100
                    AND dalys >= 0, false) AS is_valid
    FROM ({sql.typed_messages(f"({BRONZE})", REPORT)})),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY is_valid, record_id) AS version_count,
           is_valid AND row_number() OVER (
               PARTITION BY is_valid, record_id
               ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1 AS is_latest
    FROM judged),
silver AS (FROM ranked LEFT JOIN countries USING (country) WHERE is_latest)"""
_BURDEN_AGGREGATES = """count(*) AS report_count, avg(mortality_rate) AS avg_mortality_rate,
       sum(dalys) AS total_dalys"""

SILVER = f"{_LAYER_CTES} SELECT {', '.join(REPORT.names)}, world_region, income_group FROM silver"

SILVER_VERSIONS = f"""{_LAYER_CTES}
SELECT record_id, country, disease, mortality_rate, dalys, sent_at, version_count FROM silver"""

BURDEN_BY_COUNTRY = f"""{_LAYER_CTES}
SELECT country, disease, {_BURDEN_AGGREGATES}, min(report_year) AS first_year, max(report_year) AS last_year
FROM silver GROUP BY ALL"""

BURDEN_BY_YEAR = f"{_LAYER_CTES} SELECT disease, report_year, {_BURDEN_AGGREGATES} FROM silver GROUP BY ALL"

BURDEN_MAP = f"""{_LAYER_CTES}
SELECT country, world_region, income_group, {_BURDEN_AGGREGATES},
       first(disease ORDER BY disease_dalys DESC, disease) AS leading_disease,
       avg(access_pct) AS avg_access_pct
FROM (SELECT *, sum(dalys) OVER (PARTITION BY country, disease) AS disease_dalys FROM silver)
GROUP BY ALL"""

MESSAGE_RECONCILIATION = f"""{_LAYER_CTES}
FROM (SELECT partition_id, count(*) AS delivered FROM health_messages GROUP BY ALL)
JOIN (SELECT partition_id, count(*) AS bronze_rows, count(*) FILTER (NOT is_record) AS malformed,
             count(*) FILTER (is_record AND NOT is_valid) AS invalid,
             count(*) FILTER (is_valid AND NOT is_latest) AS superseded,
             count(*) FILTER (is_latest) AS silver_rows,
             coalesce(sum(dalys) FILTER (is_latest), 0) AS silver_dalys
      FROM ranked GROUP BY ALL)
USING (partition_id)"""

FIRST_DISTINCT = sql.union_all(
    [
        f"""SELECT '{name}' AS column_name,
                   row_number() OVER (ORDER BY min(record_id))::INT AS place, true AS found,
                   {name} AS text_value, count({name}) OVER () AS distinct_count
            FROM health_stats GROUP BY {name} QUALIFY place <= 10"""
        for name in REPORT.text_names
    ]
    + ["SELECT 'summary', 0, false, NULL, NULL"]
)

_REPORTS_CTE = """
WITH reports AS (
    SELECT DISTINCT * REPLACE (trim(country, ' ') AS country, trim(disease, ' ') AS disease)
    FROM health_stats
    WHERE isfinite(mortality_rate + dalys) AND mortality_rate BETWEEN 0 AND 100 AND dalys >= 0)"""

INCOME_DISPARITY = f"""{_REPORTS_CTE},
classes AS (
    SELECT income_group, disease_class, count(*) AS report_count,
           count(DISTINCT country) FILTER (NOT {sql.is_blank("country")}) AS country_count,
           avg(mortality_rate) AS avg_mortality_rate, avg(dalys) AS avg_dalys
    FROM reports LEFT JOIN countries USING (country) GROUP BY ALL)
SELECT own.*, own.avg_mortality_rate / nullif(rich.avg_mortality_rate, 0) AS mortality_ratio
FROM classes own LEFT JOIN (FROM classes WHERE income_group = 'high') rich
ON own.disease_class IS NOT DISTINCT FROM rich.disease_class"""

DOUBLE_BURDEN = f"""{_REPORTS_CTE}
SELECT *, communicable_dalys / nullif(communicable_dalys + noncommunicable_dalys, 0)
           AS communicable_share
FROM (SELECT country, world_region, income_group, count(record_id) AS report_count,
             sum(if(disease_class = 'communicable', dalys, 0)) AS communicable_dalys,
             sum(if(disease_class = 'noncommunicable', dalys, 0)) AS noncommunicable_dalys
      FROM countries
      LEFT JOIN (FROM reports WHERE disease_class IN ('communicable', 'noncommunicable'))
      USING (country) GROUP BY ALL)"""

TOP_DISEASES = f"""{_REPORTS_CTE}
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY total_dalys DESC, disease)::INT AS place,
       disease, total_dalys,
       total_dalys / nullif(sum(total_dalys) OVER (PARTITION BY country), 0) AS dalys_share
FROM (SELECT country, disease, sum(dalys) AS total_dalys FROM reports
      WHERE NOT {sql.is_blank("country")} AND NOT {sql.is_blank("disease")} GROUP BY ALL)
QUALIFY place <= 10"""

YEARLY_TREND = f"""{_REPORTS_CTE},
yearly AS (
    SELECT world_region, disease, report_year, {_BURDEN_AGGREGATES}
    FROM reports LEFT JOIN countries USING (country)
    WHERE NOT {sql.is_blank("disease")} AND report_year IS NOT NULL GROUP BY ALL)
SELECT own.*, earlier.avg_mortality_rate AS prior_mortality_rate
FROM yearly own LEFT JOIN yearly earlier
ON own.world_region IS NOT DISTINCT FROM earlier.world_region AND own.disease = earlier.disease
   AND own.report_year::BIGINT - 1 = earlier.report_year"""

FACTOR_CORRELATIONS = _REPORTS_CTE + sql.union_all(
    f"""SELECT disease, '{factor}' AS factor, '{outcome}' AS outcome, count(x) AS pair_count,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
        FROM (SELECT disease, if(isfinite({factor}), {factor}, NULL) AS x,
                     if(isfinite({factor}), {outcome}, NULL) AS y
              FROM reports WHERE NOT {sql.is_blank("disease")})
        GROUP BY disease"""
    for factor in FACTORS
    for outcome in OUTCOMES
)
