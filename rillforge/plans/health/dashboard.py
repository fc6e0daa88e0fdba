"""Run ad hoc SQL against the published Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rillforge.plans.health.layers import Warehouse

# Dashboard world map query: burden, leading disease and access to care by country.
BURDEN_MAP = """
WITH per_country AS (
    SELECT country,
           sum(report_count) AS report_count,
           sum(avg_mortality_rate * report_count) / sum(report_count) AS avg_mortality_rate,
           sum(total_dalys) AS total_dalys,
           min_by(disease, struct(-total_dalys, disease)) AS leading_disease
    FROM gold_burden
    GROUP BY country
),
context AS (
    SELECT country, world_region, income_group, avg(access_pct) AS avg_access_pct
    FROM silver
    GROUP BY country, world_region, income_group
)
SELECT country, world_region, income_group, report_count, avg_mortality_rate, total_dalys,
       leading_disease, avg_access_pct
FROM per_country JOIN context USING (country)
"""


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query against the warehouse's ``silver`` and ``gold_burden`` tables.

    ``parameters`` are bound to named markers such as ``:country``. The query is wrapped in a
    subquery, so any statement that would modify a table fails with a syntax error.
    """
    tables = {name: warehouse.table(name) for name in ("silver", "gold_burden")}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    statement = f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)"
    return warehouse.spark.sql(statement, args=dict(parameters or {}), **tables)
