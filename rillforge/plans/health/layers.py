"""Silver and Gold layer definitions, and their batch rebuild from stored messages.

Silver holds the latest valid message for each report, typed and enriched with its country's region
and income group. Gold aggregates Silver's disease burden for SQL users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import SourceNotFound
from rillforge.operators.deduplication import latest_per_key
from rillforge.operators.messages import decode_messages, reject_reason
from rillforge.operators.validation import with_violations
from rillforge.plans.health.schema import COUNTRIES, REPORT, RULES
from rillforge.sources import catalog, storage
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import create_literal_df
from rillforge.sources.topics import MESSAGE_TABLE_DDL
from rillforge.streaming.tables import IncrementTable

# Sort order for deduplication: later messages supersede earlier ones for the same report.
MESSAGE_ORDER = ("sent_at", "partition_id", "msg_offset")
INVALID = "invalid"

SILVER_SCHEMA = f"{REPORT.ddl}, world_region string, income_group string"
QUARANTINE_SCHEMA = f"{MESSAGE_TABLE_DDL}, reason string, violations string"
BURDEN_MEASURES = "report_count bigint, avg_mortality_rate double, total_dalys double"
_GOLD_SCHEMA = (
    f"country string, disease string, {BURDEN_MEASURES}, first_year int, last_year int"
)
_WAREHOUSE_TABLES = {
    "silver": SILVER_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "gold_burden": _GOLD_SCHEMA,
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed, trimmed fields and add a reject ``reason`` (null if valid).

    Records that fail a validation rule are marked ``invalid`` and list their ``violations``. Other
    reasons describe why the payload could not be parsed. Only rejected messages keep their payload.
    """
    trim_exprs = {name: F.trim(name) for name in REPORT.text_names}
    validated = with_violations(
        decode_messages(messages, REPORT).withColumns(trim_exprs), RULES
    )
    reason = F.coalesce(reject_reason(), F.when(F.size("violations") > 0, INVALID))
    return validated.withColumn("reason", reason).withColumns(
        {
            "violations": F.when(
                F.col("reason") == INVALID, F.array_join("violations", ",")
            ),
            "payload": F.when(F.isnotnull("reason"), F.col("payload")),
        }
    )


def enrich(reports: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Add region and income group from the ``countries`` lookup. Unmatched rows get nulls."""
    if countries is None:
        countries = create_literal_df(reports.sparkSession, [], COUNTRIES.ddl)
    return reports.join(countries, "country", "left")


def aggregate_burden(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the report count, mean mortality, total DALYs and year range for each group."""
    return reports.groupBy(*group_cols).agg(
        F.count("*").alias("report_count"),
        F.avg("mortality_rate").alias("avg_mortality_rate"),
        F.sum("dalys").alias("total_dalys"),
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
    )


class Warehouse:
    """A database's ``silver``, ``quarantine`` and ``gold_burden`` tables, stored in one folder.

    Each build writes a full snapshot and then points the catalog table at it.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str) -> None:
        self.spark = spark
        self._folder = folder
        self._database = database

    def build_silver(
        self, bronze: DataFrame, countries: DataFrame | None = None
    ) -> DataFrame:
        """Validate, deduplicate and enrich Bronze into Silver, quarantining rejected messages."""
        validated = materialize(validate_messages(bronze))
        rejected = validated.filter(F.isnotnull("reason")).drop(*REPORT.names)
        self._replace("quarantine", rejected.distinct())
        valid = validated.filter(F.isnull("reason")).select(
            *REPORT.names, *MESSAGE_ORDER
        )
        latest = latest_per_key(valid, ["record_id"], MESSAGE_ORDER)
        return self._replace("silver", enrich(latest, countries))

    def build_gold(self) -> DataFrame:
        """Aggregate the stored Silver table by country and disease."""
        return self._replace(
            "gold_burden",
            aggregate_burden(self.table("silver"), ["country", "disease"]),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table's latest snapshot through the catalog, registering it if needed."""
        snapshots = self._editions(name)
        versions = snapshots.increments()
        if not versions:
            raise SourceNotFound(
                f"{self._folder} holds no {name} table; build it first"
            )
        full_name = f"{self._database}.{name}"
        catalog.create_database(self.spark, self._database, self._folder)
        catalog.publish_table(
            self.spark, full_name, snapshots.path(versions[-1]), snapshots.schema
        )
        return catalog.read_catalog_table(self.spark, full_name)

    def _editions(self, name: str) -> IncrementTable:
        return IncrementTable(
            self.spark, storage.join(self._folder, name), _WAREHOUSE_TABLES[name]
        )

    def _replace(self, name: str, df: DataFrame) -> DataFrame:
        self._editions(name).write_next(df)
        return self.table(name)
