"""Streaming Bronze, Silver and Gold layers, each updated incrementally from upstream changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.operators.deduplication import latest_per_key
from rillforge.plans.health.layers import (
    BURDEN_MEASURES,
    INVALID,
    MESSAGE_ORDER,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    enrich,
    validate_messages,
)
from rillforge.plans.health.schema import OUTCOMES, REPORT
from rillforge.session import cached
from rillforge.sources import catalog, storage
from rillforge.streaming.bronze import BronzeTables
from rillforge.streaming.sinks import for_each_increment
from rillforge.streaming.tables import IncrementTable, KeyedTable
from rillforge.streaming.totals import RunningTotals

_VERSIONED_SILVER_SCHEMA = f"{SILVER_SCHEMA}, sent_at timestamp_ntz, partition_id int, msg_offset bigint, version_count bigint"
# Partition Silver by assigning blocks of about four million report IDs to key ranges round-robin.
_RANGE_BITS = 22
_RANGES = 4_096


class Silver:
    """The latest valid message for each report, with its topic position and version count."""

    def __init__(
        self, spark: SparkSession, folder: str, countries: DataFrame | None
    ) -> None:
        self._countries = countries
        id_range = F.pmod(F.shiftright("record_id", _RANGE_BITS), F.lit(_RANGES))
        self.reports = KeyedTable(
            spark, folder, _VERSIONED_SILVER_SCHEMA, ["record_id"], key_range=id_range
        )
        self.replaced = IncrementTable(
            spark, storage.join(folder, "replaced"), _VERSIONED_SILVER_SCHEMA
        )
        self.quarantine = IncrementTable(
            spark, storage.join(folder, "quarantine"), QUARANTINE_SCHEMA
        )

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert new Bronze messages, saving the replaced rows so Gold can retract them."""
        columns = [*REPORT.names, *MESSAGE_ORDER, "version_count"]
        with cached(validate_messages(messages)) as validated:
            self.quarantine.write(batch_id, validated.filter(F.isnotnull("reason")))
            valid = validated.filter(F.isnull("reason")).withColumn(
                "version_count", F.lit(1)
            )
            self.replaced.write(batch_id, self.reports.lookup(valid, before=batch_id))
            existing = self.replaced.read([batch_id])
            versions = valid.select(*columns).unionByName(existing.select(*columns))
            latest = latest_per_key(
                versions, ["record_id"], MESSAGE_ORDER, ["version_count"]
            )
            self.reports.upsert(batch_id, enrich(latest, self._countries))


class Gold:
    """A catalog table of disease burden per group, with a new snapshot after each micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._name = name
        group_schema = REPORT.only(*by)
        self._totals = RunningTotals(
            spark, storage.join(folder, "totals"), group_schema, OUTCOMES
        )
        self._editions = IncrementTable(
            spark,
            storage.join(folder, "editions"),
            f"{group_schema.ddl}, {BURDEN_MEASURES}",
        )

    def catch_up(self, silver: Silver) -> None:
        """Apply pending Silver micro-batches and publish the latest snapshot."""
        last_applied_id = max(self._editions.increments(), default=-1)
        silver_batch_ids = silver.reports.increments()
        for batch_id in silver_batch_ids:
            if batch_id > last_applied_id:
                self._editions.write(batch_id, self._edition(silver, batch_id))
        if silver_batch_ids:
            snapshot_path = self._editions.path(silver_batch_ids[-1])
            catalog.publish_table(
                self._spark, self._name, snapshot_path, self._editions.schema
            )

    def _edition(self, silver: Silver, batch_id: int) -> DataFrame:
        """Build a snapshot by adding a micro-batch's Silver rows and retracting replaced rows."""
        added = silver.reports.changes(batch_id)
        retracted = silver.replaced.read([batch_id])
        return self._totals.update(batch_id, added, retracted).withColumns(
            {
                "report_count": F.col("row_count"),
                "avg_mortality_rate": F.col("mortality_rate") / F.col("row_count"),
                "total_dalys": F.col("dalys"),
            }
        )

    def read(self) -> DataFrame:
        """Read the catalog table, or return an empty DataFrame before the first micro-batch."""
        if not self._editions.increments():
            return self._editions.latest()
        return catalog.read_catalog_table(self._spark, self._name)


class Lakehouse:
    """Bronze, Silver and Gold layers in one folder, fed by a single restartable stream.

    Each step of a micro-batch is written once, so a replay after a failure in any layer completes
    the remaining steps. Without ``countries``, Silver's regions and income groups are null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, countries: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._gold: list[Gold] = []
        self.bronze = BronzeTables(spark, storage.join(folder, "bronze"))
        self.silver = Silver(spark, storage.join(folder, "silver"), countries)

    def add_gold(self, database: str, table_name: str, by: Sequence[str]) -> Gold:
        """Add an incrementally maintained Gold table of disease burden, grouped on ``by``."""
        catalog.create_database(self._spark, database, self._folder)
        gold = Gold(
            self._spark,
            storage.join(self._folder, table_name),
            f"{database}.{table_name}",
            by,
        )
        self._gold.append(gold)
        return gold

    def drain(self, stream: DataFrame) -> None:
        """Process all available messages in the stream through every layer."""
        # Gold may have been added after Silver, or may be missing from this session's catalog.
        self._update_gold()
        for_each_increment(stream, self._folder, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bronze.land(batch_df, batch_id)
        self.silver.merge(self.bronze.messages.read([batch_id]), batch_id)
        self._update_gold()

    def _update_gold(self) -> None:
        for gold in self._gold:
            gold.catch_up(self.silver)

    def account(self) -> DataFrame:
        """Reconcile message counts across layers for each topic partition.

        Each Bronze row is ``malformed`` (not a JSON object), ``invalid``, ``superseded`` or a
        Silver row.
        """
        is_invalid = F.col("reason") == INVALID
        counts = [
            _aggregate_per_partition(
                self.bronze.deliveries.read(), delivered=F.sum("delivered")
            ),
            _aggregate_per_partition(
                self.bronze.messages.read(), bronze_rows=F.count("*")
            ),
            _aggregate_per_partition(
                self.silver.quarantine.read(),
                malformed=F.count_if(~is_invalid),
                invalid=F.count_if(is_invalid),
            ),
            _aggregate_per_partition(
                self.silver.reports.read(),
                silver_rows=F.count("*"),
                silver_dalys=F.sum("dalys"),
            ),
        ]
        joined = reduce(
            lambda left, right: left.join(right, "partition_id", "left"), counts
        )
        return joined.fillna(0).selectExpr(
            "partition_id",
            "delivered",
            "bronze_rows",
            "malformed",
            "invalid",
            "bronze_rows - malformed - invalid - silver_rows AS superseded",
            "silver_rows",
            "silver_dalys",
        )


def _aggregate_per_partition(df: DataFrame, **agg_exprs: Column) -> DataFrame:
    return df.groupBy("partition_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
