"""Parquet tables that a stream writes one increment (micro-batch) at a time.

After a failure, Spark replays the last increment with the same ID and input. Each increment is an
immutable folder that is written atomically, so a replay skips existing output and writes only what
is missing, and readers never see a partial increment.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillforge.operators.deduplication import latest_per_key
from rillforge.sources import storage
from rillforge.sources.scratch import materialize
from rillforge.sources.tables import create_literal_df

_METADATA_FILE = "note.json"


class IncrementFolder:
    """A folder of write-once subfolders named ``increment=<id>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, increment: int | str) -> str:
        return storage.join(self.folder, f"increment={increment}")

    def has(self, increment: int | str) -> bool:
        return storage.exists(self.spark, self.path(increment))

    def increments(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed increments, limited to those below ``before`` if given."""
        names = storage.list_child_names(self.spark, self.folder)
        matches = (re.fullmatch("increment=([0-9]+)", name) for name in names)
        increments = (int(match[1]) for match in matches if match)
        return sorted(n for n in increments if before is None or n < before)

    def write_once(
        self, increment: int | str, write_fn: Callable[[str], object]
    ) -> None:
        """Write the increment's folder atomically using ``write_fn``, unless it already exists."""
        if not self.has(increment):
            storage.write_atomically(self.spark, self.path(increment), write_fn)

    def write_note(self, increment: int, metadata: Any) -> None:
        """Write the increment as a small JSON metadata file, unless it already exists."""
        self.write_once(
            increment,
            lambda path: storage.write_json(
                self.spark, storage.join(path, _METADATA_FILE), metadata
            ),
        )

    def read_note(self, increment: int) -> Any:
        return storage.read_json(
            self.spark, storage.join(self.path(increment), _METADATA_FILE)
        )


class IncrementTable(IncrementFolder):
    """A table whose increments are either appends (:meth:`read`) or snapshots (:meth:`latest`)."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str) -> None:
        super().__init__(spark, folder)
        self._ddl = ddl
        self.schema = StructType.fromDDL(ddl)

    def write(self, increment: int, df: DataFrame) -> None:
        """Write an increment using the table's schema, unless it already exists."""
        self.write_once(increment, lambda path: df.to(self.schema).write.parquet(path))

    def write_next(self, df: DataFrame) -> int:
        """Write ``df`` as the next increment and return its ID. Intended for batch jobs."""
        increment = max(self.increments(), default=-1) + 1
        self.write(increment, df)
        return increment

    def read(self, increments: Iterable[int] | None = None) -> DataFrame:
        """Read the given increments, or all increments by default."""
        increments = self.increments() if increments is None else increments
        return self.read_folders([*map(self.path, increments)])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given subfolders of the table."""
        if not paths:
            return create_literal_df(self.spark, [], self._ddl)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest increment, considering only those below ``before`` if given."""
        return self.read(self.increments(before)[-1:])


class KeyedTable:
    """A merge-on-read table with one current row per key. Each increment writes only changed rows.

    This avoids a full table rewrite per increment. Readers select the latest row for each key, and
    the current rows are compacted into a snapshot every ``snapshot_every`` increments, so a read
    never spans more than that many increments.

    ``key_range`` maps the key to one of a fixed number of integers. The table is partitioned by
    this value, so lookups and snapshots touch only the partitions that contain their keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: Sequence[str],
        snapshot_every: int = 16,
        key_range: Column | None = None,
    ) -> None:
        storage_ddl = f"{ddl}, changed_in bigint"
        self._changes = IncrementTable(
            spark, storage.join(folder, "changes"), storage_ddl
        )
        self._snapshots = IncrementTable(
            spark, storage.join(folder, "snapshots"), storage_ddl
        )
        self._key = [*key]
        self._snapshot_every = snapshot_every
        self._key_range = key_range

    def upsert(self, increment: int, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self._write(
            self._changes, increment, df.withColumn("changed_in", F.lit(increment))
        )
        if (increment + 1) % self._snapshot_every == 0:
            changed_range_ids = {
                range_id for range_id, _ in self._since_snapshot(increment + 1)
            }
            self._write(
                self._snapshots,
                increment,
                self._current(increment + 1, changed_range_ids),
            )

    def increments(self) -> list[int]:
        """Return the sorted IDs of the increments applied so far."""
        return self._changes.increments()

    def changes(self, increment: int) -> DataFrame:
        """Return the rows written by the given increment."""
        paths = [path for _, path in _list_range_folders(self._changes, [increment])]
        return self._changes.read_folders(paths).drop("changed_in")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().drop("changed_in")

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to increment ``before`` for each of the given non-null keys."""
        if not self._changes.increments(before):
            return self._current(before).drop("changed_in")
        # Materialized keys have a known size, so Spark can broadcast a small set and avoid a shuffle.
        lookup_keys_df = materialize(keys_df.select(*self._key).distinct())
        range_rows = (
            self._with_range(lookup_keys_df).select("key_range").distinct().collect()
        )
        return self._current(
            before, {range_id for (range_id,) in range_rows}, lookup_keys_df
        ).drop("changed_in")

    def _with_range(self, df: DataFrame) -> DataFrame:
        key_range = F.lit(0) if self._key_range is None else self._key_range
        return df.withColumn("key_range", key_range)

    def _write(self, table: IncrementTable, increment: int, df: DataFrame) -> None:
        df = self._with_range(df.to(table.schema))
        if self._key_range is not None:
            df = df.hint("rebalance", "key_range")
        table.write_once(increment, df.write.partitionBy("key_range").parquet)

    def _since_snapshot(self, before: int | None) -> list[tuple[int, str]]:
        last_snapshot = max(self._snapshots.increments(before), default=-1)
        newer_increments = [
            n for n in self._changes.increments(before) if n > last_snapshot
        ]
        return _list_range_folders(self._changes, newer_increments)

    def _current(
        self,
        before: int | None = None,
        range_ids: set[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        latest_snapshots = dict(
            _list_range_folders(self._snapshots, self._snapshots.increments(before))
        )
        folders = [*latest_snapshots.items(), *self._since_snapshot(before)]
        folders = [
            folder for folder in folders if range_ids is None or folder[0] in range_ids
        ]
        df = self._changes.read_folders([path for _, path in folders])
        if keys_df is not None:
            df = df.join(keys_df, self._key, "left_semi")
        if len(dict(folders)) == len(folders):
            return df
        return latest_per_key(df, self._key, ["changed_in"])


def _list_range_folders(
    table: IncrementTable, increments: Iterable[int]
) -> list[tuple[int, str]]:
    """Return the ID and path of each key range partition in the given increments, in increment order."""
    return [
        (
            int(name.removeprefix("key_range=")),
            storage.join(table.path(increment), name),
        )
        for increment in increments
        for name in storage.list_child_names(table.spark, table.path(increment))
    ]
