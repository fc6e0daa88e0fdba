"""Exact deduplication using a sharded cuckoo filter index of live document digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a
single space. Only their SHA-256 digests are indexed. A document with no other match in the index
is unique, so its text is never compared. Matches are grouped by digest and verified by content.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.llm.arrays import TextArray
from rillforge.llm.cuckoo import CuckooFilter, CuckooTable, digests_to_keys
from rillforge.llm.frames import (
    bloom_filter_settings,
    configured,
    document_key,
    hint_merge_join,
    doc_id_from_key,
    store,
    store_with_metrics,
    text_or_empty,
    exclude_documents,
)
from rillforge.llm.tasks import Batches, Columns, map_batches, map_groups
from rillforge.sources import storage
from rillforge.sources.tables import create_literal_df, read_parquet

DIGESTS_PER_SHARD = 200_000

_MIN_SHARDS = 32
_BATCHES_PER_COMBINE = 50
_SHARD_SCHEMA = (
    "shard bigint, fingerprints binary, entries binary, repeated array<binary>"
)


def normalised_text() -> Column:
    """Collapse each whitespace run in ``text`` to one space. The regex skips single spaces."""
    return F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def digest_of(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Index of live document digests, stored as one cuckoo table per shard.

    Updates return a new index and leave the old one readable. Inputs must have a ``digest`` column
    with one row per document. A shard's table doubles in size whenever it overflows.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> DigestIndex:
        shard_count = max(_MIN_SHARDS, -(-expected_documents // DIGESTS_PER_SHARD))
        return cls(create_literal_df(spark, [], _SHARD_SCHEMA), shard_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        shards = read_parquet(spark, folder, _SHARD_SCHEMA)
        return cls(
            shards, storage.read_json(spark, storage.join(folder, "_shard_count"))
        )

    def save(self, folder: str) -> None:
        """Write the index atomically to a new directory."""
        spark = self.shards.sparkSession

        def write(staging_dir: str) -> None:
            self.shards.write.parquet(staging_dir)
            storage.write_json(
                spark, storage.join(staging_dir, "_shard_count"), self.shard_count
            )

        storage.write_atomically(spark, folder, write)

    def insert(self, digests: DataFrame) -> DigestIndex:
        return self._changed(digests, inserting=True)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Decrement reference counts, removing digests at zero. Unknown digests are ignored."""
        return self._changed(digests, inserting=False)

    def repeated(self) -> DataFrame:
        """Return the digests shared by more than one live document."""
        return self.shards.select(F.explode("repeated").alias("digest"))

    def hits(self, digests: DataFrame) -> DataFrame:
        """Return the digests matching a live fingerprint (false positive rate: 1 in 8,000)."""

        def probe_shard(_: tuple, batches: Batches) -> Iterator[Columns]:
            state, batches = _split_stored_shard(batches)
            if state:
                cuckoo_filter = CuckooFilter(state["fingerprints"])
                for batch in batches:
                    yield [batch["digest"].filter(cuckoo_filter.may_hold(_keys(batch)))]

        return self._by_shard(
            ["fingerprints"], digests, probe_shard, "digest binary"
        ).distinct()

    def _changed(self, digests: DataFrame, inserting: bool) -> DigestIndex:
        def update_shard(shard_key: tuple, batches: Batches) -> Iterator[Columns]:
            state, batches = _split_stored_shard(batches)
            table = (
                CuckooTable(state["fingerprints"], state["entries"]) if state else None
            )
            table = table or CuckooTable.empty()
            apply_update = table.insert if inserting else table.delete
            for batch in batches:
                apply_update(_keys(batch), batch["count"].to_numpy())
            duplicates = [
                key.tobytes() for key in table.entries["key"][table.entries["live"] > 1]
            ]
            yield shard_key, [table.fingerprints.tobytes()], [
                table.entries.tobytes()
            ], [duplicates]

        shards = self._by_shard(
            ["fingerprints", "entries"], digests, update_shard, _SHARD_SCHEMA
        )
        return replace(self, shards=store(shards))

    def _by_shard(
        self, state_cols: list[str], digests: DataFrame, func, schema: str
    ) -> DataFrame:
        """Stream each shard's state row, followed by its digest counts, through ``func``."""
        counts = map_batches(
            digests.select("digest"),
            _preaggregate_digests,
            "digest binary, count bigint",
        )
        shard_id = F.pmod(F.xxhash64("digest"), F.lit(self.shard_count))
        rows = self.shards.select("shard", *state_cols).unionByName(
            counts.withColumn("shard", shard_id), allowMissingColumns=True
        )
        return map_groups(rows, ["shard"], func, schema, [F.col("digest").isNotNull()])


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``key``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` per row.

    In each duplicate group, the row with the smallest id is kept and ``keep_id`` holds that id.
    Null text is treated as an empty string. Null ids sort last, and exactly one of any identical
    rows is kept. Other columns are ignored, and an empty input produces an empty result.
    """
    return _group_duplicates(docs).drop("keep_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return exclude_documents(
        docs, _group_duplicates(docs).filter(F.col("key") != F.col("keep_key"))
    )


def find_indexed_duplicates(
    docs: DataFrame, index: DigestIndex, live_docs: DataFrame
) -> DataFrame:
    """Find incoming ``docs`` that duplicate any of the ``live_docs`` covered by ``index``.

    Returns ``doc_id`` and ``keep_id``, the smallest live id with the same text. Only cuckoo filter
    hits are compared by content, so a false positive costs a comparison but never drops a document.
    """
    hits = store(index.hits(_normalise_and_hash(docs)))
    existing = _normalise_and_hash(live_docs).join(hits, "digest")
    existing = existing.groupBy("digest", "content").agg(
        doc_id_from_key(F.min("key")).alias("keep_id")
    )
    incoming = _normalise_and_hash(docs).join(hits, "digest")
    duplicates = incoming.join(hint_merge_join(store(existing)), ["digest", "content"])
    return duplicates.select(doc_id_from_key(F.col("key")).alias("doc_id"), "keep_id")


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and the ``digest`` of its normalised text."""
    return _normalise_and_hash(docs).drop("content")


def _normalise_and_hash(docs: DataFrame) -> DataFrame:
    contents = docs.select(
        document_key().alias("key"), normalised_text().alias("content")
    )
    return contents.withColumn("digest", digest_of(F.col("content")))


def _group_duplicates(docs: DataFrame) -> DataFrame:
    digests, metrics = store_with_metrics(compute_digests(docs), rows=F.count("*"))
    index = DigestIndex.empty(docs.sparkSession, metrics["rows"]).insert(digests)
    duplicate_digests = hint_merge_join(store(index.repeated()))
    unique = digests.join(duplicate_digests, "digest", "left_anti").withColumns(
        {
            "keep_key": F.col("key"),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    hits = store(digests.join(duplicate_digests, "digest", "left_semi").distinct())
    verified = _verified(docs, hits).select(unique.columns)
    id_cols = {
        "doc_id": doc_id_from_key(F.col("key")),
        "keep_id": doc_id_from_key(F.col("keep_key")),
    }
    return unique.unionByName(verified).withColumns(id_cols)


def _verified(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Group hits by digest and content. Map-side aggregation shrinks large groups pre-shuffle."""
    contents = _load_matched_contents(docs, hits)
    groups = contents.groupBy("digest", "content").agg(
        F.min("row").alias("keeper"), F.count("*").alias("group_size")
    )
    groups, metrics = store_with_metrics(
        groups, collided=F.count("*") > F.count_distinct("digest")
    )
    # Without hash collisions, the digest alone is a sufficient join key and the text is not needed.
    join_keys = ["digest", "content"] if metrics["collided"] else ["digest"]
    return contents.join(hint_merge_join(groups), join_keys).select(
        "row.key",
        "digest",
        F.col("keeper.key").alias("keep_key"),
        "group_size",
        (F.col("row") == F.col("keeper")).alias("kept"),
    )


def _load_matched_contents(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Materialise the hits' contents. A Bloom filter on their keys drops other rows at the scan."""
    settings = bloom_filter_settings(docs.sparkSession, hits.count())
    # Always true, but Spark only builds the Bloom filter from a join side that has a predicate.
    filtered_hits = hint_merge_join(hits.filter(F.length("digest") > 0))
    texts = docs.select(document_key().alias("key"), "text").join(filtered_hits, "key")
    # The materialised row id distinguishes otherwise identical rows.
    row_id = F.struct("key", F.monotonically_increasing_id().alias("number")).alias(
        "row"
    )
    with configured(docs.sparkSession, settings):
        return store(texts.select("digest", normalised_text().alias("content"), row_id))


def _preaggregate_digests(batches: Batches) -> Iterator[Columns]:
    """Count digests within each task so that a large duplicate group does not skew one shard."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_COMBINE)):
        yield pa.Table.from_batches(chunk)["digest"].value_counts().flatten()


def _split_stored_shard(batches: Batches) -> tuple[dict | None, Batches]:
    """Separate a shard's state row, if present, from the digest rows that follow it."""
    first_batch = next(batches)
    if first_batch["digest"][0].is_valid:
        return None, itertools.chain([first_batch], batches)
    return first_batch[:1].to_pylist()[0], itertools.chain([first_batch[1:]], batches)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return digests_to_keys(TextArray.of(batch["digest"]).data)
