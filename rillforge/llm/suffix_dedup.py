"""Exact substring deduplication across documents, using sharded suffix arrays.

Candidate passages are sharded so that equal substrings are co-located, and identical passages are
sorted only once. In a shard's suffix array, the occurrences of a substring are adjacent entries
with a long enough common prefix (LCP), and all but those in the earliest document are marked as
duplicates. Hot shard keys are salted across several shards, and the substrings that those shards
leave unmarked are then deduplicated with a group-by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillforge.llm.arrays import TextArray, run_starts
from rillforge.llm.frames import (
    document_key,
    hint_merge_join,
    store,
    store_with_metrics,
    text_or_empty,
)
from rillforge.llm.induced_sort import MAX_PREFIX, sorted_suffixes
from rillforge.llm.shared_passages import find_shared_passages
from rillforge.llm.spill import ArrayBuilder, Workspace
from rillforge.llm.tasks import Batches, Columns, map_groups
from rillforge.sources import storage
from rillforge.sources.scratch import get_shared_folder

# Terminates each passage in a shard, so that no run of one symbol is longer than a passage.
_SEPARATOR = b"\xff"
_SHARDS_PER_CORE = 4
# A shard key (``home``) is salted only if its passages would fill more shards than this.
_MAX_OVERFILL = 2
_SPANS_SCHEMA = "passage bigint, offset bigint, size bigint, repeated boolean"


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and spill settings. None of them affects the result.

    Each of a task's queues holds ``memory_tuples`` tuples in memory, regardless of shard size. The
    rest spills to anonymous files in ``spill_dir``, which defaults to the shared folder. If that is
    not mounted as a file system and ``spill_dir`` is unset, shards are sorted in memory, so keep
    them small.
    """

    shard_bytes: int = 2**22
    memory_tuples: int = 2**20
    spill_dir: str | None = None


def remove_repeats(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``removed``, the maximal ranges of duplicate UTF-8 bytes, and ``kept``, the other bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in the input
    text of a document with a smaller ``doc_id``. Ranges have a zero-based ``start`` and an exclusive
    ``end``, and may split a multi-byte character. Null text is treated as empty and null ids sort
    last. Rows with the same id are never deduplicated against each other, and duplicate rows get
    the same result. Existing output columns are replaced, and empty input gives empty output.
    """
    if not 0 < length <= MAX_PREFIX:
        raise ValueError(f"The length must be between 1 and {MAX_PREFIX}")
    data = text_or_empty().cast("binary").alias("data")
    keyed = docs.select(document_key().alias("key"), data, F.struct("*").alias("row"))
    ranges = store(_merged(_find_repeated_spans(keyed.drop("row"), length, sharding)))
    empty_ranges = F.array().cast("array<struct<start: bigint, end: bigint>>")
    joined = keyed.drop("data").join(hint_merge_join(ranges), "key", "left")
    removed = F.coalesce("removed", empty_ranges)
    remaining_bytes = _remove_byte_ranges(
        F.coalesce("row.text", F.lit("")).cast("binary"), removed
    )
    row = F.col("row").withField("removed", removed).withField("kept", remaining_bytes)
    return joined.select(row.alias("row")).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) of duplicate bytes."""
    digest = F.unhex(F.sha2("data", 256)).alias("digest")
    occurrences = store(find_shared_passages(texts, length))
    passages, metrics = store_with_metrics(
        occurrences.groupBy("home", "data")
        .agg(F.min("key.id").alias("first_id"))
        .select("*", digest, F.monotonically_increasing_id().alias("passage")),
        bytes=F.zeroifnull(F.sum(F.length("data"))),
    )
    repeats = _find_passage_repeats(passages, metrics["bytes"], length, sharding)

    joined = occurrences.select(
        "key", "start", F.length("data").alias("whole"), digest
    ).join(hint_merge_join(passages.select("digest", "passage", "first_id")), "digest")
    is_duplicate = F.col("key.id") > F.col("first_id")
    full_spans = joined.filter(is_duplicate).select(
        "key", "start", F.col("whole").alias("size")
    )
    partial_spans = joined.filter(~is_duplicate).join(
        hint_merge_join(repeats), "passage"
    )
    partial_spans = partial_spans.select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "size"
    )
    return full_spans.unionByName(partial_spans).withColumn(
        "end", F.col("start") + F.col("size")
    )


def _find_passage_repeats(
    passages: DataFrame, total_bytes: int, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the spans of each distinct passage that also occur in an earlier document's passage."""
    spark = passages.sparkSession
    spill_dir = sharding.spill_dir or _mounted_shared_folder(spark)
    workspace = Workspace(spill_dir, sharding.memory_tuples)
    min_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    num_shards = max(min_shards, -(-total_bytes // sharding.shard_bytes))

    shards_needed = F.ceil(
        F.sum(F.length("data")) / max(total_bytes / num_shards, 1)
    ).alias("shards")
    hot_keys = store(
        passages.groupBy("home")
        .agg(shards_needed)
        .filter(F.col("shards") > _MAX_OVERFILL)
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("passage"), F.col("shards")))
    shards = passages.join(hot_keys, "home", "left").select(
        F.pmod(F.hash("home") + salt, F.lit(num_shards)).cast("int").alias("shard"),
        F.isnotnull("shards").alias("spread"),
        "passage",
        "first_id",
        F.concat("data", F.lit(_SEPARATOR)).alias("data"),
    )

    def find_shard_spans(_: tuple, batches: Batches) -> Iterator[Columns]:
        return _Shard(batches, workspace).spans(length)

    spans = store(
        map_groups(
            shards, ["shard"], find_shard_spans, _SPANS_SCHEMA, groups=num_shards
        )
    )
    repeats = spans.filter("repeated").drop("repeated")
    if hot_keys.isEmpty():
        return repeats
    unmarked = passages.join(hot_keys, "home").join(
        hint_merge_join(spans.filter("NOT repeated")), "passage"
    )
    return repeats.unionByName(
        store(_find_cross_shard_repeats(store(unmarked), length))
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    location = urlparse(storage.qualify_path(spark, get_shared_folder(spark)))
    return location.path if location.scheme == "file" else None


class _Shard:
    """Passages concatenated in the workspace, each with the id of its earliest document."""

    def __init__(self, batches: Batches, workspace: Workspace) -> None:
        self.workspace = workspace
        text = ArrayBuilder(workspace, np.uint8)
        rows = ArrayBuilder(workspace, np.int32)
        bounds, passages, first_ids = (
            ArrayBuilder(workspace, np.int64) for _ in range(3)
        )
        is_salted = ArrayBuilder(workspace, bool)
        bounds.extend(np.array([0]))
        for batch in batches:
            texts = TextArray.of(batch["data"])
            bounds.extend(text.length + texts.offsets[1:])
            row_indices = np.arange(len(texts), dtype=np.int32) + passages.length
            rows.extend(np.repeat(row_indices, texts.lengths))
            text.extend(texts.data)
            passages.extend(batch["passage"].to_numpy())
            first_ids.extend(batch["first_id"].to_numpy())
            is_salted.extend(np.asarray(batch["spread"]))
        self.text = text.finish()
        self.rows = rows.finish()
        self.bounds = bounds.finish()
        self.passages = passages.finish()
        self.first_ids = first_ids.finish()
        self.spread = is_salted.finish()

    def spans(self, length: int) -> Iterator[Columns]:
        """Yield this shard's duplicate spans, plus the unmarked spans of salted passages."""
        repeated = self._mark_repeated(length)
        for block in self.workspace.slices(len(repeated)):
            unmarked = self.spread[self.rows[block]] & ~repeated[block]
            unmarked[unmarked] = self._is_whole(
                block.start + np.flatnonzero(unmarked), length
            )
            for is_repeated, mask in ((True, repeated[block]), (False, unmarked)):
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                starts = block.start + edges[::2]
                sizes = edges[1::2] - edges[::2] + length - 1
                rows = self.rows[starts]
                repeated_flags = np.full(len(starts), is_repeated)
                yield self.passages[rows], starts - self.bounds[
                    rows
                ], sizes, repeated_flags

    def _is_whole(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return whether the substring at each position ends within its own passage."""
        return positions + length < self.bounds.take(self.rows[positions] + 1)

    def _mark_repeated(self, length: int) -> np.ndarray:
        repeated = self.workspace.array(len(self.text), bool)
        # Unmarked positions from the previous block's last group, carried over as group 0.
        pending = np.empty(0, np.int64)
        for positions, lcp in sorted_suffixes(self.text, length, self.workspace):
            is_group_start = np.concatenate(
                [np.zeros(len(pending), bool), lcp < length]
            )
            groups = np.cumsum(is_group_start)
            positions = np.concatenate([pending, positions])
            last_group = groups[-1]
            candidates = np.flatnonzero(
                ~is_group_start | np.append(~is_group_start[1:], True)
            )
            groups = groups[candidates]
            positions = positions[candidates]
            in_bounds = self._is_whole(positions, length)
            groups = groups[in_bounds]
            positions = positions[in_bounds]
            doc_ids = self.first_ids[self.rows[positions]]

            starts = run_starts(groups)
            sizes = np.diff(starts, append=len(groups))
            is_duplicate = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, starts), sizes
            )
            repeated[positions[is_duplicate]] = True
            pending = positions[~is_duplicate & (groups == last_group)]
        return repeated


def _find_cross_shard_repeats(unmarked: DataFrame, length: int) -> DataFrame:
    """Find substring occurrences that are the earliest in their shard but not across all shards.

    The input is already deduplicated within each shard.
    """
    offset = F.explode(F.sequence("offset", F.col("offset") + F.col("size") - length))
    substrings = unmarked.withColumn("offset", offset).select(
        "passage",
        "first_id",
        "offset",
        F.substring("data", F.col("offset") + 1, length).alias("bytes"),
    )
    id_bounds = F.min("first_id").alias("earliest"), F.max("first_id").alias("latest")
    shared = store(
        substrings.groupBy("bytes").agg(*id_bounds).filter("earliest < latest")
    )
    repeats = substrings.join(hint_merge_join(shared), "bytes").filter(
        F.col("first_id") > F.col("earliest")
    )
    return repeats.select("passage", "offset", F.lit(length).alias("size"))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted list of ranges per document.

    Each group holds only one document's spans.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    range_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    ranges = (
        spans.withColumn("opening", range_start)
        .withColumn("run", F.max("opening").over(window))
        .groupBy("key", F.col("run").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    removed = F.sort_array(F.collect_list(F.struct("start", "end")))
    return ranges.groupBy("key").agg(removed.alias("removed"))


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    # Bind the bytes to a lambda variable to avoid re-encoding the text for every gap.
    return F.transform(F.array(data), concat_gaps)[0]
