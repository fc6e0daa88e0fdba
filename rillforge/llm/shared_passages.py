"""Shard a corpus so that equal byte strings are co-located, pruning those that cannot be duplicates.

A *window* is a fixed-length substring. Its *anchor* is its minimizer: the smallest hash of its
substrings of half that length. Equal windows have equal anchors, and adjacent windows usually do.
A window can occur in two documents only if its anchor does. Each shared anchor is assigned one
shard key, its *home*, and consecutive windows with the same home form a *passage*.
Hash collisions can cause false positives but never false negatives.

Texts are chunked and hashed into bounded-size partitions (the ``lot`` column). Each partition emits
each anchor once, and receives one home assignment for it if it is shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.llm.arrays import (
    GOLDEN_GAMMA,
    TextArray,
    bounded_slices,
    low_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from rillforge.llm.frames import KEY_TYPE, store
from rillforge.llm.tasks import Batches, Columns, map_groups

# Size in bytes of the document region a home identifies; also the maximum windows per passage.
REGION = 4_096

_CHUNK_BYTES = 16 * REGION
_PARTITION_BYTES = 2**23
_PARTITIONS_PER_CORE = 4
_BLOCK_BYTES = 2**17
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4"), ("documents", "u1")])
_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<i8"), ("home", "<u4")])


def find_shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return passages (``key``, ``start``, ``home``, ``data``) covering all candidate duplicates.

    ``texts`` must have a document ``key`` column and a binary ``data`` column.
    """
    size = F.length("data")
    texts = texts.filter(size >= length)
    total_bytes = texts.agg(F.sum(size)).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    router = _PassageRouter(
        length,
        lots=max(_PARTITIONS_PER_CORE * cores, -(-total_bytes // _PARTITION_BYTES)),
    )

    start = F.explode(F.sequence(F.lit(0), size - length, F.lit(_CHUNK_BYTES)))
    chunks = texts.withColumn("start", start).select(
        F.pmod(F.xxhash64("key", "start"), F.lit(router.lots)).alias("lot"),
        "key",
        "start",
        F.substring("data", F.col("start") + 1, _CHUNK_BYTES + length - 1).alias(
            "data"
        ),
    )
    occurrences = map_groups(
        chunks, ["lot"], router.report, "bucket bigint, lot bigint, seen binary"
    )
    assignments = store(
        map_groups(occurrences, ["bucket"], router.answer, "lot bigint, answers binary")
    )
    return map_groups(
        assignments.unionByName(chunks, allowMissingColumns=True),
        ["lot"],
        router.cut,
        f"key {KEY_TYPE}, start bigint, home bigint, data binary",
        order_by=[F.col("answers").isNull()],
    )


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows with the same anchor and region in a batch of text chunks."""

    pieces: pa.RecordBatch
    texts: TextArray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray

    @property
    def document_starts(self) -> np.ndarray:
        return (
            self.starts
            + (self.pieces["start"].to_numpy() - self.texts.offsets[:-1])[self.rows]
        )


@dataclass(frozen=True)
class _PassageRouter:
    """The three routing stages: collect anchors, assign homes and extract passages.

    An anchor is a bucket number followed by 32 hash bits. There are as many buckets as partitions.
    """

    length: int
    lots: int

    def report(self, partition_key: tuple, batches: Batches) -> Iterator[Columns]:
        """Yield a partition's anchors with their document count (capped at 2) and minimum region hash."""
        anchor_blocks = []
        for runs in (runs for batch in batches for runs in self._runs(batch)):
            doc_ids = (
                runs.pieces["key"].field("id").to_numpy()[runs.rows].astype(np.uint64)
            )
            region_hashes = mix64(
                doc_ids * GOLDEN_GAMMA
                + (runs.document_starts // REGION).astype(np.uint64)
            )
            anchor_blocks.append(
                (runs.anchors, doc_ids, region_hashes.astype(np.uint32))
            )
        anchors, doc_ids, homes = map(np.concatenate, zip(*anchor_blocks, strict=True))
        order = np.argsort(anchors, kind="stable")
        anchors = anchors[order]
        doc_ids = doc_ids[order]
        homes = homes[order]

        anchor_starts = run_starts(anchors)
        doc_starts = run_starts(anchors, doc_ids)
        doc_counts = np.diff(
            np.searchsorted(doc_starts, anchor_starts), append=len(doc_starts)
        )
        occurrences = np.empty(len(anchor_starts), _OCCURRENCE_DTYPE)
        occurrences["anchor"], occurrences["home"] = anchors[
            anchor_starts
        ], np.minimum.reduceat(homes, anchor_starts)
        occurrences["documents"] = np.minimum(doc_counts, 2)
        buckets, packed = _pack_records_by_key(
            anchors[anchor_starts] >> 32, occurrences
        )
        yield buckets, np.full(len(buckets), *partition_key), packed

    def answer(self, bucket_key: tuple, batches: Batches) -> Iterator[Columns]:
        """Yield each partition's home assignments for anchors that occur in multiple documents."""
        bucket_rows = pa.concat_batches(list(batches))
        packed = TextArray.of(bucket_rows["seen"])
        occurrences = packed.data.view(_OCCURRENCE_DTYPE)
        unique_anchors, inverse = np.unique(occurrences["anchor"], return_inverse=True)
        doc_counts = np.bincount(inverse, occurrences["documents"])
        homes = np.full(len(unique_anchors), 2**32 - 1, np.uint32)
        np.minimum.at(homes, inverse, np.ascontiguousarray(occurrences["home"]))

        shared = np.flatnonzero((doc_counts > 1)[inverse])
        assignments = np.empty(len(shared), _ASSIGNMENT_DTYPE)
        assignments["anchor"] = bucket_key[0] << 32 | occurrences["anchor"][shared]
        assignments["home"] = homes[inverse[shared]]
        yield _pack_records_by_key(
            bucket_rows["lot"].to_numpy()[
                packed.rows_at(shared * _OCCURRENCE_DTYPE.itemsize)
            ],
            assignments,
        )

    def cut(self, _: tuple, batches: Batches) -> Iterator[Columns]:
        """Extract a partition's passages. Assignment rows must precede text chunk rows."""
        anchors = np.empty(0, np.int64)
        homes = np.empty(0, np.uint32)
        for batch in batches:
            if len(
                assignments := TextArray.of(batch["answers"]).data.view(
                    _ASSIGNMENT_DTYPE
                )
            ):
                anchors = np.concatenate([anchors, assignments["anchor"]])
                order = np.argsort(anchors)
                anchors = anchors[order]
                homes = np.concatenate([homes, assignments["home"]])[order]
            if len(anchors):
                for runs in self._runs(batch[batch["data"].null_count :]):
                    yield self._passages(runs, anchors, homes)

    def _passages(
        self, runs: _AnchorRuns, anchors: np.ndarray, homes: np.ndarray
    ) -> Columns:
        indices = np.minimum(np.searchsorted(anchors, runs.anchors), len(anchors) - 1)
        homes = np.where(
            anchors[indices] == runs.anchors, homes[indices].astype(np.int64), -1
        )
        first_runs = run_starts(runs.rows, runs.document_starts // REGION, homes)
        last_runs = np.append(first_runs[1:], len(homes)) - 1
        first_runs, last_runs = (
            first_runs[homes[first_runs] >= 0],
            last_runs[homes[first_runs] >= 0],
        )
        sizes = runs.stops[last_runs] - runs.starts[first_runs] + self.length - 1
        data = TextArray(
            runs.texts.data[concat_ranges(runs.starts[first_runs], sizes)],
            lengths_to_offsets(sizes),
        )
        keys = runs.pieces["key"].take(runs.rows[first_runs])
        return (
            keys,
            runs.document_starts[first_runs],
            homes[first_runs],
            data.to_arrow(),
        )

    def _runs(self, chunks: pa.RecordBatch) -> Iterator[_AnchorRuns]:
        all_texts = TextArray.of(chunks["data"])
        for block in bounded_slices(all_texts.offsets, _BLOCK_BYTES):
            texts = all_texts[block]
            minimizers = self._minima(texts.data)
            ends = texts.offsets[1:] - self.length + 1
            region_counts = -(-(ends - texts.offsets[:-1]) // REGION)
            is_boundary = np.concatenate(
                [[True], minimizers[1:] != minimizers[:-1], [True]]
            )
            chunk_starts = np.repeat(texts.offsets[:-1], region_counts)
            is_boundary[
                chunk_starts
                + REGION * concat_ranges(np.zeros_like(region_counts), region_counts)
            ] = True
            is_boundary[ends] = True
            bounds = np.flatnonzero(is_boundary)
            rows = texts.rows_at(bounds[:-1])
            in_bounds = bounds[:-1] < ends[rows]
            starts = bounds[:-1][in_bounds]
            stops = bounds[1:][in_bounds]
            anchors = (mix64(minimizers[starts]) % np.uint64(self.lots << 32)).astype(
                np.int64
            )
            yield _AnchorRuns(
                chunks[block], texts, rows[in_bounds], starts, stops, anchors
            )

    def _minima(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer (smallest substring hash) of the window at each position."""
        size = max(1, (self.length - 1) // 2)
        words = sliding_uint64(data).copy()
        count = len(data) - size + 1
        hashes = np.full(count, GOLDEN_GAMMA)
        for offset in range(0, size, 8):
            part = words[offset : offset + count]
            hashes ^= part if size - offset >= 8 else low_bytes(part, size - offset)
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> np.uint64(32)
        width, target_width = 1, self.length - size + 1
        while width < target_width:
            step = min(width, target_width - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _pack_records_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return one row per run of equal keys, holding the key and its records packed as bytes."""
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys)) * records.itemsize
    return keys[starts], TextArray(records.view(np.uint8), offsets).to_arrow()
