"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding candidate near-duplicates.

Each text has one path of MinHash labels in every tree. Sorting a tree's paths flattens its prefix
trie, so texts under the same trie node are adjacent. Two texts with similarity ``s`` share a prefix
of ``d`` labels with probability ``s ** d``. The search starts from full paths and shortens the
matched prefix, one tree at a time, until a pair at the threshold is found with the target recall.
Trees with large measured buckets, such as those caused by boilerplate, are shortened last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.arrays import TextArray, mix64, lengths_to_offsets
from rillforge.llm.frames import store_with_metrics
from rillforge.llm.tasks import Batches, Columns, map_batches

_LABEL_BYTES = 2
# Only trie nodes at least this large affect depth selection, so that a single true pair cannot
# bias the search against finding it.
_LARGE_BUCKET_SIZE = 32


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. Signatures are reusable for any achievable threshold and recall."""

    trees: int = 32
    depth: int = 8

    def sign(
        self, shingle_hashes: np.ndarray, shingle_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each text's signature (its concatenated paths) from its 64-bit shingle hashes."""
        hashes = shingle_hashes.astype(np.uint32)
        starts = lengths_to_offsets(shingle_counts)[:-1]
        multipliers = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32)
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in multipliers | np.uint32(1)
        ]
        return np.column_stack(minhashes).astype("<u2")

    def buckets(
        self, signatures: DataFrame, threshold: float, recall: float
    ) -> DataFrame:
        """Assign each ``key`` to one ``bucket`` (a trie node) per tree.

        ``signatures`` has ``key`` and ``signature`` columns. Most singleton buckets are dropped.
        """
        min_depth = max(1, self._even_depth(threshold, recall) - 1)
        entries, metrics = store_with_metrics(
            self._shared_paths(signatures, min_depth), n=F.count("*")
        )
        pair_counts = self._crowded_pairs(entries, min_depth)
        depths = self.shorten(pair_counts, metrics["n"], min_depth, threshold, recall)
        prefix = _prefix(F.get(F.lit(depths), F.col("tree")))
        return entries.select("key", F.xxhash64("tree", prefix).alias("bucket"))

    def shorten(
        self,
        pair_counts: Mapping[tuple[int, int], float],
        num_entries: int,
        min_depth: int,
        threshold: float,
        recall: float,
    ) -> list[int]:
        """Choose each tree's prefix length, given large-bucket pair counts by tree and depth."""
        depths = [self.depth] * self.trees

        def cost(tree: int) -> float:
            depth = depths[tree] - 1
            return (pair_counts.get((tree, depth), 0) + num_entries + 1) / 2**depth

        while _recall(depths, threshold) < recall:
            depths[
                min((t for t in range(self.trees) if depths[t] > min_depth), key=cost)
            ] -= 1
        return depths

    def _even_depth(self, threshold: float, recall: float) -> int:
        """Return the longest prefix length that reaches the target recall if all trees use it."""
        for depth in range(self.depth, 0, -1):
            if _recall([depth] * self.trees, threshold) >= recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at {threshold}"
        )

    def _shared_paths(self, signatures: DataFrame, depth: int) -> DataFrame:
        """Sort the paths and keep those that share their first ``depth`` labels with an adjacent row.

        The sort splits even a very large trie node across tasks, so the first and last rows of each
        batch are always kept.
        """
        path_bytes = self.depth * _LABEL_BYTES
        trees = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        path = F.substring(
            "signature", F.col("tree") * path_bytes + 1, path_bytes
        ).alias("path")
        sorted_paths = trees.select("tree", path, "key").orderBy("path", "tree", "key")

        def filter_shared_prefixes(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                prefixes = TextArray.of(batch["path"]).data.reshape(-1, path_bytes)[
                    :, : depth * _LABEL_BYTES
                ]
                same_prefix = np.pad(
                    (prefixes[1:] == prefixes[:-1]).all(axis=1), 1, constant_values=True
                )
                yield batch.filter(same_prefix[1:] | same_prefix[:-1]).columns

        return map_batches(
            sorted_paths,
            filter_shared_prefixes,
            sorted_paths.schema.toNullable().toDDL(),
        )

    def _crowded_pairs(
        self, entries: DataFrame, min_depth: int
    ) -> dict[tuple[int, int], float]:
        depth = F.explode(F.sequence(F.lit(min_depth), F.lit(self.depth)))
        nodes = entries.withColumn("depth", depth).groupBy(
            "tree", "depth", _prefix(F.col("depth"))
        )
        large_buckets = nodes.count().filter(F.col("count") >= _LARGE_BUCKET_SIZE)
        pair_counts = large_buckets.groupBy("tree", "depth").agg(
            F.sum(F.pow("count", 2) / 2)
        )
        return {(tree, depth): count for tree, depth, count in pair_counts.collect()}


def _prefix(depth: Column) -> Column:
    return F.substring("path", 1, depth * _LABEL_BYTES)


def _recall(depths: list[int], similarity: float) -> float:
    return 1 - math.prod(1 - similarity**depth for depth in depths)
