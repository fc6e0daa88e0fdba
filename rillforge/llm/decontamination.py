"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A *window* is
a word n-gram of a benchmark item, or the whole item if it has fewer than n words. Windows are the
search patterns. They are broadcast in size-bounded parts, and each part requires one pass over
the documents. If the benchmark fits in a single part, the corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.llm.arrays import (
    TextArray,
    TokenizedTexts,
    lists_by_row,
    concat_ranges,
    build_translation_table,
)
from rillforge.llm.frames import document_key, lower_ascii, store
from rillforge.llm.tasks import map_texts
from rillforge.llm.wu_manber import PatternSet

WINDOW_WORDS = 10
PART_BYTES = 2**26

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_MATCHES_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"
)
_BYTES_PER_PATTERN = 48
_BLOCK_BYTES = 2**21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search each full ``text`` and add ``n_words``, ``hit_words`` and ``item_ids`` columns.

    ``hit_words`` holds the zero-based indices of the words covered by any matching window.
    ``item_ids`` holds the ids of the matching benchmark items as sorted strings. ``benchmark``
    must have ``item_id`` and ``text`` columns. Null and empty texts in either input have no words,
    and an empty benchmark matches nothing. Items with a null id can match but are not listed, and
    duplicate items are listed once. Each row of ``docs`` is searched independently, and existing
    columns with the three output names are overwritten.
    """
    spark = docs.sparkSession
    parts = _partition_windows(
        store(_build_benchmark_windows(benchmark, window_words)), part_bytes
    )
    key = document_key().alias("key")
    matches = docs.select(
        F.struct("*").alias("row"), key, _build_match_column(spark, next(parts))
    )
    matches = matches.select("row", "key", "found.*")
    for part in parts:
        new_matches = docs.select(key, _build_match_column(spark, part))
        new_matches = (
            store(new_matches)
            .filter(F.size("found.hit_words") > 0)
            .dropDuplicates(["key"])
        )
        merged_cols = {
            name: F.coalesce(F.array_union(name, f"found.{name}"), name)
            for name in ("hit_words", "item_ids")
        }
        matches = (
            matches.join(new_matches, "key", "left")
            .withColumns(merged_cols)
            .drop("found")
        )
    row = (
        F.col("row")
        .withField("n_words", F.col("n_words"))
        .withField("hit_words", F.sort_array("hit_words"))
        .withField("item_ids", F.sort_array("item_ids"))
    )
    return matches.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`find_contamination` finds no match."""
    matches = find_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, **options
    )
    return matches.filter(F.size("hit_words") == 0).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct windows, padded with spaces to match whole words only."""
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD), 0)
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    )
    window = F.format_string(
        " %s ", F.array_join(F.slice("words", F.col("first"), size), " ")
    )
    window_starts = items.filter(F.size("words") > 0).withColumn("first", start)
    return window_starts.select("item_id", window.alias("pattern")).distinct()


def _partition_windows(windows: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash windows into one or more parts, each exceeding ``part_bytes`` by at most one window."""
    row_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "pattern")) + _BYTES_PER_PATTERN
    )
    oversized = (F.sum(row_bytes) - F.max(row_bytes) > part_bytes).alias("excess")

    def assign_part(num_parts: int) -> Column:
        return F.pmod(F.xxhash64("item_id", "pattern"), F.lit(num_parts))

    num_parts = 1
    while (
        not windows.groupBy(assign_part(num_parts))
        .agg(oversized)
        .filter("excess")
        .isEmpty()
    ):
        num_parts *= 2
    return (
        windows.filter(assign_part(num_parts) == part).toArrow()
        for part in range(num_parts)
    )


def _build_match_column(spark: SparkSession, windows: pa.Table) -> Column:
    part_bc = spark.sparkContext.broadcast(_BenchmarkPart(windows))
    matches = map_texts(
        F.col("text"),
        lambda texts: part_bc.value.search(texts),
        _MATCHES_SCHEMA,
        _BLOCK_BYTES,
    )
    return matches.alias("found")


@dataclass
class _BenchmarkPart:
    """Benchmark windows and their item ids. Search tables are built once per worker."""

    windows: pa.Table

    @cached_property
    def patterns(self) -> PatternSet:
        return PatternSet(TextArray.of(self.windows["pattern"]))

    @cached_property
    def items(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encoded item ids: one code per window (-1 for null) and the dictionary."""
        encoded = self.windows["item_id"].combine_chunks().dictionary_encode()
        return encoded.indices.fill_null(-1).to_numpy(), encoded.dictionary

    def search(self, texts: TextArray) -> pa.Array:
        words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
        item_codes, item_ids = self.items
        hit_mask = np.zeros(len(words.slots), bool)
        row_item_pairs = np.empty(0, np.int64)
        for positions, pattern_ids in self.patterns.find(words.texts.data):
            starts = np.searchsorted(words.slots, positions)
            stops = np.searchsorted(
                words.slots, positions + self.patterns.lengths[pattern_ids] - 1
            )
            hit_mask[concat_ranges(starts, stops - starts)] = True
            pairs = words.texts.rows_at(positions) << 32 | item_codes[pattern_ids]
            row_item_pairs = np.union1d(row_item_pairs, pairs[pairs >= 0])

        hit_slots = np.flatnonzero(hit_mask)
        rows = np.searchsorted(words.first_slots, hit_slots, "right") - 1
        hit_words = lists_by_row(rows, hit_slots - words.first_slots[rows], len(texts))
        items = lists_by_row(
            row_item_pairs >> 32, item_ids.take(row_item_pairs % 2**32), len(texts)
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), hit_words, items],
            ["n_words", "hit_words", "item_ids"],
        )
