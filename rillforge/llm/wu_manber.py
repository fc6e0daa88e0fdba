"""Wu-Manber multi-pattern matching on bytes (Wu and Manber, 1994).

At each position, a cursor hashes the last block of a ``width``-byte window. The shift table gives
the distance it can advance without skipping a match. When the shift is zero, the block hash
selects a bucket of candidate patterns, which are then verified against the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rillforge.llm.arrays import (
    GOLDEN_GAMMA,
    TextArray,
    bounded_slices,
    low_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

# The shortest pattern in a table limits its maximum shift, so patterns are tiered by length.
_TIER_WIDTHS = np.array([1, 3, 6, 12, 24, 48])
# The text is scanned with one cursor per segment of this many bytes, all advancing in lockstep.
_SCAN_SEGMENT_SIZE = 256
_COMPARISON_BATCH_SIZE = 2**19
_HALF_WORD_BITS = np.uint64(32)


class PatternSet:
    """A set of non-empty byte patterns, indexed for searching."""

    def __init__(self, patterns: TextArray) -> None:
        self._patterns = patterns
        self._loaded = sliding_uint64(patterns.data)
        self.lengths = patterns.lengths
        widths = _TIER_WIDTHS[np.searchsorted(_TIER_WIDTHS, self.lengths, "right") - 1]
        self._tiers = [
            _Tier(
                int(width),
                np.flatnonzero(widths == width),
                patterns.offsets,
                self._loaded,
            )
            for width in np.unique(widths)
        ]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as (positions, pattern IDs) batches."""
        text_words = sliding_uint64(text)
        for tier in self._tiers:
            for positions, pattern_ids in tier.candidates(text_words):
                in_bounds = positions + self.lengths[pattern_ids] <= len(text)
                positions = positions[in_bounds]
                pattern_ids = pattern_ids[in_bounds]
                is_match = self._compare(text_words, positions, pattern_ids)
                yield positions[is_match], pattern_ids[is_match]

    def _compare(
        self, text_words: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        starts = self._patterns.offsets[pattern_ids]
        lengths = self.lengths[pattern_ids]
        is_match = np.ones(len(pattern_ids), bool)
        pending = np.arange(len(pattern_ids))
        offset = 0
        while len(pending):
            diff = (
                text_words[positions[pending] + offset]
                ^ self._loaded[starts[pending] + offset]
            )
            is_match[pending] = low_bytes(diff, lengths[pending] - offset) == 0
            offset += 8
            pending = pending[is_match[pending] & (lengths[pending] > offset)]
        return is_match


class _Tier:
    """Shift table and hash buckets for a tier of patterns at least ``width`` bytes long."""

    def __init__(
        self,
        width: int,
        pattern_ids: np.ndarray,
        offsets: np.ndarray,
        pattern_words: np.ndarray,
    ) -> None:
        self._width = width
        self._block = min(8, (2 * width + 2) // 3)
        self._last = width - self._block
        starts = offsets[pattern_ids]

        table_bits = min(
            26, max(16, (8 * len(pattern_ids) * (self._last + 1)).bit_length())
        )
        self._unused_bits = np.uint64(64 - table_bits)
        self._shifts = np.full(2**table_bits, self._last + 1, np.uint8)
        for block_offset in range(self._last + 1):
            table_indices = (
                self._hash(pattern_words, starts + block_offset) >> self._unused_bits
            )
            self._shifts[table_indices] = self._last - block_offset

        keys = self._bucket_keys(pattern_words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def _hash(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return low_bytes(words[positions], self._block) * GOLDEN_GAMMA

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix hash (high bits) and the prefix hash (low bits)."""
        suffix = self._hash(words, starts + self._last)
        prefix = self._hash(words, starts)
        return (suffix >> _HALF_WORD_BITS << _HALF_WORD_BITS) | (
            prefix >> _HALF_WORD_BITS
        )

    def candidates(
        self, text_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each zero-shift position with the pattern IDs in its bucket."""
        end = len(text_words) - self._width
        cursors = np.arange(0, end, _SCAN_SEGMENT_SIZE)
        segment_ends = np.minimum(cursors + _SCAN_SEGMENT_SIZE, end)
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(text_words, cursors + self._last) >> self._unused_bits
            ]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]

        positions = np.concatenate(hits)
        keys = self._bucket_keys(text_words, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in bounded_slices(
            lengths_to_offsets(bucket_sizes), _COMPARISON_BATCH_SIZE
        ):
            pattern_ids = self._patterns[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            yield np.repeat(positions[batch], bucket_sizes[batch]), pattern_ids
