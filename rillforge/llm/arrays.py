"""Flat NumPy representations of text batches, for vectorised processing within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the low ``num_bytes`` bytes (at most eight) of each :func:`sliding_uint64` value."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most ``max_size``, or of one oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def lists_by_row(
    rows: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into ``num_rows`` lists by row index. ``rows`` must be sorted."""
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextArray:
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text(self, row: int) -> np.ndarray:
        return self.data[self.offsets[row] : self.offsets[row + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def build_translation_table(separators: bytes) -> bytes:
    """Build a :meth:`TokenizedTexts.of` table that lowercases A-Z and maps separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts normalised to ``" word word "``, with one space between words and one at each end.

    Each space marks a *slot* for the word that follows it. A text's last slot is empty.
    """

    texts: TextArray

    @classmethod
    def of(
        cls,
        texts: TextArray,
        translation_table: bytes = build_translation_table(WHITE_SPACE),
    ) -> TokenizedTexts:
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        padded = TextArray.of(
            pc.binary_join_element_wise(space, texts.to_arrow(), space, empty)
        )
        data = np.frombuffer(
            padded.data.tobytes().translate(translation_table), np.uint8
        )
        is_space = data == _SPACE
        is_extra_space = is_space & np.roll(is_space, 1)
        is_extra_space[padded.offsets[:-1]] = False
        offsets = padded.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), padded.offsets
        )
        return cls(TextArray(data[~is_extra_space], offsets))

    @cached_property
    def slots(self) -> np.ndarray:
        """The byte offset of each space."""
        return np.flatnonzero(self.texts.data == _SPACE)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The index of each text's first slot, followed by the total number of slots."""
        return np.searchsorted(self.slots, self.texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_slots) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each slot's word."""
        return np.diff(self.slots, append=len(self.texts.data)) - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each slot's word."""
        windows = sliding_uint64(self.texts.data)
        hashes = low_bytes(windows[self.slots + 1], self.lengths)
        long_slots = np.flatnonzero(self.lengths > 8)
        num_chunks = (self.lengths[long_slots] - 1) // 8
        slot = np.repeat(long_slots, num_chunks)
        offset = 8 * concat_ranges(np.ones_like(long_slots), num_chunks)
        tail = low_bytes(
            windows[self.slots[slot] + 1 + offset], self.lengths[slot] - offset
        )
        tail = mix64(tail + offset.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_slots] += np.add.reduceat(tail, lengths_to_offsets(num_chunks)[:-1])
        return mix64(hashes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode each slot's word. Codes are equal if and only if the words are."""
        words = TextArray(self.texts.data, np.append(self.slots, len(self.texts.data)))
        return words.to_arrow().dictionary_encode().indices.to_numpy()

    def shingles(
        self, values: np.ndarray, size: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return ``size``-word shingles of per-slot ``values`` as columns, and the count per text.

        A shorter text yields one shingle, padded with the value of its trailing empty slot.
        """
        counts = np.maximum(self.counts - size + 1, 1)
        start_slots = concat_ranges(self.first_slots[:-1], counts)
        last_slots = np.repeat(self.first_slots[1:] - 1, counts)
        return [
            values[np.minimum(start_slots + i, last_slots)] for i in range(size)
        ], counts


def combined_hash(columns: list[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit hashes into one order-sensitive hash per row."""
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * GOLDEN_GAMMA + column
    return mix64(combined)
