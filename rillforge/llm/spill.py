"""Task-local structures that spill to disk: memory-mapped arrays, a stack and a priority queue.

Tuples are processed in blocks, stored as integer matrices with one row per field. Spill files are
anonymous, so they are deleted however the task exits, and a retried task starts from a clean state.
"""

from __future__ import annotations

import io
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from rillforge.llm.arrays import run_starts

BlockHandle = np.ndarray | tuple[int, tuple[int, ...], np.dtype]


@dataclass(frozen=True)
class Workspace:
    """Scratch space whose structures each spill to ``folder`` beyond about ``capacity`` items."""

    folder: str | None
    capacity: int

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def array(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds capacity and ``folder`` is set."""
        if length <= self.capacity or not self.folder:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def slices(self, length: int) -> Iterator[slice]:
        for start in range(0, length, self.capacity):
            yield slice(start, min(start + self.capacity, length))


class BlockStore:
    """Temporary block storage that uses memory up to capacity and spills the rest to a file."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._held = 0
        self._file: BinaryIO | None = None

    def put(self, block: np.ndarray) -> BlockHandle:
        if self._held + block.shape[-1] <= self._workspace.capacity:
            self._held += block.shape[-1]
            return block.copy()
        self._file = self._file or self._workspace.file()
        offset = self._file.seek(0, io.SEEK_END)
        self._file.write(np.ascontiguousarray(block))
        return offset, block.shape, block.dtype

    def take(self, handle: BlockHandle) -> np.ndarray:
        if isinstance(handle, np.ndarray):
            self._held -= handle.shape[-1]
            return handle
        offset, shape, dtype = handle
        block = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(block)
        return block

    def close(self) -> None:
        if self._file:
            self._file.close()


class ArrayBuilder:
    """Concatenates chunks of unknown total length into one workspace-backed array."""

    def __init__(self, workspace: Workspace, dtype: type) -> None:
        self._workspace, self._dtype = workspace, dtype
        self._store = BlockStore(workspace)
        self._pieces: list[tuple[slice, BlockHandle]] = []
        self.length = 0

    def extend(self, chunk: np.ndarray) -> None:
        self._pieces.append(
            (slice(self.length, self.length + len(chunk)), self._store.put(chunk))
        )
        self.length += len(chunk)

    def finish(self) -> np.ndarray:
        result = self._workspace.array(self.length, self._dtype)
        for chunk_slice, handle in self._pieces:
            result[chunk_slice] = self._store.take(handle)
        self._store.close()
        return result


def reverse_blocks(
    blocks: Iterable[np.ndarray], workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield all tuples in reverse order, one block at a time."""
    store = BlockStore(workspace)
    handles = [store.put(block) for block in blocks if block.size]
    while handles:
        yield store.take(handles.pop())[:, ::-1]
    store.close()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that stably sort integer keys, using radix sort if their range allows it."""
    keys = keys - keys.min(initial=keys.max(initial=0))
    min_dtype = np.min_scalar_type(keys.max(initial=0))
    if min_dtype.itemsize <= 2:
        return np.argsort(keys.astype(min_dtype), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


class PriorityQueue:
    """A disk-backed queue, ordered by each tuple's first field and then by insertion order.

    Priorities are split into bins at ``bounds``. Each bin must fit the workspace's capacity or
    cover a single priority. Tuples are pushed and popped in bulk, and must not be pushed below the
    bin being drained.
    """

    def __init__(self, bounds: np.ndarray, workspace: Workspace) -> None:
        self._bounds = bounds
        self._capacity = workspace.capacity
        self._store = BlockStore(workspace)
        self._bins: list[deque[BlockHandle]] = [deque() for _ in bounds[1:]]

    def push(self, tuples: np.ndarray) -> None:
        """Add a block of tuples, which must already be sorted by priority."""
        offsets = np.searchsorted(tuples[0], self._bounds.astype(tuples.dtype))
        for bin_ in run_starts(offsets)[1:] - 1:
            self._bins[bin_].append(
                self._store.put(tuples[:, offsets[bin_] : offsets[bin_ + 1]])
            )

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield blocks in priority order, each with the lowest priority that may still be pushed."""
        for low, high, handles in zip(
            self._bounds, self._bounds[1:], self._bins, strict=False
        ):
            while handles:
                blocks, count = [], 0
                while handles and count < self._capacity:
                    blocks.append(self._store.take(handles.popleft()))
                    count += blocks[-1].shape[1]
                block = np.concatenate(blocks, axis=1)
                if high - low == 1:
                    yield block, int(low)
                else:
                    yield block.take(stable_argsort(block[0]), axis=1), int(high)
        self._store.close()
