"""Build suffix and LCP arrays by external induced sorting (Bingmann, Fischer, Osipov, 2013).

A suffix is *L-type* if it is larger than the next suffix and *S-type* otherwise. An *LMS* suffix
(or valley) is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an
ascending scan induces the order of all L-type suffixes from their successors, and a descending
scan does the same for S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text
made of the names (ranks) of the LMS substrings between them.

Each scan drains a priority queue of (priority, position, LCP) tuples. The priority is twice the
first symbol, plus one for a seed suffix, which is an input to the scan rather than induced by it.
The LCP (longest common prefix) is relative to the previous tuple and is induced along with the
order (Fischer, 2011). Texts and names are memory-mapped, so memory usage depends on the workspace
capacity rather than the text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from rillforge.llm.arrays import bounded_slices, run_starts
from rillforge.llm.spill import (
    ArrayBuilder,
    PriorityQueue,
    Workspace,
    reverse_blocks,
    stable_argsort,
)

MAX_PREFIX = 254

_UNKNOWN = -1
# Approximate blocks per scan, chosen so that few suffixes are induced into their own block.
_BLOCKS_PER_SCAN = 48
_MIN_BLOCK = 4_096

Blocks = Iterator[np.ndarray]


def sorted_suffixes(
    text: np.ndarray, limit: int, workspace: Workspace, alphabet_size: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes in descending order as blocks of positions and LCP lengths.

    Each LCP is relative to the previous suffix and capped at ``limit`` (at most ``MAX_PREFIX``).
    """
    if len(text):
        level = _RecursionLevel(text, alphabet_size, workspace)
        for _, positions, lcp in level.induce_all(level.sorted_valleys(limit), limit):
            yield positions, lcp


class _RecursionLevel:
    """The text and sort state for one level of the recursion."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.workspace = workspace
        self.index = np.int32 if len(text) < 2**29 else np.int64
        self.valleys = self._find_valleys()
        self.bounds = self._bin_bounds()

    def sorted_valleys(self, limit: int) -> Blocks:
        """Return the LMS suffixes in ascending order. Equal names imply equal LMS substrings."""

        def iter_descending() -> Blocks:
            names, num_names = self._name_stretches()
            prev_pos = len(self.text)
            for idx, name_lcp in sorted_suffixes(
                names, -(-limit // 2), self.workspace, num_names
            ):
                positions = self.valleys[idx]
                known_lcp = self.valleys[idx + name_lcp] - positions
                lcp = self._common(
                    positions, _lag(prev_pos, positions), limit, known_lcp
                )
                yield self._given(positions, lcp)
                prev_pos = positions[-1]

        return _reverse_suffix_blocks(iter_descending(), self.workspace)

    def induce_all(self, lms_blocks: Iterable[np.ndarray], limit: int) -> Blocks:
        """Induce all suffixes, in descending order, from the LMS suffixes."""

        def induce_l_type() -> Blocks:
            last_suffix = np.array(
                [[2 * int(self.text[-1])], [len(self.text) - 1], [0]], self.index
            )
            for block in self._scan([[last_suffix], lms_blocks], limit, upwards=True):
                block = block.compress(block[0] & 1 == 0, axis=1)
                block[0] = 2 * self.alphabet - 1 - block[0]
                yield block

        return self._scan(
            [_reverse_suffix_blocks(induce_l_type(), self.workspace)],
            limit,
            upwards=False,
        )

    def _scan(
        self, sources: list[Iterable[np.ndarray]], limit: int, upwards: bool
    ) -> Blocks:
        bounds = self.bounds if upwards else 2 * self.alphabet - self.bounds[::-1]
        queue = PriorityQueue(bounds, self.workspace)
        for source in sources:
            for block in source:
                queue.push(block)
        prev_priority, prev_pos = -2, 0
        for block, queue_floor in queue.drain():
            block, targets = self._with_own_range(block, queue_floor, upwards)
            priorities, positions, lcp = block
            inducing = np.flatnonzero(targets >= queue_floor)
            inducing = inducing[stable_argsort(targets[inducing])]
            induced = np.full((3, len(inducing)), _UNKNOWN, self.index)
            induced[0], induced[1] = targets[inducing], positions[inducing] - 1
            if limit:
                changed_bits = priorities ^ _lag(prev_priority, priorities)
                lcp[changed_bits > 1] = 0
                unresolved = np.flatnonzero((changed_bits == 1) | (lcp == _UNKNOWN))
                neighbours = _lag(prev_pos, positions)[unresolved]
                lcp[unresolved] = self._common(positions[unresolved], neighbours, limit)
                # The LCP of adjacent suffixes in a bucket is the LCP of their successors plus one.
                pairs = np.flatnonzero(induced[0, 1:] == induced[0, :-1])
                successor_lcp = _range_minima(
                    lcp, inducing[pairs] + 1, inducing[pairs + 1] + 1
                )
                induced[2, pairs + 1] = np.minimum(successor_lcp + 1, limit)
                prev_priority = priorities[-1]
                prev_pos = positions[-1]
            queue.push(induced)
            yield block

    def _targets(self, positions: np.ndarray, upwards: bool) -> np.ndarray:
        """Return each preceding suffix's priority. It is induced unless below the current one."""
        symbols = self.text.take(positions - 1).astype(self.index)
        targets = 2 * (symbols if upwards else self.alphabet - 1 - symbols)
        targets[positions == 0] = -1
        return targets

    def _with_own_range(
        self, block: np.ndarray, queue_floor: int, upwards: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge in the suffixes a block transitively induces below priority ``queue_floor``."""
        targets = self._targets(block[1], upwards)
        roots = np.flatnonzero((targets >= block[0]) & (targets < queue_floor))
        if not len(roots):
            return block, targets
        # Break priority ties by the run length of the first symbol, then by the block index where
        # the run started, or else by the rank of the suffix that induced the run.
        chains = [
            np.stack([*block[:2, roots], 0 * roots, roots, np.arange(len(roots))])
        ]
        offset = 0
        while (frontier := chains[-1]).size:
            next_targets = self._targets(frontier[1], upwards)
            active = np.flatnonzero(
                (next_targets >= frontier[0]) & (next_targets < queue_floor)
            )
            step = frontier[:, active] + [[0], [-1], [1], [0], [0]]
            new_run = next_targets[active] != step[0]
            step[0] = next_targets[active]
            step[2, new_run], step[3, new_run], step[4, new_run] = (
                0,
                block.shape[1],
                offset + active[new_run],
            )
            offset += frontier.shape[1]
            chains.append(step)
        priorities, positions, run_lengths, run_origins, parents = np.concatenate(
            chains, axis=1
        )
        ranks = _dense_ranks(_dense_ranks(priorities, run_lengths), run_origins)
        while ranks.max() < len(ranks) - 1:
            ranks = _dense_ranks(ranks, ranks[parents])
            parents = parents[parents]

        order = len(roots) + np.argsort(ranks[len(roots) :])
        induced = np.full((3, len(order)), _UNKNOWN, self.index)
        induced[0], induced[1] = priorities[order], positions[order]
        block = np.concatenate([block, induced], axis=1)
        targets = np.concatenate([targets, self._targets(induced[1], upwards)])
        merge_order = np.argsort(block[0], kind="stable")
        return block.take(merge_order, axis=1), targets[merge_order]

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings. Inducing from LMS suffixes in any order sorts the substrings."""
        num_lms = len(self.valleys) - 1
        # LMS positions are never adjacent, so position // 2 is a unique index.
        by_position = self.workspace.array(len(self.text) // 2 + 1, self.index)

        def iter_unsorted_lms() -> Blocks:
            for chunk in self.workspace.slices(num_lms):
                positions = self.valleys[chunk]
                by_position[positions // 2] = self.valleys[1:][chunk] - positions + 1
                yield self._given(positions[stable_argsort(self.text[positions])], 0)

        prev_pos, prev_length, num_names = 0, 0, 0
        for priorities, positions, _ in self.induce_all(iter_unsorted_lms(), limit=0):
            s_positions = positions[(priorities & 1 == 0) & (positions > 0)]
            positions = s_positions[
                self.text.take(s_positions - 1) > self.text.take(s_positions)
            ]
            if len(positions):
                lengths = by_position.take(positions // 2)
                lcp_limits = lengths * (lengths == _lag(prev_length, lengths))
                differs = (
                    self._common(positions, _lag(prev_pos, positions), lcp_limits)
                    < lengths
                )
                ranks = num_names + np.cumsum(differs)
                by_position[positions // 2] = ranks
                prev_pos = positions[-1]
                prev_length = lengths[-1]
                num_names = int(ranks[-1])

        names = self.workspace.array(num_lms, self.index)
        for chunk in self.workspace.slices(num_lms):
            names[chunk] = num_names - by_position[self.valleys[chunk] // 2]
        return names, num_names

    def _given(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        block = np.empty((3, len(positions)), self.index)
        block[0], block[1], block[2] = self.text.take(positions), positions, lcp
        block[0] = 2 * block[0] + 1
        return block

    def _common(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray | int,
        known_lcp: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute LCP lengths up to ``limit``, skipping the first ``known_lcp`` symbols."""
        limits = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp = np.minimum(known_lcp, limits)
        active, width = np.flatnonzero(lcp < limits), 4
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            lhs, rhs = (
                self.text.take(pos[active] + offsets, mode="clip")
                for pos in (left, right)
            )
            equal = lhs == rhs
            for row in range(1, width):
                equal[row] &= equal[row - 1]
            lcp[active] = np.minimum(lcp[active] + equal.sum(axis=0), limits[active])
            active, width = active[equal[-1] & (lcp[active] < limits[active])], 12
        return lcp

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms_positions = ArrayBuilder(self.workspace, self.index)
        pending = np.empty(0, np.int64)
        for chunk in self.workspace.slices(len(self.text) - 1):
            boundaries = (
                chunk.start
                + 1
                + np.flatnonzero(self.text[1:][chunk] != self.text[chunk])
            )
            boundaries = np.concatenate([pending, boundaries])
            rises = self.text[boundaries] > self.text[boundaries - 1]
            lms_positions.extend(
                boundaries[:-1][rises[1:] & ~rises[:-1]].astype(self.index)
            )
            pending = boundaries[-1:]
        lms_positions.extend(np.array([len(self.text)]))
        return lms_positions.finish()

    def _bin_bounds(self) -> np.ndarray:
        offsets = self.workspace.array(self.alphabet + 1, np.int64)
        for chunk in self.workspace.slices(len(self.text)):
            np.add.at(offsets[1:], self.text[chunk], 1)
        np.cumsum(offsets, out=offsets)
        bin_size = min(
            max(len(self.text) // _BLOCKS_PER_SCAN, _MIN_BLOCK), self.workspace.capacity
        )
        bounds = []
        for symbols in bounded_slices(offsets, bin_size):
            bounds.append(2 * symbols.start)
            if offsets[symbols.stop] - offsets[symbols.start] > self.workspace.capacity:
                bounds.append(2 * symbols.start + 1)
        return np.array([*bounds, 2 * self.alphabet])


def _lag(fill_value: int, values: np.ndarray) -> np.ndarray:
    """Shift ``values`` right by one, using ``fill_value`` as the first element."""
    return np.concatenate([np.array([fill_value], values.dtype), values[:-1]])


def _reverse_suffix_blocks(
    blocks: Iterable[np.ndarray], workspace: Workspace
) -> Blocks:
    """Yield the tuples in reverse order, shifting each LCP to refer to the new predecessor."""
    carry = 0
    for block in reverse_blocks(blocks, workspace):
        block[2], carry = _lag(carry, block[2]), block[2, -1]
        yield block


def _dense_ranks(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Compute dense ranks over two non-negative sort keys."""
    keys = (primary - primary.min()) * (secondary.max() + 1) + secondary
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    ranks = np.empty_like(order)
    ranks[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table. Values must fit in uint8."""
    levels = np.frexp((stops - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint8)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << levels))
    )
