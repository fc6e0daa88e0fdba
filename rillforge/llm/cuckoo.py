"""A cuckoo filter (Fan et al., 2014) over 32-byte digests, backed by a table of the full keys.

A digest's 16-bit fingerprint is stored in one of two buckets. Membership tests need only the
fingerprints. The full keys are used to rule out false positives, which makes deletion safe, and
to rehash into a larger table on overflow.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4

_ENTRY = np.dtype([("key", "<u8", 4), ("live", "<i8")])
_MAX_KICKS = 200


def digests_to_keys(digests: bytes | np.ndarray) -> np.ndarray:
    """View concatenated digests as rows of four uint64 values."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute a non-zero 16-bit fingerprint for each key. Zero marks an empty slot."""
    return (keys[:, 2] % 0xFFFF + 1).astype("<u2")


class CuckooFilter:
    """A fingerprint-only membership filter, with false positives but no false negatives."""

    def __init__(self, fingerprints: bytes) -> None:
        self.fingerprints = np.frombuffer(fingerprints, "<u2").copy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._hits(keys)[1].any(axis=1)

    def _hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots in each key's two buckets and a mask of fingerprint matches."""
        fingerprints = _compute_fingerprints(keys)
        primary = self._home(keys)
        slots = np.hstack(
            [self._slots(primary), self._slots(self._other(primary, fingerprints))]
        )
        return slots, self.fingerprints[slots] == fingerprints[:, None]

    @property
    def buckets(self) -> int:
        return len(self.fingerprints) // SLOTS_PER_BUCKET

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 1] % self.buckets).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 7) % self.buckets
        )

    @staticmethod
    def _slots(buckets: np.ndarray) -> np.ndarray:
        return buckets[:, None] * SLOTS_PER_BUCKET + np.arange(SLOTS_PER_BUCKET)


class CuckooTable(CuckooFilter):
    """A cuckoo filter whose slots also store the full key and its live document count."""

    def __init__(self, fingerprints: bytes, entries: bytes) -> None:
        super().__init__(fingerprints)
        self.entries = np.frombuffer(entries, _ENTRY).copy()

    @classmethod
    def empty(cls, buckets: int = 256) -> CuckooTable:
        """Create an empty table. ``buckets`` must be a power of two."""
        return cls(
            bytes(2 * SLOTS_PER_BUCKET * buckets),
            bytes(_ENTRY.itemsize * SLOTS_PER_BUCKET * buckets),
        )

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Upsert keys, incrementing their live document counts. Duplicate keys are allowed."""
        while len(keys):
            slots = self._find(keys)
            np.add.at(self.entries["live"], slots[slots >= 0], counts[slots >= 0])
            keys, counts = keys[slots < 0], counts[slots < 0]
            # Insert one key per bucket per pass, so that later duplicates find the existing entry.
            _, first_idx = np.unique(self._home(keys), return_index=True)
            entries = np.empty(len(first_idx), _ENTRY)
            entries["key"], entries["live"] = keys[first_idx], counts[first_idx]
            self._place_or_grow(entries)
            keys = np.delete(keys, first_idx, axis=0)
            counts = np.delete(counts, first_idx)

    def delete(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement live document counts and remove keys with none left. Ignore missing keys."""
        slots = self._find(keys)
        np.subtract.at(self.entries["live"], slots[slots >= 0], counts[slots >= 0])
        is_empty = self.entries["live"] <= 0
        self.fingerprints[is_empty] = self.entries[is_empty] = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1. Full keys are only compared on a fingerprint match."""
        slots, hits = self._hits(keys)
        key_idx, slots = np.nonzero(hits)[0], slots[hits]
        is_match = (self.entries["key"][slots] == keys[key_idx]).all(axis=1)
        key_slots = np.full(len(keys), -1)
        key_slots[key_idx[is_match]] = slots[is_match]
        return key_slots

    def _place_or_grow(self, entries: np.ndarray) -> None:
        while len(entries := self._place(entries)):
            entries = np.concatenate([self.entries[self.fingerprints != 0], entries])
            self.fingerprints = np.zeros(2 * len(self.fingerprints), "<u2")
            self.entries = np.zeros(len(self.fingerprints), _ENTRY)

    def _place(self, entries: np.ndarray) -> np.ndarray:
        """Insert entries, evicting others to their alternate bucket. Return any left unplaced."""
        entries, buckets = entries.copy(), self._home(entries["key"])
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(entries):
                break
            _, first_idx = np.unique(buckets, return_index=True)
            is_free = self.fingerprints[self._slots(buckets[first_idx])] == 0
            offsets = np.where(
                is_free.any(1),
                is_free.argmax(1),
                rng.integers(SLOTS_PER_BUCKET, size=len(is_free)),
            )
            slots = buckets[first_idx] * SLOTS_PER_BUCKET + offsets
            buckets[first_idx] = self._other(
                buckets[first_idx], self.fingerprints[slots]
            )
            self.fingerprints[slots] = _compute_fingerprints(entries["key"][first_idx])
            self.entries[slots], entries[first_idx] = (
                entries[first_idx],
                self.entries[slots],
            )
            is_pending = entries["live"] > 0
            entries = entries[is_pending]
            buckets = buckets[is_pending]
        return entries
