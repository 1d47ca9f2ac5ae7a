"""A cuckoo filter over 64-bit keys with batch lookup, insertion and deletion."""

from __future__ import annotations

from collections import Counter

import numpy as np

from slipgauge.llm.ragged import splitmix64

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 64
_MAX_EVICTION_ROUNDS = 200


class CuckooFilter:
    """Stores each key as a 16-bit fingerprint in one of two buckets; 0 marks a free slot.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def empty(cls, bucket_count: int = _INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. ``bucket_count`` must be a power of two."""
        return cls(np.zeros(bucket_count * _SLOTS_PER_BUCKET, np.uint16))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fps = self._locate(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._alternate(buckets, fps)]]
        )
        return (candidates == fps[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys. False means overflow: fingerprints were lost and the filter must be rebuilt.

        Each round inserts one fingerprint per target bucket, evicting another if the bucket is
        full. Evicted and pending fingerprints then retry in their alternate bucket.
        """
        buckets, fps = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS if len(keys) <= self.slots.size else 0):
            if not len(fps):
                break
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            victim_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            fps[first_idx], self.slots[targets, slot] = (
                self.slots[targets, slot],
                fps[first_idx],
            )
            buckets = self._alternate(buckets, fps)[fps != 0]
            fps = fps[fps != 0]
        return not len(fps)

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been added."""
        buckets, fps = self._locate(keys)
        for *bucket_pair, fingerprint in zip(
            buckets, self._alternate(buckets, fps), fps
        ):
            pair_idx, slot = np.argwhere(self.slots[bucket_pair] == fingerprint)[0]
            self.slots[bucket_pair[pair_idx], slot] = 0

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys)
        return hashes % len(self.slots), np.maximum(hashes >> 48, 1).astype(np.uint16)

    def _alternate(self, buckets: np.ndarray, fps: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64(fps) % len(self.slots))


class RefCountedKeySet:
    """A cuckoo filter backed by the exact keys and a count of the documents referencing each."""

    def __init__(self, cuckoo_filter: CuckooFilter, ref_counts: dict[int, int]):
        self.filter = cuckoo_filter
        self.holders = Counter(ref_counts)

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Increment reference counts and return keys that hit the filter or repeat in the input."""
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        is_hit = self.filter.contains(keys)
        is_new = ~is_hit
        # A false positive needs its own fingerprint, or deleting the colliding key would hide it.
        is_new[is_hit] = [key not in self.holders for key in keys[is_hit].tolist()]
        self.holders.update(dict(zip(keys.tolist(), counts.tolist())))
        fits = self.filter.add(keys[is_new])
        while not fits:
            self.filter = CuckooFilter.empty(2 * len(self.filter.slots))
            fits = self.filter.add(np.fromiter(self.holders, np.int64))
        return keys[is_hit | (counts > 1)]

    def delete(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement reference counts and remove keys that reach zero. Unknown keys are ignored."""
        removed_keys = []
        for key, count in zip(keys.tolist(), counts.tolist()):
            if self.holders[key] > count:
                self.holders[key] -= count
            elif self.holders.pop(key, None):
                removed_keys.append(key)
        self.filter.remove(np.array(removed_keys, np.int64))
