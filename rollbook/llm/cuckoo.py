"""A cuckoo filter over 16-byte keys: approximate membership that also supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MOVES = 500


def _places(keys: np.ndarray, masks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and both buckets of each key; keys are rows of two unsigned 64-bit numbers."""
    marks = (keys[:, 0] >> np.uint64(48)).astype(np.int64) | 1
    first = (keys[:, 1] & np.uint64(0x7FFFFFFF)).astype(np.int64) & masks
    return marks, first, other_bucket(first, marks, masks)


def other_bucket(bucket, mark, mask):
    return (bucket ^ (mark * 0x5BD1E995)) & mask


class CuckooFilter:
    """cells: one row of fingerprints for each bucket; a power of two of buckets."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def for_keys(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds `keys`, at most about three quarters full."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(len(keys), 1) / (SLOTS * 0.75)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.insert(keys):
                return made
            buckets *= 2

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if there is no room, after which the filter must be built anew."""
        marks, first, second = (part.tolist() for part in _places(keys, len(self.cells) - 1))
        draw = np.random.default_rng(len(keys))
        for mark, *buckets in zip(marks, first, second, strict=True):
            if not any(self._put(bucket, mark) for bucket in buckets) and not self._displace(buckets[0], mark, draw):
                return False
        return True

    def _put(self, bucket: int, mark: int) -> bool:
        free = np.flatnonzero(self.cells[bucket] == 0)
        if len(free):
            self.cells[bucket, free[0]] = mark
        return len(free) > 0

    def _displace(self, bucket: int, mark: int, draw: np.random.Generator) -> bool:
        for slot in draw.integers(0, SLOTS, _MOVES):
            mark, self.cells[bucket, slot] = int(self.cells[bucket, slot]), mark
            bucket = int(other_bucket(bucket, mark, len(self.cells) - 1))
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        marks, first, second = (part.tolist() for part in _places(keys, len(self.cells) - 1))
        for mark, *buckets in zip(marks, first, second, strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.cells[bucket] == mark)
                if len(held):
                    self.cells[bucket, held[0]] = 0
                    break


class ShardedFilters:
    """Filters of all shards side by side, probed together. A key's shard is its last four bytes modulo their number."""

    def __init__(self, filters: dict[int, np.ndarray], shards: int):
        none = np.zeros((1, SLOTS), np.uint16)
        parts = [filters.get(shard, none) for shard in range(shards)]
        self.cells = np.concatenate(parts)
        self.masks = np.array([len(part) - 1 for part in parts])
        self.offsets = np.cumsum([0, *(len(part) for part in parts)])[:-1]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in its shard's filter."""
        shards = (keys[:, 1] >> np.uint64(32)).astype(np.uint32).byteswap().astype(np.int64) % len(self.masks)
        marks, first, second = _places(keys, self.masks[shards])
        found = np.zeros(len(keys), bool)
        for bucket in (first, second):
            found |= (self.cells[self.offsets[shards] + bucket] == marks[:, None]).any(axis=1)
        return found
