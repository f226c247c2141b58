"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from dataclasses import dataclass

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
HASH_MULTIPLIER = 0x5BD1E995


@dataclass(frozen=True)
class CuckooFilter:
    """Cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot.

    Keys must be uniformly distributed 64-bit integers. There are no false negatives, and the false
    positive rate is at most 1 in 8,000.
    """

    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct ``keys`` with a load factor of at most 75%."""
        n_buckets = 1 << (len(keys) // 3).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), np.uint16))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy())

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._address(keys)
        candidates = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        buckets, fingerprints = self._address(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, evicting an entry if the bucket is full. Evicted
            # and pending fingerprints are retried in their alternate buckets.
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.table[unique_buckets] == 0
            victim_slots = rng.integers(SLOTS_PER_BUCKET, size=len(unique_buckets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            fingerprints[first_idx], self.table[unique_buckets, slots] = (
                self.table[unique_buckets, slots],
                fingerprints[first_idx],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys."""
        buckets, fingerprints = self._address(keys)
        while len(fingerprints):
            in_bucket = (self.table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            is_match = self.table[buckets] == fingerprints[:, None]
            if not is_match.any(axis=1).all():
                raise KeyError("cannot delete a key that the filter does not hold")
            flat_slots, first_idx = np.unique(
                buckets * SLOTS_PER_BUCKET + is_match.argmax(axis=1), return_index=True
            )
            self.table.flat[flat_slots] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys & (len(self.table) - 1), np.maximum(
            (keys >> 48).astype(np.uint16), 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            fingerprints.astype(np.int64) * HASH_MULTIPLIER & (len(self.table) - 1)
        )
