"""Static binary fuse filters (Graf and Lemire, 2022): ~9 bits/key, 1/256 false positive rate."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from fitloom.runtime.blocks import splitmix64_hash

# Each key hashes to one slot in each of three consecutive segments.
_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """Approximate membership filter where each stored key's three slots XOR to its fingerprint."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from uint64 keys, retrying with new seeds until peeling succeeds."""
        keys = np.unique(keys)
        # Sizing formulas from the paper for arity 3.
        size = max(len(keys), 2)
        segment_length = 2 ** min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_slots = max(_ARITY, math.ceil(capacity / segment_length)) * segment_length
        attempts = (
            cls(seed, segment_length, np.zeros(n_slots, np.uint8)) for seed in count(1)
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64_hash(keys + np.uint64(self.seed))
        first_segment = (hashes >> 8) % (
            len(self.table) // self.segment_length - _ARITY + 1
        )
        step = np.arange(_ARITY, dtype=np.uint64)[:, None]
        slot_offsets = (splitmix64_hash(hashes) >> 20 * step) % self.segment_length
        slots = (first_segment + step) * self.segment_length + slot_offsets
        return slots.astype(np.intp), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Iteratively peel keys from singleton slots, then assign those slots in reverse order.

        Return whether all keys could be peeled.
        """
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        # When a slot has one key left, its sum of key indices equals that key's index.
        index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(index_sums, slots.ravel(), np.tile(np.arange(len(keys)), _ARITY))
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(index_sums, affected_slots, np.tile(peeled, _ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            other_slots_xor = np.bitwise_xor.reduce(self.table[slots[:, peeled]])
            self.table[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
