"""A keyed permutation of 0 .. n-1 that any task can evaluate without a lookup table."""

import hashlib

import numpy as np

from fitloom.runtime.blocks import splitmix64_hash

_ROUNDS = 8


def permute(indices: np.ndarray, n: int, key: str) -> np.ndarray:
    """Apply a keyed permutation of ``range(n)`` to ``indices``.

    A balanced Feistel network permutes the range up to the next power of four. It is reapplied to
    out-of-range results until they are below ``n`` (cycle-walking; Black and Rogaway, 2002).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < n:
        raise ValueError(f"only numbers from 0 to {n - 1} can be permuted")
    half_bits = max(1, ((n - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64_hash(right + round_key) & mask
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= n]
    return values.astype(np.int64)
