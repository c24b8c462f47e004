"""Bayesian pruning of candidate pairs by their MinHash values (Satuluri and Parthasarathy, 2012).

Two texts match on each value with probability equal to their Jaccard similarity. Values are
compared in chunks, and a pair is dropped as soon as the posterior probability that it meets the
threshold falls below the tolerance.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_VALUES_PER_STEP = 32

# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts become candidates if they match on all ``band_values`` values in any of ``bands`` bands.
    With the defaults, the false negative rate is about 6e-9 for pairs exactly at the threshold, and
    much lower for more similar pairs. A lower threshold needs more or shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_values: int = 5
    tolerance: float = 1e-10
    seed: int = 42

    @property
    def n_values(self) -> int:
        return self.bands * self.band_values

    def posterior(self, matches: np.ndarray, n_compared: int) -> np.ndarray:
        """Return the probability of meeting the threshold given ``matches`` and a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        p_match = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_likelihood = np.outer(matches, np.log(p_match)) + np.outer(
            n_compared - matches, np.log1p(-p_match)
        )
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return density[:, similarity > self.threshold - 1 / 2000].sum(
            axis=1
        ) / density.sum(axis=1)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches required to keep a pair, keyed by the number of values compared."""
        steps = [
            *range(_VALUES_PER_STEP, self.n_values, _VALUES_PER_STEP),
            self.n_values,
        ]
        return {
            n: int((self.posterior(np.arange(n + 1), n) < self.tolerance).sum())
            for n in steps
        }

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that may still meet the threshold.

        Each column of ``pairs`` holds two row indices into ``signatures``.
        """
        matches = np.zeros(pairs.shape[1], np.int32)
        start = 0
        for end, min_matches in self.least_matches.items():
            left, right = np.ascontiguousarray(signatures[:, start:end]).take(
                pairs, axis=0
            )
            matches += np.einsum("ij->i", (left == right).view(np.uint8))
            is_candidate = matches >= min_matches
            pairs = pairs.compress(is_candidate, axis=1)
            matches = matches[is_candidate]
            start = end
        return pairs


class PairDeduplicator:
    """Deduplicates candidate pairs by keeping each only in its first matching LSH band.

    For each row, ``bands`` holds the band that assigned it to its tile, and ``pivots`` holds the
    index of that tile's first row.
    """

    def __init__(
        self, signatures: np.ndarray, bands: np.ndarray, pivots: np.ndarray
    ) -> None:
        """``signatures`` has shape (rows, bands, values per band)."""
        padded = np.pad(signatures, ((0, 0), (0, 0), (0, -signatures.shape[2] % 8)))
        self._keys = np.ascontiguousarray(padded.view(np.uint64).swapaxes(0, 1))
        self._bands = bands
        self._like_pivot = np.zeros(len(signatures), np.int64)
        for band, keys in enumerate(self._keys[:63]):
            self._like_pivot[(keys == keys[pivots]).all(axis=1) & (band < bands)] |= (
                1 << band
            )

    def maybe_first(self, pairs: np.ndarray) -> np.ndarray:
        """Cheaply filter out pairs whose rows both match the pivot in the same earlier band."""
        left, right = self._like_pivot.take(pairs)
        return pairs.compress(left & right == 0, axis=1)

    def first(self, pairs: np.ndarray) -> np.ndarray:
        unique_pairs = []
        for band, keys in enumerate(self._keys):
            left, right = keys.take(pairs, axis=0)
            is_match = (left == right).all(axis=1)
            unique_pairs.append(
                pairs.compress(is_match & (self._bands[pairs[0]] == band), axis=1)
            )
            pairs = pairs.compress(~is_match, axis=1)
            if not pairs.size:
                break
        return np.concatenate(unique_pairs, axis=1)
