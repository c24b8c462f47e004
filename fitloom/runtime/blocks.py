"""NumPy-backed blocks of a few thousand points, the unit of work within a training task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# A dense matrix product processes about this many elements in the time one sparse entry takes.
_DENSE_SPEEDUP = 16


def splitmix64_hash(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer. Zero hashes to zero."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def feature_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix, column-major for longer NumPy inner loops."""
    return np.asfortranarray(vectors.flatten().to_numpy().reshape(len(vectors), width))


@dataclass
class DenseBlock:
    """Dense points, one per row of ``features``. ``extras`` holds named columns such as labels."""

    width: int
    extras: dict[str, np.ndarray]
    features: np.ndarray

    @staticmethod
    def arrays_of(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
        """Extract a batch's feature vectors as NumPy arrays."""
        return (feature_matrix(batch["features"], width),)

    def __len__(self) -> int:
        return len(self.features)

    def dense(self) -> "DenseBlock":
        return self

    def fastest(self) -> "Block":
        """Return the fastest representation for computing distances to many centroids."""
        return self

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each point with ``vector``."""
        return self.features @ vector

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the points, given one weight per point."""
        return weights @ self.features

    def take(self, row_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the selected rows as ``SparseBlock`` arrays."""
        rows = self.features[row_indices]
        return np.count_nonzero(rows, axis=1), np.nonzero(rows)[1], rows[rows != 0]

    def hashes(self, salts: np.ndarray) -> np.ndarray:
        """Hash each point using one odd salt per feature. Equal points have equal hashes."""
        return splitmix64_hash(
            splitmix64_hash((self.features + 0.0).view(np.uint64)) * salts
        ).sum(axis=1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        membership = self._members(centroids)
        residuals = self.features.T - centroids.T @ membership
        cluster_ids = (np.arange(len(centroids)) @ membership).astype(np.intp)
        return cluster_ids, np.einsum("ij,ij->j", residuals, residuals)

    def cluster_totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of its assigned points, followed by their count."""
        return self._members(centroids) @ self._with_ones.T

    @cached_property
    def _with_ones(self) -> np.ndarray:
        return np.vstack([self.features.T, np.ones(len(self.features))])

    @cached_property
    def _rounding_error(self) -> np.ndarray:
        return 1e-13 * np.abs(self._with_ones).sum(axis=0)

    def _members(self, centroids: np.ndarray) -> np.ndarray:
        """Return a one-hot matrix (centroids by points) of nearest-centroid assignments.

        A single matrix product ranks the centroids. Points whose best scores are tied within
        rounding error fall back to direct distance computation.
        """
        mean = centroids.mean(axis=0)
        centered = centroids - mean
        hyperplanes = np.column_stack(
            [-2 * centered, (centered * (centroids + mean)).sum(axis=1)]
        )
        scores = hyperplanes @ self._with_ones
        membership = ~(
            scores
            > scores.min(axis=0) + np.abs(hyperplanes).max() * self._rounding_error
        )
        if np.count_nonzero(membership) > len(self.features):
            tied_indices = np.flatnonzero(membership.sum(axis=0) > 1)
            points = self.features[tied_indices]
            nearest = np.argmin(
                [((points - centroid) ** 2).sum(axis=1) for centroid in centroids],
                axis=0,
            )
            membership[:, tied_indices] = np.arange(len(centroids))[:, None] == nearest
        return membership.astype(float)


@dataclass
class SparseBlock:
    """Sparse points in a CSR-like layout, with the same methods as ``DenseBlock``."""

    width: int
    extras: dict[str, np.ndarray]
    lengths: np.ndarray
    indices: np.ndarray
    amounts: np.ndarray

    def __post_init__(self) -> None:
        self.indices = self.indices.astype(np.intp)
        self._owners = np.repeat(np.arange(len(self.lengths)), self.lengths)

    @staticmethod
    def arrays_of(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
        indices = batch["indices"]
        amounts = batch["amounts"]
        downcast_indices = (
            indices.flatten().to_numpy().astype(np.min_scalar_type(width))
        )
        return (
            indices.value_lengths().to_numpy(),
            downcast_indices,
            amounts.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def dense(self) -> DenseBlock:
        features = np.zeros((len(self), self.width), order="F")
        features[self._owners, self.indices] = self.amounts
        return DenseBlock(self.width, self.extras, features)

    def fastest(self) -> "Block":
        dense_is_faster = len(self) * self.width <= _DENSE_SPEEDUP * len(self.amounts)
        return self.dense() if dense_is_faster else self

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return self._sum_per_point(self.amounts * vector[self.indices])

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.indices, self.amounts * weights[self._owners], self.width
        )

    def take(self, row_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        lengths = self.lengths[row_indices]
        offsets = self.lengths.cumsum()[row_indices] - lengths.cumsum()
        positions = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        return lengths, self.indices[positions], self.amounts[positions]

    def hashes(self, salts: np.ndarray) -> np.ndarray:
        entry_hashes = splitmix64_hash(
            splitmix64_hash((self.amounts + 0.0).view(np.uint64)) * salts[self.indices]
        )
        hashes = np.zeros(len(self.lengths), np.uint64)
        np.add.at(hashes, self._owners, entry_hashes)
        return hashes

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.array(
            [centroid @ centroid - 2 * self.dot(centroid) for centroid in centroids]
        )
        squared_distances = scores.min(axis=0) + self._sum_per_point(self.amounts**2)
        return scores.argmin(axis=0), np.maximum(squared_distances, 0.0)

    def cluster_totals(self, centroids: np.ndarray) -> np.ndarray:
        cluster_ids, _ = self.nearest(centroids)
        flat_indices = cluster_ids[self._owners] * self.width + self.indices
        sums = np.bincount(flat_indices, self.amounts, centroids.size).reshape(
            centroids.shape
        )
        return np.column_stack(
            [sums, np.bincount(cluster_ids, minlength=len(centroids))]
        )

    def _sum_per_point(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, values, len(self.lengths))


Block = DenseBlock | SparseBlock
