"""Means and co-moments of the features and label, computed in one pass.

These are sufficient statistics for least squares: any gradient, optimum or mean squared error can
be derived from them. Sweeps and cross-validation therefore scan the data once, regardless of how
many models they evaluate.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.scaling import Scaler
from fitloom.operators.splits import SEED, SPLITS, assign_split_index
from fitloom.runtime.blocks import splitmix64_hash
from fitloom.runtime.frames import batch_models, check_model_size
from fitloom.runtime.passes import aggregate_batches

# The fields of Moments as the plain tuple that tasks exchange.
PartialMoments = tuple[float, np.ndarray, np.ndarray]


def compute_moments(
    rows: np.ndarray, weights: np.ndarray | None = None
) -> PartialMoments:
    """Compute the moments of a matrix, with optional row weights."""
    count = len(rows) if weights is None else weights.sum()
    n_columns = rows.shape[1]
    if not count:
        return 0, np.zeros(n_columns), np.zeros((n_columns, n_columns))
    reference_row = rows[0 if weights is None else weights.argmax()]
    deviations = rows - reference_row
    shift = (
        deviations.sum(axis=0) if weights is None else weights @ deviations
    ) / count
    deviations -= shift
    weighted = deviations.T if weights is None else deviations.T * weights
    return count, reference_row + shift, weighted @ deviations


def merge(left: PartialMoments, right: PartialMoments) -> PartialMoments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_left, left_mean, left_scatter), (n_right, right_mean, right_scatter) = (
        left,
        right,
    )
    if not (n_left and n_right):
        return left if n_left else right
    delta = right_mean - left_mean
    right_fraction = n_right / (n_left + n_right)
    between_scatter = np.outer(delta, delta) * (n_left * right_fraction)
    return (
        n_left + n_right,
        left_mean + delta * right_fraction,
        left_scatter + right_scatter + between_scatter,
    )


def merge_each(
    left: list[PartialMoments], right: list[PartialMoments]
) -> list[PartialMoments]:
    """Merge two lists of moments element-wise."""
    return list(map(merge, left, right))


class Moments(NamedTuple):
    """The row count, column means and scatter matrix (summed products of deviations from the means).

    The label is the last column. Storing deviations instead of raw products avoids catastrophic
    cancellation on columns far from zero, and keeps a constant column's scatter exactly zero.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        return cls(*compute_moments(np.zeros((0, width + 1))))

    @classmethod
    def combined(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge the moments of one or more disjoint sets of rows."""
        return cls(*reduce(merge, partials))

    @property
    def width(self) -> int:
        """The number of features, excluding the label."""
        return len(self.mean) - 1

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        with np.errstate(all="ignore"):
            return self.scatter / np.outer(norms, norms)

    def scaler(self) -> Scaler:
        """Build a scaler from the feature means and sample standard deviations."""
        std = np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))
        return Scaler(int(self.count), self.mean[:-1], std[:-1])

    def standardized(self, scaler: Scaler) -> "Moments":
        """Return the moments of the same rows with their features standardized by ``scaler``."""
        factors = np.append(scaler.factors, 1.0)
        mean = (self.mean - np.append(scaler.mean, 0.0)) * factors
        return Moments(self.count, mean, self.scatter * np.outer(factors, factors))

    def with_features(self, feature_indices: Iterable[int]) -> "Moments":
        """Return the moments of the selected features and the label."""
        columns = [*feature_indices, self.width]
        return Moments(
            self.count, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )


class SplitMoments(NamedTuple):
    """The moments of the train, validation and test splits."""

    train: Moments
    validation: Moments
    test: Moments

    @property
    def total(self) -> Moments:
        return Moments.combined(self)

    def standardized(self) -> "SplitMoments":
        """Standardize the features of each split using statistics from the whole dataset."""
        scaler = self.total.scaler()
        return SplitMoments(*(split.standardized(scaler) for split in self))


def total_moments(points: DataFrame, width: int) -> Moments:
    """Compute the moments of all dense labelled points."""
    return grouped_moments(points, width, F.lit(0), 1)[0]


def split_moments(
    points: DataFrame, width: int, key: str, seed: int = SEED
) -> SplitMoments:
    """Compute the moments of the splits that ``split_dataset`` would produce."""
    return SplitMoments(
        *grouped_moments(points, width, assign_split_index(key, seed=seed), len(SPLITS))
    )


def grouped_moments(
    points: DataFrame, width: int, group: Column, n_groups: int
) -> list[Moments]:
    """Compute the moments for each ``group`` in ``range(n_groups)``, without shuffling rows."""
    return _subset_moments(points, width, group, n_groups, np.equal)


def keyed_moments(points: DataFrame, width: int, key: Column) -> dict[int, Moments]:
    """Compute the moments per value of a low-cardinality integer ``key``, in ascending key order."""

    def compute_batch_moments(
        batch: pa.RecordBatch,
    ) -> Iterator[dict[int, PartialMoments]]:
        rows = _batch_to_matrix(batch, width)
        keys = batch["key"].to_numpy()
        yield {
            int(value): compute_moments(rows[keys == value])
            for value in np.unique(keys)
        }

    def merge_by_key(
        left: dict[int, PartialMoments], right: dict[int, PartialMoments]
    ) -> dict[int, PartialMoments]:
        merged = (
            left | right | {k: merge(left[k], right[k]) for k in left.keys() & right}
        )
        check_model_size(len(merged) * (width + 1) ** 2, "the co-moments")
        return merged

    keyed_df = points.select("features", "label", key.alias("key"))
    moments_by_key = (
        aggregate_batches(keyed_df, compute_batch_moments, merge_by_key) or {}
    )
    return {value: Moments(*moments_by_key[value]) for value in sorted(moments_by_key)}


def random_batch_moments(
    points: DataFrame,
    width: int,
    key: str,
    n_batches: int,
    fraction: float,
    seed: int = SEED,
) -> tuple[Moments, list[Moments]]:
    """Compute the moments of all points, and of mini-batches that each sample ``fraction`` of them.

    Batch membership is determined by a hash of the row key and batch number, so one pass samples
    all batches independently, and task retries are deterministic.
    """
    salts = np.random.default_rng(seed).integers(2**64, size=n_batches, dtype=np.uint64)

    def is_in_subset(row_hashes: np.ndarray, subset: int) -> np.ndarray:
        if subset == n_batches:
            return np.ones(len(row_hashes), bool)
        return splitmix64_hash(row_hashes.view(np.uint64) ^ salts[subset]) < int(
            fraction * 2**64
        )

    row_hash = F.xxhash64(F.lit(seed), key)
    *batches, total = _subset_moments(
        points, width, row_hash, n_batches + 1, is_in_subset
    )
    return total, batches


def _subset_moments(
    points: DataFrame,
    width: int,
    tag: Column,
    n_subsets: int,
    is_in_subset: Callable[[np.ndarray, int], np.ndarray],
) -> list[Moments]:
    """Compute the moments of possibly overlapping subsets, selected by ``is_in_subset`` on row tags."""
    n_values = (width + 1) ** 2
    check_model_size(n_values, "the co-moments")

    def compute_batch_moments(
        subsets: tuple[int, ...], batch: pa.RecordBatch
    ) -> Iterator[list[PartialMoments]]:
        rows = _batch_to_matrix(batch, width)
        tags = batch["tag"].to_numpy()
        yield [compute_moments(rows[is_in_subset(tags, subset)]) for subset in subsets]

    tagged_df, results = points.select("features", "label", tag.alias("tag")), []
    for subsets in batch_models(range(n_subsets), n_values):
        aggregated = aggregate_batches(
            tagged_df, partial(compute_batch_moments, subsets), merge_each
        )
        results += aggregated or [Moments.empty(width)] * len(subsets)
    return [Moments(*result) for result in results]


def _batch_to_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    features = batch["features"].flatten().to_numpy().reshape(len(batch), width)
    return np.column_stack([features, batch["label"].to_numpy()])
