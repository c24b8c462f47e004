"""Evaluate clusterings by silhouette score, using squared Euclidean distance.

A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
cluster's variance. Two passes therefore give the exact silhouette without pairwise distances.
"""

from collections.abc import Callable, Sequence
from operator import methodcaller
from typing import NamedTuple

import numpy as np

from fitloom.runtime.blocks import DenseBlock
from fitloom.runtime.training_set import TrainingSet


class Clustering(NamedTuple):
    """Approximate cluster centres and a function that assigns a block's points to clusters."""

    centres: np.ndarray
    assign: Callable[[DenseBlock], np.ndarray]


class SilhouetteResult(NamedTuple):
    """Cluster sizes and mean silhouette, which is None with fewer than two non-empty clusters."""

    sizes: np.ndarray
    silhouette: float | None


def compute_silhouette_scores(
    train: TrainingSet, clusterings: Sequence[Clustering]
) -> list[SilhouetteResult]:
    """Compute the silhouette of every clustering in two shared passes over the cached data."""
    dense = train.mapped(methodcaller("dense"))
    totals = dense.fold(
        lambda block: [_totals(block, clustering) for clustering in clusterings],
        lambda left, right: list(map(np.add, left, right)),
    )
    score_sums = dense.fold(
        lambda block: [
            _sum_silhouette_scores(block, *pair) for pair in zip(clusterings, totals)
        ]
    )
    cluster_sizes = (total[:, 0].astype(np.int64) for total in totals)
    return [
        SilhouetteResult(
            sizes, score_sum / train.n_rows if np.count_nonzero(sizes) > 1 else None
        )
        for sizes, score_sum in zip(cluster_sizes, score_sums)
    ]


def _totals(block: DenseBlock, clustering: Clustering) -> np.ndarray:
    """Return each cluster's size and its summed squared distances and offsets from the centre."""
    assignments = clustering.assign(block)
    offsets = block.features - clustering.centres[assignments]
    terms = np.column_stack([np.ones(len(block)), (offsets**2).sum(axis=1), offsets])
    return (np.arange(len(clustering.centres))[:, None] == assignments) @ terms


def _sum_silhouette_scores(
    block: DenseBlock, clustering: Clustering, totals: np.ndarray
) -> float:
    """Sum a block's scores. Singletons and points tied with the nearest other cluster score 0."""
    sizes = totals[:, 0]
    mean_offsets = totals[:, 2:] / totals[:, :1]
    variances = np.maximum(totals[:, 1] / sizes - (mean_offsets**2).sum(axis=1), 0)
    distances = np.full((len(sizes), len(block)), np.inf)
    for cluster in np.flatnonzero(sizes):
        offsets = block.features - (clustering.centres[cluster] + mean_offsets[cluster])
        distances[cluster] = (
            np.einsum("ij,ij->i", offsets, offsets) + variances[cluster]
        )

    assignments = clustering.assign(block)
    row_indices = np.arange(len(block))
    intra_dist = (
        distances[assignments, row_indices]
        * sizes[assignments]
        / (sizes[assignments] - 1)
    )
    distances[assignments, row_indices] = np.inf
    inter_dist = distances.min(axis=0)
    scores = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    return scores[(sizes[assignments] > 1) & (intra_dist != inter_dist)].sum()
