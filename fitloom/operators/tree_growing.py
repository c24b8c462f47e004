"""Grow a classification tree level by level from class histograms.

``pyspark.ml`` picks candidate thresholds from an unweighted sample of rows, so it can miss the
threshold for a rare but heavily weighted row. Here, thresholds and histograms use every row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from fitloom.operators.quantiles import ValueDistribution
from fitloom.operators.tree import ROOT, Node, Tree
from fitloom.runtime.blocks import DenseBlock
from fitloom.runtime.frames import batch_models, check_model_size
from fitloom.runtime.training_set import TrainingSet

IMPURITIES = ("entropy", "gini")

# Node IDs double at each level and must fit in a 64-bit integer.
_MAX_DEPTH = 62


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters: impurity criterion, maximum depth and maximum bins per feature."""

    impurity: str = "gini"
    max_depth: int = 10
    max_bins: int = 32

    def __post_init__(self) -> None:
        if self.impurity not in IMPURITIES:
            raise ValueError(f"the impurity must be one of {IMPURITIES}: {self}")
        if not 0 <= self.max_depth <= _MAX_DEPTH or self.max_bins < 2:
            raise ValueError(
                f"the depth must be 0 to {_MAX_DEPTH}, with 2 bins or more: {self}"
            )


def grow_tree(
    train: TrainingSet,
    distributions: Sequence[ValueDistribution],
    classes: int,
    settings: TreeSettings,
) -> Tree:
    """Grow a greedy tree on cached rows with ``label`` and ``copies``, using one pass per level.

    Ties go to the lowest feature, threshold and class. Sibling leaves of the same class are merged.
    """
    edges = np.array(
        [_compute_upper_bin_edges(*dist, settings.max_bins) for dist in distributions]
    )
    nodes: dict[int, Node] = {}
    frontier = [ROOT] if train.n_rows else []
    for _ in range(max(settings.max_depth, 1)):
        children = []
        for node_ids in batch_models(frontier, edges.size * classes):
            histogram_fn = partial(
                _build_histograms,
                _splits_to_array(nodes),
                np.array(node_ids),
                edges,
                classes,
            )
            for node_id, histogram in zip(node_ids, train.fold(histogram_fn)):
                subtree = _split_node(node_id, histogram, edges, settings.impurity)
                nodes |= subtree
                children += [
                    i for i in subtree if i != node_id and not subtree[i].is_pure
                ]
        check_model_size(len(nodes) * (classes + len(Node._fields)), "the tree")
        frontier = children
    return Tree(nodes).cut_off(settings.max_depth)


def _compute_upper_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Merge the lowest-weight adjacent bins down to ``max_bins``; frequent values keep their bins."""
    while len(values) > max_bins:
        merge_index = np.argmin(weights[:-1] + weights[1:])
        merged_weight = weights[merge_index] + weights[merge_index + 1]
        values = np.delete(values, merge_index)
        weights = np.delete(weights, merge_index)
        weights[merge_index] = merged_weight
    return np.pad(values, (0, max_bins - len(values)), constant_values=np.inf)


def _splits_to_array(nodes: dict[int, Node]) -> np.ndarray:
    splits = sorted(
        (node_id, *node[:2]) for node_id, node in nodes.items() if not node.is_leaf
    )
    return np.array(
        splits, [("node_no", np.int64), ("feature", np.intp), ("threshold", float)]
    )


def _build_histograms(
    splits: np.ndarray,
    places: np.ndarray,
    edges: np.ndarray,
    classes: int,
    block: DenseBlock,
) -> np.ndarray:
    """Sum row weights by node, feature, bin and class for the sorted node IDs in ``places``."""
    node_ids = np.full(len(block), ROOT)
    while len(active_rows := np.flatnonzero(np.isin(node_ids, splits["node_no"]))):
        split = splits[np.searchsorted(splits["node_no"], node_ids[active_rows])]
        goes_right = block.features[active_rows, split["feature"]] > split["threshold"]
        node_ids[active_rows] = 2 * node_ids[active_rows] + goes_right

    rows = np.flatnonzero(np.isin(node_ids, places))
    bins = [
        np.searchsorted(upper, values)
        for upper, values in zip(edges, block.features[rows].T)
    ]
    labels = block.extras["label"][rows].astype(np.intp)
    shape = (len(places), *edges.shape, classes)
    nodes = np.searchsorted(places, node_ids[rows])
    features = np.arange(len(edges))[:, None]
    flat_indices = np.ravel_multi_index((nodes, features, bins, labels), shape)
    weights = np.tile(block.extras["copies"][rows], len(edges))
    return np.bincount(flat_indices.ravel(), weights, np.prod(shape)).reshape(shape)


def _split_node(
    node_id: int, histogram: np.ndarray, edges: np.ndarray, criterion: str
) -> dict[int, Node]:
    """Return the best split node and its two leaves, or one leaf if no split reduces impurity."""
    left = histogram.cumsum(axis=1)
    total = left[0, -1]
    split_impurity = _weighted_impurity(left, criterion) + _weighted_impurity(
        total - left, criterion
    )
    best = np.unravel_index(split_impurity.argmin(), split_impurity.shape)
    if split_impurity[best] >= _weighted_impurity(total, criterion) * (1 - 1e-14):
        return {node_id: _make_leaf(total)}
    return {
        node_id: _make_leaf(total)._replace(
            feature=int(best[0]), threshold=float(edges[best])
        ),
        2 * node_id: _make_leaf(left[best]),
        2 * node_id + 1: _make_leaf(total - left[best]),
    }


def _weighted_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Compute the impurity of class counts along the last axis, weighted by the total count."""
    probs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    impurity_terms = (
        1 - probs if criterion == "gini" else -np.log(np.where(probs > 0, probs, 1))
    )
    return (counts * impurity_terms).sum(axis=-1)


def _make_leaf(counts: np.ndarray) -> Node:
    return Node(None, None, float(counts.argmax()), tuple(map(round, counts)))
