"""Weighted quantiles of every feature, computed in a few passes without shuffling the values.

Values that share their leading bits form a histogram cell. Each pass keeps as many bits as the
cell limit allows, and the next pass refines only the cells that still hold too many rows. There is
no sampling, and the cells depend only on the values, not on how they are partitioned.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from fitloom.runtime.blocks import DenseBlock
from fitloom.runtime.frames import batch_models
from fitloom.runtime.training_set import TrainingSet

# There are fewer oversized cells than quantiles, so each further pass resolves at least three bits.
_CELLS_PER_QUANTILE = 8

# A feature's values in ascending order, and the row count in each interval (previous value, value].
ValueDistribution = tuple[np.ndarray, np.ndarray]

# A cell array has one column per cell, holding its minimum value, maximum value and row count.
_EMPTY_CELLS = np.zeros((3, 0))
_UNBOUNDED_CELL = np.array([[-np.inf], [np.inf], [0]])

# Maps each feature to the number of trailing bits dropped and the resulting cells, sorted ascending.
FeatureHistograms = dict[int, tuple[int, np.ndarray]]


def compute_value_distributions(
    train: TrainingSet, n_quantiles: int
) -> list[ValueDistribution]:
    """Return each feature's distinct values, or ``n_quantiles`` quantiles if there are too many.

    Requires dense points with ``copies``. Each quantile is an observed value at most
    ``1 / n_quantiles`` of the rows above the exact one. Any value that accounts for more than that
    fraction of the rows is always included.
    """
    feature_batches = batch_models(
        range(train.width), len(_EMPTY_CELLS) * _CELLS_PER_QUANTILE * n_quantiles
    )
    return [
        _quantiles_from_cells(cells, n_quantiles)
        for features in feature_batches
        for cells in _refine_cells(train, features, n_quantiles)
    ]


def _refine_cells(
    train: TrainingSet, features: Sequence[int], n_quantiles: int
) -> list[np.ndarray]:
    """Split cells per feature until each holds one value or at most ``1 / n_quantiles`` of the rows."""
    limit = _CELLS_PER_QUANTILE * n_quantiles
    final_cells = {feature: [_EMPTY_CELLS] for feature in features}
    oversized_cells = dict.fromkeys(features, _UNBOUNDED_CELL)
    while oversized_cells and train.n_rows:
        histograms = train.fold(
            partial(_build_block_histograms, oversized_cells, limit),
            partial(_merge, limit),
        )
        oversized_cells = {}
        for feature, (_, cells) in histograms.items():
            mins, maxs, counts = cells
            is_oversized = (mins < maxs) & (counts * n_quantiles > train.n_rows)
            final_cells[feature].append(cells[:, ~is_oversized])
            if is_oversized.any():
                oversized_cells[feature] = cells[:, is_oversized]
    return [np.hstack(final_cells[feature]) for feature in features]


def _build_block_histograms(
    within: dict[int, np.ndarray], limit: int, block: DenseBlock
) -> FeatureHistograms:
    histograms = {}
    for feature, (mins, maxs, _) in within.items():
        # Adding zero converts -0.0 to 0.0, so both have the same bit pattern.
        values = block.features[:, feature] + 0.0
        in_range = np.searchsorted(mins, values, side="right") > np.searchsorted(
            maxs, values
        )
        singleton_cells = np.stack([values, values, block.extras["copies"]])
        histograms[feature] = _coarsen_cells(singleton_cells[:, in_range], 0, limit)
    return histograms


def _merge(
    limit: int, left: FeatureHistograms, right: FeatureHistograms
) -> FeatureHistograms:
    merged = {}
    for feature in left:
        dropped_bits, cell_arrays = zip(left[feature], right[feature])
        merged[feature] = _coarsen_cells(
            np.hstack(cell_arrays), max(dropped_bits), limit
        )
    return merged


def _coarsen_cells(
    cells: np.ndarray, dropped_bits: int, limit: int
) -> tuple[int, np.ndarray]:
    """Merge into at most ``limit`` cells, dropping as few additional trailing bits as possible."""
    mins, maxs, counts = cells.take(np.argsort(cells[0], kind="stable"), axis=1)
    bit_diffs = mins[1:].view(np.uint64) ^ mins[:-1].view(np.uint64)
    if len(bit_diffs) >= limit:
        dropped_bits = max(
            dropped_bits, int(np.partition(bit_diffs, -limit)[-limit]).bit_length()
        )
    is_cell_start = np.ones(len(mins), bool)
    is_cell_start[1:] = bit_diffs >> dropped_bits > 0
    starts = np.flatnonzero(is_cell_start)
    merged = (
        mins[starts],
        np.maximum.reduceat(maxs, starts),
        np.add.reduceat(counts, starts),
    )
    return dropped_bits, np.stack(merged)


def _quantiles_from_cells(cells: np.ndarray, n_quantiles: int) -> ValueDistribution:
    _, values, counts = cells[:, np.argsort(cells[0])]
    cumulative_counts = counts.cumsum()
    is_selected = (
        np.diff(cumulative_counts * n_quantiles // counts.sum(), prepend=0) > 0
    ) | (len(values) <= n_quantiles)
    return values[is_selected], np.diff(cumulative_counts[is_selected], prepend=0)
