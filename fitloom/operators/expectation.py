"""The E-step of EM: responsibility-weighted moments for each mixture component.

Two methods compute the same statistics. The centred method subtracts every component's mean from
every point and is numerically stable for any mixture. The expanded method computes each point's
quadratic features once. Log densities and moments are both linear in those features, so each
mixture needs only two matrix multiplications, but a low-variance component far from the origin
loses precision to cancellation.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np

from fitloom.operators.mixture import (
    Mixture,
    Posteriors,
    is_covariance,
    compute_responsibilities_in_place,
)
from fitloom.operators.moments import PartialMoments, merge_each
from fitloom.runtime.blocks import DenseBlock
from fitloom.runtime.training_set import TrainingSet

# Maximum ratio of cancelling terms to their sum; preserves 11 of 16 significant digits.
_MAX_CANCELLATION = 1e5

# Above this, the quadratic features use more than twice the memory of the centred points.
_MAX_FEATURES_PER_COMPONENT = 4

_CACHE_LINE_BYTES = 64

# Kept small because NumPy copies broadcast operands into its buffer if several of their rows fit.
_UFUNC_BUFFER_VALUES = 256

# A mixture's total log-likelihood, and the moments of each of its components.
Expectation = tuple[float, list[PartialMoments]]


def centred_expectations(
    train: TrainingSet, mixtures: Sequence[Mixture]
) -> list[Expectation]:
    """Run the E-step for all mixtures in a single pass, using the centred method."""
    all_posteriors = [mixture.posteriors() for mixture in mixtures]
    return train.fold(partial(_centred_sums, all_posteriors), _merge_centred)


def is_expansion_stable(mixture: Mixture, origin: np.ndarray) -> bool:
    """Return whether the expansion about ``origin`` is numerically stable for all components."""
    if not ((mixture.weights > 0).all() and is_covariance(mixture.covariances)):
        return False
    whitening_matrices, _ = mixture.whitenings_and_peaks()
    extents = np.abs(mixture.means - origin) + mixture.spreads
    term_magnitudes = np.abs(whitening_matrices) @ extents[:, :, None]
    return bool(term_magnitudes.max() <= np.sqrt(_MAX_CANCELLATION))


def is_expansion_efficient(mixtures: Sequence[Mixture]) -> bool:
    """Return whether any mixture has enough components to amortize the cost of the expansion."""
    return any(
        mixture.width <= _MAX_FEATURES_PER_COMPONENT * mixture.k for mixture in mixtures
    )


def expanded_expectations(
    train: TrainingSet, mixtures: Sequence[Mixture], origin: np.ndarray
) -> list[Expectation]:
    """Run the E-step using a quadratic expansion about ``origin``.

    A faster equivalent of ``centred_expectations`` for mixtures suited to the expansion. The sums
    are not finite if an extreme outlier's quadratic features overflow.
    """
    forms = [_log_density_forms(mixture, origin) for mixture in mixtures]
    totals = train.fold(
        partial(_expanded_sums, forms, origin, _Buffers()), _merge_expanded
    )
    return [
        (loglik, [_to_central_moments(row, origin) for row in sums])
        for loglik, sums in totals
    ]


@dataclass
class _Buffers:
    """Scratch matrices that a task reuses across blocks so they stay in the CPU cache."""

    stores: dict[str, np.ndarray] = field(default_factory=dict)

    def matrix(self, name: str, n_rows: int, n_cols: int) -> np.ndarray:
        """Return an uninitialized matrix, aligned to a cache line for SIMD performance."""
        size = n_rows * n_cols
        if len(self.stores.get(name, ())) < size:
            buffer = np.empty(size + _CACHE_LINE_BYTES)
            self.stores[name] = buffer[
                -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :
            ]
        return self.stores[name][:size].reshape(n_rows, n_cols)


def _centred_sums(
    all_posteriors: list[Posteriors], block: DenseBlock
) -> list[Expectation]:
    points, results = block.features, []
    for posteriors in all_posteriors:
        responsibilities, log_density = posteriors(points)
        soft_counts = responsibilities.sum(axis=1)
        means = (
            responsibilities
            @ points
            / np.where(soft_counts > 0, soft_counts, 1)[:, None]
        )
        deviations = points.T - means[:, :, None]
        deviations *= np.sqrt(responsibilities)[:, None]
        results.append(
            (
                log_density.sum(),
                list(zip(soft_counts, means, deviations @ deviations.mT)),
            )
        )
    return results


def _merge_centred(
    left: list[Expectation], right: list[Expectation]
) -> list[Expectation]:
    return [(a[0] + b[0], merge_each(a[1], b[1])) for a, b in zip(left, right)]


def _log_density_forms(mixture: Mixture, origin: np.ndarray) -> np.ndarray:
    """Express each component's weighted log density as coefficients of ``_quadratic_features``."""
    whitening_matrices, log_peaks = mixture.whitenings_and_peaks()
    shifts = whitening_matrices @ (origin - mixture.means)[:, :, None]
    affine_maps = np.concatenate([shifts, whitening_matrices], axis=2)
    forms = -0.5 * (affine_maps.mT @ affine_maps) * (2 - np.eye(mixture.width + 1))
    forms[:, 0, 0] += log_peaks
    return forms[:, *np.triu_indices(mixture.width + 1)]


def _quadratic_features(
    points: np.ndarray, origin: np.ndarray, buffers: _Buffers
) -> np.ndarray:
    """Return one column per point: the upper triangle of ``outer((1, offset), (1, offset))``."""
    n_points, width = points.shape
    products = buffers.matrix("products", (width + 1) * (width + 2) // 2, n_points)
    products[0], end = 1.0, width + 1
    offsets = np.subtract(points.T, origin[:, None], out=products[1:end])
    for row in range(width):
        start, end = end, end + width - row
        np.multiply(offsets[row], offsets[row:], out=products[start:end])
    return products


def _expanded_sums(
    forms: list[np.ndarray], origin: np.ndarray, buffers: _Buffers, block: DenseBlock
) -> list[tuple]:
    results = []
    # Exiting this context also restores NumPy's buffer size.
    with np.errstate(all="ignore"):
        np.setbufsize(_UFUNC_BUFFER_VALUES)
        products = _quadratic_features(block.features, origin, buffers)
        for form in forms:
            responsibilities = np.matmul(
                form, products, out=buffers.matrix("shares", len(form), len(block))
            )
            log_density = compute_responsibilities_in_place(responsibilities)
            results.append((log_density.sum(), responsibilities @ products.T))
    return results


def _merge_expanded(left: list[tuple], right: list[tuple]) -> list[tuple]:
    return [(a[0] + b[0], a[1] + b[1]) for a, b in zip(left, right)]


def _to_central_moments(sums: np.ndarray, origin: np.ndarray) -> PartialMoments:
    """Convert weighted ``_quadratic_features`` sums to a total weight, mean and scatter matrix."""
    raw = np.empty((len(origin) + 1,) * 2)
    upper_indices = np.triu_indices_from(raw)
    raw[upper_indices] = raw.T[upper_indices] = sums
    with np.errstate(all="ignore"):
        mean_offset = raw[0, 1:] / (raw[0, 0] or 1)
        return (
            raw[0, 0],
            origin + mean_offset,
            raw[1:, 1:] - np.outer(mean_offset, raw[0, 1:]),
        )
