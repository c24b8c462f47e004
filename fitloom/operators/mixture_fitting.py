"""Fitting Gaussian mixtures by expectation-maximisation (EM).

``pyspark.ml`` cannot warm-start from given components, and its densities underflow on outliers and
high-dimensional vectors. Here each iteration is one pass over cached points, shared by all mixtures
that have not yet converged.
"""

import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from operator import methodcaller
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.errors import FitloomError
from fitloom.operators.expectation import (
    Expectation,
    centred_expectations,
    expanded_expectations,
    is_expansion_efficient,
    is_expansion_stable,
)
from fitloom.operators.kmeans import (
    Clustering,
    RestartConfig,
    fit_best_clusterings,
    draw_starting_points,
)
from fitloom.operators.mixture import Mixture, is_covariance
from fitloom.operators.moments import PartialMoments
from fitloom.operators.splits import SEED
from fitloom.runtime.frames import create_local_frame, batch_models, check_model_size
from fitloom.runtime.training_set import TrainingSet, for_many_passes, training_set

# Added to every variance, so that a component cannot collapse onto a single point.
VARIANCE_FLOOR = 1e-6

_SEEDING_ITERATIONS = 3
# Initial cap on the extrapolation step length, in EM steps, and the factor by which the cap adapts.
_EXTRAPOLATION_LIMIT = 4.0


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stop when the total log-likelihood changes by at most ``tol``, or after ``max_iter`` steps."""

    tol: float = 1e-3
    max_iter: int = 1000


class EMStep(NamedTuple):
    """One EM iteration: the input mixture, its log-likelihood, and the updated mixture."""

    before: Mixture
    log_likelihood: float
    after: Mixture


# A schedule yields the next mixture to update, receives the EM step, and returns the final step.
EMSchedule = Generator[Mixture, EMStep, EMStep]


def fit_gaussian_mixture(
    points: DataFrame,
    width: int,
    k: int = 5,
    criteria: ConvergenceCriteria = ConvergenceCriteria(),
    seed: int = SEED,
) -> Mixture:
    """Fit ``k`` components, sorted by descending weight; empty with fewer than k distinct points.

    Sparse points stay sparse in the cache, and each task densifies one block at a time.
    """
    with training_set(points, width) as train:
        return fit_cached_mixture(train, k, criteria, seed)


def fit_cached_mixture(
    train: TrainingSet, k: int, criteria: ConvergenceCriteria, seed: int
) -> Mixture:
    """Fit a mixture like ``fit_gaussian_mixture``, on points that are already cached."""
    fits = _fit_from_clusters(train, [k], k, criteria, seed)
    return fits[0].after.heaviest_first() if fits else Mixture.empty(train.width)


def refine_mixture(
    points: DataFrame,
    initial: Mixture,
    criteria: ConvergenceCriteria = ConvergenceCriteria(),
) -> Mixture:
    """Warm-start standard EM from ``initial``, preserving component order; empty for empty input."""
    with training_set(points, initial.width) as train:
        if not (train.n_rows and initial.k):
            return Mixture.empty(initial.width)
        return _run_schedules(train, [_standard_em_schedule(initial, criteria)])[
            0
        ].after


def sweep_components(
    points: DataFrame,
    width: int,
    ks: Sequence[int] = range(1, 9),
    criteria: ConvergenceCriteria = ConvergenceCriteria(),
    seed: int = SEED,
) -> DataFrame:
    """Fit a mixture for every k and flag the one with the lowest Bayesian information criterion.

    The result is empty unless there are more distinct points than the largest k.
    """
    with training_set(points, width) as train:
        fits = _fit_from_clusters(train, ks, max(ks) + 1, criteria, seed)
    n_points = train.n_rows
    bics = [
        fit.before.n_parameters * math.log(n_points) - 2 * fit.log_likelihood
        for fit in fits
    ]
    rows = []
    for index, (fit, bic) in enumerate(zip(fits, bics)):
        mixture = fit.before.heaviest_first()
        parameters = mixture.weights, mixture.means.ravel(), mixture.covariances.ravel()
        is_best = index == bics.index(min(bics))
        rows.append(
            (mixture.k, n_points, *parameters, fit.log_likelihood, bic, is_best)
        )
    return create_local_frame(
        points.sparkSession,
        rows,
        "k int, n_points bigint, weights array<double>, means array<double>, "
        "covariances array<double>, log_likelihood double, bic double, is_best boolean",
    )


def _fit_from_clusters(
    train: TrainingSet,
    ks: Sequence[int],
    min_distinct: int,
    criteria: ConvergenceCriteria,
    seed: int,
) -> list[EMStep]:
    """Return the final EM step per k, seeded by a short k-means; empty if too few distinct points."""
    n_values = max(ks) * train.width**2
    check_model_size(n_values, "a mixture")
    kmeans_config = RestartConfig(max_iter=_SEEDING_ITERATIONS, seed=seed)
    candidate_pools = draw_starting_points(train, kmeans_config.runs * sum(ks), seed)
    if not train.width or len(candidate_pools[0]) < min_distinct:
        return []
    dense_train = train.mapped(methodcaller("dense"))
    return [
        step
        for batch in batch_models(
            fit_best_clusterings(train, candidate_pools, ks, kmeans_config), n_values
        )
        for step in _run_schedules(
            dense_train,
            [
                _accelerated_em_schedule(_init_spherical_mixture(c), criteria)
                for c in batch
            ],
        )
    ]


def _init_spherical_mixture(clustering: Clustering) -> Mixture:
    """Initialise spherical components from the clusters' centres, sizes and variances."""
    width = clustering.centres.shape[1]
    sizes = np.maximum(clustering.sizes, 1)
    variances = clustering.wssse / (sizes * width) + VARIANCE_FLOOR
    covariances = variances[:, None, None] * np.eye(width)
    return Mixture(sizes / sizes.sum(), clustering.centres, covariances)


def _standard_em_schedule(
    initial: Mixture, criteria: ConvergenceCriteria
) -> EMSchedule:
    """Schedule standard EM, where each iteration starts from the previous result."""
    step = EMStep(initial, -math.inf, initial)
    for _ in range(criteria.max_iter):
        previous, step = step, (yield step.after)
        if abs(step.log_likelihood - previous.log_likelihood) <= criteria.tol:
            break
    return step


def _accelerated_em_schedule(
    initial: Mixture, criteria: ConvergenceCriteria
) -> EMSchedule:
    """Schedule EM with squared extrapolation (SQUAREM; Varadhan and Roland, 2008).

    Redundant components can take hundreds of iterations to converge. After every two standard
    steps, extrapolate along their trajectory and accept the result unless it lowers the likelihood.
    This cuts the number of passes severalfold. The fit always ends on a standard step.
    """
    step = EMStep(initial, -math.inf, initial)
    max_step_length = _EXTRAPOLATION_LIMIT
    previous = step
    for iteration in range(1, criteria.max_iter + 1):
        if iteration % 3 or iteration == criteria.max_iter:
            previous, step = step, (yield step.after)
            if abs(step.log_likelihood - previous.log_likelihood) <= criteria.tol:
                break
            continue
        step_length, candidate = _extrapolate(
            previous.before, step.before, step.after, max_step_length
        )
        candidate_step = yield candidate
        if candidate_step.log_likelihood >= step.log_likelihood:
            step = candidate_step
            max_step_length = (
                max_step_length * _EXTRAPOLATION_LIMIT
                if step_length == max_step_length
                else max_step_length
            )
        else:
            max_step_length = max(
                _EXTRAPOLATION_LIMIT, step_length / _EXTRAPOLATION_LIMIT
            )
    return step


def _extrapolate(
    first: Mixture, second: Mixture, third: Mixture, max_step_length: float
) -> tuple[float, Mixture]:
    """Extrapolate from three successive EM iterates, backtracking until the mixture is valid."""
    parameters = [(m.weights, m.means, m.covariances) for m in (first, second, third)]
    trajectories = [(x, y - x, z - 2 * y + x) for x, y, z in zip(*parameters)]
    r_norm, v_norm = (
        math.hypot(*(np.linalg.norm(terms[i]) for terms in trajectories))
        for i in (1, 2)
    )
    step_length = min(max_step_length, r_norm / v_norm) if v_norm else 1.0
    while step_length > 1.1:
        candidate = Mixture(
            *(x + 2 * step_length * r + step_length**2 * v for x, r, v in trajectories)
        )
        if (candidate.weights >= 0).all() and is_covariance(candidate.covariances):
            return step_length, candidate
        step_length = (step_length + 1) / 2
    return 1.0, third


def _run_schedules(train: TrainingSet, schedules: list[EMSchedule]) -> list[EMStep]:
    """Run all schedules to completion, sharing each pass over the data among the active ones."""
    pending = {schedule: next(schedule) for schedule in schedules}
    results = {}
    with for_many_passes(train) as cached:
        while pending:
            for schedule, step in zip(
                list(pending), _run_em_iteration(cached, list(pending.values()))
            ):
                try:
                    pending[schedule] = schedule.send(step)
                except StopIteration as stop:
                    results[schedule] = stop.value
                    del pending[schedule]
    return [results[schedule] for schedule in schedules]


def _run_em_iteration(train: TrainingSet, mixtures: list[Mixture]) -> list[EMStep]:
    """Run one EM iteration per mixture in a single pass, or two if the fast path loses precision."""
    if not all(np.isfinite(mixture.covariances).all() for mixture in mixtures):
        raise FitloomError(
            "the points lie so far apart that their variance overflows a double"
        )
    origin = mixtures[0].weights @ mixtures[0].means
    if is_expansion_efficient(mixtures) and all(
        is_expansion_stable(mixture, origin) for mixture in mixtures
    ):
        steps = _build_em_steps(
            mixtures, expanded_expectations(train, mixtures, origin)
        )
        if all(is_expansion_stable(step.after, origin) for step in steps):
            return steps
    return _build_em_steps(mixtures, centred_expectations(train, mixtures))


def _build_em_steps(
    mixtures: list[Mixture], expectations: list[Expectation]
) -> list[EMStep]:
    return [
        EMStep(mixture, float(log_likelihood), _maximise(mixture, component_moments))
        for mixture, (log_likelihood, component_moments) in zip(mixtures, expectations)
    ]


def _maximise(mixture: Mixture, component_moments: list[PartialMoments]) -> Mixture:
    """Run the M-step on weighted moments. Zero-weight components keep their mean and covariance."""
    means = mixture.means.copy()
    covariances = mixture.covariances.copy()
    for component, (soft_count, mean, scatter) in enumerate(component_moments):
        if soft_count > 0:
            means[component] = mean
            covariances[component] = (scatter + scatter.T) / (2 * soft_count)
            covariances[component] += VARIANCE_FLOOR * np.eye(mixture.width)
    soft_counts = np.array([soft_count for soft_count, *_ in component_moments], float)
    return Mixture(soft_counts / soft_counts.sum(), means, covariances)
