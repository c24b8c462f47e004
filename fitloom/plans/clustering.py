"""Clustering studies on LibSVM or dense vector input.

LibSVM points are scaled to unit variance and stay sparse. Constant features are excluded from the
fit and the ``scaler`` report, so a large feature index adds no cost until dense output is written.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.operators import kmeans
from fitloom.operators.kmeans import RestartConfig
from fitloom.operators.mixture import Mixture, Posteriors, assign_components
from fitloom.operators.mixture_fitting import (
    VARIANCE_FLOOR,
    ConvergenceCriteria,
    fit_cached_mixture,
    fit_gaussian_mixture,
)
from fitloom.operators.scaling import Scaler, Subspace, scale_varying_features
from fitloom.operators.silhouette import Clustering, compute_silhouette_scores
from fitloom.operators.splits import SEED
from fitloom.runtime.blocks import DenseBlock
from fitloom.runtime.frames import create_local_frame
from fitloom.runtime.training_set import TrainingSet, training_set
from fitloom.runtime.workspace import write_tables
from fitloom.sources.formats import (
    parse_sparse_lines,
    parse_vector_lines,
    infer_vector_width,
)
from fitloom.sources.ingest import load_lines

ELBOW_KS = range(2, 21, 2)

_CANDIDATES_SCHEMA = (
    "method string, k int, n_points bigint, centres array<double>, weights array<double>, "
    "covariances array<double>, sizes array<bigint>, silhouette double, is_best boolean"
)


def mixture_study(
    lines: DataFrame,
    output: str,
    k: int = 5,
    centre: bool = False,
    seed: int = SEED,
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
) -> dict[str, DataFrame]:
    """Fit a ``k``-component Gaussian mixture to scaled, optionally centred LibSVM data.

    Reports: ``summary`` with each component's weight, mean and covariance, and the ``scaler``. The
    reported covariances exclude the variance floor added during fitting.
    """
    points, subspace, scaler = _load_scaled_points(lines, output)
    mixture = fit_gaussian_mixture(points, scaler.width, k, convergence, seed).widened(
        -VARIANCE_FLOOR
    )
    if centre:
        # Centring only shifts the means, so apply it after fitting to keep the points sparse.
        mixture = replace(mixture, means=mixture.means - scaler.mean * scaler.factors)
    summary = mixture.to_frame(lines.sparkSession, space=subspace)
    summary = summary.withColumn("n_points", F.lit(scaler.n_rows).cast("bigint"))
    return _write_reports({"summary": summary}, subspace, scaler, output)


def elbow_study(
    lines: DataFrame,
    output: str,
    k_values: Sequence[int] = ELBOW_KS,
    restarts: RestartConfig = RestartConfig(),
) -> dict[str, DataFrame]:
    """Run k-means on scaled LibSVM data for each k, keeping the best restart.

    Reports: ``summary`` with the centres and costs for each k, and the ``scaler``.
    """
    points, subspace, scaler = _load_scaled_points(lines, output)
    summary = kmeans.sweep_k(
        points, scaler.width, "line_id", k_values, restarts, subspace
    )
    return _write_reports({"summary": summary}, subspace, scaler, output)


def label_profile_study(
    lines: DataFrame, output: str, k: int = 5, restarts: RestartConfig = RestartConfig()
) -> dict[str, DataFrame]:
    """Cluster scaled LibSVM data, ignoring labels, then compute label counts per cluster.

    Reports: ``summary`` and the ``scaler``.
    """
    points, subspace, scaler = _load_scaled_points(lines, output)
    clustering = kmeans.fit_kmeans(points, scaler.width, "line_id", k, restarts)
    profile = kmeans.label_profile(points, clustering)
    summary = profile.withColumn("centre", subspace.widen(F.col("centre")))
    return _write_reports({"summary": summary}, subspace, scaler, output)


def selection_study(
    lines: DataFrame,
    output: str,
    k_values: Sequence[int] = ELBOW_KS,
    restarts: RestartConfig = RestartConfig(),
    n_components: int = 5,
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
) -> dict[str, DataFrame]:
    """Compare k-means for each k and a Gaussian mixture by silhouette score on scaled LibSVM data.

    Reports: ``summary`` with each candidate model over the non-constant features, the best model's
    cluster ``assignments``, and the ``scaler``. Ties are broken by the lowest k. There are no
    candidates if the data has fewer distinct points than ``n_components``.
    """
    points, subspace, scaler = _load_scaled_points(lines, output)
    ranked = kmeans.with_random_ranks(points, "line_id", restarts.seed)
    with training_set(ranked, scaler.width, "rank") as train:
        mixture = fit_cached_mixture(train, n_components, convergence, restarts.seed)
        rows = (
            _evaluate_candidates(train, mixture, k_values, restarts)
            if mixture.k
            else []
        )

    scored_rows = [row for row in rows if row[-1] is not None]
    best_row = min(scored_rows, key=lambda row: (-row[-1], row[1]), default=None)
    if best_row and best_row[0] == "mixture":
        assignments = assign_components(points, mixture, range(mixture.k))
    else:
        centres = (
            best_row[3].reshape(-1, scaler.width)
            if best_row
            else np.zeros((0, scaler.width))
        )
        assignments = kmeans.assign_clusters(points, centres, range(len(centres)))
    summary = create_local_frame(
        lines.sparkSession,
        [(*row, row is best_row) for row in rows],
        _CANDIDATES_SCHEMA,
    )
    reports = {
        "summary": summary,
        "assignments": assignments.select("line_id", "cluster_id"),
    }
    return _write_reports(reports, subspace, scaler, output)


def kmeans_study(
    lines: DataFrame,
    output: str,
    k: int = 5,
    width: int | None = None,
    restarts: RestartConfig = RestartConfig(),
) -> dict[str, DataFrame]:
    """Run k-means on unscaled, space-separated vectors, keeping the best restart.

    Reports: ``summary`` with each cluster's centre and costs, and per-vector ``assignments``.
    """
    width = width or infer_vector_width(lines)
    points = load_lines(parse_vector_lines(lines, width), f"{output}/lines").accepted()
    clustering = kmeans.fit_kmeans(points, width, "line_id", k, restarts)
    assignments = kmeans.assign_clusters(points, clustering.centres, clustering.ids)
    reports = {
        "summary": clustering.to_frame(lines.sparkSession),
        "assignments": assignments.select("line_id", "cluster_id", "distance"),
    }
    return write_tables(reports, output)


def _evaluate_candidates(
    train: TrainingSet,
    mixture: Mixture,
    k_values: Sequence[int],
    restarts: RestartConfig,
) -> list[tuple]:
    starting_points = kmeans.draw_starting_points(
        train, restarts.runs * sum(k_values), restarts.seed
    )
    kmeans_clusterings = [
        Clustering(model.centres, partial(_assign_nearest_centre, model.centres))
        for model in kmeans.fit_best_clusterings(
            train, starting_points, k_values, restarts
        )
    ]
    mixture_clustering = Clustering(
        mixture.means, partial(_assign_most_likely_component, mixture.posteriors())
    )
    *kmeans_scores, mixture_score = compute_silhouette_scores(
        train, [*kmeans_clusterings, mixture_clustering]
    )
    mixture_params = mixture.means.ravel(), mixture.weights, mixture.covariances.ravel()
    return [
        ("kmeans", k, train.n_rows, clustering.centres.ravel(), None, None, *score)
        for k, clustering, score in zip(k_values, kmeans_clusterings, kmeans_scores)
    ] + [("mixture", mixture.k, train.n_rows, *mixture_params, *mixture_score)]


def _assign_nearest_centre(centres: np.ndarray, block: DenseBlock) -> np.ndarray:
    return block.nearest(centres)[0]


def _assign_most_likely_component(
    posteriors: Posteriors, block: DenseBlock
) -> np.ndarray:
    return posteriors(block.features)[0].argmax(axis=0)


def _load_scaled_points(
    lines: DataFrame, output: str
) -> tuple[DataFrame, Subspace, Scaler]:
    points = load_lines(parse_sparse_lines(lines), f"{output}/lines").accepted()
    return scale_varying_features(points)


def _write_reports(
    reports: dict[str, DataFrame], subspace: Subspace, scaler: Scaler, output: str
) -> dict[str, DataFrame]:
    original_index = constant(subspace.features, "array<int>")[F.col("feature")]
    scaler_df = scaler.to_frame(reports["summary"].sparkSession).withColumn(
        "feature", original_index
    )
    return write_tables(reports | {"scaler": scaler_df}, output)
