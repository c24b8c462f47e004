"""Gaussian mixtures with full covariance matrices: densities, cluster assignment and summaries."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.operators.scaling import Subspace
from fitloom.runtime.blocks import Block
from fitloom.runtime.frames import create_local_frame
from fitloom.runtime.training_set import with_block_columns

# Maps points to their responsibilities, of shape (n_components, n_points), and log densities.
Posteriors = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def is_covariance(matrix: np.ndarray) -> bool:
    """Return whether a matrix, or every matrix in a stack, is symmetric and positive definite."""
    try:
        factor = np.linalg.cholesky(matrix)
    except np.linalg.LinAlgError:
        return False
    return bool(np.isfinite(factor).all()) and np.array_equal(matrix, matrix.mT)


def compute_responsibilities(log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return responsibilities and log densities from weighted log densities (a row per component)."""
    responsibilities = np.fmax(log_probs, -sys.float_info.max)
    return responsibilities, compute_responsibilities_in_place(responsibilities)


def compute_responsibilities_in_place(log_probs: np.ndarray) -> np.ndarray:
    """Overwrite finite ``log_probs`` with responsibilities and return each point's log density."""
    max_log_prob = log_probs.max(axis=0)
    log_probs -= max_log_prob
    total = np.exp(log_probs, out=log_probs).sum(axis=0)
    log_probs /= total
    return max_log_prob + np.log(total)


@dataclass(frozen=True)
class Mixture:
    """The weights, means and covariance matrices of k components."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Mixture":
        return cls(np.zeros(0), np.zeros((0, width)), np.zeros((0, width, width)))

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def width(self) -> int:
        return self.means.shape[1]

    @property
    def spreads(self) -> np.ndarray:
        """Each component's standard deviation along each feature."""
        return np.sqrt(np.diagonal(self.covariances, axis1=1, axis2=2))

    @property
    def n_parameters(self) -> int:
        """The number of free parameters."""
        return self.k * (self.width + 1) * (self.width + 2) // 2 - 1

    def heaviest_first(self) -> "Mixture":
        order = np.argsort(-self.weights, kind="stable")
        return Mixture(self.weights[order], self.means[order], self.covariances[order])

    def widened(self, variance: float) -> "Mixture":
        """Return the mixture with ``variance`` added to the diagonal of every covariance matrix."""
        return Mixture(
            self.weights, self.means, self.covariances + variance * np.eye(self.width)
        )

    def posteriors(self) -> Posteriors:
        """Build the posterior function for tasks. It uses log space to avoid underflow on outliers."""
        means, (whitenings, log_peaks) = (
            self.means[:, :, None],
            self.whitenings_and_peaks(),
        )

        def compute_posteriors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            whitened = whitenings @ (points.T - means)
            return compute_responsibilities(
                log_peaks[:, None] - 0.5 * np.einsum("kij,kij->kj", whitened, whitened)
            )

        return compute_posteriors

    def to_frame(
        self,
        spark: SparkSession,
        cluster_ids: Sequence[int] | None = None,
        space: Subspace | None = None,
    ) -> DataFrame:
        """Return one row per component and feature pair: ``i, j, weight, mean_i, cov_ij``.

        Components are identified by index (``component``) or by the given IDs (``cluster_id``).
        If ``space`` is a feature subspace, Spark adds zero-filled rows for the excluded features.
        """
        space = space or Subspace.whole(self.width)
        fitted_df = create_local_frame(
            spark,
            [
                (component, i, *row)
                for component in range(self.k)
                for i, *row in zip(
                    space.features, self.means[component], self.covariances[component]
                )
            ],
            "component int, i int, mean_i double, covariances array<double>",
        )
        grid_df = spark.range(self.k * space.width).selectExpr(
            f"int(id div {space.width}) AS component", f"int(id % {space.width}) AS i"
        )
        component = F.col("component")
        zeros = F.array_repeat(F.lit(0.0), self.width)
        cov_row = space.widen(F.coalesce("covariances", zeros))
        exploded_df = grid_df.join(fitted_df, ["component", "i"], "left").select(
            "*", F.posexplode(cov_row)
        )
        return exploded_df.select(
            (
                component
                if cluster_ids is None
                else constant(cluster_ids, "array<bigint>")[component].alias(
                    "cluster_id"
                )
            ),
            "i",
            F.col("pos").alias("j"),
            constant(self.weights)[component].alias("weight"),
            F.coalesce("mean_i", F.lit(0.0)).alias("mean_i"),
            F.col("col").alias("cov_ij"),
        )

    def whitenings_and_peaks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and the log of its weighted peak density.

        Decomposing the correlation matrix handles features of very different scales. Flooring its
        eigenvalues handles components that are singular due to rounding error.
        """
        stds = self.spreads
        eigvals, eigvecs = np.linalg.eigh(
            self.covariances / (stds[:, :, None] * stds[:, None])
        )
        sqrt_eigvals = np.sqrt(np.maximum(eigvals, np.finfo(float).eps))
        log_normalizers = np.log(sqrt_eigvals * stds * np.sqrt(2 * np.pi)).sum(axis=1)
        with np.errstate(divide="ignore"):
            log_peaks = np.log(self.weights) - log_normalizers
        return eigvecs.mT / (sqrt_eigvals[:, :, None] * stds[:, None]), log_peaks


def assign_components(
    points: DataFrame, mixture: Mixture, cluster_ids: Sequence[int]
) -> DataFrame:
    """Add each point's most likely ``cluster_id``, its ``probability``, and ``log_density``.

    Ties go to the first component. The result is empty if the mixture has no components. Scoring
    takes one matrix product per component, vectorised with NumPy over whole Arrow batches.
    """
    id_lookup = np.array(cluster_ids, np.int64)
    posteriors = mixture.posteriors()

    def assign_block(block: Block) -> tuple[np.ndarray, ...]:
        responsibilities, log_density = posteriors(block.dense().features)
        return (
            id_lookup[responsibilities.argmax(axis=0)],
            responsibilities.max(axis=0),
            log_density,
        )

    schema = "cluster_id bigint, probability double, log_density double"
    return with_block_columns(
        points.filter(F.lit(mixture.k > 0)), mixture.width, assign_block, schema
    )
