"""Linear models: least-squares fitting from precomputed moments, and scoring."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.vectors import dot_products, sparse_dot_products
from fitloom.operators.descent import GradientDescent, Gradient
from fitloom.operators.features import is_sparse
from fitloom.operators.moments import Moments
from fitloom.operators.scaling import Scaler
from fitloom.runtime.frames import create_local_frame


@dataclass(frozen=True)
class LinearModel:
    """A linear model with margin ``weights . features + intercept``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def of(cls, coefficients: np.ndarray) -> "LinearModel":
        """Build a model from a coefficient vector whose last element is the intercept."""
        return cls(coefficients[:-1], float(coefficients[-1]))

    @property
    def coefficients(self) -> np.ndarray:
        return np.append(self.weights, self.intercept)

    @property
    def is_finite(self) -> bool:
        return bool(np.isfinite(self.coefficients).all())

    def in_raw_units(self, scaler: Scaler) -> "LinearModel":
        """Convert a model on standardized features to the equivalent model on unscaled features."""
        weights = self.weights * scaler.factors
        return LinearModel(weights, self.intercept - float(weights @ scaler.mean))

    def in_standard_units(self, scaler: Scaler) -> "LinearModel":
        """Convert the model to standardized features; the inverse of ``in_raw_units``."""
        intercept = self.intercept + float(self.weights @ scaler.mean)
        return LinearModel(self.weights * scaler.std, intercept)

    def margin(self, points: DataFrame) -> Column:
        """Return the margin of each dense or sparse point, or null if the model is not finite."""
        if not self.is_finite:
            return F.lit(None).cast("double")
        weight_matrix = self.weights[None, :]
        intercepts = np.array([self.intercept])
        if is_sparse(points):
            return sparse_dot_products(
                F.col("indices"), F.col("amounts"), weight_matrix, intercepts
            )[0]
        return dot_products("features", weight_matrix, intercepts)[0]

    def mse(self, moments: Moments) -> float | None:
        """Return the mean squared error, or None if there are no rows or it is not finite."""
        residual_weights = np.append(self.weights, -1.0)
        with np.errstate(all="ignore"):
            bias = residual_weights @ moments.mean + self.intercept
            variance = (
                residual_weights @ (moments.scatter / moments.count) @ residual_weights
            )
            error = float(variance + bias * bias)
        return max(error, 0.0) if math.isfinite(error) else None


@dataclass(frozen=True)
class LinearFit:
    """A fitted model, its training row count and the coefficients after each descent update, if any.

    The coefficients are NaN if there were no training rows, and may be NaN if the fit diverged.
    """

    model: LinearModel
    n_rows: int
    path: Sequence[np.ndarray] = ()

    @classmethod
    def by_descent(
        cls, descent: GradientDescent, gradient: Gradient, width: int, n_rows: int
    ) -> "LinearFit":
        """Fit a model by running gradient descent from its initial coefficients."""
        if not n_rows:
            return cls.without_rows(width)
        initial_coefficients = descent.start(width)
        path = descent.path(gradient, initial_coefficients)
        return cls(
            LinearModel.of(path[-1] if path else initial_coefficients), n_rows, path
        )

    @classmethod
    def without_rows(cls, width: int) -> "LinearFit":
        return cls(LinearModel.of(np.full(width + 1, np.nan)), 0)

    @property
    def updates(self) -> int:
        return len(self.path)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``term, coefficient, n_rows``, intercept last; empty without training rows."""
        is_finite = self.model.is_finite
        terms = enumerate(self.model.coefficients) if self.n_rows else []
        rows = [
            (term, value if is_finite else None, self.n_rows) for term, value in terms
        ]
        return create_local_frame(
            spark, rows, "term int, coefficient double, n_rows bigint"
        )


def fit_linear(
    train: Moments, descent: GradientDescent, batches: Sequence[Moments] | None = None
) -> LinearFit:
    """Fit least squares by gradient descent, on all rows or one given mini-batch per iteration."""

    def compute_gradient(iteration: int, coefficients: np.ndarray) -> np.ndarray | None:
        moments = train if batches is None else batches[iteration - 1]
        if not moments.count:
            return None
        residual_weights = np.append(coefficients[:-1], -1.0)
        mean_residual = residual_weights @ moments.mean + coefficients[-1]
        covariances = moments.scatter[:-1] / moments.count @ residual_weights
        return np.append(covariances + mean_residual * moments.mean[:-1], mean_residual)

    return LinearFit.by_descent(descent, compute_gradient, train.width, train.count)


def fit_ridge(train: Moments, reg: float = 0.1) -> LinearFit:
    """Minimise the mean squared error plus ``reg`` times the squared weights, in closed form.

    The intercept is not penalised, and a constant feature's weight is exactly zero.
    """
    if not train.count:
        return LinearFit.without_rows(train.width)
    covariance = train.scatter / train.count
    nonconstant = np.flatnonzero(np.diag(covariance)[:-1])
    system = covariance[np.ix_(nonconstant, nonconstant)] + reg * np.eye(
        len(nonconstant)
    )
    weights = np.zeros(train.width)
    weights[nonconstant] = _solve_normal_equations(system, covariance[nonconstant, -1])
    intercept = float(train.mean[-1] - weights @ train.mean[:-1])
    return LinearFit(LinearModel(weights, intercept), train.count)


def predict_linear(model: LinearModel, points: DataFrame) -> DataFrame:
    """Add a ``prediction`` column with the model's output."""
    return points.withColumn("prediction", model.margin(points))


def with_margins(
    points: DataFrame, models: Mapping[int, LinearModel], width: int
) -> DataFrame:
    """Return one row per dense point and model, with ``model_id`` and ``margin``, in a single scan.

    A null feature vector produces null margins.
    """
    coefficients = np.reshape(
        [model.coefficients for model in models.values()], (-1, width + 1)
    )
    margins = dot_products("features", coefficients[:, :-1], coefficients[:, -1])
    model_margins = F.arrays_zip(constant(list(models), "array<bigint>"), margins)
    return points.select("*", F.inline(model_margins).alias("model_id", "margin"))


def _solve_normal_equations(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a symmetric system whose columns may be collinear or differ greatly in scale."""
    if not (np.isfinite(matrix).all() and np.isfinite(rhs).all()):
        return np.full(len(rhs), np.nan)
    scale = np.sqrt(np.diag(matrix))
    return np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale)[0] / scale
