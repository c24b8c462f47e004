"""Binary logistic regression on labels 0 and 1."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import sigmoid
from fitloom.operators.descent import GradientDescent, Gradient, LookAhead
from fitloom.operators.features import deduplicate_with_counts, is_sparse
from fitloom.operators.linear import LinearFit, LinearModel
from fitloom.operators.moments import Moments, PartialMoments, compute_moments, merge
from fitloom.operators.scaling import Scaler
from fitloom.runtime.blocks import Block, DenseBlock
from fitloom.runtime.frames import persisted_compactly, check_model_size
from fitloom.runtime.training_set import TrainingSet, training_set

PLAIN_DESCENT = GradientDescent(iterations=100, reg=0.01, intercept=False)
STANDARDIZED_DESCENT = GradientDescent(iterations=100, reg=0.01)


def fit_logistic(
    points: DataFrame,
    width: int,
    descent: GradientDescent = PLAIN_DESCENT,
    look_ahead: bool = True,
) -> LinearFit:
    """Full-batch gradient descent on dense or sparse features as they are.

    With ``look_ahead``, one pass over dense points serves many iterations, to about 1e-12. It takes
    a product per pair of features, so turn it off beyond a few dozen of them. Without it, and for
    sparse points, every iteration is a pass.
    """
    with cached_points(points, width) as train:
        if look_ahead and not is_sparse(points):
            gradient = _look_ahead_gradient(train, cached_moments(train), descent)
        else:
            gradient = _one_pass_gradient(train)
        return LinearFit.by_descent(descent, gradient, width, train.n_rows)


def fit_standardized_logistic(
    points: DataFrame,
    width: int,
    descent: GradientDescent = STANDARDIZED_DESCENT,
    look_ahead: bool = True,
) -> tuple[LinearFit, Scaler]:
    """``fit_logistic`` on the z-scores of dense features; the fit is in those units."""
    with cached_points(points, width) as train:
        moments = cached_moments(train)
        scaler = moments.scaler()
        gradient = standardized_gradient(train, moments, scaler, descent, look_ahead)
        return LinearFit.by_descent(descent, gradient, width, train.n_rows), scaler


def fit_converged_logistic(
    points: DataFrame, width: int, reg: float = 0.01
) -> tuple[LinearFit, float | None]:
    """The optimum of the mean log loss plus ``reg / 2`` times the squared weights, and its value.

    The intercept is not penalised, so there is an optimum only if both classes occur. Otherwise
    the result is a fit on no rows.
    """
    with persisted_compactly(deduplicate_with_counts(points, width)) as distinct:
        sizes = dict(distinct.groupBy(F.col("label") == 1).sum("copies").collect())
        if len(sizes) < 2:
            return LinearFit.without_rows(width), None
        solver = LogisticRegression(
            regParam=reg,
            standardization=False,
            weightCol="copies",
            tol=1e-7,
            maxIter=1000,
        )
        found = solver.fit(distinct.withColumn("features", array_to_vector("features")))
    model = LinearModel(found.coefficients.toArray(), found.intercept)
    return LinearFit(model, sum(sizes.values())), found.summary.objectiveHistory[-1]


def predict_logistic(model: LinearModel, points: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and the ``prediction``."""
    return classify_margins(points.withColumn("margin", model.margin(points)))


def classify_margins(rows: DataFrame) -> DataFrame:
    """Replace ``margin`` by ``probability`` and a ``prediction`` of 1 strictly above one half."""
    margin = F.col("margin")
    classes = {
        "probability": sigmoid(margin),
        "prediction": (margin > 0).cast("double"),
    }
    return rows.withColumns(classes).drop("margin")


@contextmanager
def cached_points(points: DataFrame, width: int) -> Iterator[TrainingSet]:
    """Cache labelled points for a descent, keeping each distinct dense point only once."""
    check_model_size(width + 1, "the logistic model")
    if is_sparse(points):
        counting = nullcontext(points.withColumn("copies", F.lit(1)))
    else:
        counting = persisted_compactly(deduplicate_with_counts(points, width))
    with ExitStack() as blocks:
        with counting as counted:
            train = blocks.enter_context(
                training_set(counted, width, "label", "copies")
            )
        yield train


def cached_moments(train: TrainingSet) -> Moments:
    """The moments of cached dense points."""

    def summarise(block: DenseBlock) -> PartialMoments:
        rows = np.column_stack([block.features, block.extras["label"]])
        return compute_moments(rows, block.extras["copies"])

    return (
        Moments(*train.fold(summarise, merge))
        if train.n_rows
        else Moments.empty(train.width)
    )


def standardized_gradient(
    train: TrainingSet,
    moments: Moments,
    scaler: Scaler,
    descent: GradientDescent,
    look_ahead: bool = True,
) -> Gradient:
    """The gradient of the mean log loss on the z-scores of cached dense points."""
    mean, factors = scaler.mean, scaler.factors
    z_scores = train.mapped(
        lambda b: replace(b, features=(b.features - mean) * factors)
    )
    if look_ahead:
        return _look_ahead_gradient(z_scores, moments.standardized(scaler), descent)
    return _one_pass_gradient(z_scores)


def _look_ahead_gradient(
    train: TrainingSet, moments: Moments, descent: GradientDescent
) -> Gradient:
    def root_mean_square_margins(coefficients: np.ndarray) -> np.ndarray:
        weights = coefficients[:, :-1]
        intercepts = coefficients[:, -1]
        variances = (weights @ moments.scatter[:-1, :-1] * weights).sum(
            axis=1
        ) / moments.count
        return np.sqrt(
            np.abs(variances) + (weights @ moments.mean[:-1] + intercepts) ** 2
        )

    return LookAhead(
        descent, partial(_gradients_and_hessians, train), root_mean_square_margins
    )


def _one_pass_gradient(train: TrainingSet) -> Gradient:
    """The gradient of the mean log loss; each call is one pass over the cached points."""

    def gradient(_: int, coefficients: np.ndarray) -> np.ndarray:
        def summarise(block: Block) -> np.ndarray:
            margins = block.dot(coefficients[:-1]) + coefficients[-1]
            errors = (_sigmoid(margins) - block.extras["label"]) * block.extras[
                "copies"
            ]
            return np.append(block.weighted_sum(errors), errors.sum())

        return train.fold(summarise) / train.n_rows

    return gradient


def _gradients_and_hessians(
    train: TrainingSet, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The mean log loss's gradient and Hessian for each row of coefficients, in one pass."""
    size = train.width + 1
    first, second = np.triu_indices(size)

    def summarise(block: DenseBlock) -> np.ndarray:
        terms = np.vstack([block.features.T, np.ones(len(block.features))])
        chances = _sigmoid(at @ terms)
        weighted = terms * block.extras["copies"]
        slopes = (chances - block.extras["label"]) @ weighted.T
        return np.hstack(
            [slopes, (chances * (1 - chances)) @ (weighted[first] * terms[second]).T]
        )

    means = train.fold(summarise) / train.n_rows
    curvatures = np.empty((len(at), size, size))
    curvatures[:, first, second] = curvatures[:, second, first] = means[:, size:]
    return means[:, :size], curvatures


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
