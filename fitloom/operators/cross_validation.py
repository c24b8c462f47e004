"""K-fold cross-validation: each fold is scored by classifiers trained on the other folds."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators import logistic
from fitloom.operators.bayes import BayesModel, fit_naive_bayes
from fitloom.operators.linear import LinearFit, LinearModel, with_margins


class Candidate(NamedTuple):
    """A model type and its hyperparameter.

    ``setting`` is the smoothing for ``bayes`` or the L2 penalty for ``logistic``, which is fitted
    by gradient descent on standardized features.
    """

    model_name: str
    setting: float


def fit_candidates(
    points: DataFrame, width: int, candidates: Sequence[Candidate]
) -> list[LinearModel]:
    """Fit each candidate to the same dense points with binary labels.

    The returned linear models map unscaled features to log odds.
    """
    bayes_model = fit_naive_bayes(points, width)
    with logistic.cached_points(points, width) as train:
        moments = logistic.cached_moments(train)

        def fit_candidate(model_name: str, hyperparameter: float) -> LinearModel:
            if model_name == "bayes":
                return _to_log_odds_model(
                    replace(bayes_model, smoothing=hyperparameter)
                )
            descent = replace(logistic.STANDARDIZED_DESCENT, reg=hyperparameter)
            gradient_fn = logistic.standardized_gradient(
                train, moments, moments.scaler(), descent
            )
            fit_result = LinearFit.by_descent(descent, gradient_fn, width, train.n_rows)
            return fit_result.model.in_raw_units(moments.scaler())

        return [fit_candidate(*candidate) for candidate in candidates]


def cross_validate(
    points: DataFrame, width: int, candidates: Sequence[Candidate]
) -> list[int]:
    """Return each candidate's misclassification count, summed over every ``fold``.

    The result is empty if there are fewer than two folds.
    """

    def count_fold_errors(fold: int) -> list[int]:
        is_held_out = F.col("fold") == fold
        models = fit_candidates(points.filter(~is_held_out), width, candidates)
        margins_df = with_margins(
            points.filter(is_held_out), dict(enumerate(models)), width
        )
        by_model = logistic.classify_margins(margins_df).groupBy("model_id")
        error_counts = by_model.agg(F.expr("count_if(label != prediction)")).collect()
        return [n_errors for _, n_errors in sorted(error_counts)]

    folds = [row.fold for row in points.select("fold").distinct().collect()]
    if len(folds) < 2:
        return []
    wrap_target = inheritable_thread_target(points.sparkSession)
    with ThreadPoolExecutor(len(folds)) as pool:
        futures = [
            pool.submit(wrap_target(partial(count_fold_errors, fold))) for fold in folds
        ]
    return np.sum([future.result() for future in futures], axis=0).tolist()


def _to_log_odds_model(model: BayesModel) -> LinearModel:
    """Convert a naive Bayes model over classes 0 and 1 to the equivalent linear model.

    A model trained on a single class always predicts that class with certainty.
    """
    if len(model.labels) == 1:
        return LinearModel(
            np.zeros(model.totals.shape[1]), 1e3 if model.labels[0] else -1e3
        )
    (log_theta_0, log_theta_1), log_priors = model.log_thetas, model.log_priors
    return LinearModel(log_theta_1 - log_theta_0, float(log_priors[1] - log_priors[0]))
