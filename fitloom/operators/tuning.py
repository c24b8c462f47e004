"""Tune and select regression models. Sweeps use precomputed moments to avoid rescanning the data."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.descent import GradientDescent
from fitloom.operators.linear import LinearFit, LinearModel, fit_linear, fit_ridge
from fitloom.operators.moments import Moments, SplitMoments, keyed_moments
from fitloom.operators.statistics import SCREEN_THRESHOLD
from fitloom.runtime.frames import create_local_frame

REG_PARAMS = (1e-10, 1e-5, 0.1, 1.0)
CANDIDATE_REG_PARAMS = (1e-10, 1e-5, 1.0)


@dataclass(frozen=True)
class Trial:
    """A gradient descent training run and its validation MSE, which is None if not finite."""

    descent: GradientDescent
    fit: LinearFit
    mse: float | None


def run_trials(
    splits: SplitMoments, optimizers: Iterable[GradientDescent]
) -> list[Trial]:
    """Train and validate one model per optimizer configuration."""
    fits = [
        (optimizer, fit_linear(splits.train, optimizer)) for optimizer in optimizers
    ]
    return [
        Trial(optimizer, fit, fit.model.mse(splits.validation))
        for optimizer, fit in fits
    ]


def sweep_regularization(
    splits: SplitMoments,
    baseline: GradientDescent,
    reg_params: Sequence[float] = CANDIDATE_REG_PARAMS,
) -> list[Trial]:
    """Run the baseline first, then a five-iteration trial for each regularization parameter."""
    return run_trials(
        splits, [baseline, *(GradientDescent(5, reg=reg) for reg in reg_params)]
    )


def sweep_grid(
    splits: SplitMoments,
    reg_params: Sequence[float],
    steps: Sequence[float],
    iterations: Sequence[int],
) -> list[Trial]:
    """Run a grid search over the hyperparameters, with the iteration limit varying fastest."""
    grid = product(reg_params, steps, iterations)
    return run_trials(
        splits, (GradientDescent(max_iter, step, reg) for reg, step, max_iter in grid)
    )


def find_best_index(
    errors: Sequence[float | None], tolerance: float = 0.0
) -> int | None:
    """Return the first index whose error is within a relative ``tolerance`` of the minimum, if any.

    This prefers an earlier model unless a later one improves on it by more than the tolerance.
    """
    valid_errors = {
        index: error for index, error in enumerate(errors) if error is not None
    }
    threshold = min(valid_errors.values(), default=0.0) * (1 + tolerance)
    return next(
        (index for index, error in valid_errors.items() if error <= threshold), None
    )


def trials_to_frame(
    spark: SparkSession, trials: Sequence[Trial], best_index: int | None
) -> DataFrame:
    """Return one row per trial, indexed by ``fit_no``, with hyperparameters and validation MSE."""
    rows = [
        (
            i,
            t.descent.reg,
            t.descent.step,
            t.descent.iterations,
            t.fit.updates,
            t.mse,
            i == best_index,
        )
        for i, t in enumerate(trials)
    ]
    return create_local_frame(
        spark,
        rows,
        "fit_no int, reg double, step double, iterations int, rounds_run int, mse double, "
        "is_best boolean",
    )


def descent_trace(
    spark: SparkSession, splits: SplitMoments, optimizer: GradientDescent
) -> DataFrame:
    """Return the training MSE, validation MSE and update norm after each iteration."""
    history = [
        optimizer.start(splits.train.width),
        *fit_linear(splits.train, optimizer).path,
    ]
    rows = []
    for iteration, (previous, current) in enumerate(pairwise(history), start=1):
        model = LinearModel.of(current)
        update_norm = math.dist(previous, current)
        errors = model.mse(splits.train), model.mse(splits.validation)
        rows.append(
            (iteration, *errors, update_norm if math.isfinite(update_norm) else None)
        )
    schema = "round_no int, train_mse double, validation_mse double, change double"
    return create_local_frame(spark, rows, schema)


def cross_validate_ridge(
    spark: SparkSession,
    folds: Sequence[Moments],
    reg_params: Sequence[float] = REG_PARAMS,
) -> DataFrame:
    """Cross-validate ridge regression, returning held-out MSE per regularization value and fold."""
    train_moments = [
        Moments.combined([*folds[:i], *folds[i + 1 :]]) for i in range(len(folds))
    ]
    rows = []
    for reg_index, reg in enumerate(reg_params):
        errors = [
            fit_ridge(train, reg).model.mse(held_out)
            for train, held_out in zip(train_moments, folds)
        ]
        valid_errors = [error for error in errors if error is not None]
        mean_error = np.mean(valid_errors) if valid_errors else None
        rows += [
            (
                reg_index,
                i,
                reg,
                train_moments[i].count,
                folds[i].count,
                error,
                mean_error,
            )
            for i, error in enumerate(errors)
        ]
    return create_local_frame(
        spark,
        rows,
        "reg_no int, fold int, reg double, n_train bigint, n_held_out bigint, mse double, "
        "mean_mse double",
    )


def backtest_ridge(
    df: DataFrame, width: int, date_col: Column, reg: float = 0.1
) -> DataFrame:
    """Backtest ridge regression in one pass, scoring each date with a fit on all earlier dates.

    ``stale_mse`` uses the first date's model; ``baseline_mse`` predicts the mean of earlier labels.
    """
    moments_by_date = keyed_moments(df, width, F.unix_date(date_col))
    train_moments = Moments.empty(width)
    stale_model = fit_ridge(
        next(iter(moments_by_date.values()), train_moments), reg
    ).model
    rows = []
    for epoch_day, day_moments in moments_by_date.items():
        baseline_model = LinearModel(np.zeros(width), train_moments.mean[-1])
        models = fit_ridge(train_moments, reg).model, stale_model, baseline_model
        errors = [
            model.mse(day_moments) if train_moments.count else None for model in models
        ]
        rows.append((epoch_day, day_moments.count, train_moments.count, *errors))
        train_moments = Moments.combined([train_moments, day_moments])
    return create_local_frame(
        df.sparkSession,
        rows,
        "date date, n_rows bigint, n_train bigint, mse double, stale_mse double, "
        "baseline_mse double",
    )


def compare_screened_features(
    spark: SparkSession,
    splits: SplitMoments,
    reg: float = 0.1,
    threshold: float = SCREEN_THRESHOLD,
) -> DataFrame:
    """Compare ridge regression MSE on all features and on those selected by label correlation."""
    correlations = splits.total.correlations()[-1, :-1]
    feature_sets = {
        "all": range(len(correlations)),
        "screened": np.flatnonzero(np.abs(correlations) > threshold),
    }
    rows = []
    for name, features in feature_sets.items():
        subset_moments = SplitMoments(
            *(moments.with_features(features) for moments in splits)
        )
        model = fit_ridge(subset_moments.train, reg).model
        rows.append((name, len(features), *map(model.mse, subset_moments)))
    return create_local_frame(
        spark,
        rows if splits.train.count else [],
        "feature_set string, n_features int, train_mse double, validation_mse double, "
        "test_mse double",
    )


def select_best_model(
    validation_df: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Evaluate all models in one scan and flag the lowest MSE, breaking ties by input order.

    A model with a non-finite MSE is reported with null metrics and is never selected.
    """
    squared_errors = (
        (model.margin(validation_df) - F.col("label")) ** 2 for model in models.values()
    )
    n_validation, *means = validation_df.agg(
        F.count("*"), *map(F.avg, squared_errors)
    ).first()
    errors = [
        mean if mean is not None and math.isfinite(mean) else None for mean in means
    ]
    best_index = find_best_index(errors)
    rows = [
        (
            model_id,
            n_validation,
            error,
            None if error is None else math.sqrt(error),
            i == best_index,
        )
        for i, (model_id, error) in enumerate(zip(models, errors))
    ]
    schema = (
        "model_id bigint, n_validation bigint, mse double, rmse double, is_best boolean"
    )
    return create_local_frame(validation_df.sparkSession, rows, schema)
