"""Logistic regression with one-hot encoding of every category in the training data."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import FitloomError
from fitloom.operators.features import reindex_features
from fitloom.operators.linear import LinearModel
from fitloom.runtime.blocks import SparseBlock
from fitloom.runtime.training_set import TrainingSet

# The full Hessian is computed for this many leading terms; the rest use only its diagonal.
_COUPLED_TERMS = 256
_TOLERANCE = 1e-10
_MAX_PASSES = 1000


def count_terms(
    df: DataFrame, numbers: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Count rows per numeric field and per category: ``field_name, category, term_id, n_rows``."""
    terms_df = df.select(F.inline(_build_terms_array(numbers, categories)))
    return terms_df.groupBy("field_name", "category", "term_id").agg(
        F.count("*").alias("n_rows")
    )


def encode_terms(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    term_ids: np.ndarray,
) -> DataFrame:
    """Add a sparse feature vector over ``term_ids``, ignoring unknown categories."""
    terms = _build_terms_array(numbers, categories)
    hashed_df = df.withColumns(
        {"indices": terms["term_id"], "amounts": terms["amount"]}
    )
    return reindex_features(hashed_df, term_ids)


def fit_sparse_logistic(train: TrainingSet, reg: float) -> tuple[LinearModel, float]:
    """Minimise mean log loss plus ``reg / 2`` times the squared weights; return model and objective.

    The cached points must be sparse, contain both classes, and have the most frequent features
    first. Newton steps use the full Hessian for those features. The penalty dominates a rare
    feature's curvature, so its diagonal entry suffices and a pass stays linear in the term count.
    """
    penalty = np.append(np.full(train.width, reg), 0.0)
    coupled_idx = np.r_[: min(train.width, _COUPLED_TERMS), train.width]
    coefficients = np.zeros(train.width + 1)
    step = 0.0
    best_objective = np.inf
    for _ in range(_MAX_PASSES):
        candidate = coefficients - step
        loss, gradient, hessian_diag, hessian_block = _measure(
            train, candidate, len(coupled_idx) - 1
        )
        objective = loss + penalty @ candidate**2 / 2
        if not objective <= best_objective:
            step = step / 2
            continue
        coefficients = candidate
        best_objective = objective
        gradient = gradient + penalty * candidate
        hessian_diag = hessian_diag + penalty
        step = gradient / hessian_diag
        scale = np.sqrt(hessian_diag[coupled_idx])
        system = (hessian_block + np.diag(penalty[coupled_idx])) / np.outer(
            scale, scale
        )
        step[coupled_idx] = (
            np.linalg.lstsq(system, gradient[coupled_idx] / scale)[0] / scale
        )
        if gradient @ step <= _TOLERANCE * best_objective:
            return LinearModel.of(coefficients), float(best_objective)
    raise FitloomError(f"the logistic fit did not settle within {_MAX_PASSES} passes")


def _build_terms_array(numbers: Sequence[str], categories: Sequence[str]) -> Column:
    def build_term(field: str, category: Column, value: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            category.alias("category"),
            F.xxhash64(F.lit(field), category).alias("term_id"),
            value.alias("amount"),
        )

    return F.array(
        *(
            build_term(field, F.lit(None).cast("string"), F.col(field))
            for field in numbers
        ),
        *(build_term(field, F.col(field), F.lit(1.0)) for field in categories),
    )


def _measure(
    train: TrainingSet, coefficients: np.ndarray, n_leading: int
) -> list[np.ndarray]:
    """Compute the mean log loss, gradient, Hessian diagonal and leading Hessian block."""

    def compute_block_sums(block: SparseBlock) -> list[np.ndarray]:
        margins = block.dot(coefficients[:-1]) + coefficients[-1]
        labels = block.extras["label"]
        probs = 0.5 + 0.5 * np.tanh(0.5 * margins)
        residuals = probs - labels
        variances = probs * (1 - probs)
        squared_block = replace(block, amounts=block.amounts**2)
        clipped_indices = np.minimum(block.indices, n_leading)
        leading_terms = (
            replace(block, width=n_leading + 1, indices=clipped_indices)
            .dense()
            .features
        )
        leading_terms[:, -1] = 1.0
        return [
            np.logaddexp(0, margins * (1 - 2 * labels)).sum(),
            np.append(block.weighted_sum(residuals), residuals.sum()),
            np.append(squared_block.weighted_sum(variances), variances.sum()),
            leading_terms.T * variances @ leading_terms,
        ]

    sums = train.fold(
        compute_block_sums, lambda left, right: list(map(np.add, left, right))
    )
    return [total / train.n_rows for total in sums]
