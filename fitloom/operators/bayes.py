"""Multinomial naive Bayes, which treats feature values as counts.

Fitting is a single grouped sum. Storing the raw sums allows models from separate batches to be
merged. Labels can be arbitrary numbers and do not have to be class indices.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.vectors import dot_products, first_index_of, sparse_dot_products
from fitloom.operators.features import is_sparse
from fitloom.operators.statistics import class_totals
from fitloom.runtime.frames import (
    collect_model_rows,
    create_local_frame,
    with_column_evaluated_once,
)

BAYES_SCHEMA = "label double, n_rows bigint, totals array<double>, log_prior double, log_thetas array<double>"


@dataclass(frozen=True)
class BayesModel:
    """Per-class row counts and feature sums, in ascending label order."""

    labels: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray
    smoothing: float = 1.0

    @classmethod
    def from_totals(
        cls, totals_df: DataFrame, width: int, smoothing: float = 1.0
    ) -> "BayesModel":
        """Build a model from ``label, n_rows, totals`` rows, summing rows with the same label."""
        rows = collect_model_rows(totals_df, width + 2, "the naive Bayes model")
        labels, class_indices = np.unique(
            [row.label for row in rows], return_inverse=True
        )
        sizes = np.zeros(len(labels), np.int64)
        totals = np.zeros((len(labels), width))
        for class_index, row in zip(class_indices, rows):
            sizes[class_index] += row.n_rows
            totals[class_index] += row.totals
        if (totals < 0).any():
            raise ValueError(
                "naive Bayes reads features as counts, which cannot be negative"
            )
        return cls(labels, sizes, totals, smoothing)

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    @property
    def log_priors(self) -> np.ndarray:
        return _log_shares(self.sizes + self.smoothing)

    @property
    def log_thetas(self) -> np.ndarray:
        return _log_shares(self.totals + self.smoothing)

    def class_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of sums and log probabilities per class, loadable by ``from_totals``."""
        rows = zip(
            self.labels, self.sizes, self.totals, self.log_priors, self.log_thetas
        )
        return create_local_frame(spark, rows, BAYES_SCHEMA)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and feature with the smoothed log probabilities."""
        features = F.posexplode("log_thetas").alias("feature", "log_theta")
        exploded_df = self.class_frame(spark).select("*", features)
        return exploded_df.select(
            "label", "feature", "n_rows", "log_prior", "log_theta"
        )


def fit_naive_bayes(
    points: DataFrame, width: int, smoothing: float = 1.0
) -> BayesModel:
    """Fit a model to dense or sparse labelled points in one pass."""
    return BayesModel.from_totals(class_totals(points, width), width, smoothing)


def predict_naive_bayes(
    model: BayesModel, points: DataFrame, pos_label: float = 1.0
) -> DataFrame:
    """Add ``prediction`` and the ``probability`` of class ``pos_label``.

    Ties go to the lower label. The result is empty if the model was trained on no rows.
    """
    scores = F.col("scores")
    posterior = F.lit(0.0)
    if pos_label in model.labels:
        pos_score = scores[model.labels.tolist().index(pos_label)]
        posterior = 1.0 / F.aggregate(
            scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - pos_score)
        )
    prediction = constant(model.labels)[first_index_of(scores, F.array_max(scores))]
    scored_df = with_column_evaluated_once(points, "scores", _log_scores(model, points))
    predictions = scored_df.withColumns(
        {"prediction": prediction, "probability": posterior}
    )
    return predictions.drop("scores").filter(F.lit(model.n_rows > 0))


def _log_scores(model: BayesModel, points: DataFrame) -> Column:
    if is_sparse(points):
        sparse_cols = F.col("indices"), F.col("amounts")
        return sparse_dot_products(*sparse_cols, model.log_thetas, model.log_priors)
    return dot_products("features", model.log_thetas, model.log_priors)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))
