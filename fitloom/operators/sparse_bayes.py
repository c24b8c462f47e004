"""Multinomial naive Bayes for sparse features and a large number of classes.

Only non-zero (feature, class) totals are stored. Features unseen in a class share one smoothed
probability, so a class's score is a closed-form baseline plus a log-ratio term per seen feature.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.features import explode_entries_with_marker
from fitloom.runtime.blocks import SparseBlock
from fitloom.runtime.frames import MAX_MODEL_VALUES, check_model_size
from fitloom.runtime.training_set import with_block_columns

_MAX_PRODUCTS_PER_CHUNK = 2**21


@dataclass(frozen=True)
class SparseBayesModel:
    """Class parameters sorted by label. ``bonuses`` is a sparse feature-by-class log-ratio matrix."""

    labels: np.ndarray
    log_priors: np.ndarray
    log_unseen: np.ndarray
    bonuses: SparseBlock

    def predict(self, block: SparseBlock) -> np.ndarray:
        """Return the most likely label for each row, breaking ties by the lowest label."""
        n_chunks = (len(block.amounts) + len(block)) * len(
            self.labels
        ) // _MAX_PRODUCTS_PER_CHUNK + 1
        chunks = np.array_split(np.arange(len(block)), min(n_chunks, len(block)))
        best_classes = [
            self._scores(*block.take(chunk)).argmax(axis=1) for chunk in chunks
        ]
        return self.labels[np.concatenate(best_classes)]

    def _scores(
        self, row_lengths: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        shape = len(row_lengths), len(self.labels)
        row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths)
        n_classes, classes, log_ratios = self.bonuses.take(features)
        flat_indices = np.repeat(row_indices * len(self.labels), n_classes) + classes
        adjustments = np.bincount(
            flat_indices, np.repeat(values, n_classes) * log_ratios, np.prod(shape)
        )
        row_sums = np.bincount(row_indices, values, len(row_lengths))
        return (
            self.log_priors
            + np.outer(row_sums, self.log_unseen)
            + adjustments.reshape(shape)
        )


def fit_sparse_bayes(
    df: DataFrame, width: int, smoothing: float = 1.0
) -> SparseBayesModel:
    """Fit the model on labelled sparse vectors in one pass. Feature values must be non-negative."""
    sums_df = (
        explode_entries_with_marker(df, width, "label")
        .groupBy("feature", "label")
        .sum("value")
    )
    nonzero_df = sums_df.toDF("feature", "label", "total").filter("total != 0")
    table = nonzero_df.limit(MAX_MODEL_VALUES + 1).toArrow()
    check_model_size(len(table), "the naive Bayes model")
    table = table.sort_by([("feature", "ascending"), ("label", "ascending")])
    features, labels, totals = (column.to_numpy() for column in table.columns)
    if (totals < 0).any():
        raise ValueError(
            "naive Bayes reads features as counts, which cannot be negative"
        )

    is_feature = features < width
    class_labels = labels[~is_feature]
    class_counts = totals[~is_feature] + smoothing
    classes = np.searchsorted(class_labels, labels[is_feature])
    totals = totals[is_feature]
    unseen_probs = smoothing / (
        np.bincount(classes, totals, len(class_labels)) + smoothing * width
    )
    classes_per_feature = np.bincount(features[is_feature], minlength=width)
    log_ratios = SparseBlock(
        len(class_labels),
        {},
        classes_per_feature,
        classes,
        np.log1p(totals / smoothing),
    )
    return SparseBayesModel(
        class_labels,
        np.log(class_counts / class_counts.sum()),
        np.log(unseen_probs),
        log_ratios,
    )


def predict_sparse_bayes(model: SparseBayesModel, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Return no rows if the model was fitted on empty input."""
    input_df = df.filter(F.lit(len(model.labels) > 0))
    width = len(model.bonuses)
    return with_block_columns(
        input_df, width, lambda block: [model.predict(block)], "prediction double"
    )
