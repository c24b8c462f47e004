"""Fit and apply per-feature standard scaling."""

from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.vectors import to_dense_expr
from fitloom.operators.features import (
    explode_entries,
    explode_entries_with_marker,
    is_sparse,
    reindex_features,
)
from fitloom.runtime.frames import (
    MAX_MODEL_VALUES,
    collect_model_rows,
    create_local_frame,
    check_model_size,
)


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and sample standard deviation. Constant features scale to zero."""

    n_rows: int
    mean: np.ndarray
    std: np.ndarray

    @staticmethod
    def from_frame(stats_df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame with columns ``feature, n_rows, mean, std``."""
        columns = ["feature", "n_rows", "mean", "std"]
        rows = sorted(
            collect_model_rows(stats_df.select(columns), len(columns), "the scaler")
        )
        mean = np.array([row.mean for row in rows])
        std = np.array([row.std for row in rows])
        return Scaler(rows[0].n_rows if rows else 0, mean, std)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, or no rows if the scaler was fitted on empty input."""
        rows = (
            zip(count(), repeat(self.n_rows), self.mean, self.std)
            if self.n_rows
            else []
        )
        return create_local_frame(
            spark, rows, "feature int, n_rows bigint, mean double, std double"
        )

    @property
    def width(self) -> int:
        return len(self.mean)

    @property
    def factors(self) -> np.ndarray:
        """Per-feature scale factors: ``1 / std``, or 0 for constant features."""
        return np.divide(1.0, self.std, out=np.zeros(self.width), where=self.std > 0)

    def transform(self, df: DataFrame, centre: bool = False) -> DataFrame:
        """Scale features to unit variance. ``centre`` also subtracts the mean (dense only)."""
        if not is_sparse(df):
            scaled = F.transform(
                "features", lambda value, j: self._scaled(j, value, centre)
            )
            return df.withColumn("features", scaled)
        if centre:
            raise ValueError(
                "centring would fill every absent entry; densify the points first"
            )
        scaled = F.zip_with(
            "indices", "amounts", lambda j, value: self._scaled(j, value, False)
        )
        return df.withColumn("amounts", scaled)

    def transform_entries(
        self, entries_df: DataFrame, output_col: str, centre: bool = False
    ) -> DataFrame:
        """Scale long-format ``feature, value`` rows, replacing ``value`` with ``output_col``."""
        scaled = self._scaled(F.col("feature"), F.col("value"), centre)
        return entries_df.withColumn(output_col, scaled).drop("value")

    def _scaled(self, feature: Column, value: Column, centre: bool) -> Column:
        shifted = value - constant(self.mean)[feature] if centre else value
        # Adding zero normalizes -0.0 to 0.0.
        return shifted * constant(self.factors)[feature] + 0.0


@dataclass(frozen=True)
class SparseScaler(Scaler):
    """A scaler that also stores the number of non-zero values per feature."""

    n_nonzero: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        n_nonzero = constant(self.n_nonzero, "array<bigint>")[F.col("feature")].alias(
            "n_nonzero"
        )
        return (
            super()
            .to_frame(spark)
            .select("feature", "n_rows", n_nonzero, "mean", "std")
        )


@dataclass(frozen=True)
class Subspace:
    """The sorted indices of the ``features`` a model uses, out of ``width`` original features."""

    features: np.ndarray
    width: int

    @classmethod
    def whole(cls, width: int) -> "Subspace":
        return cls(np.arange(width), width)

    def widen(self, vector: Column) -> Column:
        """Expand a vector to the original width, filling excluded features with zeros."""
        return to_dense_expr(constant(self.features, "array<int>"), vector, self.width)


def mean_and_std(value_col: str) -> tuple[Column, Column]:
    """Return ``mean`` and sample ``std`` aggregates that are exact for a constant column."""
    has_variance = F.min(value_col) < F.max(value_col)
    return (
        F.when(has_variance, F.avg(value_col))
        .otherwise(F.min(value_col))
        .alias("mean"),
        F.when(has_variance, F.stddev(value_col)).otherwise(0.0).alias("std"),
    )


def feature_moments(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and sample ``std`` for each dense feature."""
    by_feature = explode_entries(df).groupBy("feature")
    return by_feature.agg(F.count("*").alias("n_rows"), *mean_and_std("value"))


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit a scaler on dense vectors in one pass."""
    return Scaler.from_frame(feature_moments(df))


def fit_sparse_scaler(df: DataFrame, width: int | None = None) -> SparseScaler:
    """Fit a scaler on sparse vectors in one pass, inferring ``width`` if it is not given."""
    observed, scaler = _compute_sparse_feature_stats(df)
    width = observed.width if width is None else width
    check_model_size(width, "the scaler")
    mean, std, n_nonzero = dense_stats = np.zeros((3, width))
    dense_stats[:, observed.features] = scaler.mean, scaler.std, scaler.n_nonzero
    return SparseScaler(scaler.n_rows, mean, std, n_nonzero.astype(np.int64))


def scale_varying_features(df: DataFrame) -> tuple[DataFrame, Subspace, Scaler]:
    """Drop constant sparse features and return the unit-variance data, subspace and scaler.

    Constant features would scale to zero; dropping them keeps cost independent of the largest index.
    """
    observed, stats = _compute_sparse_feature_stats(df)
    has_variance = stats.std > 0
    subspace = Subspace(observed.features[has_variance], observed.width)
    scaler = Scaler(stats.n_rows, stats.mean[has_variance], stats.std[has_variance])
    return scaler.transform(reindex_features(df, subspace.features)), subspace, scaler


def _compute_sparse_feature_stats(df: DataFrame) -> tuple[Subspace, SparseScaler]:
    """Aggregate only the stored entries, then adjust the statistics for implicit zeros."""
    marker = np.iinfo(np.int32).max
    stats_df = (
        explode_entries_with_marker(df, marker)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_stored"),
            F.count_if(F.col("value") != 0).alias("n_nonzero"),
            *mean_and_std("value"),
        )
    )
    stats_pdf = (
        stats_df.limit(MAX_MODEL_VALUES + 2).toArrow().to_pandas().set_index("feature")
    )
    n_rows = int(stats_pdf["n_stored"].get(marker, 0))
    features_pdf = stats_pdf.drop(marker, errors="ignore").sort_index()
    check_model_size(len(features_pdf), "the scaler")

    n_stored, stored_mean, stored_std = (
        features_pdf[["n_stored", "mean", "std"]].to_numpy(float).T
    )
    density = n_stored / max(n_rows, 1)
    sum_sq_dev = (n_stored - 1) * stored_std**2 + density * (
        n_rows - n_stored
    ) * stored_mean**2
    std = np.sqrt(sum_sq_dev / max(n_rows - 1, 1))
    features = features_pdf.index.to_numpy(np.int64)
    subspace = Subspace(features, int(features.max(initial=-1)) + 1)
    return subspace, SparseScaler(
        n_rows, density * stored_mean, std, features_pdf["n_nonzero"].to_numpy()
    )
