"""Summary statistics for labels and features, and feature selection by label correlation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.scalars import is_finite
from fitloom.functions.vectors import to_dense
from fitloom.operators.features import (
    explode_entries,
    explode_entries_with_marker,
    is_sparse,
    filter_finite_labels,
)
from fitloom.operators.moments import total_moments
from fitloom.operators.scaling import fit_sparse_scaler, mean_and_std
from fitloom.runtime.frames import (
    collect_model_rows,
    create_local_frame,
    with_column_evaluated_once,
)

SCREEN_THRESHOLD = 0.15

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000
# A single task merges all sketches for a feature, so coalesce to at most this many partitions.
_MAX_SKETCHES = 20_000


def label_histogram(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count rows per finite label, optionally within groups. Supports streaming DataFrames."""
    # Adding zero normalizes -0.0 to 0.0, so both also share a key in the streaming state store.
    label = (F.col("label") + 0.0).alias("label")
    return (
        filter_finite_labels(df)
        .groupBy(*group_cols, label)
        .agg(F.count("*").alias("n_rows"))
    )


def feature_statistics(df: DataFrame, threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Compute ``n_rows``, ``mean``, ``std``, ``r`` and ``selected`` for each dense feature.

    ``r`` is the Pearson correlation with the label, or null if either is constant.
    ``selected`` is true when ``abs(r) > threshold``. Supports streaming DataFrames.
    """
    has_variance = (F.min("value") < F.max("value")) & (F.min("label") < F.max("label"))
    r = F.try_divide(
        F.covar_samp("value", "label"), F.stddev("value") * F.stddev("label")
    )
    stats_df = (
        explode_entries(df, "label")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            *mean_and_std("value"),
            F.when(has_variance, r).alias("r"),
        )
    )
    return mark_selected(stats_df, threshold)


def mark_selected(
    correlations_df: DataFrame, threshold: float = SCREEN_THRESHOLD
) -> DataFrame:
    """Clip ``r`` to [-1, 1], replace non-finite values with null, and add a ``selected`` flag."""
    r = F.col("r")
    clipped = F.when(is_finite(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return correlations_df.withColumn("r", clipped).withColumn(
        "selected", (F.abs(r) > threshold).eqNullSafe(True)
    )


def screen_features(df: DataFrame, threshold: float = SCREEN_THRESHOLD) -> list[int]:
    """Return the sorted indices of the dense features selected by correlation with the label."""
    selected_df = feature_statistics(df, threshold).filter("selected").select("feature")
    return sorted(
        row.feature for row in collect_model_rows(selected_df, 1, "the feature screen")
    )


def correlation_matrix(df: DataFrame, width: int) -> DataFrame:
    """Compute the sample covariance and correlation of every dense feature pair in one pass."""
    moments = total_moments(df, width)
    rows = []
    if moments.count > 1:
        pairs = np.triu_indices(width, 1)
        covariances = moments.scatter[pairs] / (moments.count - 1)
        rows = zip(*pairs, covariances, moments.correlations()[pairs])
    schema = "feature_a int, feature_b int, covariance double, r double"
    return mark_selected(create_local_frame(df.sparkSession, rows, schema)).drop(
        "selected"
    )


def approx_quantiles(value_col: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate that returns an observed value near each requested quantile."""
    literals = ", ".join(f"{float(probability)!r}D" for probability in probabilities)
    return F.percentile_approx(
        value_col, F.expr(f"array({literals})"), QUANTILE_ACCURACY
    )


def bin_edges(df: DataFrame, bins: int = 32) -> DataFrame:
    """Compute interior equal-frequency bin edges per dense feature using mergeable sketches."""
    quantiles_df = (
        explode_entries(df.coalesce(_MAX_SKETCHES))
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            approx_quantiles("value", np.arange(1, bins) / bins).alias("q"),
        )
    )
    return quantiles_df.select("*", F.posexplode("q").alias("place", "edge")).select(
        "feature", (F.col("place") + 1).alias("edge_no"), "n_rows", "edge"
    )


def class_totals(df: DataFrame, width: int) -> DataFrame:
    """Return ``n_rows`` and a ``totals`` array of feature sums for each label."""
    if not is_sparse(df):
        sum_exprs = ", ".join(f"sum(features[{index}])" for index in range(width))
        return df.groupBy("label").agg(
            F.count("*").alias("n_rows"), F.expr(f"array({sum_exprs})").alias("totals")
        )
    # The first aggregation leaves at most width + 1 rows per label, which bounds collect_list.
    sparse_totals_df = (
        explode_entries_with_marker(df, width, "label")
        .groupBy("label", "feature")
        .agg(F.sum("value").alias("total"))
        .groupBy("label")
        .agg(F.sort_array(F.collect_list(F.struct("feature", "total"))).alias("cells"))
        .select("label", "cells.feature", "cells.total")
    )
    dense_df = with_column_evaluated_once(
        sparse_totals_df, "sums", to_dense("feature", "total", width + 1)
    )
    n_rows = F.col("sums")[width].cast("bigint")
    return dense_df.select(
        "label", n_rows.alias("n_rows"), F.slice("sums", 1, width).alias("totals")
    )


def screen_by_class(
    df: DataFrame, width: int, threshold: float = SCREEN_THRESHOLD
) -> DataFrame:
    """Select sparse features by one-vs-rest class correlation, returning ``label, feature, r``.

    Class totals and global moments determine every correlation, including the negative ones for
    features unseen in a class, so the input vectors are never densified.
    """
    scaler = fit_sparse_scaler(df, width)
    feature = F.col("feature")
    class_size = F.col("n_rows").cast("double")
    n = float(scaler.n_rows)
    numerator = F.col("total") - class_size * constant(scaler.mean)[feature]
    denominator = (
        F.sqrt(class_size * (n - class_size) * (n - 1) / n)
        * constant(scaler.std)[feature]
    )
    totals_df = class_totals(df, width)
    exploded_df = totals_df.select(
        "*", F.posexplode("totals").alias("feature", "total")
    )
    correlations_df = with_column_evaluated_once(
        exploded_df, "r", F.try_divide(numerator, denominator)
    )
    return (
        mark_selected(correlations_df, threshold)
        .filter("selected")
        .select("label", "feature", "r")
    )
