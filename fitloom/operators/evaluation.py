"""Model evaluation: join predictions to labels and compute per-row and per-group metrics.

Scored rows have a ``label`` and a ``prediction``. ``group_cols`` are the grouping columns, such as
the model name; if none are given, a metric is computed over all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.scalars import finite_or_null, floor_double, is_finite
from fitloom.operators.statistics import approx_quantiles
from fitloom.runtime.joins import lookup_join
from fitloom.runtime.totals import with_running_totals


def get_latest_predictions(prediction_log: DataFrame, key: str) -> DataFrame:
    """Return the latest prediction per model and non-null ``key``, by ``scored_at`` then entry id.

    ``max`` is partially aggregated map-side, so each task shuffles one row per model and key
    regardless of how often a row was duplicated or rescored.
    """
    latest = F.max(F.struct("scored_at", "entry_id", "prediction")).alias("newest")
    return (
        prediction_log.filter(F.col(key).isNotNull())
        .groupBy(key, "model_name")
        .agg(latest)
        .select(
            "model_name",
            key,
            "newest.entry_id",
            "newest.prediction",
            "newest.scored_at",
        )
    )


def attach_labels(
    predictions: DataFrame, labels: DataFrame, key: str, missing: str
) -> DataFrame:
    """Left join the true ``label`` on ``key`` and add a ``status``.

    The status is "matched" for a finite label, "no_label" for a null or non-finite label, and the
    value of ``missing`` if the key is not in ``labels``.
    """
    label = F.col("label")
    lookup_df = labels.select(
        key, finite_or_null(label).alias("label"), F.lit(True).alias("found")
    )
    status = F.when(label.isNotNull(), "matched").when(F.col("found"), "no_label")
    return predictions.join(lookup_df, key, "left").select(
        *predictions.columns, "label", status.otherwise(missing).alias("status")
    )


def join_valid_pairs(predictions: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner join finite predictions to finite labels on ``key``."""
    valid_predictions = predictions.filter(is_finite(F.col("prediction")))
    return valid_predictions.join(labels.filter(is_finite(F.col("label"))), key)


def filter_predictions(scored_df: DataFrame, correct: bool) -> DataFrame:
    """Keep correctly classified rows if ``correct`` is true, otherwise misclassified rows."""
    return scored_df.filter(~_is_misclassified() if correct else _is_misclassified())


def with_squared_error(scored_df: DataFrame) -> DataFrame:
    """Add ``squared_error``."""
    return scored_df.withColumn("squared_error", _squared_error())


def with_normalized_error(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``squared_error`` and ``normalized_error``, its min-max scaling to [0, 1] per group.

    ``scored_df`` is scanned twice, first for each group's min and max, because a window would send
    all rows of a group to one task. If all errors in a group are equal, they scale to 0.
    """
    errors_df = with_squared_error(scored_df)
    error = F.col("squared_error")
    low = F.col("low")
    high = F.col("high")
    bounds_df = errors_df.groupBy(*group_cols).agg(
        F.min(error).alias("low"), F.max(error).alias("high")
    )
    if group_cols:
        with_bounds_df = lookup_join(errors_df, bounds_df, list(group_cols))
    else:
        bounds = bounds_df.first().asDict()
        with_bounds_df = errors_df.withColumns(
            {k: F.lit(v).cast("double") for k, v in bounds.items()}
        )
    boundary_cases = F.when(error == low, 0.0).when(error == high, 1.0)
    scaled = boundary_cases.otherwise((error - low) / (high - low))
    return with_bounds_df.select(*errors_df.columns, scaled.alias("normalized_error"))


def mean_squared_error(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_pairs``, ``mse`` and ``rmse`` per group."""
    mse_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"), F.avg(_squared_error()).alias("mse")
    )
    return mse_df.withColumn("rmse", F.sqrt("mse"))


def error_rate(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_pairs``, ``n_wrong`` and ``error_rate``, which is null if there are no rows."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"), F.count_if(_is_misclassified()).alias("n_wrong")
    )
    return counts_df.withColumn("error_rate", F.try_divide("n_wrong", "n_pairs"))


def accuracy(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion matrix counts, ``accuracy`` and ``error_rate`` for classes 0 and 1."""
    is_error = _is_misclassified()
    predicted_positive = F.col("prediction") == 1
    n_pairs = F.count("*")
    return scored_df.groupBy(*group_cols).agg(
        n_pairs.alias("n_pairs"),
        F.count_if(predicted_positive & ~is_error).alias("true_ones"),
        F.count_if(predicted_positive & is_error).alias("false_ones"),
        F.count_if(~predicted_positive & ~is_error).alias("true_zeros"),
        F.count_if(~predicted_positive & is_error).alias("false_zeros"),
        F.try_divide(F.count_if(~is_error), n_pairs).alias("accuracy"),
        F.try_divide(F.count_if(is_error), n_pairs).alias("error_rate"),
    )


def confusion_counts(scored_df: DataFrame) -> DataFrame:
    """Count ``n_points`` per observed (label, prediction) pair, for any number of classes."""
    return scored_df.groupBy("label", "prediction").agg(F.count("*").alias("n_points"))


def roc_curve(scored_df: DataFrame, model_col: str) -> DataFrame:
    """Compute each model's ROC curve, using every distinct finite ``score`` as a cutoff.

    Scores at or above the cutoff are predicted as class 1. ``auc`` is the probability that a row of
    class 1 scores higher than one of class 0, with ties counting half. A rate is null if the class
    in its denominator has no rows.
    """
    cutoff_counts = (
        scored_df.filter(is_finite(F.col("score")))
        .groupBy(model_col, F.col("score").alias("cutoff"))
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
        .withColumn("cutoffs", F.lit(1))
    )
    roc_df = with_running_totals(
        cutoff_counts, model_col, F.desc("cutoff"), ["cutoffs", "ones", "zeros"]
    )
    concordant_pairs = F.sum(
        F.col("zeros") * (F.col("ones_so_far") - F.col("ones") / 2)
    )
    auc = F.try_divide(concordant_pairs, F.sum("ones").cast("double") * F.sum("zeros"))
    return lookup_join(
        roc_df, roc_df.groupBy(model_col).agg(auc.alias("auc")), [model_col]
    ).selectExpr(
        model_col,
        "cutoffs_so_far AS place",
        "cutoff",
        "ones_so_far AS true_ones",
        "zeros_so_far AS false_ones",
        "ones_so_far / (ones_so_far + zeros_so_far) AS precision",
        "try_divide(ones_so_far, ones_in_all) AS recall",
        "try_divide(zeros_so_far, zeros_in_all) AS false_positive_rate",
        "auc",
    )


def error_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int], *group_cols: str
) -> DataFrame:
    """Approximate percentiles of the absolute error, using one mergeable sketch per group."""
    errors_df = scored_df.withColumn(
        "error", F.abs(F.col("label") - F.col("prediction"))
    )
    quantiles_df = errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"),
        approx_quantiles(
            "error", [percentile / 100 for percentile in percentiles]
        ).alias("errors"),
    )
    pairs = F.inline(F.arrays_zip(constant(percentiles, "array<int>"), "errors"))
    return quantiles_df.select("*", pairs.alias("pct", "abs_error")).select(
        *group_cols, "pct", "n_pairs", "abs_error"
    )


def error_grid(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count and MSE per bucket of floored ``actual`` and ``predicted`` values."""
    actual = floor_double(F.col("label")).alias("actual")
    predicted = floor_double(F.col("prediction")).alias("predicted")
    return mean_squared_error(scored_df, *group_cols, actual, predicted).drop("rmse")


def largest_residuals(
    scored_df: DataFrame, n: int, key: str, *group_cols: str
) -> DataFrame:
    """Return each group's top ``n`` rows by squared error, with their rank as ``place``.

    Ties go to the lower key. Spark applies the limit in every task before the shuffle, so a large
    group is never sent to one task in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc("squared_error"), key)
    ranked_df = with_squared_error(scored_df).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("place") <= n)


def _squared_error() -> Column:
    residual = F.col("label") - F.col("prediction")
    return residual * residual


def _is_misclassified() -> Column:
    return F.col("label") != F.col("prediction")
