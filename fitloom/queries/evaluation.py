"""Evaluation queries for predictions logged by external services.

Only the latest entry per model and track or record is evaluated. If that entry is invalid, there
is no fallback to an older one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import evaluation
from fitloom.operators.categories import category_codes, explode_category_codes
from fitloom.queries import inputs
from fitloom.runtime.workspace import stage
from fitloom.sources.census import income_label
from fitloom.sources.tables import read_table


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join year predictions to their labels, with a status explaining any missing label."""
    predictions = _latest(spark, data_dir, "track_id").drop("scored_at")
    tracks = read_table(spark, data_dir, "track_points")
    return evaluation.attach_labels(predictions, tracks, "track_id", missing="no_track")


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year prediction's squared error, both raw and min-max scaled per model."""
    pairs = stage(_load_year_pairs(spark, data_dir), "year-pairs")
    return evaluation.with_normalized_error(pairs, "model_name")


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of each year model."""
    return evaluation.mean_squared_error(
        _load_year_pairs(spark, data_dir), "model_name"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year model's median, 90th and 99th percentile of absolute error."""
    return evaluation.error_quantiles(
        _load_year_pairs(spark, data_dir), [50, 90, 99], "model_name"
    )


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's predicted vs. actual years into a grid of one-year bins."""
    grid = evaluation.error_grid(_load_year_pairs(spark, data_dir), "model_name")
    return grid.withColumnsRenamed(
        {"actual": "actual_year", "predicted": "predicted_year"}
    )


def largest_residuals(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` predictions by squared error for each model and release year."""
    pairs = _load_year_pairs(spark, data_dir)
    top_residuals = evaluation.largest_residuals(
        pairs, n, "track_id", "model_name", "label"
    )
    return top_residuals.select(
        "model_name", "label", "place", "track_id", "prediction", "squared_error"
    )


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each income model's confusion matrix counts, accuracy and error rate."""
    return evaluation.accuracy(_load_income_pairs(spark, data_dir), "model_name")


def misclassified_records(
    spark: SparkSession, data_dir: str, correct: bool = False
) -> DataFrame:
    """Return misclassified records per income model (correctly classified ones if ``correct``)."""
    filtered = evaluation.filter_predictions(
        _load_income_pairs(spark, data_dir, "income"), correct
    )
    return filtered.select("model_name", "record_id", "label", "prediction", "income")


def error_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each income model's error rate per category code to show where it underperforms."""
    codebook = inputs.read_codebook(spark, data_dir)
    pairs = explode_category_codes(
        _load_income_pairs(spark, data_dir, category_codes(codebook)), codebook
    )
    return evaluation.error_rate(pairs, "model_name", "field_name", "code")


def _latest(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return evaluation.get_latest_predictions(
        read_table(spark, data_dir, "prediction_log"), key
    )


def _load_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = read_table(spark, data_dir, "track_points")
    pairs = evaluation.join_valid_pairs(
        _latest(spark, data_dir, "track_id"), tracks, "track_id"
    )
    return pairs.select("model_name", "track_id", "label", "prediction")


def _load_income_pairs(
    spark: SparkSession, data_dir: str, *details: Column | str
) -> DataFrame:
    records = read_table(spark, data_dir, "census_records")
    labels = records.select("record_id", income_label().alias("label"), *details)
    binary_predictions = _latest(spark, data_dir, "record_id").filter(
        F.col("prediction").isin(0.0, 1.0)
    )
    return evaluation.join_valid_pairs(binary_predictions, labels, "record_id")
