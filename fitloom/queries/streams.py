"""Streaming jobs that process all available files in a data directory and then stop.

Rerunning a job with the same ``output`` resumes it and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.queries import inputs
from fitloom.runtime.frames import create_local_frame
from fitloom.runtime.workspace import make_unique_path
from fitloom.sources.tables import TRACK_WIDTH, read_table, stream_table
from fitloom.streaming.learning import (
    BayesLearner,
    KMeansLearner,
    LogisticLearner,
    RidgeLearner,
)
from fitloom.streaming.loading import IncomeScorer, LabeledLineLoader
from fitloom.streaming.monitoring import (
    DailyError,
    FeatureStatistics,
    LabelCounts,
    LatestPredictions,
)


def stream_track_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming track lines exactly once and quarantine invalid lines."""
    job = LabeledLineLoader(
        spark, output or make_unique_path(spark, "track-stream"), TRACK_WIDTH
    )
    return job.catch_up(stream_table(spark, data_dir, "track_lines"))


def stream_income_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming census lines with the latest valid stored logistic regression model.

    If there is no valid model, the stream is not started, so no lines are consumed unscored.
    """
    models = inputs.read_income_models(spark, data_dir)
    if not models:
        return create_local_frame(spark, [], IncomeScorer.SCHEMA)
    output = output or make_unique_path(spark, "income-stream")
    latest_id = max(models)
    job = IncomeScorer(
        spark,
        output,
        inputs.read_codebook(spark, data_dir),
        latest_id,
        models[latest_id],
    )
    return job.catch_up(stream_table(spark, data_dir, "census_lines"))


def stream_label_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count tracks by arrival date and release year to monitor label drift."""
    job = LabelCounts(spark, output or make_unique_path(spark, "label-stream"))
    return job.catch_up(stream_table(spark, data_dir, "track_points"))


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each track feature's mean, stddev and correlation with the year."""
    job = FeatureStatistics(
        spark, output or make_unique_path(spark, "statistics-stream")
    )
    return job.catch_up(
        inputs.valid_tracks(stream_table(spark, data_dir, "track_points"))
    )


def stream_latest_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the latest year prediction per model and track, handling duplicates and late data."""
    job = LatestPredictions(spark, output or make_unique_path(spark, "latest-stream"))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each year model's daily MSE; late records update the date they were scored on."""
    tracks = read_table(spark, data_dir, "track_points")
    job = DailyError(spark, output or make_unique_path(spark, "error-stream"), tracks)
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_ridge_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the release year ridge regression on all tracks so far, without rereading old data."""
    job = RidgeLearner(
        spark, output or make_unique_path(spark, "ridge-stream"), TRACK_WIDTH
    )
    return job.catch_up(
        inputs.valid_tracks(stream_table(spark, data_dir, "track_points"))
    )


def stream_bayes_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally train the naive Bayes income model on incoming census training lines."""
    output = output or make_unique_path(spark, "bayes-stream")
    job = BayesLearner(spark, output, inputs.read_codebook(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "census_lines"))


def stream_logistic_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the income logistic regression model with a few gradient steps per micro-batch.

    Returns the weights of the eleven unscaled features followed by the intercept, along with the
    number of lines processed and steps taken.
    """
    output = output or make_unique_path(spark, "logistic-stream")
    job = LogisticLearner(spark, output, inputs.read_codebook(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "census_lines"))


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored k-means centroids from incoming vectors, processing each vector once."""
    output = output or make_unique_path(spark, "kmeans-stream")
    job = KMeansLearner(spark, output, inputs.cluster_starts(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "vector_lines"))
