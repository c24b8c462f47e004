"""Descriptive statistics queries for the track and high-dimensional sparse datasets."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import scaling, statistics
from fitloom.operators.features import filter_finite_labels
from fitloom.queries import inputs
from fitloom.sources.tables import SPARSE_WIDTH, TRACK_WIDTH, read_table


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per known release year, including tracks with invalid features."""
    return statistics.label_histogram(read_table(spark, data_dir, "track_points"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each track feature with the release year and flag those with ``abs(r) > 0.15``."""
    return statistics.feature_statistics(
        inputs.read_valid_tracks(spark, data_dir)
    ).drop("mean", "std")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each track feature for scaling."""
    return scaling.feature_moments(inputs.read_valid_tracks(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between track features to identify redundant ones."""
    return statistics.correlation_matrix(
        inputs.read_valid_tracks(spark, data_dir), TRACK_WIDTH
    )


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 edges that split each track feature into approximate equal-frequency bins."""
    return statistics.bin_edges(inputs.read_valid_tracks(spark, data_dir), bins=32)


def sparse_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sparse feature's mean, stddev and nonzero count; missing entries count as 0."""
    points = inputs.sparse_points(spark, data_dir)
    return scaling.fit_sparse_scaler(points, SPARSE_WIDTH).to_frame(spark)


def screen_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each class, select the sparse features correlated with it at ``abs(r) > 0.15``."""
    points = filter_finite_labels(inputs.sparse_points(spark, data_dir))
    return statistics.screen_by_class(points, SPARSE_WIDTH)
