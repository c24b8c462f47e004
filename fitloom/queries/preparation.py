"""Preprocessing queries: encoding, scaling, feature selection and dataset splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.operators import categories, features, splits
from fitloom.operators.scaling import fit_scaler, fit_sparse_scaler
from fitloom.operators.statistics import screen_features
from fitloom.queries import inputs
from fitloom.runtime.workspace import make_unique_path, write_table
from fitloom.sources.census import encode_census, normalize_census
from fitloom.sources.formats import parse_census_lines, valid_lines
from fitloom.sources.ingest import PARTITION_COLUMN, dataset_partition
from fitloom.sources.tables import SPARSE_WIDTH, read_table


def census_labeled_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode valid census records once for all classifiers; write them partitioned by dataset."""
    points = inputs.census_points(spark, data_dir).withColumn(
        PARTITION_COLUMN, dataset_partition()
    )
    return write_table(
        points, output or make_unique_path(spark, "census-points"), PARTITION_COLUMN
    ).drop(PARTITION_COLUMN)


def census_normalized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid census lines, ignoring field padding and a trailing full stop in the income.

    ``changed`` flags the lines whose label or features differ from the strict encoding.
    """
    codebook = inputs.read_codebook(spark, data_dir)
    records = valid_lines(
        parse_census_lines(read_table(spark, data_dir, "census_lines"))
    )
    point = F.struct("label", "features")
    strict_points = encode_census(records, codebook).withColumn("strict", point)
    return encode_census(normalize_census(strict_points), codebook).select(
        "line_id",
        "dataset",
        "label",
        "features",
        (point != F.col("strict")).alias("changed"),
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all census records by raw category and flag categories mapped to a catch-all code."""
    records = read_table(spark, data_dir, "census_records")
    return categories.category_coverage(records, inputs.read_codebook(spark, data_dir))


def densify_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid LibSVM lines to dense points, inferring the width from the largest index."""
    points = inputs.read_sparse_line_points(spark, data_dir)
    dense = features.densify(points, features.sparse_width(points))
    return dense.select("line_id", "label", "features")


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the LibSVM features to unit variance so that no feature dominates distances.

    Features are not centred. Returns one row per line and feature, including zeros.
    """
    return _scaled_line_cells(spark, data_dir, "scaled", centre=False)


def standardize_sparse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the LibSVM features to z-scores, one row per line and feature.

    Unlike scaling alone, centring shifts implicit zeros and so does not preserve sparsity.
    """
    return _scaled_line_cells(spark, data_dir, "z", centre=True)


def scale_sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the sparse points to unit variance. Returns one row per stored entry."""
    points = inputs.sparse_points(spark, data_dir)
    scaler = fit_sparse_scaler(points, SPARSE_WIDTH)
    return scaler.transform_entries(
        features.explode_entries(points, "point_id"), "scaled"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise the features of the valid tracks to z-scores, one row per track and feature.

    The scaler is saved so it can be loaded with ``Scaler.from_frame`` and applied to new rows.
    """
    tracks = inputs.read_valid_tracks(spark, data_dir)
    scaler = fit_scaler(tracks)
    write_table(
        scaler.to_frame(spark), output or make_unique_path(spark, "track-scaler")
    )
    entries = features.explode_entries(tracks, "track_id", "label")
    z_scores = scaler.transform_entries(entries, "z", centre=True)
    return z_scores.select("track_id", "feature", "label", "z")


def project_screened_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the valid tracks' features that correlate with year; ``kept`` lists their indices."""
    tracks = inputs.read_valid_tracks(spark, data_dir)
    selected_indices = screen_features(tracks)
    return features.project_features(tracks, selected_indices).select(
        "track_id",
        "label",
        constant(selected_indices, "array<int>").alias("kept"),
        "features",
    )


def split_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the valid tracks 80/10/10 by a hash of their id and write them partitioned by split."""
    tracks = inputs.read_valid_tracks(spark, data_dir).select(
        "track_id", "label", "features"
    )
    split_tracks = splits.split_dataset(tracks, "track_id")
    return write_table(
        split_tracks, output or make_unique_path(spark, "track-splits"), "split"
    ).drop("features")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid tracks per split and in total to verify that no rows are dropped."""
    return splits.split_counts(
        splits.split_dataset(inputs.read_valid_tracks(spark, data_dir), "track_id")
    )


def preview_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five tracks by id, unvalidated, with their feature vector lengths."""
    return features.preview(read_table(spark, data_dir, "track_points"), "track_id")


def _scaled_line_cells(
    spark: SparkSession, data_dir: str, name: str, centre: bool
) -> DataFrame:
    points = inputs.read_sparse_line_points(spark, data_dir)
    scaler = fit_sparse_scaler(points)
    entries = features.explode_entries(
        features.densify(points, scaler.width), "line_id", "label"
    )
    return scaler.transform_entries(entries, name, centre).select(
        "line_id", "feature", "label", name
    )
