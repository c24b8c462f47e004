"""Shared readers that load validated query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.features import filter_finite_labels, filter_valid_vectors
from fitloom.operators.linear import LinearModel
from fitloom.runtime.workspace import stage
from fitloom.sources import stored
from fitloom.sources.census import (
    CENSUS_WIDTH,
    Codebook,
    encode_census,
    has_valid_numbers,
)
from fitloom.sources.formats import parse_sparse_lines, parse_vector_lines, valid_lines
from fitloom.sources.tables import SPARSE_WIDTH, TRACK_WIDTH, VECTOR_WIDTH, read_table


def valid_tracks(tracks: DataFrame) -> DataFrame:
    """Filter batch or streaming tracks to those with a finite year and twelve finite features."""
    return filter_valid_vectors(filter_finite_labels(tracks), TRACK_WIDTH)


def read_valid_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid tracks from ``track_points``."""
    return valid_tracks(read_table(spark, data_dir, "track_points"))


def sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid high-dimensional sparse points, including unlabelled ones."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "sparse_points"), SPARSE_WIDTH
    )


def read_sparse_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid LibSVM lines as sparse points.

    The result is staged because inferring the width needs an extra pass and parsing is expensive.
    """
    points = valid_lines(
        parse_sparse_lines(read_table(spark, data_dir, "sparse_lines"))
    )
    return stage(
        points.select("line_id", "label", "indices", "amounts"), "sparse-points"
    )


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid vector lines as dense points."""
    lines = read_table(spark, data_dir, "vector_lines")
    return valid_lines(parse_vector_lines(lines, VECTOR_WIDTH))


def read_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    """Load the census category-to-code mappings."""
    return stored.load_codebook(read_table(spark, data_dir, "category_codes"))


def census_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid census records as points, with a null label where income is unknown."""
    records = read_table(spark, data_dir, "census_records").filter(has_valid_numbers())
    points = encode_census(records, read_codebook(spark, data_dir))
    return points.select("record_id", "dataset", "label", "features")


def filter_labelled_points(points: DataFrame, dataset: str) -> DataFrame:
    """Return the census points in ``dataset`` that have a non-null income label."""
    return points.filter((F.col("dataset") == dataset) & F.col("label").isNotNull())


def read_income_models(spark: SparkSession, data_dir: str) -> dict[int, LinearModel]:
    """Load the valid stored logistic regression models, oldest first."""
    table = read_table(spark, data_dir, "linear_models")
    return stored.load_usable_models(table, "income", CENSUS_WIDTH)


def cluster_starts(spark: SparkSession, data_dir: str) -> stored.StoredClusters:
    """Load the valid stored cluster centres and mixture components."""
    return stored.load_clusters(
        read_table(spark, data_dir, "cluster_starts"), VECTOR_WIDTH
    )
