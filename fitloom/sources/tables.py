"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``.

Schemas are declared, not inferred, so opening a table triggers no Spark job and a stream can start
on an empty directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.census import CENSUS_SCHEMA

TRACK_WIDTH = 12
VECTOR_WIDTH = 8
SPARSE_WIDTH = 2000

# By default, a file stream ignores late files that are over a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_LINE_COLUMNS_DDL = "file_name string, arrived_at timestamp, line string"

SCHEMAS = {
    "track_lines": f"line_id bigint, {_LINE_COLUMNS_DDL}",
    "census_lines": f"line_id bigint, dataset string, {_LINE_COLUMNS_DDL}",
    "sparse_lines": f"line_id bigint, {_LINE_COLUMNS_DDL}",
    "vector_lines": f"line_id bigint, {_LINE_COLUMNS_DDL}",
    "track_points": "track_id bigint, label double, features array<double>, arrived_at timestamp",
    "census_records": f"record_id bigint, dataset string, {CENSUS_SCHEMA}, arrived_at timestamp",
    "sparse_points": "point_id bigint, label double, indices array<int>, amounts array<double>",
    "prediction_log": (
        "entry_id bigint, model_name string, track_id bigint, record_id bigint, "
        "prediction double, scored_at timestamp, arrived_at timestamp"
    ),
    "category_codes": "field_name string, categories array<string>, other_code int",
    "linear_models": "model_id bigint, task string, weights array<double>, intercept double",
    "tree_nodes": (
        "tree_name string, node_no bigint, feature int, threshold double, leaf_class double"
    ),
    "cluster_starts": (
        "cluster_id bigint, weight double, centre array<double>, covariance array<double>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, processing each file once."""
    # The file source rejects a direct path to a single file, but accepts a glob matching it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(pattern)
