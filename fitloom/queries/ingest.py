"""Queries that ingest raw lines into typed tables and validate input files before a run.

Use ``sources.readers.ingest_files`` to run the same ingestion on a path of plain text files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.features import sparse_width
from fitloom.runtime.workspace import make_unique_path
from fitloom.sources import formats
from fitloom.sources.census import FIELDS
from fitloom.sources.ingest import load_lines, validation_report
from fitloom.sources.tables import TRACK_WIDTH, VECTOR_WIDTH, read_table


def track_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest year-labelled lines as points with rounded features and quarantine invalid lines.

    Infers the width from the first numeric line. Returns each line's status and point (if valid).
    """
    lines = read_table(spark, data_dir, "track_lines")
    parsed = formats.parse_labeled_lines(lines, formats.infer_labeled_width(lines))
    loaded = load_lines(parsed, output or make_unique_path(spark, "track-ingest"))
    return loaded.rows.select("line_id", "status", "label", "features")


def census_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest census lines as typed records partitioned by dataset and quarantine invalid lines.

    Returns each line's dataset, status and 15 fields (if valid).
    """
    parsed = formats.parse_census_lines(read_table(spark, data_dir, "census_lines"))
    loaded = load_lines(parsed, output or make_unique_path(spark, "census-ingest"))
    return loaded.rows.select("line_id", "dataset", "status", *FIELDS)


def sparse_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest LibSVM lines as sparse points and quarantine invalid lines.

    Returns each line's status and, if valid, its point and the width shared by all valid lines.
    """
    parsed = formats.parse_sparse_lines(read_table(spark, data_dir, "sparse_lines"))
    loaded = load_lines(parsed, output or make_unique_path(spark, "sparse-ingest"))
    width = F.when(formats.is_ok(), sparse_width(loaded.accepted())).alias("width")
    return loaded.rows.select("line_id", "status", "label", width, "indices", "amounts")


def vector_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest lines of eight space-separated numbers as vectors and quarantine invalid lines.

    Returns each line's status and vector (if valid).
    """
    parsed = formats.parse_vector_lines(
        read_table(spark, data_dir, "vector_lines"), VECTOR_WIDTH
    )
    loaded = load_lines(parsed, output or make_unique_path(spark, "vector-ingest"))
    return loaded.rows.select("line_id", "status", "features")


def file_validation_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each input file would pass a strict load, and its first invalid line if not.

    If ``strict`` is set, raise ``InvalidLineError`` naming the first invalid file instead.
    """

    def read_lines(table_name: str) -> DataFrame:
        return read_table(spark, data_dir, table_name)

    parsed = {
        "track_lines": formats.parse_labeled_lines(
            read_lines("track_lines"), TRACK_WIDTH
        ),
        "census_lines": formats.parse_census_lines(read_lines("census_lines")),
        "sparse_lines": formats.parse_sparse_lines(read_lines("sparse_lines")),
        "vector_lines": formats.parse_vector_lines(
            read_lines("vector_lines"), VECTOR_WIDTH
        ),
    }
    return validation_report(parsed, strict)
