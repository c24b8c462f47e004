"""Read text files into typed DataFrames or ingest them into a table.

The ``read_*`` functions are strict by default: an invalid line raises ``InvalidLineError``. With
``strict=False`` invalid lines are dropped. ``ingest_files`` quarantines them instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources import formats
from fitloom.sources.ingest import LoadedLines, load_lines, require_valid
from fitloom.sources.text_files import read_lines, read_train_and_test_lines

# Parsers by format name. Dense formats infer their width from the first numeric line.
PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "labeled": lambda df: formats.parse_labeled_lines(
        df, formats.infer_labeled_width(df)
    ),
    "census": formats.parse_census_lines,
    "libsvm": formats.parse_sparse_lines,
    "vectors": lambda df: formats.parse_vector_lines(
        df, formats.infer_vector_width(df)
    ),
}


def read_labeled_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``label,f0,f1,...`` lines as dense labelled points."""
    return _read_valid_lines(spark, "labeled", path, strict)


def read_census_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read census records of 15 comma-separated fields."""
    return _read_valid_lines(spark, "census", path, strict)


def read_libsvm(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``label index:value ...`` lines as sparse labelled points."""
    return _read_valid_lines(spark, "libsvm", path, strict)


def read_dense_vectors(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read lines of space-separated numbers as unlabelled points."""
    return _read_valid_lines(spark, "vectors", path, strict)


def ingest_files(
    spark: SparkSession,
    line_format: str,
    path: str,
    output_path: str,
    test_path: str | None = None,
) -> LoadedLines:
    """Load text files into a new table. With ``test_path``, ``path`` is the training set."""
    if test_path is None:
        lines_df = read_lines(spark, path)
    else:
        lines_df = read_train_and_test_lines(spark, path, test_path)
    return load_lines(PARSERS[line_format](lines_df), output_path)


def _read_valid_lines(
    spark: SparkSession, line_format: str, path: str, strict: bool
) -> DataFrame:
    parsed_df = PARSERS[line_format](read_lines(spark, path))
    return formats.valid_lines(require_valid(parsed_df) if strict else parsed_df)
