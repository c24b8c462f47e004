"""Helpers to move model-sized data between the driver and DataFrames and to control evaluation."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.errors import ModelTooLargeError

# Every task receives a copy of the model; this many doubles take 32 MiB.
MAX_MODEL_VALUES = 2**22

_MIN_ROWS_PER_TASK = 20_000


def check_model_size(n_values: int, description: str) -> None:
    """Raise ``ModelTooLargeError`` if a model would be too large to send to every task."""
    if n_values > MAX_MODEL_VALUES:
        raise ModelTooLargeError(
            f"{description} would hold more than {MAX_MODEL_VALUES:,} values"
        )


def batch_models[T](
    models: Iterable[T], values_per_model: int
) -> Iterator[tuple[T, ...]]:
    """Batch models so that their combined size per pass stays within the model size limit."""
    return batched(models, max(1, MAX_MODEL_VALUES // max(values_per_model, 1)))


def collect_model_rows(
    df: DataFrame, values_per_row: int, description: str
) -> list[Row]:
    """Collect a model or settings table, raising if it exceeds the model size limit."""
    rows = df.limit(MAX_MODEL_VALUES // values_per_row + 1).collect()
    check_model_size(len(rows) * values_per_row, description)
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid needing a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    When the optimizer pushes a filter below a projection, it inlines the expression at every
    reference to the column. A single-element generator prevents this, while predicates on other
    columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, leaving an existing cache as is."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def persisted_compactly(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist like ``persisted``, then coalesce to a partition count based on the row count.

    Spark does not coalesce the small shuffle partitions of a cached aggregate, so every training
    pass would otherwise schedule a task for each of them.
    """
    with persisted(rows):
        yield rows.coalesce(rows.count() // _MIN_ROWS_PER_TASK + 1)
