"""Bucketed table helpers that let joins shuffle only narrow rows instead of full document text.

Spark stores bucketing metadata in the catalog, so these functions register the files as a randomly
named external table just long enough to plan a scan. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.common.joins import shuffle_partitions
from fitloom.runtime.workspace import ScratchSpace

# A block is up to 2**15 consecutive rows from one partition.
_BLOCK_BITS = 15


def bucket_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions, capped at the session's bucket limit."""
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(shuffle_partitions(df), max_buckets)


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write a new bucketed table and read it back. Each task should write to only a few buckets."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.format("parquet").options(path=path, compression="zstd")
        writer.bucketBy(n_buckets, key).saveAsTable(table_name)
        return df.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``, possibly in an earlier session."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def write_with_row_numbers(df: DataFrame, path: str) -> DataFrame:
    """Add a unique ``row_no`` and its ``block``, and write bucketed by block without a shuffle."""
    numbered_df = df.withColumn("row_no", F.monotonically_increasing_id())
    numbered_df = numbered_df.withColumn("block", F.shiftright("row_no", _BLOCK_BITS))
    return write_bucketed(numbered_df, path, "block", bucket_count(df))


def stage_with_row_numbers(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Write ``df`` to a new scratch table using ``write_with_row_numbers``."""
    return write_with_row_numbers(df, scratch.new_path())


def join_by_row_number(
    numbered_df: DataFrame, values_df: DataFrame, narrow: bool = False
) -> DataFrame:
    """Left-join ``values_df`` (at most one row per ``row_no``) without shuffling the wide rows.

    Values are collected into one array per block, which each row indexes by its offset in the
    block. Set ``narrow`` if a bucket's values fit in task memory, to use a shuffled hash join and
    avoid sorting ``numbered_df``.
    """
    value_cols = [name for name in values_df.columns if name != "row_no"]
    per_block_df = (
        numbered_df.select("block", "row_no")
        .join(values_df, "row_no", "left")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("row_no", *value_cols))).alias(
                "_values"
            )
        )
    )
    row_values = F.col("_values")[(F.col("row_no") % 2**_BLOCK_BITS).cast("int")]
    joined_df = numbered_df.join(
        per_block_df.hint("shuffle_hash") if narrow else per_block_df, "block"
    )
    return joined_df.select(
        *numbered_df.columns, *(row_values[name].alias(name) for name in value_cols)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fitloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
