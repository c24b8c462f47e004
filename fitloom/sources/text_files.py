"""Read plain text files as DataFrames with sequential line ids.

An initial pass counts the lines in each input split. Later scans add the split's offset to each
line's position, so raw text is never copied, sorted or shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.runtime.joins import lookup_join

# Maximum number of files per scan. Each scan has its own broadcast of 16 bytes per split.
FILES_PER_SCAN = 100_000
_MAX_SPLITS_PER_SCAN = 2**21


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as ``line_id, file_name, arrived_at, line``.

    Ids are sequential from 1 across files in name order. They do not depend on how Spark partitions
    the files, so a dataset split keyed on them is reproducible on any cluster. The files must
    not change while the result is in use.
    """
    return _read_with_line_ids(spark, {"all": path}).drop("dataset")


def read_train_and_test_lines(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Read training and test files into one DataFrame, distinguished by the ``dataset`` column."""
    return _read_with_line_ids(spark, {"test": test_path, "train": train_path})


def _read_with_line_ids(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    dfs, n_lines = [], 0
    for dataset, path in paths.items():
        for scan_df in _scan_file_ranges(spark, path):
            # Safe to collect: one row per split, and the driver already holds a list of splits.
            splits = scan_df.groupBy("file_name", "start", "split").agg(
                F.count("*").alias("n"), F.max("position").alias("last")
            )
            splits = splits.toArrow().sort_by(
                [("file_name", "ascending"), ("start", "ascending")]
            )
            last_ids = pc.cumulative_sum(splits["n"], n_lines)
            n_lines += pc.sum(splits["n"], min_count=0).as_py()
            offsets = {
                "split": splits["split"],
                "shift": pc.subtract(last_ids, splits["last"]),
            }
            offsets = spark.createDataFrame(pa.table(offsets))
            joined_df = lookup_join(scan_df, offsets, ["split"], _MAX_SPLITS_PER_SCAN)
            dfs.append(joined_df.withColumn("dataset", F.lit(dataset)))
    return reduce(DataFrame.unionByName, dfs).selectExpr(
        "position + shift AS line_id", "dataset", "file_name", "arrived_at", "line"
    )


def _scan_file_ranges(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield one DataFrame per group of up to ``FILES_PER_SCAN`` files, in file name order."""
    text_df = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    input_files = sorted(file.replace(":///", ":/", 1) for file in text_df.inputFiles())
    for low, high in pairwise(["", *input_files[FILES_PER_SCAN::FILES_PER_SCAN], None]):
        range_df = text_df.filter(
            (file_path >= low) & (F.lit(True) if high is None else file_path < high)
        )
        yield _pin_file_splits(
            range_df.select(
                file_path.alias("file_name"),
                F.col("_metadata.file_modification_time").alias("arrived_at"),
                block_start.alias("start"),
                F.xxhash64(file_path, block_start).alias("split"),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").alias("line"),
            )
        )


def _pin_file_splits(df: DataFrame) -> DataFrame:
    """Plan the scan once, or Spark recomputes its splits per job based on the available cores."""
    pinned_jdf = df._jdf.sparkSession().createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(pinned_jdf, df.sparkSession)
