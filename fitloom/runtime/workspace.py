"""Output and staging tables. This module never overwrites a path and only deletes its own."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom.errors import FitloomError
from fitloom.runtime.files import temporary_folder

_SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise FitloomError(
            f"set {_SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/fitloom/{purpose}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back, so that ``df`` is computed only once."""
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>`` and read them back."""

    def write(name: str) -> DataFrame:
        return write_table(tables[name], f"{output_dir}/{name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(df.sparkSession)(write), name)
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing a table to the shared directory, which survives executor loss."""
    return write_table(df, make_unique_path(df.sparkSession, purpose))


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete the shuffle files of jobs whose results are stored.

    Spark only cleans them up after garbage collection, which may otherwise take 30 minutes to run.
    """
    spark._jvm.System.gc()


@dataclass(frozen=True)
class ScratchSpace:
    """A location in the shared directory for a job's temporary tables."""

    folder: str

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_path())


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield a scratch space that is deleted on exit, so results must be written elsewhere first."""
    with temporary_folder(
        spark, f"{get_shared_dir(spark)}/fitloom/{purpose}-scratch"
    ) as folder:
        yield ScratchSpace(folder)
