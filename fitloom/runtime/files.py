"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves identically on every node."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staging directory written by this run to ``target``, which must not exist."""
    (file_system, src_path), (_, dst_path) = _locate(spark, draft), _locate(
        spark, target
    )
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"could not publish {draft} as {target}")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the context exits."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, folder)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise OSError(f"could not make {folder}")
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
