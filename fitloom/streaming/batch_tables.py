"""Idempotent Parquet sinks for ``foreachBatch``."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import files
from fitloom.runtime.frames import create_local_frame

_PARTITION_PREFIX = "batch="


class BatchTable:
    """An append-only Parquet table with one partition, ``batch=<id>``, per micro-batch.

    Each batch is written to a hidden staging directory and then renamed, so readers never see a
    partial batch and nothing is overwritten. Like a streaming checkpoint, this needs atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return files.exists(self._spark, self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = files.list_names(self._spark, self._path)
        return sorted(
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )

    def write(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Write a batch unless it has already been committed."""
        if self.has(batch_id):
            # Spark commits a stateful operator's state only if its output is consumed.
            df.write.format("noop").mode("append").save()
            return
        staging_path = f"{self._path}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_path, partitionBy=partition_by)
        files.publish(self._spark, staging_path, self._folder(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            paths = [self._path] if files.exists(self._spark, self._path) else []
        else:
            paths = [self._folder(batch_id) for batch_id in batch_ids]
        return self._scan(paths)

    def parts(self, batch_id: int) -> list[str]:
        """List the partition directory names within a batch."""
        names = files.list_names(self._spark, self._folder(batch_id))
        return [name for name in names if "=" in name]

    def read_parts(self, partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given ``(batch_id, name)`` partitions without listing any other directory."""
        return self._scan(
            [f"{self._folder(batch_id)}/{name}" for batch_id, name in partitions]
        )

    def latest(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        return self.read(self.batch_ids()[-1:])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_frame(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_PARTITION_PREFIX}{batch_id}"


class MergeOnReadTable:
    """A keyed table whose upsert cost depends on the batch size rather than the table size.

    Batches are stored as changes. Reads apply ``merge``, which must return one row per key, to the
    latest snapshot and all later changes. Once the changes have as many rows as that snapshot, they
    are compacted into a new one, so compaction never rewrites more than twice the rows ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        check_interval: int = 16,
    ) -> None:
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._merge = merge
        self._check_every = check_interval

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        self._changes.write(changes_df, batch_id)
        if (batch_id + 1) % self._check_every == 0:
            snapshot_ids, change_ids = self._live_batches()
            if (
                self._changes.read(change_ids).count()
                >= self._snapshots.read(snapshot_ids).count()
            ):
                self._snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        snapshot_ids, change_ids = self._live_batches()
        df = self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(change_ids)
        )
        return self._merge(df) if len(snapshot_ids) + len(change_ids) > 1 else df

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of all later changes."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > last_compacted_id
        ]
