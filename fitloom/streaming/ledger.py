"""Deduplicate a stream across batches, no matter how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.runtime.frames import collect_model_rows, create_local_frame
from fitloom.streaming.batch_tables import BatchTable, MergeOnReadTable

# The partition value Spark uses for rows with a null date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INDEX_SCHEMA = "part string, batches array<bigint>"


class SeenKeyStore:
    """Stores every key seen so far, partitioned by a date that all duplicates of a row share.

    An index maps each date to the batches that hold its keys, so a batch reads only the partitions
    for its own dates. Once a date spans ``max_parts`` batches, the next batch containing that date
    compacts all its keys into one partition, which replaces the others in the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        date_column: str,
        max_parts: int = 16,
    ) -> None:
        self._spark = spark
        self._key = key
        self._day = date_column
        self._max_parts = max_parts
        self._rows = BatchTable(spark, f"{path}/rows", f"{schema}, is_new boolean")
        self._directory = MergeOnReadTable(
            spark, f"{path}/directory", _INDEX_SCHEMA, self._newest
        )
        self._part = F.concat(
            F.lit(f"{date_column}="),
            F.nvl(F.col(date_column).cast("string"), F.lit(_NULL_DATE_PARTITION)),
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows with previously unseen keys. Idempotent on replay."""
        index = self._batches_by_part(batch_df) if batch_id else {}
        retained = {
            partition: batches
            for partition, batches in index.items()
            if len(batches) < self._max_parts
        }
        if not self._rows.has(batch_id):
            partitions = [
                (batch, partition)
                for partition, batches in index.items()
                for batch in batches
            ]
            seen_df = self._rows.read_parts(partitions).select(self._key, self._day)
            new_df = batch_df.distinct().join(seen_df, self._key, "left_anti")
            compacted_df = seen_df.filter(self._part.isin(index.keys() - retained))
            output_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
                compacted_df, True
            )
            self._rows.write(output_df, batch_id, partition_by=self._day)

        entries = [
            (partition, [*retained.get(partition, []), batch_id])
            for partition in self._rows.parts(batch_id)
        ]
        self._directory.upsert(
            create_local_frame(self._spark, entries, _INDEX_SCHEMA), batch_id
        )
        return self._rows.read([batch_id]).filter("is_new").drop("is_new")

    def _batches_by_part(self, batch_df: DataFrame) -> dict[str, list[int]]:
        partitions_df = batch_df.select(self._part.alias("part")).distinct()
        index_df = self._directory.read().join(partitions_df, "part")
        return dict(
            collect_model_rows(index_df, self._max_parts + 1, "the dates of a batch")
        )

    @staticmethod
    def _newest(index_df: DataFrame) -> DataFrame:
        latest_batches = F.max_by("batches", F.array_max("batches"))
        return index_df.groupBy("part").agg(latest_batches.alias("batches"))
