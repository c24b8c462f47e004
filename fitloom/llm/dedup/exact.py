"""Incremental exact deduplication of a corpus ingested in batches.

Each batch is written as an immutable snapshot, a folder containing these tables:

- ``texts``: whitespace-stripped texts, numbered and written by the tasks that read them;
- ``digests``: distinct SHA-256 digests, bucketed, each with the row number of one matching text;
- ``filters``: binary fuse filters over those digests, one per shard;
- ``homes``: for each digest, the number of the first snapshot containing the same bytes;
- ``members``: the digest of each input row;
- ``manifest``: size and layout metadata, written last.

A new batch is first deduplicated by digest. Its distinct digests are then probed against each
earlier snapshot's filters, and only the texts of filter hits are shuffled for byte comparison.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.llm.common.buckets import (
    bucket_count,
    join_by_row_number,
    read_bucketed,
    write_bucketed,
    write_with_row_numbers,
)
from fitloom.llm.common.columns import (
    doc_id_sort_key,
    row_key,
    full_row_key,
    text_or_empty,
    remove_whitespace,
)
from fitloom.llm.common.joins import salted_join, replicate_rows
from fitloom.llm.dedup.fuse_filter import FuseFilter
from fitloom.runtime.workspace import scratch_space, stage, write_table

_TEXTS = "digest binary, content binary, row_no long, block long"
_DIGESTS = "digest binary, row_no long"
_FILTERS = "shard long, seed long, segment_length long, fingerprints binary"


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot. ``number`` is its zero-based index in the snapshot sequence.

    If the manifest has no ``texts_by``, texts are bucketed by digest and there is no ``digests``
    table.
    """

    spark: SparkSession
    folder: str
    number: int
    buckets: int
    shards: int
    texts_by: str = "digest"

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        return cls(
            spark, folder, **spark.read.parquet(f"{folder}/manifest").first().asDict()
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def texts(self) -> DataFrame:
        return self._bucketed("texts", _TEXTS, self.texts_by)

    def texts_of(self, digests: DataFrame) -> DataFrame:
        """Return one ``content`` per given digest in this snapshot, filtering during the scan."""
        requested = digests.hint("shuffle_hash")
        if self.texts_by == "digest":
            matched = self.texts().join(requested, "digest", "left_semi")
        else:
            stored = self._bucketed("digests", _DIGESTS, "digest").join(
                requested, "digest", "left_semi"
            )
            row_flags = stored.select("row_no", F.lit(True).alias("wanted")).hint(
                "shuffle_hash"
            )
            matched = join_by_row_number(self.texts(), row_flags, narrow=True).filter(
                "wanted"
            )
        return matched.select("digest", "content")

    def _bucketed(self, name: str, schema: str, key: str) -> DataFrame:
        return read_bucketed(
            self.spark, f"{self.folder}/{name}", schema, key, self.buckets
        )


def add_snapshot(
    batch: DataFrame,
    folder: str,
    previous_snapshots: Sequence[Snapshot] = (),
    keys_per_task: int = 500_000,
    key: Column | None = None,
) -> Snapshot:
    """Match a batch of documents against ``previous_snapshots`` and write it as a new snapshot.

    Each task builds or probes a filter with at most about ``keys_per_task`` digests. ``key``
    overrides the default ``row_key`` that identifies rows in ``members``.
    """
    spark = batch.sparkSession
    snapshot_id = len(previous_snapshots)
    n_buckets = bucket_count(batch)
    rows = batch.select(
        row_key("text") if key is None else key,
        F.length(text_or_empty()).alias("length"),
        remove_whitespace(text_or_empty()).cast("binary").alias("content"),
    ).withColumn("digest", _digest(F.col("content")))
    texts = write_with_row_numbers(rows, f"{folder}/texts")
    member_id = F.struct(
        F.lit(snapshot_id).alias("snapshot"), F.monotonically_increasing_id()
    )
    members = texts.select("row_key", "length", "digest", member_id.alias("member_id"))
    write_table(members, f"{folder}/members")

    distinct_digests = texts.groupBy("digest").agg(F.min("row_no").alias("row_no"))
    digests = write_bucketed(distinct_digests, f"{folder}/digests", "digest", n_buckets)
    shards = digests.count() // keys_per_task + 1
    keys_by_shard = _build_filter_keys(digests, shards).drop("digest").groupBy("shard")
    write_table(
        keys_by_shard.applyInArrow(_build_filter, _FILTERS), f"{folder}/filters"
    )

    layout = {
        "number": snapshot_id,
        "buckets": n_buckets,
        "shards": shards,
        "texts_by": "block",
    }
    snapshot = Snapshot(spark, folder, **layout)
    occurrences = [digests.select("digest", F.lit(snapshot_id).alias("home"))]
    occurrences += [
        _verify_exact_matches(snapshot, _prefilter_digests(digests, shards, prev), prev)
        for prev in previous_snapshots
    ]
    first_seen = _union(occurrences).groupBy("digest").agg(F.min("home").alias("home"))
    write_table(first_seen, f"{folder}/homes")

    manifest = [F.lit(value).alias(name) for name, value in layout.items()]
    write_table(spark.range(1, numPartitions=1).select(*manifest), f"{folder}/manifest")
    return snapshot


def get_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the ``find_exact_duplicates`` report for all snapshot rows, without reading texts."""
    join_key = F.struct("member_id.snapshot", "digest").alias("entry")
    members = _union([snapshot.table("members") for snapshot in snapshots]).select(
        "*", join_key
    )
    first_seen = _union(
        [
            snapshot.table("homes").withColumn("snapshot", F.lit(snapshot.number))
            for snapshot in snapshots
        ]
    ).select(F.struct("snapshot", "digest").alias("entry"), "home")

    sort_key = F.struct(-F.col("length"), doc_id_sort_key().alias("id"), "member_id")
    group_window = Window.partitionBy("home", "entry.digest")
    groups = (
        members.groupBy("entry")
        .agg(F.count("*").alias("n_rows"), F.min(sort_key).alias("best"))
        .join(first_seen, "entry")
        .select(
            "entry",
            F.sum("n_rows").over(group_window).alias("group_size"),
            F.min("best").over(group_window).alias("keeper"),
        )
    )
    return salted_join(members, groups, "entry").select(
        "row_key.doc_id",
        F.col("keeper.id.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("member_id") == F.col("keeper.member_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, key: Column | None = None
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group.
    The longest original text is kept, with ties broken by smallest id, nulls last. Identical rows
    all count toward the group size, and exactly one row per group is kept.

    The input is processed as ``batches`` temporary snapshots of roughly equal size. More batches
    mean smaller shuffles but more scans; the result is the same.
    """
    batch_id_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with scratch_space(docs.sparkSession, "exact-copies") as scratch:
        snapshots: list[Snapshot] = []
        for batch_id in range(batches):
            batch = docs.filter(batch_id_col == batch_id)
            snapshots.append(
                add_snapshot(batch, scratch.new_path(), snapshots, key=key)
            )
        return stage(get_duplicate_groups(snapshots), "exact-copies")


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return replicate_rows(
        docs, find_exact_duplicates(docs, batches, full_row_key()), F.col("kept")
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _build_filter_keys(digests: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select(
        "digest", key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard")
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "fingerprints": [fuse_filter.table.tobytes()],
        }
    )


def _prefilter_digests(
    digests: DataFrame, n_tasks: int, snapshot: Snapshot
) -> DataFrame:
    """Return the digests that a snapshot may contain, according to its filters.

    Digests are shuffled to their filter's shard; the filters are not broadcast. If ``n_tasks``
    exceeds the snapshot's shard count, shards are salted so that each filter serves several tasks.
    """
    n_salts = math.ceil(n_tasks / snapshot.shards)
    keys = _build_filter_keys(digests, snapshot.shards)
    keys = keys.withColumn("lane", F.pmod(F.hash("key"), F.lit(n_salts)))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    filters = snapshot.table("filters").withColumn("lane", all_salts)
    cogrouped = keys.groupBy("shard", "lane").cogroup(filters.groupBy("shard", "lane"))
    return cogrouped.applyInArrow(_probe_filter, "digest binary")


def _probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(keys), bool)
    for filter_row in filters.to_pylist():
        table = np.frombuffer(filter_row["fingerprints"], np.uint8)
        fuse_filter = FuseFilter(
            filter_row["seed"], filter_row["segment_length"], table
        )
        is_candidate |= fuse_filter.may_contain(keys["key"].to_numpy().view(np.uint64))
    return keys.select(["digest"]).filter(is_candidate)


def _verify_exact_matches(
    current: Snapshot, candidates: DataFrame, previous: Snapshot
) -> DataFrame:
    """Set ``home`` to ``previous.number`` for candidates whose bytes first appeared there.

    A text stored in several snapshots is fetched only from the earliest one.
    """
    seen_before = previous.table("homes").filter(F.col("home") < previous.number)
    candidates = candidates.join(seen_before, "digest", "left_anti")
    current_texts = current.texts_of(candidates)
    previous_texts = previous.texts_of(candidates).withColumnRenamed(
        "content", "stored"
    )
    # As a filter the comparison would become a join key, and both sides would be shuffled by it.
    first_seen_in = F.when(F.col("content") == F.col("stored"), previous.number)
    return current_texts.join(previous_texts, "digest").select(
        "digest", first_seen_in.alias("home")
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
