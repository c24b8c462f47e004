"""Cached training data for iterative algorithms.

Converting rows to Arrow costs far more than computing a gradient or cluster assignment. Points are
therefore serialized into binary blocks once, and each iteration only copies those bytes to Python.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.runtime.blocks import Block, DenseBlock, SparseBlock
from fitloom.runtime.frames import persisted
from fitloom.runtime.passes import (
    MergeFn,
    Summary,
    aggregate_batches,
    aggregate_rdd,
    unpickled,
)

# A block of about this many values stays in the CPU cache while NumPy processes it.
_BLOCK_VALUES = 2**15

# Below this many vector elements per task, scheduling overhead exceeds compute time.
_MIN_TASK_VALUES = 2**16

# Approximate maximum partition size when coalescing to reduce the task count.
_MAX_TASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks of points. ``n_rows`` is the total number of source rows they represent."""

    blocks: DataFrame | RDD
    open_block: Callable[..., Block]
    partitions: int
    width: int
    n_rows: int

    def fold(
        self, summarize: Callable[[Block], Summary], merge: MergeFn = np.add
    ) -> Summary | None:
        """Run one distributed pass that summarizes every block and merges the summaries."""
        open_block = self.open_block
        if isinstance(self.blocks, RDD):
            return aggregate_rdd(
                self.blocks, lambda arrays: summarize(open_block(*arrays)), merge
            )

        def summarize_batch(batch: pa.RecordBatch) -> Iterator[Summary]:
            return (summarize(open_block(*arrays)) for arrays in unpickled(batch))

        return aggregate_batches(self.blocks, summarize_batch, merge, self.partitions)

    def mapped(self, transform: Callable[[Block], Block]) -> "TrainingSet":
        """Return a view of the same cache that lazily applies ``transform`` to each block."""
        open_block = self.open_block
        return replace(self, open_block=lambda *arrays: transform(open_block(*arrays)))


@contextmanager
def training_set(points: DataFrame, width: int, *extras: str) -> Iterator[TrainingSet]:
    """Serialize and cache valid dense or sparse vectors along with the numeric columns ``extras``.

    An extra column named ``copies`` gives the number of rows each point represents. The cache
    spills to disk and retains its lineage, so losing an executor only requires recomputing its blocks.
    """
    block_type, vector_cols = _detect_block_layout(points)
    rows = points.select(*vector_cols, *extras)
    serialize = partial(_serialize_blocks, block_type, width, extras)
    with ExitStack() as stack:
        with _rebalance_partitions(rows, vector_cols[0]) as (balanced_df, partitions):
            blocks_df = balanced_df.mapInArrow(serialize, "block binary, n_rows bigint")
            n_rows = (
                stack.enter_context(persisted(blocks_df))
                .agg(F.sum("n_rows"))
                .first()[0]
                or 0
            )
        yield TrainingSet(
            blocks_df.select("block"),
            partial(block_type, width),
            partitions,
            width,
            n_rows,
        )


@contextmanager
def for_many_passes(train: TrainingSet) -> Iterator[TrainingSet]:
    """Cache a second copy of the blocks as an RDD, which pays off over dozens of passes or more.

    An RDD pass needs no query planning and streams blocks to Python one at a time instead of
    copying them into large Arrow batches. Each core gets as few tasks as the size limit allows.
    """
    cores = train.blocks.sparkSession.sparkContext.defaultParallelism
    n_bytes = train.blocks.agg(F.sum(F.length("block"))).first()[0] or 0
    partitions = min(
        train.partitions, cores * (n_bytes // (cores * _MAX_TASK_BYTES) + 1)
    )
    coalesced = (
        train.blocks.coalesce(partitions)
        if partitions < train.partitions
        else train.blocks
    )
    blocks = coalesced.rdd.map(lambda row: pickle.loads(row.block))
    # Items are already pickled; a serialized storage level would add decompression to every pass.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield replace(train, blocks=blocks, partitions=partitions)
    finally:
        blocks.unpersist()


def with_block_columns(
    points: DataFrame,
    width: int,
    compute: Callable[[Block], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` returns one array per column for each block."""
    block_type, vector_cols = _detect_block_layout(points)
    names = StructType.fromDDL(schema).names

    def compute_batch(*columns: pa.Array) -> pa.Array:
        slices = _slice_batch(pa.record_batch(list(columns), vector_cols))
        blocks = (
            block_type(width, {}, *block_type.arrays_of(rows, width)) for rows in slices
        )
        with np.errstate(all="ignore"):
            arrays = [np.concatenate(chunks) for chunks in zip(*map(compute, blocks))]
        return pa.StructArray.from_arrays(arrays, names)

    computed = F.arrow_udf(compute_batch, schema)(*vector_cols)
    return points.withColumn("_computed", computed).select(
        *points.columns, "_computed.*"
    )


def _detect_block_layout(points: DataFrame) -> tuple[type[Block], list[str]]:
    if "features" in points.columns:
        return DenseBlock, ["features"]
    return SparseBlock, ["indices", "amounts"]


@contextmanager
def _rebalance_partitions(
    rows: DataFrame, vector: str
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the DataFrame balanced across the available cores, along with its partition count.

    A DataFrame with many partitions is left unchanged. Otherwise its partitions are measured and
    it is repartitioned if skewed. The shuffle must move rows, not blocks: a retried task may
    produce different block boundaries, so shuffling blocks could drop or duplicate rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = rows.rdd.getNumPartitions()
    if partitions > 2 * cores:
        yield rows, partitions
        return
    with persisted(rows):
        sizes_df = rows.groupBy(F.spark_partition_id()).agg(F.sum(F.size(vector)))
        sizes = [n_values for _, n_values in sizes_df.collect()]
        target_partitions = min(cores, sum(sizes) // _MIN_TASK_VALUES + 1)
        if max(sizes, default=0) > 1.5 * sum(sizes) / target_partitions:
            yield rows.repartition(target_partitions), target_partitions
        elif partitions > 2 * target_partitions:
            yield rows.coalesce(target_partitions), target_partitions
        else:
            yield rows, partitions


def _serialize_blocks(
    block_type: type[Block],
    width: int,
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for points in chain.from_iterable(map(_slice_batch, batches)):
        extras = {name: points[name].to_numpy() for name in names}
        block = pickle.dumps((extras, *block_type.arrays_of(points, width)), protocol=5)
        n_rows = int(extras["copies"].sum()) if "copies" in extras else len(points)
        yield pa.record_batch({"block": [block], "n_rows": [n_rows]})


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into roughly block-sized slices. Even empty vectors add a fixed overhead."""
    values_per_row = 8 + len(batch.column(0).flatten()) // max(len(batch), 1)
    slice_size = max(1, _BLOCK_VALUES // values_per_row)
    return (
        batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
    )
