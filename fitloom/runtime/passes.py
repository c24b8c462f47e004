"""Matrix-based aggregations: NumPy computes per-batch summaries and Spark merges them."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Approximate maximum number of summaries merged by a task or the final collect. This keeps even
# the largest allowed model within Spark's default result size limit of 1 GiB.
FAN_IN = 30

# A summary is a model-sized partial aggregate of numbers, NumPy arrays, plain tuples and lists.
Summary = Any
MergeFn = Callable[[Summary, Summary], Summary]

_SUMMARY_SCHEMA = StructType([StructField("summary", BinaryType())])


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[Summary]],
    merge: MergeFn,
    partitions: int | None = None,
) -> Summary | None:
    """Aggregate a DataFrame into one summary in a single pass, or return None if it is empty.

    Each task merges the summaries of its own batches. With more than ``FAN_IN`` tasks, additional
    stages perform a tree aggregation, so memory usage does not grow with the size of the table.
    """
    partitions = partitions or df.rdd.getNumPartitions()
    summaries = df.mapInArrow(
        _make_partition_aggregator(summarize, merge), _SUMMARY_SCHEMA
    )
    while partitions > FAN_IN:
        partitions = math.ceil(partitions / FAN_IN)
        summaries = summaries.repartition(partitions).mapInArrow(
            _make_partition_aggregator(unpickled, merge), _SUMMARY_SCHEMA
        )
    return _merge_all((pickle.loads(row.summary) for row in summaries.collect()), merge)


def aggregate_rdd[T](
    rdd: RDD[T], summarize: Callable[[T], Summary], merge: MergeFn
) -> Summary | None:
    """Aggregate an RDD into one summary, like ``aggregate_batches``."""

    def merge_non_null(*partials: Summary | None) -> Summary | None:
        return _merge_all(
            (summary for summary in partials if summary is not None), merge
        )

    summaries = rdd.mapPartitions(
        lambda partition: [_merge_all(map(summarize, partition), merge)]
    )
    depth = math.ceil(math.log(max(rdd.getNumPartitions(), 2), FAN_IN))
    return summaries.treeAggregate(None, merge_non_null, merge_non_null, depth)


def unpickled(batch: pa.RecordBatch) -> Iterator[Any]:
    """Deserialize the first column's values, pickled by an upstream task of the same job."""
    return (pickle.loads(value.as_buffer()) for value in batch.column(0))


def _merge_all(summaries: Iterator[Summary], merge: MergeFn) -> Summary | None:
    with np.errstate(all="ignore"):
        return reduce(merge, summaries, next(summaries, None))


def _make_partition_aggregator(
    summarize: Callable[[pa.RecordBatch], Iterable[Summary]], merge: MergeFn
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            summary
            for batch in batches
            if batch.num_rows
            for summary in summarize(batch)
        )
        merged = _merge_all(partials, merge)
        if merged is not None:
            yield pa.record_batch({"summary": [pickle.dumps(merged)]})

    return aggregate_partition
