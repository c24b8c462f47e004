"""Convert feature matrices to DataFrames of points with a sequential ``id`` column."""

from itertools import count, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime.frames import create_local_frame


def dense_points(spark: SparkSession, x, y=None) -> DataFrame:
    rows = zip(count(), _labels(y), np.asarray(x, float))
    return create_local_frame(
        spark, rows, "id bigint, label double, features array<double>"
    )


def sparse_points(spark: SparkSession, x, y=None) -> DataFrame:
    rows = [
        (point_id, label, np.flatnonzero(row).tolist(), row[row != 0])
        for point_id, label, row in zip(count(), _labels(y), np.asarray(x, float))
    ]
    schema = "id bigint, label double, indices array<int>, amounts array<double>"
    return create_local_frame(spark, rows, schema)


def _labels(y):
    return repeat(0.0) if y is None else map(float, y)
