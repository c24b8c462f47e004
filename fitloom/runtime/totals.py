"""Running totals within groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.runtime.joins import lookup_join
from fitloom.runtime.workspace import stage


def with_running_totals(
    df: DataFrame, group_col: str, order_col: Column | str, count_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``<col>_so_far`` and a group total ``<col>_in_all`` per count column.

    ``order_col`` must be unique within each group. Rows are range-partitioned, and each range is
    offset by the totals of the preceding ranges. Range boundaries come from sampling, so the
    partitioned rows are staged to keep the boundaries stable.
    """
    partitioned = df.repartitionByRange(group_col, order_col)
    staged = stage(
        partitioned.withColumn("range", F.spark_partition_id()), "running-totals"
    )
    group_window = Window.partitionBy(group_col)
    range_totals = staged.groupBy(group_col, "range").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    range_offsets = range_totals.select(
        group_col,
        "range",
        *(
            (F.sum(c).over(group_window.orderBy("range")) - F.col(c)).alias(
                f"{c}_start"
            )
            for c in count_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_in_all") for c in count_cols),
    )
    range_window = Window.partitionBy(group_col, "range").orderBy(order_col)
    return lookup_join(staged, range_offsets, [group_col, "range"]).withColumns(
        {
            f"{c}_so_far": F.col(f"{c}_start") + F.sum(c).over(range_window)
            for c in count_cols
        }
    )
