"""Joins and running totals that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.common.columns import full_row_key
from fitloom.runtime.workspace import ScratchSpace

MAX_BROADCAST_BYTES = 16 * 2**20
_COPIES_AT_ONCE = 2**12


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salted with a row hash to spread hot keys across all partitions.

    Lookup rows are replicated only for the salts their key uses, so rare keys add no overhead.
    ``df`` is evaluated twice and should be cheap to compute.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(df)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise a salted join.

    ``lookup_df`` is scanned to measure its size, so it should already be materialised.
    """
    n_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)


def with_exclusive_prefix_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    name: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, avoiding a single-partition sort.

    Rows are range-partitioned, and only the totals, one per shuffle partition, go through a
    global window.
    """
    ranged_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = scratch.stage(ranged_df)
    totals_df = ranged_df.groupBy("_range").agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(Window.orderBy("_range")) - F.col("total")
    offsets_df = totals_df.select("_range", offset.alias("_base"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(name, F.col("_base") + F.sum(value).over(window) - value)
        .drop("_range", "_base")
    )


def replicate_rows(docs: DataFrame, report: DataFrame, copies: Column) -> DataFrame:
    """Replicate each row of ``docs``, with all columns, by its ``copies`` count in ``report``.

    ``report`` must have one row per input row, keyed by ``full_row_key``. A shuffled hash join
    shuffles the text once and avoids sorting it. Duplicate rows are deduplicated before that
    shuffle and their counts summed. Very large counts are split into batches and spread across all
    partitions before the explode.
    """
    copy_counts_df = report.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.sum(copies.cast("long")).alias("copies")
    )
    flags_df = copy_counts_df.agg(
        F.max("n_rows") > 1, F.max("copies") > _COPIES_AT_ONCE
    )
    has_duplicates, needs_batching = flags_df.first()

    positional_cols = [f"c{i}" for i in range(len(docs.columns))]
    keyed_df = docs.select("*", full_row_key()).toDF(*positional_cols, "row_key")
    if has_duplicates:
        keyed_df = keyed_df.dropDuplicates(["row_key"])
    selected_df = keyed_df.join(
        copy_counts_df.filter("copies > 0").hint("shuffle_hash"), "row_key"
    )
    if needs_batching:
        selected_df = _split_copies_into_batches(selected_df)
    replicated_df = selected_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated_df.select(*positional_cols).toDF(*docs.columns)


def _split_copies_into_batches(df: DataFrame) -> DataFrame:
    copies = F.col("copies")
    batch_size = F.lit(_COPIES_AT_ONCE)
    return (
        df.withColumn("first", F.explode(F.sequence(F.lit(0), copies - 1, batch_size)))
        .repartition(shuffle_partitions(df), "row_key", "first")
        .withColumn("copies", F.least(copies - F.col("first"), batch_size))
    )
