"""Skew-aware joins of per-group aggregates back onto their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
_NUM_SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``lookup``, which has one row per join key, avoiding skew from hot keys.

    A lookup within the row and byte limits is broadcast. A larger one is replicated across salt
    buckets. Each row's salt is a hash of its content, so task retries are deterministic.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES:
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(head, lookup.schema)), join_keys
        )
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")
