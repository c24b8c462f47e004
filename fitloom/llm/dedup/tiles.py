"""Split MinHash LSH buckets into tiles so that no task has to process a whole large bucket.

Each node has one bucket row per band. A bucket is split into slices of bounded size, and a tile
compares one slice with itself or with one other slice. The tiling strategies differ in which
pairs of slices they compare.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.dedup.pruning import SimilarityConfig

# A single-slice tile pairs each row with all later rows; a two-slice tile pairs LEFT with RIGHT.
ONLY, LEFT, RIGHT = range(3)

# Slice size is measured in slots. A text uses one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 256

# Large enough for a near duplicate to find a match and for empty slices to be very unlikely.
_NODES_PER_TREE_SLICE = 32


def assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and ``band`` with its LSH ``bucket``."""
    band = F.col("band")
    band_width = similarity.band_values
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        band, F.substring("signature", band * band_width + 1, band_width)
    )
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    return banded.select(
        "node", n_slots.alias("places"), "band", bucket.alias("bucket")
    )


def find_shared_buckets(bucket_rows: DataFrame, slice_size: int) -> DataFrame:
    """Return buckets with multiple nodes and how many ``slices`` of ``slice_size`` they need."""
    buckets = _occupancy(bucket_rows, "bucket").filter("n_nodes > 1")
    n_slices = _slice_count(F.col("places"), F.col("n_nodes"), slice_size)
    return buckets.select("bucket", "n_nodes", n_slices.alias("slices"))


def find_multi_component_buckets(bucket_rows: DataFrame, slice_size: int) -> DataFrame:
    """Return buckets that contain more than one ``component``.

    ``main`` is the largest component and ``main_slices`` is its slice count. ``slices`` is the
    slice count for all other components combined.
    """
    component_sizes = _occupancy(bucket_rows, "bucket", "component")
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("places", "n_nodes", "component")).alias("main"),
        F.sum("places").alias("places"),
        F.sum("n_nodes").alias("n_nodes"),
    )
    main_slots = F.col("main.places")
    main_nodes = F.col("main.n_nodes")
    return buckets.filter(F.col("n_nodes") > main_nodes).select(
        "bucket",
        F.col("main.component").alias("main"),
        _slice_count(main_slots, main_nodes, slice_size).alias("main_slices"),
        _slice_count(
            F.col("places") - main_slots, F.col("n_nodes") - main_nodes, slice_size
        ).alias("slices"),
    )


def build_all_pairs_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Build a tile for every pair of slices, covering each node pair in a bucket exactly once."""
    n_slices = F.col("slices")
    return _build_tiles(
        bucket_rows, _slice_id(n_slices), F.sequence(F.lit(0), n_slices - 1)
    )


def build_tree_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Pair small slices with their binary tree neighbours to bound the comparisons per node."""
    n_slices = F.greatest("slices", F.floor(F.col("n_nodes") / _NODES_PER_TREE_SLICE))
    slice_id = _slice_id(n_slices)
    neighbours = F.array(
        F.floor((slice_id - 1) / 2), 2 * slice_id + 1, 2 * slice_id + 2
    )
    return _build_tiles(
        bucket_rows,
        slice_id,
        F.filter(neighbours, lambda i: i.between(0, n_slices - 1)),
    )


def build_minor_component_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Build tiles covering each node pair in a bucket once, except within its main component."""
    minor_slices = F.col("slices")
    main_slices = F.col("main_slices")
    in_main = F.col("component") == F.col("main")
    slice_id = F.when(in_main, minor_slices + _slice_id(main_slices)).otherwise(
        _slice_id(minor_slices)
    )
    n_paired_slices = F.when(in_main, minor_slices).otherwise(
        minor_slices + main_slices
    )
    return _build_tiles(
        bucket_rows, slice_id, F.sequence(F.lit(0), n_paired_slices - 1)
    )


def _occupancy(bucket_rows: DataFrame, *keys: str) -> DataFrame:
    return bucket_rows.groupBy(*keys).agg(
        F.sum("places").alias("places"), F.count("*").alias("n_nodes")
    )


def _slice_count(n_slots: Column, n_nodes: Column, slice_size: int) -> Column:
    return F.least(F.ceil(n_slots / slice_size), n_nodes)


def _slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slices)


def _build_tiles(
    bucket_rows: DataFrame, slice_id: Column, paired_ids: Column
) -> DataFrame:
    paired_id = F.col("other")
    side = (
        F.when(slice_id == paired_id, ONLY)
        .when(slice_id < paired_id, LEFT)
        .otherwise(RIGHT)
    )
    tile = F.xxhash64(
        "bucket", F.least(slice_id, paired_id), F.greatest(slice_id, paired_id)
    )
    return bucket_rows.withColumn("other", F.explode(paired_ids)).select(
        tile.alias("tile"), side.alias("side"), "band", "node", "copies", "signature"
    )
