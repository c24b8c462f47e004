"""Near-duplicate clustering using a Jaccard similarity self-join over word shingles.

1. Compute a MinHash signature per text. Texts with the same words collapse into one node.
2. Assign nodes that match on a band to the same LSH bucket. Large buckets are split into slices,
   and each pair of slices forms a tile of bounded size, so no task processes a whole large bucket.
3. Within each tile, use Bayesian pruning to drop unlikely pairs based on signatures alone.
4. Shuffle the texts of the remaining pairs once per tile and compute their exact similarity.
5. Emit edge counts and a spanning forest per tile. Pairs are never materialized as rows.

Clustering alone needs fewer comparisons than counting edges. A cheap first pass connects near
duplicates in each large bucket, and the full search then skips pairs within its largest component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    slice_by_budget,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_key,
)
from fitloom.llm.common.buckets import join_by_row_number, stage_with_row_numbers
from fitloom.llm.common.columns import (
    WORD_PATTERN,
    doc_id_sort_key,
    row_key,
    full_row_key,
    text_or_empty,
)
from fitloom.llm.common.joins import (
    salted_join,
    broadcast_or_salted_join,
    replicate_rows,
)
from fitloom.llm.dedup.components import (
    connected_components,
    local_connected_components,
)
from fitloom.llm.dedup.pruning import PairDeduplicator, SimilarityConfig
from fitloom.llm.dedup.shingles import Shingles
from fitloom.llm.dedup.tiles import (
    RIGHT,
    build_all_pairs_tiles,
    find_multi_component_buckets,
    build_minor_component_tiles,
    assign_lsh_buckets,
    find_shared_buckets,
    build_tree_tiles,
)
from fitloom.runtime.workspace import ScratchSpace, scratch_space, stage

_BATCH_BYTES = 2**19
_PAIRS_PER_BATCH = 2**15


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_size: int = 1024,
    key: Column | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Return ``class_id``, ``class_size``, ``n_links`` and ``kept`` for each document.

    Two rows share an edge if the Jaccard similarity of their shingle sets meets the threshold;
    ``n_links`` counts a row's neighbors, including exact duplicates. Each connected component is a
    cluster whose ``class_id`` is its smallest ``doc_id``, nulls last. Exactly one row with that id
    is kept, even among identical rows.

    Words are compared without normalization. A text shorter than the shingle size forms a single
    shingle. Null, empty and blank texts have no edges, so each is a singleton cluster. ``key``
    overrides the default ``row_key`` in the output.

    If ``count_links`` is false, ``n_links`` is omitted and the clusters are unchanged, but the cost
    of a large group of near duplicates is linear in its size rather than quadratic.
    """
    key = row_key("text") if key is None else key
    text = F.make_valid_utf8(text_or_empty())
    rows = docs.select(
        key, text.alias("text"), text.rlike(WORD_PATTERN).alias("has_words")
    )
    with scratch_space(docs.sparkSession, "jaccard") as scratch:
        texts = stage_with_row_numbers(rows, scratch)
        signatures = scratch.stage(
            texts.filter("has_words")
            .select("row_no", "text")
            .mapInArrow(
                partial(_compute_signatures, similarity),
                "row_no long, n_shingles long, digest binary, signature binary",
            )
        )
        nodes = scratch.stage(
            signatures.groupBy("digest", "n_shingles", "signature").agg(
                F.min("row_no").alias("node"), F.count("*").alias("copies")
            )
        )
        search = _SimilaritySearch(texts, nodes, similarity, slice_size, scratch)
        edges = search.all_links() if count_links else search.spanning_links()
        roots = connected_components(edges.select("node", "root"), scratch)
        node_stats = (
            nodes.select("digest", "node", "copies")
            .join(
                edges.groupBy("node").agg(F.sum("n_links").alias("others")),
                "node",
                "left",
            )
            .join(roots, "node", "left")
        )
        members = salted_join(
            signatures.select("row_no", "digest"), node_stats, "digest"
        )
        assignments = texts.select("row_no", "row_key").join(members, "row_no", "left")
        assignments = assignments.selectExpr(
            "row_no",
            "row_key",
            "coalesce(root, node, row_no) AS component",
            "coalesce(copies, 1) - 1 + coalesce(others, 0) AS n_links",
        )
        clusters = _assign_class_ids(scratch.stage(assignments))
        return stage(clusters if count_links else clusters.drop("n_links"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per cluster found by ``jaccard_join``, with all its columns."""
    clusters = jaccard_join(docs, similarity, key=full_row_key(), count_links=False)
    return replicate_rows(docs, clusters, F.col("kept"))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds similarity edges, summarized per tile as ``node``, ``root`` and ``n_links`` rows."""

    texts: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig
    slice_size: int
    scratch: ScratchSpace

    def all_links(self) -> DataFrame:
        """Find all edges, counting each exactly once."""
        memberships, buckets = self._seats_and_buckets()
        return self._links(build_all_pairs_tiles(self._seated_in(memberships, buckets)))

    def spanning_links(self) -> DataFrame:
        """Find edges that span each component, skipping some between already connected nodes."""
        memberships, buckets = self._seats_and_buckets()
        small_bucket_tiles = build_all_pairs_tiles(
            self._seated_in(memberships, buckets.filter("slices = 1"))
        )
        large_buckets = buckets.filter("slices > 1")
        if large_buckets.isEmpty():
            return self._links(small_bucket_tiles)

        members = self.scratch.stage(
            broadcast_or_salted_join(
                memberships, large_buckets.select("bucket"), "bucket"
            )
        )
        initial_edges = self._links(
            build_tree_tiles(self._seated_in(members, large_buckets))
        )
        roots = connected_components(initial_edges.select("node", "root"), self.scratch)
        members = members.join(roots, "node", "left")
        members = self.scratch.stage(
            members.withColumn("component", F.coalesce("root", "node"))
        )
        multi_component_buckets = self.scratch.stage(
            find_multi_component_buckets(members, self.slice_size)
        )
        minor_tiles = build_minor_component_tiles(
            self._seated_in(members, multi_component_buckets)
        )
        return initial_edges.unionByName(
            self._links(small_bucket_tiles.unionByName(minor_tiles))
        )

    def _seats_and_buckets(self) -> tuple[DataFrame, DataFrame]:
        memberships = assign_lsh_buckets(self.nodes, self.similarity)
        return memberships, self.scratch.stage(
            find_shared_buckets(memberships, self.slice_size)
        )

    def _seated_in(self, memberships: DataFrame, buckets: DataFrame) -> DataFrame:
        """Filter memberships to ``buckets``, adding the bucket columns and node signatures."""
        signatures = self.nodes.select("node", "copies", "signature")
        return broadcast_or_salted_join(memberships, buckets, "bucket").join(
            signatures, "node"
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        candidates = self.scratch.stage(
            tiles.repartition("tile")
            .sortWithinPartitions("tile", "side", "node")
            .mapInArrow(
                partial(_prune_candidates, self.similarity),
                "tile long, place long, node long, copies long, hops array<int>",
            )
        )
        return self.scratch.stage(
            _with_texts(candidates, self.texts)
            .repartition("tile")
            .sortWithinPartitions("tile", "place")
            .mapInArrow(
                partial(_verify_candidates, self.similarity),
                "node long, root long, n_links long",
            )
        )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        digests, minhashes = shingles.sketch(similarity.n_values, similarity.seed)
        yield pa.record_batch(
            {
                "row_no": batch["row_no"],
                "n_shingles": np.diff(shingles.offsets),
                "digest": digests,
                "signature": binary_column(
                    minhashes, np.arange(len(batch) + 1) * minhashes.shape[1]
                ),
            }
        )


def _prune_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows that belong to at least one candidate pair after pruning.

    ``hops`` holds the relative offsets from each row to the later rows it is paired with.
    """
    for batch in rebatch_by_key(batches, "tile", "signature", _BATCH_BYTES):
        signatures = to_byte_buffers(batch["signature"])[0].reshape(len(batch), -1)
        tile, side, band = (batch[name].to_numpy() for name in ("tile", "side", "band"))
        banded_signatures = signatures.reshape(len(batch), similarity.bands, -1)
        deduplicator = PairDeduplicator(
            banded_signatures, band, pivots=np.searchsorted(tile, tile)
        )
        candidate_chunks = [
            deduplicator.first(
                similarity.prune(signatures, deduplicator.maybe_first(pairs))
            )
            for pairs in _iter_candidate_pairs(tile, side)
        ]
        pairs = np.concatenate(candidate_chunks, axis=1)
        is_paired = np.bincount(pairs.ravel(), minlength=len(batch)) > 0
        left, right = (is_paired.cumsum() - 1)[
            pairs[:, np.argsort(pairs[0], kind="stable")]
        ]
        rows = batch.filter(is_paired)
        offsets = lengths_to_offsets(np.bincount(left, minlength=len(rows)))
        yield pa.record_batch(
            {
                "tile": rows["tile"],
                "place": np.arange(len(rows)),
                "node": rows["node"],
                "copies": rows["copies"],
                "hops": list_column((right - left).astype(np.int32), offsets),
            }
        )


def _iter_candidate_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield candidate pairs in chunks of bounded size. Rows must be sorted by tile and side."""
    rows = np.arange(len(tiles))
    ends = np.searchsorted(tiles, tiles, side="right")
    right_cumsum = lengths_to_offsets(sides == RIGHT)
    n_candidates = np.choose(
        sides, [ends - rows - 1, right_cumsum[ends] - right_cumsum[rows], 0]
    )
    for chunk in slice_by_budget(n_candidates, _PAIRS_PER_BATCH):
        counts = n_candidates[chunk]
        yield np.stack(
            [
                np.repeat(rows[chunk], counts),
                concat_ranges(ends[chunk] - counts, counts),
            ]
        )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_nodes = candidates.select(
        F.col("node").alias("row_no"), "node"
    ).distinct()
    candidate_texts = join_by_row_number(texts, candidate_nodes).filter(
        "node IS NOT NULL"
    )
    return candidates.join(candidate_texts.select("node", "text"), "node")


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", "text", _BATCH_BYTES):
        shingles, offsets = Shingles.of(
            batch["text"], similarity.shingle_words
        ).exact_sets()
        n_candidates = batch["hops"].value_lengths().to_numpy()
        left = np.repeat(np.arange(len(batch)), n_candidates)
        right = left + batch["hops"].flatten().to_numpy()
        n_shared = _intersection_sizes(
            shingles, offsets, np.split(right, n_candidates.cumsum()[:-1])
        )
        sizes = np.diff(offsets)
        is_similar = (
            n_shared / (sizes[left] + sizes[right] - n_shared) >= similarity.threshold
        )
        edges = np.stack([left[is_similar], right[is_similar]])

        nodes = batch["node"].to_numpy()
        doc_counts = batch["copies"].to_numpy()
        degrees = np.bincount(
            edges.ravel(), doc_counts[edges[::-1].ravel()], len(batch)
        )
        roots = nodes[local_connected_components(len(batch), edges)]
        columns = {"node": nodes, "root": roots, "n_links": degrees.astype(np.int64)}
        yield pa.record_batch(columns).filter(degrees > 0)


def _intersection_sizes(
    items: np.ndarray, offsets: np.ndarray, candidates_by_row: list[np.ndarray]
):
    """Return the intersection size of each set with each of its candidates in the same tile."""
    indicator = np.zeros(items.max() + 1, np.int32)
    counts = []
    for row, candidates in enumerate(candidates_by_row):
        if len(candidates):
            row_items = items[offsets[row] : offsets[row + 1]]
            bounds = offsets[candidates.min() : candidates.max() + 2]
            indicator[row_items] = 1
            n_shared = np.add.reduceat(
                indicator.take(items[bounds[0] : bounds[-1]]), bounds[:-1] - bounds[0]
            )
            indicator[row_items] = 0
            counts.append(n_shared[candidates - candidates.min()])
    return np.concatenate(counts)


def _assign_class_ids(assignments: DataFrame) -> DataFrame:
    canonical_row = F.min(F.struct(doc_id_sort_key().alias("id"), "row_no")).alias(
        "first"
    )
    clusters = assignments.groupBy("component").agg(
        canonical_row, F.count("*").alias("class_size")
    )
    return salted_join(assignments, clusters, "component").select(
        "row_key.doc_id",
        F.col("first.id.row_key.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "row_key",
    )
