"""Remove passages that occur earlier in the corpus, using a partitioned suffix array.

A window is the ``min_bytes``-byte substring at some offset of a text, i.e. a prefix of a suffix.
A suffix only needs to be sorted with those that could start with the same window, so suffixes
are partitioned by their window's anchor (see ``anchors``):

1. Skip segments with a unique anchor. They contain no duplicates, so their bytes are not shuffled.
2. Deduplicate identical segments before the shuffle, keeping the earliest.
3. Split skewed anchors, which have too many segments, using progressively longer context.
4. Sort each partition with the difference cover algorithm and compare adjacent suffixes. In each
   run of equal windows, the earliest is the original.
5. Remove all other windows of the segments from their texts as duplicates.

Hashes are used only for partitioning. Removal is decided by comparing bytes.

Segments overlap, so those of a duplicated text total about four times its size. Steps 2 to 4
therefore process the anchors in several passes, freeing disk space between passes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.common.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    run_starts,
    rebatch_by_size,
    rebatch_by_key,
)
from fitloom.llm.common.buckets import join_by_row_number, stage_with_row_numbers
from fitloom.llm.common.columns import doc_id_sort_key, row_key, text_or_empty
from fitloom.llm.common.joins import broadcast_or_salted_join, with_exclusive_prefix_sum
from fitloom.llm.dedup.anchors import (
    ALONE,
    ECHO,
    NUM_SEGMENT_BUCKETS,
    SEGMENT_SCHEMA,
    anchor_bytes,
    find_segments,
)
from fitloom.llm.dedup.suffix_array import has_same_prefix, suffix_array
from fitloom.runtime.workspace import (
    ScratchSpace,
    make_unique_path,
    cleanup_shuffle_files,
    scratch_space,
    stage,
)

_SORT_BYTES = 2**16
_CUT_BYTES = 4 * 2**20
# Cap the segment bytes per pass at this fraction of the total text size, unless the pass would be
# too small to justify the overhead of its Spark jobs.
_PASS_SHARE = 0.5
_MIN_PASS_BYTES = 64 * 2**20
_RUNS = "row_no long, start int, n_windows int"
_SPAN = ["start", "end"]
_RESULT = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "remaining binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, group_bytes: int = 2**19
) -> DataFrame:
    """Return ``n_bytes``, ``n_removed``, removed ``spans`` and ``remaining`` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier, either in
    a document with a smaller id or in the same document. Windows never cross documents, may
    overlap, and are evaluated on the original input. Spans are maximal, end-exclusive byte ranges
    and may split a multibyte character. At most ``group_bytes`` of segments share a sort key.

    Null texts are treated as empty. Null ids sort last, and rows with the same id are ordered by
    text hash. Among identical rows, one is the original and the others have every byte covered by
    a window removed.
    """
    data = text_or_empty().cast("binary")
    rows = docs.select(
        row_key("text"), data.alias("data"), F.length(data).alias("length")
    )
    texts = stage_with_row_numbers(
        rows, ScratchSpace(make_unique_path(docs.sparkSession, "passage-texts"))
    )
    with scratch_space(docs.sparkSession, "passages") as scratch:
        shared_segments = scratch.stage(_find_shared_segments(texts, min_bytes))
        original_runs = _find_original_runs(
            shared_segments.filter(F.col("role") != ECHO),
            texts,
            min_bytes,
            group_bytes,
            scratch,
        )
        signed_runs = shared_segments.selectExpr("row_no", "start", "n_windows").union(
            original_runs.selectExpr("row_no", "start + n_windows", "-n_windows")
        )
        runs = F.collect_list(F.struct("start", "n_windows")).alias("runs")
        runs_by_text = stage(signed_runs.groupBy("row_no").agg(runs), "passage-runs")
    texts_with_runs = join_by_row_number(texts, runs_by_text).select(
        "row_key.doc_id", "data", "runs"
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_repeated_spans, min_bytes), _RESULT
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    segments = texts.select("row_no", "data").mapInArrow(
        partial(find_segments, window), SEGMENT_SCHEMA
    )
    is_shared = (F.col("role") != ALONE) | (
        F.count("*").over(Window.partitionBy("key")) > 1
    )
    shared_segments = segments.withColumn("shared", is_shared).filter("shared")
    return shared_segments.withColumn(
        "lot", F.pmod("key", F.lit(NUM_SEGMENT_BUCKETS))
    ).drop("key", "shared")


def _find_original_runs(
    shared_segments: DataFrame,
    texts: DataFrame,
    window: int,
    group_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find runs of first-occurrence windows, processing a subset of segment buckets per pass."""
    spark = texts.sparkSession
    lengths = texts.select("row_no", "row_key", "length")
    text_offsets = with_exclusive_prefix_sum(
        lengths, [doc_id_sort_key(), "row_no"], F.col("length"), "base", scratch
    )
    n_passes = _pass_count(shared_segments, texts, window)
    pass_results = []
    for pass_index in range(n_passes):
        cleanup_shuffle_files(spark)
        pass_segments = shared_segments.filter(F.col("lot") % n_passes == pass_index)
        segments = _with_segment_content(pass_segments, texts, text_offsets, window)
        with scratch_space(spark, "passage-groups") as pass_scratch:
            runs = (
                _split_oversized_groups(segments, window, group_bytes, pass_scratch)
                .repartition("key")
                .sortWithinPartitions("key")
                .mapInArrow(partial(_find_first_occurrences, window), _RUNS)
            )
            pass_results.append(scratch.stage(runs))
    return reduce(DataFrame.union, pass_results)


def _pass_count(shared_segments: DataFrame, texts: DataFrame, window: int) -> int:
    text_bytes = texts.agg(F.sum("length")).first()[0] or 0
    segment_bytes = (
        shared_segments.agg(F.sum(F.col("n_windows") + (window - 1))).first()[0] or 0
    )
    bytes_per_pass = max(_PASS_SHARE * text_bytes, _MIN_PASS_BYTES)
    return min(int(segment_bytes // bytes_per_pass) + 1, NUM_SEGMENT_BUCKETS)


def _with_segment_content(
    segments: DataFrame, texts: DataFrame, text_offsets: DataFrame, window: int
) -> DataFrame:
    """Add each segment's ``content`` and its byte ``position`` in the concatenated corpus."""
    segment_list = F.collect_list(F.struct("start", "n_windows", "anchor")).alias(
        "segments"
    )
    segments_by_text = (
        segments.groupBy("row_no")
        .agg(segment_list)
        .join(text_offsets.select("row_no", "base"), "row_no")
    )
    exploded = join_by_row_number(texts, segments_by_text).select(
        "row_no", "data", "base", F.inline("segments")
    )
    return exploded.selectExpr(
        "row_no",
        "start",
        "base + start AS position",
        "anchor",
        f"substring(data, start + 1, n_windows + {window - 1}) AS content",
    )


def _split_oversized_groups(
    segments: DataFrame, window: int, group_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate segments and split them into groups of at most ``group_bytes`` per ``key``.

    Equal windows always get the same key.
    """
    earliest_aggs = [
        F.min_by(name, "position").alias(name)
        for name in ("row_no", "start", "position")
    ]
    completed = []
    bin_width = window - anchor_bytes(window) + 1
    while True:
        binned = _split_by_anchor_offset(segments, window, bin_width)
        deduplicated = scratch.stage(
            binned.groupBy("key", "anchor", "content").agg(*earliest_aggs)
        )
        group_sizes = deduplicated.groupBy("key").agg(
            F.sum(F.length("content")).alias("crowd")
        )
        oversized_groups = scratch.stage(
            group_sizes.filter(F.col("crowd") > group_bytes)
        )
        cleanup_shuffle_files(segments.sparkSession)
        if bin_width == 1 or oversized_groups.isEmpty():
            return reduce(DataFrame.unionByName, completed, deduplicated).drop("anchor")
        flagged = broadcast_or_salted_join(
            deduplicated, oversized_groups, "key", "left"
        )
        completed.append(flagged.filter("crowd IS NULL").drop("crowd"))
        segments = flagged.filter("crowd IS NOT NULL")
        bin_width = math.ceil(bin_width / 9)


def _split_by_anchor_offset(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments by the anchor's offset within each window, in bins of ``width`` offsets.

    Each bin is keyed by the bytes shared by all its windows: just the anchor if the bin covers
    every offset, or the whole window if it covers only one.
    """
    anchor, bin_id = F.col("anchor"), F.col("lane")
    last_offset = anchor - (F.length("content") - window)
    bin_min = bin_id * width
    bin_max = F.least(bin_min + width - 1, F.lit(window - anchor_bytes(window)))
    max_offset = F.least(anchor, bin_max)
    min_offset = F.greatest(last_offset, bin_min)
    shared_bytes = F.substring(
        "content", anchor - bin_min + 1, window - (bin_max - bin_min)
    )
    bin_ids = F.sequence(
        (last_offset / width).cast("int"), (anchor / width).cast("int")
    )
    return segments.withColumn("lane", F.explode(bin_ids)).select(
        F.xxhash64(bin_id, shared_bytes).alias("key"),
        "row_no",
        (F.col("start") + anchor - max_offset).alias("start"),
        (F.col("position") + anchor - max_offset).alias("position"),
        max_offset.alias("anchor"),
        F.substring(
            "content", anchor - max_offset + 1, max_offset - min_offset + window
        ).alias("content"),
    )


def _find_first_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows in each segment that have no earlier occurrence."""
    for segments in rebatch_by_key(batches, "key", "content", _SORT_BYTES):
        data, offsets = to_byte_buffers(segments["content"])
        segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets))
        suffixes = suffix_array(data.astype(np.int64) + 1, window)
        suffixes = suffixes[suffixes + window <= offsets[1:][segment_ids[suffixes]]]

        is_run_start = np.append(
            True, ~has_same_prefix(data, suffixes[:-1], suffixes[1:], window)
        )
        positions = (segments["position"].to_numpy() - offsets[:-1])[
            segment_ids[suffixes]
        ] + suffixes
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
        is_original = np.zeros(len(data) + 1, bool)
        is_original[suffixes] = positions == min_positions[is_run_start.cumsum() - 1]

        bounds = run_starts(np.append(segment_ids, -1) * 2 + is_original)
        starts = bounds[is_original[bounds]]
        counts = np.diff(bounds)[is_original[bounds[:-1]]]
        rows = segment_ids[starts]
        starts_in_text = segments["start"].to_numpy()[rows] + starts - offsets[rows]
        yield pa.record_batch(
            {
                "row_no": segments["row_no"].take(rows),
                "start": starts_in_text.astype(np.int32),
                "n_windows": counts.astype(np.int32),
            }
        )


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove duplicate windows: those in ``runs`` that no negative-length run cancels out."""
    for texts in rebatch_by_size(batches, "data", _CUT_BYTES):
        data, offsets = to_byte_buffers(texts["data"])
        # Pad each text by one position so that spans from adjacent texts are never merged.
        padded_offsets = offsets + np.arange(len(offsets))
        runs = texts["runs"].flatten()
        n_runs = texts["runs"].value_lengths().fill_null(0).to_numpy()
        lower = np.repeat(padded_offsets[:-1], n_runs) + runs.field("start").to_numpy()
        lower, upper = np.sort(lower), np.sort(
            lower + runs.field("n_windows").to_numpy()
        )
        starts = lower[lower < upper]
        ends = upper[lower < upper] + window - 1
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.append(starts[:1], starts[gaps + 1])
        ends = np.append(ends[gaps], ends[-1:])

        rows = np.searchsorted(padded_offsets, starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]], _SPAN
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        split_points = np.column_stack([starts - rows, ends - rows]).ravel()
        chunk_lengths = np.diff(split_points, prepend=0, append=len(data))
        remaining = data[
            np.repeat(np.arange(len(chunk_lengths)) % 2 == 0, chunk_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": list_column(spans, span_offsets),
                "remaining": binary_column(remaining, offsets - cumulative_removed),
            }
        )
