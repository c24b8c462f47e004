"""Group fixed-length sliding windows of text into segments, for matching duplicate windows.

A window's anchor is its minimizer (Roberts et al., 2004): the short substring with the lowest hash,
leftmost on ties. It depends only on the window's bytes, so identical windows have the same anchor.
A segment is a run of consecutive windows sharing an anchor, about a third of a window long.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fitloom.llm.common.arrays import to_byte_buffers, run_starts
from fitloom.llm.dedup.suffix_array import has_same_prefix
from fitloom.runtime.blocks import splitmix64_hash

SEGMENT_SCHEMA = (
    "key long, role byte, row_no long, start int, n_windows int, anchor int"
)

# A segment's role within its batch: its anchor is unique (ALONE) or shared (ACCOMPANIED), or it
# only continues a periodic run, so all its windows duplicate immediately preceding ones (ECHO).
ALONE, ACCOMPANIED, ECHO = range(3)

# A segment's bucket is its key modulo this number. Identical windows always share a bucket.
NUM_SEGMENT_BUCKETS = 128

_STEP_BYTES = 2**16


def anchor_bytes(window: int) -> int:
    return max(1, window // 3)


def find_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each row's ``data``; ``anchor`` is an offset from the segment ``start``.

    Within a batch, only the first segment with a given anchor uses the anchor hash as its ``key``.
    The rest get salted keys in the same bucket, so that frequent anchors do not cause skew.
    """
    for batch in batches:
        data, offsets = to_byte_buffers(batch["data"])
        chunk_starts = range(0, len(data) - window + 1, _STEP_BYTES)
        if not chunk_starts:
            continue
        segments = [
            _extract_segments(data, offsets, start, window) for start in chunk_starts
        ]
        keys, is_periodic, starts, n_windows, anchors = map(
            np.concatenate, zip(*segments)
        )
        _, first_indices, group_ids, counts = np.unique(keys, True, True, True)
        is_duplicate_key = first_indices[group_ids] != np.arange(len(keys))
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        row_nos = batch["row_no"].to_numpy()[row_indices]
        salts = splitmix64_hash((row_nos + starts)[is_duplicate_key].astype(np.uint64))
        keys[is_duplicate_key] = (
            salts * NUM_SEGMENT_BUCKETS + keys[is_duplicate_key] % NUM_SEGMENT_BUCKETS
        )
        roles = np.select(
            [is_periodic, counts[group_ids] > 1], [ECHO, ACCOMPANIED], ALONE
        )
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "role": roles.astype(np.int8),
                "row_no": row_nos,
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": anchors.astype(np.int32),
            }
        )


def _extract_segments(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, periodic flag, start, window count and anchor of each segment in a chunk."""
    chunk = data[chunk_start : chunk_start + _STEP_BYTES + window - 1]
    hashes = _rolling_hashes(chunk, anchor_bytes(window))
    position_bits = (_STEP_BYTES + window).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(1, window - anchor_bytes(window) + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    anchor_positions = (minimizers & 2**position_bits - 1).view(np.int64)
    offsets = (
        offsets[
            slice(
                *np.searchsorted(offsets, [chunk_start + 1, chunk_start + len(chunk)])
            )
        ]
        - chunk_start
    )
    for boundary in offsets:
        anchor_positions[max(0, boundary - window + 1) : boundary] = -1

    starts = run_starts(anchor_positions)
    counts = np.diff(starts, append=len(anchor_positions))
    is_within_row = anchor_positions[starts] >= 0
    starts = starts[is_within_row]
    counts = counts[is_within_row]
    keys = hashes[anchor_positions[starts]]

    candidates = np.flatnonzero((keys[1:] == keys[:-1]) & (counts[1:] == counts[:-1]))
    prev_starts = starts[candidates]
    next_starts = starts[candidates + 1]
    last_window = counts[candidates] - 1
    is_periodic = np.zeros(len(starts), bool)
    is_periodic[candidates + 1] = (
        (
            offsets.searchsorted(prev_starts, "right")
            == offsets.searchsorted(next_starts, "right")
        )
        & has_same_prefix(chunk, prev_starts, next_starts, window)
        & has_same_prefix(
            chunk, prev_starts + last_window, next_starts + last_window, window
        )
    )
    run_heads = np.flatnonzero(~(is_periodic & np.roll(is_periodic, 1)))
    starts = starts[run_heads]
    counts = np.add.reduceat(counts, run_heads)
    return (
        keys[run_heads],
        is_periodic[run_heads],
        starts + chunk_start,
        counts,
        anchor_positions[starts] - starts,
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at every offset."""
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"u{word_size}", data, strides=(1,))
    hashes = splitmix64_hash(words + np.uint64(1))
    for shift in _doubling_shifts(word_size, length):
        hashes = (
            hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15 + 2 * shift) + hashes[shift:]
        )
    return hashes


def _doubling_shifts(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each entry covers ``target_span``."""
    while span < target_span:
        shift = min(span, target_span - span)
        yield shift
        span += shift
