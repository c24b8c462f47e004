"""Exact BPE token counts for texts of any length, without materializing the tokens.

Texts are split into chunks at fixed byte offsets, even mid-word or mid-character. Each chunk is
converted to a state map, which gives the transducer's exit state and emitted token count for each
possible entry state. Map composition is associative, so a parallel prefix scan in Spark gives the
running count at the end of every chunk.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common.arrays import (
    binary_column,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from fitloom.llm.common.columns import let, prefix_scan, row_key, text_or_empty
from fitloom.llm.tokens.pieces import CONTEXT_BYTES, character_kinds, piece_starts
from fitloom.llm.tokens.transducer import (
    START_STATE,
    CountingTransducer,
    compile_merges,
)
from fitloom.llm.tokens.vocabulary import broadcast_worker_singleton, read_vocabulary
from fitloom.runtime.workspace import stage

_BATCH_BYTES = 2 * 2**20
_MAX_TRANSITIONS = 400_000

# Chunks of texts above this size are repartitioned across the cluster; the rest skip that shuffle.
_REPARTITION_BYTES = 2**20

_TRANSITION_TYPE = pa.struct(
    {"entry": pa.int64(), "exit": pa.int64(), "emitted": pa.int64()}
)
_STATE_MAP_SCHEMA = (
    "row_key struct<doc_id: long, hash: long>, n_bytes long, place long, "
    "map array<struct<entry: long, exit: long, emitted: long>>"
)


def count_tokens(docs: DataFrame, vocab_path: str, **chunk_options: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    Counts match the tokenizers library. A special token in the text counts as one token, and none
    are added. Null text is treated as empty. Null ids and duplicate rows are preserved.
    """
    running_counts = running_token_counts(docs, vocab_path, **chunk_options)
    return running_counts.filter("end_byte = n_bytes").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def running_token_counts(
    docs: DataFrame, vocab_path: str, chunk_bytes: int = 4096, fan_in: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``end_byte`` and the cumulative ``n_tokens`` for each chunk.

    A task composes at most ``fan_in`` state maps of one text at a time.
    """
    _, merges, special_tokens = read_vocabulary(vocab_path)
    tables = compile_merges(merges)
    margin = CONTEXT_BYTES + max(map(len, special_tokens), default=0)
    get_mapper = broadcast_worker_singleton(
        docs.sparkSession,
        _ChunkMapper,
        tuple(tables),
        character_kinds(),
        special_tokens,
        margin,
    )

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "window", _BATCH_BYTES):
            batch_maps = pa.array(
                get_mapper().state_maps(batch), pa.list_(_TRANSITION_TYPE)
            )
            yield batch.select(["row_key", "n_bytes", "place"]).append_column(
                "map", batch_maps
            )

    chunks = _split_into_chunks(docs, chunk_bytes, tables.history + margin, margin)
    state_maps = chunks.mapInArrow(map_chunks, _STATE_MAP_SCHEMA)
    state_maps = stage(state_maps.groupBy(*state_maps.columns).count(), "state-maps")

    levels = math.ceil(math.log(2**31 / chunk_bytes, fan_in))
    text_key = F.struct("row_key", "n_bytes", "count").alias("text")
    prefixes = _scan(state_maps.select(text_key, "place", "map"), fan_in, levels)
    return prefixes.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "text.count"))
    ).select(
        "text.row_key.doc_id",
        "text.n_bytes",
        F.least((F.col("place") + 1) * chunk_bytes, "text.n_bytes").alias("end_byte"),
        F.col("map")[0]["emitted"].alias("n_tokens"),
    )


def _split_into_chunks(
    docs: DataFrame, chunk_bytes: int, lookbehind: int, lookahead: int
) -> DataFrame:
    """Split texts into chunks, each spanning ``start`` to ``end`` within a context ``window``."""
    data = F.make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(row_key("text"), data.alias("data"))
    texts = texts.withColumn("n_bytes", F.length("data").cast("long"))
    chunk_indices = F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("n_bytes") / chunk_bytes) - 1, F.lit(0))
    )
    start = F.col("place") * chunk_bytes
    window_start = F.greatest(start - lookbehind, F.lit(0))
    end = F.least(start + chunk_bytes, "n_bytes")
    chunks = texts.withColumn("place", F.explode(chunk_indices)).select(
        "row_key",
        "n_bytes",
        "place",
        F.substring("data", window_start + 1, end + lookahead - window_start).alias(
            "window"
        ),
        (start - window_start).alias("start"),
        (end - window_start).alias("end"),
    )
    is_large = F.col("n_bytes") > _REPARTITION_BYTES
    return chunks.filter(~is_large).unionByName(
        chunks.filter(is_large).repartition("row_key", "place")
    )


def _scan(state_maps: DataFrame, fan_in: int, levels: int) -> DataFrame:
    """Run a prefix scan over each text's state maps, first within blocks and then across them."""
    sorted_maps = F.sort_array(F.collect_list(F.struct("place", "map")))["map"]
    blocks = state_maps.groupBy("text", F.floor(F.col("place") / fan_in).alias("block"))
    blocks = blocks.agg(sorted_maps.alias("maps"))
    blocks = blocks.withColumn("maps", prefix_scan(F.col("maps"), _compose_state_maps))
    prefixes = blocks.select("text", "block", F.posexplode("maps").alias("at", "map"))
    if levels > 1:
        block_totals = prefixes.filter(F.col("at") == fan_in - 1).select(
            "text", "block", "map"
        )
        carries = _scan(block_totals.toDF("text", "place", "map"), fan_in, levels - 1)
        carries = carries.selectExpr("text", "place + 1 AS block", "map AS carry")
        composed_map = F.coalesce(
            _compose_state_maps(F.col("carry"), F.col("map")), "map"
        )
        prefixes = prefixes.join(carries, ["text", "block"], "left").withColumn(
            "map", composed_map
        )
    return prefixes.select(
        "text", (F.col("block") * fan_in + F.col("at")).alias("place"), "map"
    )


def _compose_state_maps(first: Column, second: Column) -> Column:
    """Compose two state maps in order. Transitions with no match in ``second`` get a null exit."""

    def compose_transition(transition: Column) -> Column:
        return let(
            F.get(
                F.filter(
                    second, lambda candidate: candidate["entry"] == transition["exit"]
                ),
                0,
            ),
            lambda next_transition: F.struct(
                transition["entry"].alias("entry"),
                next_transition["exit"].alias("exit"),
                (transition["emitted"] + next_transition["emitted"]).alias("emitted"),
            ),
        )

    return F.transform(first, compose_transition)


class _ChunkMapper:
    """Builds state maps. Piece starts within ``margin`` bytes of a truncated edge are unreliable."""

    def __init__(
        self,
        tables: tuple,
        char_kinds: np.ndarray,
        special_tokens: list[bytes],
        margin: int,
    ):
        self._machine = CountingTransducer(*tables)
        self._kinds, self._margin = char_kinds, margin
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def state_maps(self, chunks: pa.RecordBatch) -> list[list[tuple[int, int, int]]]:
        data, boundaries = to_byte_buffers(chunks["window"])
        start = chunks["start"].to_numpy()
        end = chunks["end"].to_numpy()
        positions = boundaries[:-1] + np.array(
            [np.full_like(start, self._margin), start, end]
        )
        # Only a window at the start of its text can have less than the full lookbehind.
        at_text_start = start < self._machine.history + self._margin
        positions[0, at_text_start] = boundaries[:-1][at_text_start]
        data, boundaries, (safe_start, start, end) = self._shrink_specials(
            data, boundaries, positions
        )

        splits = piece_starts(data, boundaries, self._kinds)
        token_offsets = lengths_to_offsets(
            self._count_pieces(binary_column(data, splits))
        )
        start_piece, end_piece = np.searchsorted(splits, [start, end], side="right") - 1
        first_full_piece = np.searchsorted(splits, start)
        n_inner_tokens = token_offsets[end_piece] - token_offsets[first_full_piece]
        chunk_info = (
            safe_start,
            splits[start_piece],
            start,
            splits[first_full_piece],
            splits[end_piece],
            end,
            n_inner_tokens,
        )
        raw = data.tobytes()
        return [
            self._state_map(raw, *chunk) for chunk in np.transpose(chunk_info).tolist()
        ]

    def _state_map(self, raw: bytes, *chunk_info: int) -> list[tuple[int, int, int]]:
        """Build a state map. Only the piece spanning ``start`` depends on the entry state."""
        safe_start, piece_start, start, first_split, last_split, end, n_inner_tokens = (
            chunk_info
        )
        transducer = self._fresh_machine()
        if piece_start >= safe_start:
            entry_states = {transducer.run(START_STATE, raw[piece_start:start])[0]}
        else:
            entry_states = transducer.states_after(raw[safe_start:start])
        transitions = []
        for entry_state in entry_states:
            if first_split > end:
                exit_state, emitted = transducer.run(entry_state, raw[start:end])
            else:
                exit_state, emitted = transducer.run(START_STATE, raw[last_split:end])
                emitted += (
                    transducer.finish(entry_state, raw[start:first_split])
                    + n_inner_tokens
                )
            transitions.append(
                (transducer.name(entry_state), transducer.name(exit_state), emitted)
            )
        return sorted(transitions)

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = []
        for batch in np.array_split(distinct_pieces, len(distinct_pieces) // 1000 + 1):
            finish = self._fresh_machine().finish
            counts += [finish(START_STATE, piece) for piece in batch]
        return np.array(counts, np.int64)[dict_encoded.indices.to_numpy()]

    def _fresh_machine(self) -> CountingTransducer:
        if self._machine.n_transitions > _MAX_TRANSITIONS:
            self._machine.forget()
        return self._machine

    def _shrink_specials(
        self, data: np.ndarray, boundaries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collapse each special token to a separate one-byte text and adjust ``positions``."""
        bounds = boundaries.tolist()
        spans = [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in self._special.finditer(data, start, end)
        ]
        if not spans:
            return data, boundaries, positions
        starts, ends = np.transpose(spans)
        dropped = concat_ranges(starts + 1, ends - starts - 1)
        boundaries = np.concatenate([boundaries, starts, ends])
        shifted = (
            offsets - np.searchsorted(dropped, offsets)
            for offsets in (boundaries, positions)
        )
        return np.delete(data, dropped), *shifted
