"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

Special tokens are treated as ordinary text. Null text is treated as empty, and invalid UTF-8 is
replaced with U+FFFD. Each input row produces one output row regardless of its id, with no shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from fitloom.llm.common.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    rebatch_by_size,
)
from fitloom.llm.common.columns import text_or_empty
from fitloom.llm.tokens.pieces import character_kinds, piece_starts
from fitloom.llm.tokens.vocabulary import (
    broadcast_worker_singleton,
    read_vocabulary,
    spell,
    unspell,
)

_BATCH_BYTES = 2**20
_MAX_CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 140
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Codec:
    """Encodes and decodes Arrow columns, caching the token ids of each distinct piece."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        char_kinds: np.ndarray,
    ) -> None:
        vocab = {spell(token): token_id for token, token_id in ids.items()}
        merge_pairs = [(spell(left), spell(right)) for left, right in merges]
        self._tokenizer = Tokenizer(
            BPE(vocab, merge_pairs, cache_capacity=0, ignore_merges=True)
        )
        tokens = map(self._tokenizer.id_to_token, range(max(ids.values()) + 2))
        self._bytes_of_id = pa.array(
            [unspell(token) if token else _REPLACEMENT_CHAR_BYTES for token in tokens]
        )
        self._kinds = char_kinds
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of 32-bit token ids."""
        data, text_offsets = to_byte_buffers(texts)
        starts = piece_starts(data, text_offsets, self._kinds)
        pieces = binary_column(data, starts).dictionary_encode()
        packed, offsets = to_byte_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return list_column(
            packed.view(np.int32), offsets[np.searchsorted(starts, text_offsets)] // 4
        )

    def spans(self, texts: pa.Array, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return token start and end offsets in code points, including partial characters."""
        data, text_offsets = to_byte_buffers(texts)
        char_counts = lengths_to_offsets(data >> 6 != 0b10)
        token_offsets = lengths_to_offsets(
            pc.binary_length(self._bytes_of_id).take(ids.values).to_numpy()
        )
        row_offsets = ids.offsets.to_numpy()
        base = np.repeat(char_counts[text_offsets[:-1]], np.diff(row_offsets))
        spans = (
            char_counts[token_offsets[:-1] + 1] - 1 - base,
            char_counts[token_offsets[1:]] - base,
        )
        return tuple(
            list_column(positions.astype(np.int32), row_offsets) for positions in spans
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, reassembling characters split across tokens."""
        unknown_id = len(self._bytes_of_id) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, offsets = to_byte_buffers(self._bytes_of_id.take(valid_ids))
        return binary_column(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _packed_ids(self, distinct_pieces: pa.Array) -> pa.Array:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        uncached = [piece for piece in pieces if piece not in self._remembered]
        if uncached:
            encoding = self._tokenizer.encode(
                list(map(spell, uncached)), is_pretokenized=True
            )
            ids = np.array(encoding.ids, np.int32)
            packed = binary_column(
                ids, 4 * lengths_to_offsets(np.bincount(encoding.word_ids))
            )
            self._remembered.update(
                zip(uncached, packed.to_numpy(zero_copy_only=False))
            )
            self._remembered_bytes += (
                _BYTES_PER_ENTRY * len(uncached) + sum(map(len, uncached)) + ids.nbytes
            )
        return pa.array([self._remembered[piece] for piece in pieces], pa.binary())


def encode_texts(
    docs: DataFrame, vocab_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and their ``starts`` and ``ends`` offsets.

    Offsets are in code points, end exclusive. A character split across tokens is included in each
    token's span. ``with_decoded`` also decodes the ids to ``decoded`` bytes in the same pass.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        starts, ends = codec.spans(texts, ids)
        decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
        return {"ids": ids, "starts": starts, "ends": ends, **decoded}

    schema = "ids array<int>, starts array<int>, ends array<int>"
    return map_texts(
        docs, vocab_path, encode_batch, schema + ", decoded binary" * with_decoded
    )


def decode_ids(encoded_df: DataFrame, vocab_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, the raw ``decoded`` bytes and ``text``.

    If the ids begin or end mid-character, ``decoded`` keeps the partial bytes so that adjacent
    rows can be concatenated, while ``text`` shows U+FFFD. A null or unknown id decodes to U+FFFD,
    and a null list decodes to empty bytes.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, vocab_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = get_codec().decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))
    decoded_df = ids_df.mapInArrow(
        decode_batches, _schema_with_doc_id(ids_df, "decoded binary")
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def map_texts(
    docs: DataFrame,
    vocab_path: str,
    batch_fn: Callable[[Codec, pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn(codec, texts)`` to each batch and return its columns with ``doc_id``."""
    get_codec = _broadcast_codec(docs.sparkSession, vocab_path)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            columns = batch_fn(get_codec(), batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts_df.mapInArrow(map_batches, _schema_with_doc_id(texts_df, schema))


def _broadcast_codec(spark: SparkSession, vocab_path: str) -> Callable[[], Codec]:
    ids, merges, _ = read_vocabulary(vocab_path)
    return broadcast_worker_singleton(spark, Codec, ids, merges, character_kinds())


def _schema_with_doc_id(df: DataFrame, schema: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(schema)])
