"""Write a corpus as binary token shards in training order, and read them from any step.

Documents are ordered by id, terminated with an end token and concatenated into one stream, which
is split into fixed-length sequences. A keyed permutation assigns each sequence a slot. Each shard
file stores a range of slots as contiguous little-endian ids, so a trainer can read sequentially
and resume with a single seek.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from fitloom.llm.common.arrays import (
    binary_column,
    to_byte_buffers,
    concat_ranges,
    rebatch_by_size,
)
from fitloom.llm.common.buckets import join_by_row_number, stage_with_row_numbers
from fitloom.llm.common.columns import doc_id_sort_key, row_key
from fitloom.llm.common.joins import with_exclusive_prefix_sum
from fitloom.llm.tokens.bpe import Codec, map_texts
from fitloom.llm.tokens.feistel import permute
from fitloom.llm.tokens.vocabulary import read_vocabulary
from fitloom.runtime.files import exists, qualify_path
from fitloom.runtime.workspace import cleanup_shuffle_files, scratch_space

_BATCH_BYTES = 4 * 2**20
_FRAGMENT_SCHEMA = (
    "slot long, sequence_no long, position long, doc_id long, packed binary"
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot", "sequence_no", "shard", "byte_offset", "n_tokens"], pa.int64()
    )
    | {"doc_ids": pa.list_(pa.int64()), "tokens_sha256": pa.string()}
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for a shard directory, stored in ``manifest.json``."""

    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_token: int

    @property
    def n_sequences(self) -> int:
        return math.ceil(self.n_tokens / self.sequence_length)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes


def write_training_shards(
    docs: DataFrame,
    vocab_path: str,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write shards, an ``index`` table and finally a manifest to a new ``folder``.

    Returns the index, with one row per sequence: ``slot``, ``sequence_no`` in the stream,
    ``shard``, ``byte_offset``, ``n_tokens`` excluding padding, ``doc_ids`` and ``tokens_sha256``.
    The end token is the first id after the vocabulary, and also pads the last sequence. The output
    depends only on the rows and these arguments, not on the input partitioning.

    Texts are encoded once. Shards are then written in training order in up to ``waves`` passes.
    Each pass scans the tokens but shuffles only its own shards, which bounds executor disk usage.

    A null or empty text produces only an end token. Null ids sort last, rows with the same id are
    ordered by a hash of their tokens, and duplicate rows are kept. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    folder = qualify_path(spark, folder)
    end_token = max(read_vocabulary(vocab_path).ids.values()) + 1
    token_bytes = 2 if end_token < 2**16 else 4
    encoded_df = map_texts(
        docs, vocab_path, partial(_encode, end_token, token_bytes), "tokens binary"
    )
    length = (F.length("tokens") / token_bytes).cast("long").alias("length")

    with scratch_space(spark, "shards") as scratch:
        staged_df = stage_with_row_numbers(
            encoded_df.select(row_key("tokens"), length, "tokens"), scratch
        )
        n_tokens = staged_df.agg(F.sum("length")).first()[0] or 0
        layout = ShardLayout(
            key, n_tokens, sequence_length, sequences_per_shard, token_bytes, end_token
        )
        lengths_df = staged_df.select("row_no", "row_key", "length")
        docs_with_offsets = with_exclusive_prefix_sum(
            lengths_df, [doc_id_sort_key(), "row_no"], F.col("length"), "at", scratch
        )
        docs_with_offsets = join_by_row_number(
            staged_df, scratch.stage(docs_with_offsets.select("row_no", "at"))
        )
        n_shards = max(layout.n_shards, 1)
        for shards in np.array_split(np.arange(n_shards), min(waves, n_shards)):
            _write_wave(
                docs_with_offsets, layout, range(shards[0], shards[-1] + 1), folder
            )
            cleanup_shuffle_files(spark)

    fs, path = _resolve_file_system(folder)
    with fs.open_output_stream(f"{path}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.parquet(f"{folder}/index")


def read_layout(folder: str) -> ShardLayout:
    fs, path = _resolve_file_system(folder)
    with fs.open_input_stream(f"{path}/manifest.json") as manifest:
        return ShardLayout(**json.load(manifest))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    layout = read_layout(folder)
    fs, path = _resolve_file_system(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(path, shard)) as stream:
            stream.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, f"<u{layout.token_bytes}")


def _encode(
    end_token: int, token_bytes: int, codec: Codec, texts: pa.Array
) -> dict[str, pa.Array]:
    ids = codec.encode(texts)
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_token).astype(
        f"<u{token_bytes}"
    )
    return {
        "tokens": binary_column(
            tokens, (offsets + np.arange(len(offsets))) * token_bytes
        )
    }


def _write_wave(
    docs_with_offsets: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> None:
    """Write the given shards and their index rows, using one partition per shard."""
    shard = F.floor(F.col("slot") / layout.sequences_per_shard).cast("int")
    index_df = (
        docs_with_offsets.select("row_key.doc_id", "at", "tokens")
        .mapInArrow(partial(_split_into_fragments, layout, shards), _FRAGMENT_SCHEMA)
        .repartitionById(len(shards), shard - shards.start)
        .sortWithinPartitions("slot", "position")
        .mapInArrow(
            partial(_write_shards, layout, folder), from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    index_df.write.parquet(f"{folder}/index", mode="append")


def _split_into_fragments(
    layout: ShardLayout, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments that belong to ``shards``.

    Fragments are compressed here for a better ratio than shuffle compression would achieve.
    """
    compress = ZstdCompressor().compress
    seq_len = layout.sequence_length
    for batch in rebatch_by_size(batches, "tokens", _BATCH_BYTES):
        data, offsets = to_byte_buffers(batch["tokens"])
        starts = batch["at"].to_numpy()
        last_positions = starts + np.diff(offsets) // layout.token_bytes - 1
        n_fragments = last_positions // seq_len - starts // seq_len + 1
        row_indices = np.repeat(np.arange(len(batch)), n_fragments)
        sequence_nos = concat_ranges(starts // seq_len, n_fragments)
        positions = np.maximum(starts[row_indices], sequence_nos * seq_len)
        splits = (
            offsets[row_indices]
            + (positions - starts[row_indices]) * layout.token_bytes
        )
        splits = np.append(splits, len(data))
        slots = permute(sequence_nos, layout.n_sequences, layout.key)
        shard_ids = slots // layout.sequences_per_shard
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        compressed = [compress(data[splits[i] : splits[i + 1]]) for i in selected]
        yield pa.record_batch(
            {
                "slot": slots[selected],
                "sequence_no": sequence_nos[selected],
                "position": positions[selected],
                "doc_id": batch["doc_id"].take(row_indices[selected]),
                "packed": pa.array(compressed, pa.binary()),
            }
        )


def _write_shards(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temporary file, rename it once complete and yield its index rows.

    Retries are idempotent because every attempt writes the same bytes.
    """
    fs, path = _resolve_file_system(folder)
    decompress = ZstdDecompressor().decompress
    padding = (
        layout.end_token.to_bytes(layout.token_bytes, "little") * layout.sequence_length
    )
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(
        fragments, lambda f: f["slot"] // layout.sequences_per_shard
    ):
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
            for (slot, sequence_no), group in groupby(
                shard_fragments, itemgetter("slot", "sequence_no")
            ):
                parts = list(group)
                tokens = b"".join(decompress(part["packed"]) for part in parts)
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence_no": sequence_no,
                        "shard": shard,
                        "byte_offset": stream.tell(),
                        "n_tokens": len(tokens) // layout.token_bytes,
                        "doc_ids": [part["doc_id"] for part in parts],
                        "tokens_sha256": hashlib.sha256(tokens).hexdigest(),
                    }
                )
                stream.write(tokens + padding[len(tokens) :])
        fs.move(temp_path, _shard_path(path, shard))
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI or a local path to a PyArrow file system and path."""
    if ":/" not in folder:
        return FileSystem.from_uri(Path(folder).absolute())
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
