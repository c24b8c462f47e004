"""Load byte-level BPE vocabularies and broadcast them to the Python workers."""

import base64
import json
import os
from collections.abc import Callable
from functools import cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Vocabulary(NamedTuple):
    """Token ids, merges in priority order, and special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: list[bytes]


def _byte_characters() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points above 255."""
    extra_code_points = count(256)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(extra_code_points)
        )
        for byte in range(256)
    )


_CHARACTER_OF_BYTE = _byte_characters()
_BYTE_OF_CHARACTER = {
    ord(character): byte for byte, character in enumerate(_CHARACTER_OF_BYTE)
}


def spell(data: bytes) -> str:
    """Encode bytes in the tokenizers library's byte-level alphabet, one character per byte."""
    return data.decode("latin-1").translate(_CHARACTER_OF_BYTE)


def unspell(token: str) -> bytes:
    return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.json`` file in the tokenizers format, or a file of base64 tokens and ranks."""
    content = Path(path).read_bytes()
    return (
        _from_json(json.loads(content))
        if path.endswith(".json")
        else _from_ranks(content)
    )


def broadcast_worker_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be small: vocabulary-sized, not corpus-sized.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_instance() -> T:
        worker_state = broadcast.value
        if "built" not in worker_state:
            worker_state["built"] = factory(*worker_state["data"])
        return worker_state["built"]

    return get_instance


def _from_json(config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = (
        model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"),
        config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
    )
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE with the standard split pattern is supported"
        )
    return Vocabulary(
        {unspell(token): token_id for token, token_id in model["vocab"].items()},
        [
            tuple(map(unspell, pair.split(" ") if isinstance(pair, str) else pair))
            for pair in model["merges"]
        ],
        [token["content"].encode() for token in added_tokens],
    )


def _from_ranks(content: bytes) -> Vocabulary:
    """Parse a rank file, recovering merges by running BPE on each token until two parts remain."""
    entries = map(bytes.split, content.splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
    }
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            merged_pairs = map(bytes.__add__, parts, parts[1:])
            candidates = [
                (ranks[pair], i) for i, pair in enumerate(merged_pairs) if pair in ranks
            ]
            if not candidates:
                break
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append(tuple(parts))
    return Vocabulary(ranks, merges, [])
