"""Reference tokenizers (tiktoken and Hugging Face) and fuzz inputs for the tokenization tests."""

import base64
import random
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from fitloom.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from fitloom.llm.tokens.pieces import SPLIT_PATTERN
from fitloom.llm.tokens.vocabulary import vocabulary_path

RANKS_PATH = vocabulary_path(ENCODING_VOCABULARY)
MERGES_PATH = vocabulary_path(COUNTING_VOCABULARY)

_TEXT_FRAGMENTS = [
    *"     \n\n\t\r\x0b\x1c\x85\xa0 　​\x00",
    *"'''stmdlrveS019½٣.,!-=_éß漢字🙂́𝔘",
    *[
        "'re",
        "'ll",
        "'ve",
        "the",
        "tion",
        "aaaa",
        "--------",
        "<|endoftext|>",
        "<|end",
        "ÃÂ" * 20,
    ],
]


@cache
def rank_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(MERGES_PATH)


def generate_fuzz_texts(n_texts: int, most_bits: int = 40) -> list[str]:
    """Generate random texts of whitespace, contractions, multibyte characters and special tokens."""
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, most_bits)))
        for _ in range(n_texts)
    ]
