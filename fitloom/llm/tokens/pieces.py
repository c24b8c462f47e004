"""Vectorized pre-tokenization: split batches of texts into pieces that BPE merges never cross.

The pieces are the matches of ``SPLIT_PATTERN``. Each boundary depends only on a few neighbouring
characters, so array comparisons can find them all, and a chunk of a long text can be split
independently of the rest.
"""

from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of context needed on each side to determine a piece boundary.
CONTEXT_BYTES = 16

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point, using the tokenizers library to match its Unicode version."""
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    characters = Replace(Regex(r"[^\p{L}\p{N}\s]+"), "").normalize_str(characters)
    char_kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, exclude_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _BLANK: r"\S+",
    }.items():
        members = Replace(Regex(exclude_pattern), "").normalize_str(characters)
        char_kinds[list(map(ord, members))] = kind
    return char_kinds


def piece_starts(
    data: np.ndarray, text_offsets: np.ndarray, char_kinds: np.ndarray
) -> np.ndarray:
    """Return all piece offsets in UTF-8 ``data``, whose texts are delimited by ``text_offsets``."""
    padded = np.pad(data, (0, 4))
    byte_kinds = _classify_bytes(padded, char_kinds)
    is_text_boundary = np.zeros(len(padded), bool)
    is_text_boundary[text_offsets] = True

    # A piece starts where the character class changes, but a space attaches to the next piece.
    kind_changes = byte_kinds[1:] != byte_kinds[:-1]
    is_start = is_text_boundary.copy()
    is_start[1:] |= kind_changes & (padded[:-1] != ord(" "))

    # Split off the last character of a whitespace run, unless the run ends the text.
    last_whitespace = np.flatnonzero(
        kind_changes & (byte_kinds[:-1] == _BLANK) & ~is_text_boundary[1:]
    )
    multibyte = np.flatnonzero(padded[last_whitespace] >= 0x80)
    last_whitespace[multibyte] -= 1 + (padded[last_whitespace[multibyte] - 1] < 0xC0)
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[
                (padded[matches + i] == byte) & ~is_text_boundary[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return np.flatnonzero(is_start[: len(data) + 1])


def _classify_bytes(padded: np.ndarray, char_kinds: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    byte_kinds = np.frombuffer(
        bytearray(padded).translate(char_kinds[:0x80].tobytes() + bytes(0x80)), "u1"
    )
    lead_offsets = np.flatnonzero(padded >= 0xC0)
    lead_bytes = padded[lead_offsets].astype(np.int32)
    width = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> width)
    is_complete = np.ones(len(lead_offsets), bool)
    for i in (1, 2, 3):
        continuation = padded[lead_offsets + i]
        code_points = np.where(
            i < width, code_points << 6 | continuation & 0x3F, code_points
        )
        is_complete &= (i >= width) | (continuation >> 6 == 0b10)
    for i in range(4):
        in_char = is_complete & (i < width)
        byte_kinds[lead_offsets[in_char] + i] = char_kinds.take(
            code_points[in_char], mode="clip"
        )
    return byte_kinds
