"""Word shingles of a batch of texts, as MinHash signatures or as exact sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fitloom.llm.common.arrays import lengths_to_offsets, concat_ranges, run_starts
from fitloom.runtime.blocks import splitmix64_hash


class Shingles(NamedTuple):
    """Dictionary-encoded word shingles for a batch of texts.

    ``spellings`` is the vocabulary and ``words`` holds the word ids. ``firsts`` holds each
    shingle's start index in ``words``, and ``offsets`` marks the text boundaries in ``firsts``.
    A text with fewer than ``width`` words is padded with word id 0 to form one shingle.
    """

    width: int
    spellings: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        n_words = tokens.value_lengths().to_numpy()
        padded_lengths = np.maximum(n_words, width)
        pad_positions = np.repeat(n_words.cumsum(), padded_lengths - n_words)
        word_ids = np.insert(
            encoded.indices.to_numpy().astype(np.int64) + 1, pad_positions, 0
        )
        n_shingles = padded_lengths - width + 1
        starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], n_shingles)
        return cls(
            width,
            encoded.dictionary.cast(pa.binary()),
            word_ids,
            starts,
            lengths_to_offsets(n_shingles),
        )

    def sketch(self, n_values: int, seed: int) -> tuple[list[bytes], np.ndarray]:
        """Return a 128-bit digest of each text's words and its MinHash values, one byte each."""
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        word_hashes = np.array([0, *map(xxh3_64_intdigest, vocabulary)], np.uint64)[
            self.words
        ]
        n_windows = len(word_hashes) - self.width + 1
        hashes = np.full(n_windows, seed, np.uint64)
        for step in range(self.width):
            hashes = splitmix64_hash(hashes + word_hashes[step : step + n_windows])
        hashes = hashes[self.firsts]
        digests = list(map(xxh3_128_digest, np.split(hashes, self.offsets[1:-1])))

        # Multiplying by an odd number permutes the odd numbers modulo 2**32.
        odd_hashes = hashes.astype(np.uint32) | 1
        factors = (
            splitmix64_hash(np.arange(1, n_values + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(odd_hashes)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(odd_hashes, factor, out=permuted), self.offsets[:-1]
            )
            for factor in factors
        ]
        return digests, splitmix64_hash(
            np.stack(minhashes, axis=1).astype(np.uint64)
        ).astype(np.uint8)

    def exact_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids and their offsets. The ids are collision-free."""
        shingle_ids = self.words[self.firsts]
        for step in range(1, self.width):
            prefix_keys = pa.array(shingle_ids << 32 | self.words[self.firsts + step])
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        text_ids = np.arange(len(self.offsets))
        packed_keys = np.sort(
            np.repeat(text_ids[:-1], np.diff(self.offsets)) << 32 | shingle_ids
        )
        packed_keys = packed_keys[run_starts(packed_keys)]
        return packed_keys & 0xFFFFFFFF, np.searchsorted(packed_keys, text_ids << 32)
