"""Suffix sorting by difference cover modulo 3, or DC3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of positive integer ``symbols``, sorted to at least ``depth``.

    The sample consists of the suffixes at positions 1 and 2 modulo 3. These are ranked by their
    first three symbols, recursing on the sequence of ranks if there are ties. The remaining
    suffixes are then sorted and merged in, which works because any two suffixes both reach sample
    positions after a common shift of at most two symbols.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.pad(symbols.astype(np.int64), (0, 3))
    # The first half must end in a triple containing padding, so include the empty suffix if needed.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order, triple_ranks = _sort_and_rank(triples)
    if depth > 3 and triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks, -(-depth // 3))
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    shift1_keys = _sort_keys(text[:n], rank[1 : n + 1])
    shift2_keys = _sort_keys(text[:n], text[1 : n + 1], rank[2 : n + 2])
    non_sample = 3 * np.argsort(shift1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        shift1_keys[sample[is_mod1]], shift1_keys[non_sample]
    )
    insert_positions += np.searchsorted(
        shift2_keys[sample[~is_mod1]], shift2_keys[non_sample]
    )
    return np.insert(sample, insert_positions, non_sample)


def has_same_prefix(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the ``length`` bytes at each pair of ``left`` and ``right`` offsets match."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"u{width}", data, strides=(1,)).copy()
    result = np.zeros(len(left), bool)
    active_pairs = np.arange(len(left))
    # Compare from the end, since adjacent sorted suffixes tend to share a long common prefix.
    for offset in [*range(length - width, 0, -width), 0]:
        is_match = words[offset:].take(left) == words[offset:].take(right)
        active_pairs = active_pairs[is_match]
        left = left[is_match]
        right = right[is_match]
    result[active_pairs] = True
    return result


def _sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer sort key per row, preserving lexicographic order."""
    keys = columns[0]
    for column in columns[1:]:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            _, keys = _sort_and_rank(keys)
        keys = keys * base + column
    return keys


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's 1-based dense rank."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.ones(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return order, ranks
