"""Compile a BPE merge list to a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its bytes if and only if no merge would apply across any
two adjacent tokens (Berglund, Martens and van der Merwe, 2024). A nondeterministic automaton can
therefore guess token boundaries and check each token against the previous one. The weighted subset
construction (Mohri, 1997) determinizes it: a state is the set of active hypotheses, and a
transition emits their minimum pending token count. There are too many states to enumerate, so
transitions are compiled lazily on first use.
"""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

START_STATE = 0

_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]

# The current token's prefix read so far; a bitmask of the tokens with that prefix that are allowed
# here; and the pending count of tokens that this hypothesis has started but not yet emitted.
Hypothesis = tuple[bytes, int, int]


class MergeTables(NamedTuple):
    """Merge lookup tables. Tokens are sorted by bytes, so each prefix maps to a range of bits.

    ``origins`` holds each token's merge rank and right part. ``clashes`` is keyed by left part and
    the first byte of the right part. It lists each merge's rank, its right part, and a bitmask of
    the tokens that still begin with that part as a separate token at that rank. Appending bytes to
    a piece never changes a token that ends more than ``reach`` bytes before them.
    """

    tokens: list[bytes]
    origins: list[tuple[int, int | None]]
    clashes: dict[tuple[int, int], list[tuple[int, int, int]]]
    reach: int

    @property
    def longest(self) -> int:
        return max(map(len, self.tokens))

    @property
    def history(self) -> int:
        """Bytes of lookbehind needed to narrow the state at a position to a few candidates."""
        return 2 * self.longest + self.reach + 1


def compile_merges(merges: Sequence[tuple[bytes, bytes]]) -> MergeTables:
    merges = _filter_reachable_merges(merges)
    tokens = sorted([*_BYTE_TOKENS, *(left + right for left, right in merges)])
    token_index = {token: i for i, token in enumerate(tokens)}

    origins: list[tuple[int, int | None]] = [(-1, None)] * len(tokens)
    descendant_masks = [1] * len(tokens)
    conflicts = defaultdict(list)
    for rank, pair in reversed(list(enumerate(merges))):
        left, right, merged = (
            token_index[pair[0]],
            token_index[pair[1]],
            token_index[pair[0] + pair[1]],
        )
        origins[merged] = (rank, right)
        descendant_masks[left] |= descendant_masks[merged] << merged - left
        conflicts[left, pair[1][0]].append((rank, right, descendant_masks[right]))

    # A change propagates left only through merges of increasing rank, one left part at a time.
    reach = dict.fromkeys(tokens, 0)
    for left, right in merges:
        reach[left] = reach[left + right] = max(reach[left], reach[right] + len(left))
    return MergeTables(tokens, origins, dict(conflicts), max(reach.values()))


def _filter_reachable_merges(
    merges: Sequence[tuple[bytes, bytes]],
) -> list[tuple[bytes, bytes]]:
    """Drop merges that can never apply, such as those always preempted by an earlier merge."""
    ranks: dict[tuple[bytes, bytes], int] = {}
    # For each token, the intermediate tokens at its edges and the rank at which each was merged.
    left_edges, right_edges = (
        {byte_token: [] for byte_token in _BYTE_TOKENS} for _ in range(2)
    )
    for rank, (left, right) in enumerate(merges):
        if left not in left_edges or right not in left_edges:
            continue
        edge_pairs = product(
            [*right_edges[left], (left, rank)], [*left_edges[right], (right, rank)]
        )
        if any(
            ranks.get((a, b), rank) < min(a_rank, b_rank + 1)
            for (a, a_rank), (b, b_rank) in edge_pairs
        ):
            continue
        ranks[left, right] = rank
        left_edges[left + right] = [*left_edges[left], (left, rank)]
        right_edges[left + right] = [*right_edges[right], (right, rank)]
    token_ranks = {left + right: rank for (left, right), rank in ranks.items()}
    if any(
        token_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("a merge must come after the merges that make its parts")
    return list(ranks)


class CountingTransducer:
    """Counts the tokens in a piece: ``run`` over its bytes from ``START_STATE``, then ``finish``."""

    def __init__(self, *table_fields) -> None:
        tables = MergeTables(*table_fields)
        self._tokens, self._origins, self._clashes, _ = tables
        self._longest = tables.longest
        self.history = tables.history
        self._spans: dict[bytes, tuple[int, int]] = {}
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state numbers."""
        self._guesses: list[tuple[Hypothesis, ...]] = [()]
        self._states = {(): START_STATE}
        self._endings: list[tuple[int | None, int]] = [(None, 0)]
        self._moves: dict[int, tuple[int, int]] = {}

    @property
    def n_transitions(self) -> int:
        return len(self._moves)

    def run(self, state: int, data: bytes) -> tuple[int, int]:
        """Consume ``data`` and return the resulting state and the number of tokens emitted."""
        transitions, total = self._moves, 0
        for byte in data:
            state, emitted = transitions.get(state << 8 | byte) or self._compile(
                state, byte
            )
            total += emitted
        return state, total

    def finish(self, state: int, data: bytes) -> int:
        """Return the number of tokens emitted from ``state`` if the piece ends after ``data``."""
        state, total = self.run(state, data)
        return total + self._endings[state][1]

    def states_after(self, context: bytes) -> set[int]:
        """Return all possible states after ``context`` for a piece that began anywhere before it.

        A token that no later byte can change ends somewhere in the oldest part of the history,
        and a run starting from there reaches the true state.
        """
        states = set()
        for offset, byte in enumerate(context[-self.history :]):
            if offset <= self._longest:
                states.add(START_STATE)
            states = {self.run(state, _BYTE_TOKENS[byte])[0] for state in states}
        return states

    def name(self, state: int) -> int:
        """Return a 64-bit state hash that is stable across workers, unlike local state numbers."""
        serialized = b";".join(
            b"%a,%x,%d" % hypothesis for hypothesis in self._guesses[state]
        )
        return int.from_bytes(
            hashlib.blake2b(serialized, digest_size=8).digest(), signed=True
        )

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        byte_token = _BYTE_TOKENS[byte]
        hypotheses = []
        for prefix, mask, pending in self._guesses[state]:
            first, size = self._span(prefix + byte_token)
            next_mask = mask >> first - self._span(prefix)[0] & (1 << size) - 1
            hypotheses.append((prefix + byte_token, next_mask, pending))
        last_token, pending = self._endings[state]
        hypotheses.append(
            (byte_token, self._followers(last_token, byte_token), pending + 1)
        )

        emitted = min(pending for _, mask, pending in hypotheses if mask)
        target = tuple(
            (prefix, mask, pending - emitted)
            for prefix, mask, pending in hypotheses
            if mask
        )
        transition = self._moves[state << 8 | byte] = (self._state_of(target), emitted)
        return transition

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._states.setdefault(hypotheses, len(self._guesses))
        if state == len(self._guesses):
            # BPE is deterministic, so exactly one hypothesis ends on a complete token.
            (accepting,) = (
                (self._span(prefix)[0], pending)
                for prefix, mask, pending in hypotheses
                if mask & 1 and self._tokens[self._span(prefix)[0]] == prefix
            )
            self._guesses.append(hypotheses)
            self._endings.append(accepting)
        return state

    def _followers(self, token: int | None, first_byte: bytes) -> int:
        """Return a bitmask of tokens starting with ``first_byte`` that can follow ``token``."""
        first, size = self._span(first_byte)
        excluded_mask, rank_limit = 0, math.inf
        while token is not None:
            for rank, right, descendant_mask in self._clashes.get(
                (token, first_byte[0]), ()
            ):
                if rank < rank_limit:
                    excluded_mask |= descendant_mask << right - first
            rank_limit, token = self._origins[token]
        return (1 << size) - 1 ^ excluded_mask

    def _span(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index and count of the tokens that begin with ``prefix``."""
        if span := self._spans.get(prefix):
            return span
        first = bisect_left(self._tokens, prefix)
        if first == len(self._tokens) or not self._tokens[first].startswith(prefix):
            return first, 0
        end = bisect_right(
            self._tokens, prefix, first, key=lambda token: token[: len(prefix)]
        )
        return self._spans.setdefault(prefix, (first, end - first))
