"""Byte-pair encoding by dynamic programming over prefixes, vectorized across pieces of text.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is one
(Berglund and van der Merwe, 2023). Each prefix therefore has exactly one possible last token: the
token ending at that position that is compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd

from emberfit.llm.vocabulary import Vocabulary

NONE = -1
ROOT = 0

# Pieces advance in lockstep. Below this many active pieces, a Python loop is faster than NumPy.
MIN_VECTORIZED_BATCH_SIZE = 64
MAX_CACHED_STEPS = 200_000


class MergeTable:
    """Index of BPE merges for checking whether two tokens can be adjacent in an encoding."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = vocabulary.merges.T
        self._size = len(vocabulary.tokens)
        self._merges = len(merged)
        self._pairs = pd.Index(left * self._size + right)
        self._rank, self._left, self._right = np.full((3, self._size), NONE)
        self._rank[merged] = np.arange(len(merged))
        self._left[merged], self._right[merged] = left, right
        has_valid_order = (
            np.maximum(self._rank[left], self._rank[right]) < self._rank[merged]
        )
        if len(np.unique(merged)) < len(merged) or not has_valid_order.all():
            raise ValueError(
                "every token must come from one merge, after those of its parts"
            )

    def reachable(self, byte_token_ids: list[int]) -> np.ndarray:
        """Return the token IDs BPE can produce, excluding those preempted by an earlier merge."""
        merged = np.argsort(self._rank)[self._size - self._merges :]
        left = self._left[merged]
        right = self._right[merged]
        is_mergeable = self.compatible(left, right, self._rank[merged])
        is_reachable = np.zeros(self._size, bool)
        is_reachable[byte_token_ids] = True
        while True:
            reached_ids = merged[
                is_mergeable & is_reachable[left] & is_reachable[right]
            ]
            if is_reachable[reached_ids].all():
                return np.flatnonzero(is_reachable)
            is_reachable[reached_ids] = True

    def compatible(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs with no higher-priority merge across their boundary.

        Merges on both sides of the boundary are undone in reverse rank order. At each step, the
        two boundary tokens must not have a merge that ranks before the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        limit = np.full(len(left), self._merges) if limit is None else limit
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank != NONE) & (boundary_rank < limit)
            is_compatible[pending[has_conflict]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            # On a rank tie, BPE applies the left merge first.
            undo_left = left_rank > right_rank
            limit = np.maximum(left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~has_conflict & (right != NONE))
            pending = pending[active]
            left = left[active]
            right = right[active]
            limit = limit[active]
        return is_compatible

    def is_compatible(self, left: int, right: int) -> bool:
        """Check a single token pair. Scalar version of ``compatible``."""
        limit = self._merges
        while right != NONE:
            pair_key = left * self._size + right
            if pair_key in self._pairs and self._pairs.get_loc(pair_key) < limit:
                return False
            if self._rank[left] > self._rank[right]:
                limit, left = self._rank[left], self._right[left]
            else:
                limit = self._rank[right] + 1
                right = self._left[right]
        return True


class SuffixAutomaton:
    """Automaton that matches all tokens ending at each input byte (Aho and Corasick, 1975).

    ``longest[state]`` is the longest match, and ``shorter[token]`` links to the next longest.
    """

    def __init__(self, token_to_id: dict[bytes, int], size: int):
        prefixes = {
            token[:end] for token in token_to_id for end in range(len(token) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = [NONE]
        failure_links = [ROOT]
        longest = [NONE]
        self.shorter = np.full(size, NONE)
        for prefix in list(states)[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            edges.append(states[prefix[:-1]] * 256 + prefix[-1])
            failure_links.append(states[suffix])
            longest.append(token_to_id.get(prefix, longest[states[suffix]]))
            if prefix in token_to_id:
                self.shorter[token_to_id[prefix]] = longest[states[suffix]]
        # A state's ID is the index of its only incoming edge.
        self._edges = pd.Index(edges)
        self._fallback = np.array(failure_links)
        self.longest = np.array(longest)

    def advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states * 256 + data)
        if len(unmatched := np.flatnonzero(next_states == NONE)):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], data[unmatched]
            )
        return next_states

    def advance_one(self, state: int, byte: int) -> tuple[int, list[int]]:
        """Return the next state for a single piece and its matching tokens, longest first."""
        while state * 256 + byte not in self._edges:
            state = self._fallback[state]
        state = self._edges.get_loc(state * 256 + byte)
        tokens = [int(self.longest[state])]
        while (token := int(self.shorter[tokens[-1]])) != NONE:
            tokens.append(token)
        return state, tokens


class PrefixEncoder:
    """Exact byte-pair encoder that runs in time linear in the length of a piece."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        byte_to_id = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError("the vocabulary must have a token for every byte")
        self._lengths = vocabulary.lengths
        self._merges = MergeTable(vocabulary)
        reachable_ids = self._merges.reachable(list(byte_to_id.values())).tolist()
        token_to_id = {tokens[token_id]: token_id for token_id in reachable_ids}
        self._automaton = SuffixAutomaton(token_to_id, len(tokens))

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token ID of the prefix ending at each byte. Pieces must be non-empty."""
        last_ids = np.full(len(data), NONE)
        positions, ends = offsets[:-1], offsets[1:]
        states, step = np.full(len(positions), ROOT), 0
        while len(positions) >= MIN_VECTORIZED_BATCH_SIZE:
            states = self._automaton.advance(states, data[positions])
            step = step + 1
            pending = positions
            tokens = self._automaton.longest[states]
            while len(pending):
                last_ids[pending] = tokens
                has_predecessor = self._lengths[tokens] < step
                pending = pending[has_predecessor]
                tokens = tokens[has_predecessor]
                invalid = ~self._merges.compatible(
                    last_ids[pending - self._lengths[tokens]], tokens
                )
                pending = pending[invalid]
                tokens = self._automaton.shorter[tokens[invalid]]
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
        for start, end, state in zip(positions - step, ends, states):
            resolved = last_ids[start : start + step].tolist()
            last_ids[start:end] = self._continued(
                resolved, state, data[start + step : end].tobytes()
            )
        return last_ids

    def follow_back_pointers(
        self, last_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the token IDs of all pieces by backtracking from each piece's last token."""
        is_token_end = np.zeros(len(last_ids), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return last_ids[is_token_end]

    def _continued(
        self, last_ids: list[int], state: int, remaining_bytes: bytes
    ) -> list[int]:
        """Finish one piece in a scalar loop, caching steps because long pieces are repetitive."""
        advance = lru_cache(MAX_CACHED_STEPS)(self._automaton.advance_one)
        is_compatible = lru_cache(MAX_CACHED_STEPS)(self._merges.is_compatible)
        for byte in remaining_bytes:
            state, tokens = advance(state, byte)
            for token in tokens:
                length = self._lengths.item(token)
                if length > len(last_ids) or is_compatible(last_ids[-length], token):
                    break
            last_ids.append(token)
        return last_ids
