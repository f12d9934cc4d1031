"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

Each sequence starts with the longest available piece, and the remaining gap is looked up among the
sums of one, two or three available lengths. An exact fit is repeated as often as the counts allow.
A piece with no exact fit is reserved along with its closest complement, so later gaps cannot use
those pieces, and this residual is packed with best-fit decreasing. Each step nearly exhausts one
length, so running time and plan size depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """Piece counts by length (``pieces``) and the number of ``sequences`` packed that way."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of each positive length. The last index is the capacity."""
    capacity = len(counts) - 1
    index = SubsetSumIndex(counts)
    exact_fits, residual = [], np.zeros_like(counts)
    while pieces := _fill_sequence(index, capacity):
        repeats = int(
            min(index.counts[length] // count for length, count in pieces.items())
        )
        for length, count in pieces.items():
            index.take(length, count * repeats)
        if _tokens(pieces) == capacity:
            exact_fits.append(PackingPattern(pieces, repeats))
        else:
            residual[list(pieces)] += [count * repeats for count in pieces.values()]
    return exact_fits + best_fit_decreasing(residual)


class SubsetSumIndex:
    """Tracks available pieces and the number of ways to form each sum from up to three lengths.

    Entries are indexed directly by sum. ``ways[n]`` holds the coefficients of the n-th power of the
    polynomial with one term per length, and is updated in linear time using the binomial theorem.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, len(counts)), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            self._add_term(length, 1)

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self._add_term(length, -1)

    def closest(self, gap: int) -> list[int]:
        """Return the fewest available lengths that come closest to ``gap`` without exceeding it."""
        for total in np.flatnonzero(self.ways[1:, : gap + 1].any(axis=0))[::-1]:
            for num_pieces in range(1, MAX_COMPLEMENT_PIECES + 1):
                if lengths := self._combination(int(total), num_pieces):
                    return lengths
        return []

    def _combination(self, total: int, num_pieces: int) -> list[int]:
        """Return ``num_pieces`` available lengths that sum to ``total``, or an empty list.

        Frequent lengths are tried first, to leave the most options for later gaps.
        """
        if not self.ways[num_pieces, total]:
            return []
        if num_pieces == 1:
            return [total] if self.counts[total] else []
        counts = self.counts[: total + 1]
        available = np.minimum(counts, counts[::-1]) if num_pieces == 2 else counts
        lengths = np.flatnonzero(
            (available > 0) & (self.ways[num_pieces - 1, total::-1] > 0)
        )
        for length in lengths[
            np.lexsort((abs(lengths * num_pieces - total), -available[lengths]))
        ]:
            self.counts[length] -= 1
            complement = self._combination(total - int(length), num_pieces - 1)
            self.counts[length] += 1
            if complement:
                return [int(length), *complement]
        return []

    def _add_term(self, length: int, sign: int) -> None:
        for power in range(MAX_COMPLEMENT_PIECES, 0, -1):
            for exponent in range(1, power + 1):
                sums = self.ways[power, exponent * length :]
                sums += (
                    math.comb(power, exponent)
                    * sign**exponent
                    * self.ways[power - exponent, : len(sums)]
                )


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling sequences with identical contents in bulk."""
    get_gap = itemgetter(0)
    bins = [(len(counts) - 1, PackingPattern(Counter(), int(counts.sum())))]
    for length in reversed(np.flatnonzero(counts).tolist()):
        remaining = int(counts[length])
        while remaining:
            gap, (pieces, num_sequences) = bins.pop(
                bisect_left(bins, length, key=get_gap)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(remaining // per_sequence, num_sequences)
            remaining -= num_filled * per_sequence
            extended_pattern = PackingPattern(
                pieces + Counter({length: per_sequence}), num_filled
            )
            insort(bins, (gap - per_sequence * length, extended_pattern), key=get_gap)
            if num_filled < num_sequences:
                insort(
                    bins,
                    (gap, PackingPattern(pieces, num_sequences - num_filled)),
                    key=get_gap,
                )
    return [pattern for _, pattern in bins if pattern.pieces]


def _fill_sequence(index: SubsetSumIndex, capacity: int) -> Counter[int]:
    """Select the longest available piece and its complement for one sequence.

    If there is no exact complement, greedily add the longest pieces that fit to narrow the gap.
    """
    prefix, best, gap = Counter(), Counter(), capacity
    while _tokens(best) < capacity and (length := index.longest(gap)):
        copies = int(
            min(index.counts[length], max(gap // length - MAX_COMPLEMENT_PIECES, 1))
        )
        prefix[length] += copies
        index.counts[length] -= copies
        gap -= copies * length
        best = max(best, prefix + Counter(index.closest(gap)), key=_tokens)
    for length, copies in prefix.items():
        index.counts[length] += copies
    return best


def _tokens(pieces: Counter[int]) -> int:
    return sum(length * count for length, count in pieces.items())
