"""Batched suffix arrays over word sequences, and range successor queries on them."""

from __future__ import annotations

import numpy as np

from emberfit.llm.batches import lengths_to_offsets
from emberfit.llm.words import RaggedArray

NO_SUCCESSOR = 1 << 40


class SuffixArray:
    """Per-row suffix arrays, built by prefix doubling and concatenated in ``order``.

    Every row must end in a sentinel that is unique within it. ``names[level][i]`` is the rank of
    suffix ``i``: the index in ``order`` of the row's first suffix with the same prefix of length
    ``2 ** level``. Levels are added until all ranks are unique. Only tied suffixes are re-sorted
    (Larsson and Sadakane, 2007), so text without repeats needs few sorting passes.
    """

    def __init__(self, rows: RaggedArray):
        size = len(rows.values)
        self.order = np.arange(size, dtype=np.int32)
        self.names = []
        tied = np.arange(size, dtype=np.int32)
        ranks = np.empty(size, np.int32)
        keys = np.repeat(np.arange(len(rows.sizes)) << 32, rows.sizes) + rows.values
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied][sort_order]
            keys = keys[sort_order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            self.order[tied], ranks = suffixes, ranks.copy()
            ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            tied, suffixes = tied[is_tied], suffixes[is_tied]
            next_ranks = ranks[suffixes + (1 << len(self.names))]
            keys = (ranks[suffixes].astype(np.int64) << 32) + next_ranks
            self.names.append(ranks)

    def agreement(
        self, first: np.ndarray, second: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions.

        With ``backwards``, return the length of the longest common suffix ending just before them.
        """
        length = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            shift = -length - (1 << level) if backwards else length
            first_pos = first + shift
            second_pos = second + shift
            is_equal = ranks.take(first_pos, mode="clip") == ranks.take(
                second_pos, mode="clip"
            )
            length += (is_equal & (np.minimum(first_pos, second_pos) >= 0)) << level
        return length


class WaveletTree:
    """Wavelet tree for range successor queries over non-negative integers.

    Values are partitioned by bit, most significant first. The nodes of a level share one bit
    vector, all left children first (Claude et al., 2015). Each level uses two bits per value: one
    for the bit vector and one for the cumulative popcount stored before every 64-bit word.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_one = (values & (1 << bit)) != 0
            packed = np.packbits(is_one, bitorder="little")
            words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
                "<u8"
            )
            ones_before = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (bit, words, ones_before, len(values) - ones_before[-1])
            )
            values = np.concatenate([values[~is_one], values[is_one]])

    def successor(self, spans: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Return the smallest value greater than ``bound`` in ``values[spans[0]:spans[1]]``.

        The result is ``NO_SUCCESSOR`` if there is none. One traversal counts the span's values up
        to the bound, and a second selects the next value.
        """
        rank = self._count_up_to(spans, np.minimum(bound, (1 << len(self._levels)) - 1))
        return np.where(
            rank < spans[1] - spans[0], self._select(spans, rank), NO_SUCCESSOR
        )

    def _count_up_to(self, spans: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(bound), np.int64)
        for bit, *level in self._levels:
            left, right = _child_spans(spans, *level)
            goes_right = (bound >> bit) & 1
            count += goes_right * (left[1] - left[0])
            spans = np.where(goes_right, right, left)
        return count + spans[1] - spans[0]

    def _select(self, spans: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, *level in self._levels:
            left, right = _child_spans(spans, *level)
            goes_right = rank >= left[1] - left[0]
            rank = rank - goes_right * (left[1] - left[0])
            value += goes_right << bit
            spans = np.where(goes_right, right, left)
        return value


def _child_spans(
    spans: np.ndarray, words: np.ndarray, ones_before: np.ndarray, num_zeros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each span to its left (zero bit) and right (one bit) child spans on the next level."""
    low_bits_mask = (np.uint64(1) << (spans & 63).astype(np.uint64)) - np.uint64(1)
    ones = ones_before[spans >> 6] + np.bitwise_count(words[spans >> 6] & low_bits_mask)
    return spans - ones, num_zeros + ones
