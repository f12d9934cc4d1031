"""Find periodic runs in word sequences by internal pattern matching (Kociumaka et al., 2015).

All but one period of a run matches the text one period later. That repeating part contains a full
dyadic block (``2 ** level`` words, aligned to a multiple of its size) at a level where the period
is at most a few blocks long. Each block is therefore searched for in a window to its right. Its
occurrences form a suffix array interval, in which a wavelet tree finds the next occurrence.

Occurrences at most half a block apart form an arithmetic progression, which is skipped in one step.
If a run has a longer period, two of its periods cannot fit inside the block's own progression, so
the run maps one end of that progression to the same end of a later one. Each window thus yields
only a few candidate periods regardless of its number of occurrences, and each candidate is extended
by exact comparison.

The exception is a run of barely more than two periods, one on each side of the boundary between two
adjacent progressions. If such runs are requested, every occurrence in the later one is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from emberfit.llm.batches import concat_ranges
from emberfit.llm.suffixes import SuffixArray, WaveletTree
from emberfit.llm.words import RaggedArray


@dataclass(frozen=True)
class RunSettings:
    """A run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run has at least two periods")

    @property
    def first_level(self) -> int:
        """The highest level at which every run's repeating part must contain a full block."""
        min_repeated_words = max(self.min_words - self.min_words // self.min_repeats, 1)
        return (min_repeated_words + 1).bit_length() - 2

    def window(self, block_size: int) -> int:
        """Return the longest period whose run may lack a repeating block of twice this size."""
        return (4 * block_size - 2) // (self.min_repeats - 1)


class Runs(NamedTuple):
    """Runs sorted by ``row``, then ``start`` within the row, then ``period``."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def search_runs(words: RaggedArray, settings: RunSettings) -> Runs:
    """Find all runs in rows of non-negative word IDs, in O(n log n) time excluding sorting."""
    offsets = words.offsets + np.arange(len(words.offsets))
    terminated_rows = RaggedArray(
        np.insert(words.values + 1, words.offsets[1:], 0), offsets
    )
    matcher = _BlockMatcher(terminated_rows, settings.first_level)
    run_chunks = [np.empty((3, 0), np.int64)]
    for level in range(settings.first_level, matcher.levels):
        for blocks, periods in matcher.candidates(level, settings):
            start, end = matcher.stretch(blocks, periods)
            is_run = end - start >= np.maximum(
                settings.min_words, settings.min_repeats * periods
            )
            run_chunks.append(
                _deduplicate_runs(np.stack([start, end, periods])[:, is_run])
            )
    start, end, period = _deduplicate_runs(np.hstack(run_chunks))
    sort_order = np.lexsort((period, start))
    row = np.searchsorted(offsets, start, side="right") - 1
    return Runs(
        *np.stack([row, start - offsets[row], end - start, period])[:, sort_order]
    )


class _BlockMatcher:
    """Finds repeats of dyadic blocks in sentinel-terminated rows, using global positions."""

    def __init__(self, rows: RaggedArray, first_level: int):
        suffixes = self._suffixes = SuffixArray(rows)
        self.levels = len(suffixes.names) - 1
        if first_level < self.levels:
            # Skip suffixes whose first block is unique, as they never fall in a searched interval.
            ranks = suffixes.names[first_level][suffixes.order]
            self._sorted = suffixes.order[np.bincount(ranks)[ranks] > 1].astype(
                np.int64
            )
            self._in_row = concat_ranges(np.zeros_like(rows.sizes), rows.sizes)[
                self._sorted
            ]
            self._tree = WaveletTree(self._in_row)

    def candidates(
        self, level: int, settings: RunSettings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield block positions, each paired with a candidate period within its search window."""
        block_size = 1 << level
        ranks = self._suffixes.names[level][self._sorted]
        aligned = np.flatnonzero(self._in_row % block_size == 0)
        window = settings.window(block_size)
        intervals = np.stack(
            [ranks.searchsorted(ranks[aligned], side) for side in ("left", "right")]
        )
        blocks = last_pos = self._sorted[aligned]
        row_starts = blocks - self._in_row[aligned]
        while len(blocks):
            next_pos = row_starts + self._tree.successor(
                intervals, last_pos - row_starts
            )
            in_window = next_pos - blocks <= window
            blocks = blocks[in_window]
            row_starts = row_starts[in_window]
            intervals = intervals[:, in_window]
            last_pos, steps = next_pos[in_window], (next_pos - last_pos)[in_window]
            dense = 2 * steps <= block_size
            yield blocks[~dense], (last_pos - blocks)[~dense]

            steps = steps[dense]
            block_span = self.stretch(blocks[dense], steps)
            match_span = self.stretch(last_pos[dense], steps)
            for shifts in np.where(
                match_span == block_span, steps, match_span - block_span
            ):
                yield blocks[dense][shifts <= window], shifts[shifts <= window]
            remaining = (match_span[1] - block_size - last_pos[dense]) // steps
            if settings.min_repeats == 2:
                min_shift = (last_pos - blocks)[dense]
                adjacent = (block_span[0] < match_span[0]) & (
                    match_span[0] <= block_span[1]
                )
                counts = adjacent * (
                    1 + np.minimum(remaining, (window - min_shift) // steps)
                )
                shifts = min_shift.repeat(counts) + concat_ranges(
                    0 * counts, counts
                ) * steps.repeat(counts)
                yield blocks[dense].repeat(counts), shifts
            last_pos[dense] += remaining * steps

    def stretch(self, positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Return the start and end of the maximal span with the given period at each position."""
        shifted = positions + periods
        backward_len = self._suffixes.agreement(positions, shifted, backwards=True)
        forward_len = self._suffixes.agreement(positions, shifted, backwards=False)
        return np.stack([positions - backward_len, shifted + forward_len])


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period. The others are multiples of it."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, (np.diff(runs[:2], prepend=-1) != 0).any(axis=0)]
