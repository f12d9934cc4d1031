"""MinHash signatures, LSH banding and sequential Bayesian pruning of candidate pairs.

A signature stores one byte of each minimum hash (Li and Koenig, 2010). Pruning follows
BayesLSH-Lite (Satuluri and Parthasarathy, 2012): compare hashes in rounds, and discard a pair as
soon as the posterior probability that it meets the threshold is too low.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from emberfit.llm.words import RaggedArray

# Probability that the stored bytes of two unrelated minimum hashes collide.
RANDOM_COLLISION_PROBABILITY = 1 / 256

PAIRS_PER_BATCH = 16_384


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and recall settings for near-duplicate detection.

    ``miss_probability`` bounds the probability that a pair exactly at ``threshold`` shares no band.
    The same error budget is split across the rounds ("looks") of the sequential Bayesian test.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    hashes_per_look: int = 32
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not 0 < self.miss_probability < 1 or self.hashes % self.hashes_per_look:
            raise ValueError(
                "the miss probability must lie in (0, 1), and looks must be equal"
            )
        if self._band_miss(1) > self.miss_probability:
            raise ValueError(
                f"{self.hashes} hashes are too few for this miss probability"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band that satisfies ``miss_probability``."""
        widths = range(1, self.hashes + 1)
        return max(
            width for width in widths if self._band_miss(width) <= self.miss_probability
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count for a pair to remain a candidate after each round.

        Under a uniform prior, ``m`` matches in ``n`` hashes give the match rate a Beta posterior,
        whose mass above ``rate`` is the Binomial(n + 1, rate) CDF at ``m``.
        """
        rate = self.threshold + (1 - self.threshold) * RANDOM_COLLISION_PROBABILITY
        round_ends = range(self.hashes_per_look, self.hashes + 1, self.hashes_per_look)
        min_matches, pmf = [], np.array([1 - rate, rate])
        for num_hashes in range(1, self.hashes + 1):
            pmf = np.convolve(pmf, [1 - rate, rate])
            if num_hashes in round_ends:
                matches = np.searchsorted(
                    pmf.cumsum(), self.miss_probability / len(round_ends)
                )
                min_matches.append(min(int(matches), num_hashes))
        return min_matches

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _band_miss(self, width: int) -> float:
        return math.pow(1 - self.threshold**width, self.hashes // width)

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one row of signature bytes per set. Empty sets get all zeros."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, self.hashes, np.uint32
        )
        # Multiplying by an odd number permutes the odd residues with no fixed points.
        odd_values = (sets.values ^ (sets.values >> np.uint64(32))).astype(
            np.uint32
        ) | np.uint32(1)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(odd_values)
        signatures = np.zeros((len(sets.sizes), self.hashes), np.uint8)
        for hash_index, multiplier in enumerate(multipliers | np.uint32(1)):
            np.multiply(odd_values, multiplier, out=permuted)
            signatures[non_empty, hash_index] = (
                np.minimum.reduceat(permuted, starts) >> 1
            )
        return signatures

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that the Bayesian test does not prune."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, i * self.hashes_per_look : (i + 1) * self.hashes_per_look
            ]
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each row pair, or -1 if none match."""
        bands = signatures[:, : self.bands * self.band_width].view(
            f"S{self.band_width}"
        )
        first_band = np.empty(len(left), np.int64)
        for start in range(0, len(left), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            is_match = bands[left[batch]] == bands[right[batch]]
            first_band[batch] = np.where(
                is_match.any(axis=1), is_match.argmax(axis=1), -1
            )
        return first_band

    def reaches_threshold(self, numerator, denominator):
        """Check whether ``numerator / denominator >= threshold`` using integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to ``query`` meets the threshold.

        ``query`` must be sorted, and all sets must be non-empty.
        """
        sizes = np.array(list(map(len, candidates)))
        values = np.concatenate(candidates)
        is_shared = query.take(np.searchsorted(query, values), mode="clip") == values
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        return self.reaches_threshold(
            intersection_sizes, len(query) + sizes - intersection_sizes
        )
