"""The cube method for balanced sampling (Deville and Tille, 2004), with two balancing constraints.

Each unit has a size and an inclusion probability. Probabilities are rounded to 0 or 1 while
preserving both the expected number of sampled units and their expected total size.
"""

from __future__ import annotations

import numpy as np

# The flight phase leaves at most this many undecided units for the landing phase to brute-force.
LANDING_UNITS = 12
TOLERANCE = 1e-9


def find_undecided(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round probabilities to 0 or 1 until at most ``LANDING_UNITS`` units remain undecided.

    Preserves both totals and each unit's expected inclusion. With three units and two constraints,
    the null space gives one direction to move in. Each triple steps forward or backward along it
    until a probability reaches 0 or 1. Small units are processed first: a very large unit cannot
    be balanced against small ones, so the landing phase needs other units of similar size.
    """
    probabilities = probabilities.copy()
    undecided = np.argsort(sizes, kind="stable")
    while (
        len(undecided := undecided[find_undecided(probabilities[undecided])])
        > LANDING_UNITS
    ):
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        current_probs = probabilities[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        max_forward = _max_step_size(current_probs, direction)
        max_backward = _max_step_size(current_probs, -direction)
        steps = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated_probs = current_probs + steps[:, None] * direction
        is_decided = abs(updated_probs - updated_probs.round()) < TOLERANCE
        probabilities[triples] = np.where(
            is_decided, updated_probs.round(), updated_probs
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to best match the total size and, if possible, the count.

    Each whole unit of count error is penalized by the size of the smallest undecided unit. Ties
    between candidate samples are broken at random, weighted by their probability. This favors the
    total over exact inclusion probabilities: a unit too large for any optimal candidate is never
    selected.
    """
    undecided = find_undecided(probabilities)
    candidates = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = candidates - probabilities[undecided]
    count_errors = np.floor(abs(errors.sum(axis=1)) + 1e-6)
    costs = abs(errors @ sizes[undecided]) + count_errors * max(
        min(sizes[undecided], default=0), 1
    )
    weights = (1 - abs(errors)).prod(axis=1) * (costs <= costs.min() + 1e-6)
    probabilities = probabilities.copy()
    probabilities[undecided] = candidates[
        rng.choice(len(candidates), p=weights / weights.sum())
    ]
    return probabilities


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    distances = np.where(direction > 0, 1 - probabilities, probabilities)
    with np.errstate(divide="ignore"):
        return (distances / abs(direction)).min(axis=1)
