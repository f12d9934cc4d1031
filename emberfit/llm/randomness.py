"""Statistical tests for uniformly random tokens, with false discovery rate (FDR) control."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Key and token encodings, narrowest first. Each lists its character classes in value order.
ENCODINGS = {
    "decimal": (digits,),
    "hex_lower": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36_lower": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}

# Captures a UUID's hex digits, excluding the dashes and the version and variant digits.
UUID = re.compile("(H{8})-(H{4})-H(H{3})-H(H{3})-(H{12})".replace("H", "[0-9a-fA-F]"))

# Candidate p-value thresholds. A token below the lowest one is never reported.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3)

# Up to this fraction of the code identifiers that pass the lowest threshold also pass the highest.
CHANCE_PASS_RATE = 0.005


class RandomnessResult(NamedTuple):
    """``grade`` counts the p-value thresholds passed; lengths are bucketed by powers of two."""

    encoding: str
    length_class: int
    grade: int


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding that contains all of the token's characters.

    Letter-only tokens are tested against the widest alphanumeric alphabet, since single-case words
    would otherwise be mistaken for base32 or base36.
    """
    if token.isalpha() and token.isascii():
        return "base62"
    return next(
        (name for name, alphabet in ALPHABETS.items() if not token.strip(alphabet)),
        None,
    )


def judge(token: str) -> RandomnessResult | None:
    if match := UUID.fullmatch(token):
        encoding, p_value = "uuid", battery_p_value(
            "".join(match.groups()).lower(), "hex_lower"
        )
    elif encoding := infer_encoding(token):
        p_value = battery_p_value(token, encoding)
    else:
        return None
    return RandomnessResult(
        encoding,
        len(token).bit_length(),
        sum(p_value >= threshold for threshold in P_VALUE_THRESHOLDS),
    )


def battery_p_value(token: str, encoding: str) -> float:
    """Return the minimum p-value across the randomness tests, with the Sidak correction applied."""
    alphabet = ALPHABETS[encoding]
    classes = ENCODINGS[encoding]
    values = list(map(alphabet.index, token))
    counts = Counter(token)
    p_values = [
        uniformity_p_value(
            [counts[symbol] for symbol in alphabet], [1] * len(alphabet)
        ),
        runs_p_value([2 * value >= len(alphabet) for value in values]),
        serial_correlation_p_value(values, len(alphabet)),
    ]
    if len(classes) > 1:
        class_counts = [
            sum(counts[symbol] for symbol in symbols) for symbols in classes
        ]
        p_values.append(uniformity_p_value(class_counts, list(map(len, classes))))
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_p_value(counts: Sequence[int], weights: Sequence[int]) -> float:
    """Return Pearson's chi-squared p-value, with expected counts proportional to ``weights``."""
    total = sum(counts)
    sum_squares = sum(
        count * count / weight for count, weight in zip(counts, weights) if count
    )
    return chi_squared_tail(
        max(sum_squares * sum(weights) / total - total, 0.0), len(counts) - 1
    )


def runs_p_value(is_high: Sequence[bool]) -> float:
    """Return the runs test p-value. Under the null, each high/low switch has probability 0.5."""
    num_pairs = len(is_high) - 1
    num_switches = sum(prev != curr for prev, curr in pairwise(is_high))
    return _two_sided_p_value((2 * num_switches - num_pairs) / math.sqrt(num_pairs))


def serial_correlation_p_value(values: Sequence[int], alphabet_size: int) -> float:
    """Return the lag-1 autocorrelation p-value, using the alphabet's mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_products = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_p_value(sum_products / variance / math.sqrt(len(values) - 1))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability, using the finite series for integer degrees of freedom."""
    half_stat, is_odd = statistic / 2, dof % 2
    tail = math.erfc(math.sqrt(half_stat)) if is_odd else 0.0
    term = math.exp(-half_stat) * (
        2 * math.sqrt(half_stat / math.pi) if is_odd else 1.0
    )
    for i in range(dof // 2):
        tail += term
        term *= half_stat / (i + 1 + is_odd / 2)
    return min(tail, 1.0)


def min_reportable_grade(grade_counts: np.ndarray, false_discovery_rate: float) -> int:
    """Return the minimum grade to report, given the number of tokens with each grade.

    Random tokens have uniform p-values, while others cluster near zero. The count above the highest
    threshold therefore estimates how many are random (Storey, 2002), and any excess over their
    expected count at a lower threshold is treated as false positives. The tests have low power on
    short tokens, so those get a stricter threshold. If the few tokens that pass every threshold
    could be chance passes from a large non-random population, no grade is reportable.
    """
    pass_counts = np.cumsum(grade_counts[::-1])[::-1][1:]
    tail_ratios = (1 - np.array(P_VALUE_THRESHOLDS)) / (1 - P_VALUE_THRESHOLDS[-1])
    top_count = pass_counts[-1]
    # Allow one standard deviation in each direction, so that small-sample noise neither suppresses
    # the secrets in a clean stratum nor admits the false positives in a noisy one.
    non_random = (
        pass_counts[0] - (top_count + 1 + math.sqrt(top_count)) * tail_ratios[0]
    )
    if non_random <= false_discovery_rate * pass_counts[0]:
        return 1
    false_positives = (
        pass_counts
        - top_count * tail_ratios
        + np.sqrt(top_count * (tail_ratios - 1))
        + CHANCE_PASS_RATE * non_random
    )
    return (
        int(np.argmax([*(false_positives <= false_discovery_rate * pass_counts), True]))
        + 1
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
