"""Reference quality classifier that loops over rows and trees instead of using lookup tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import combinations, pairwise, product

from emberfit.llm.additive_model import AdditiveSettings
from emberfit.llm.text_features import BYTE_CLASSES
from tests.llm.helpers import build_shingles


def features_of(text: str | None) -> list[float]:
    content = (text or "").encode()
    words = content.lower().split()
    lines = list(filter(None, content.split(b"\n")))
    byte_probs = [count / len(content) for count in Counter(content).values()]

    def ratio(numerator: int, denominator: int) -> float:
        return numerator / max(denominator, 1)

    return [
        *(
            ratio(sum(map(content.count, byte_class)), len(content))
            for byte_class in BYTE_CLASSES.values()
        ),
        -sum(prob * math.log2(prob) for prob in byte_probs),
        len(words),
        ratio(len(content), len(words)),
        ratio(len(words), len(lines)),
        ratio(len(set(words)), len(words)),
        ratio(sum(first == second for first, second in pairwise(words)), len(words)),
        ratio(len(build_shingles(text, 3)), len(words) - 2),
        ratio(len(set(lines)), len(lines)),
    ]


def compute_bin_edges(values: list[float], bins: int) -> list[float]:
    gaps = list(pairwise(sorted(set(values))))
    if len(gaps) >= bins:
        selected_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: bins // 4]
        for i in range(1, quantile_bins := bins - len(selected_gaps)):
            quantile = sorted(values)[math.ceil(len(values) * i / quantile_bins) - 1]
            selected_gaps.append(
                next((gap for gap in gaps if gap[0] == quantile), gaps[-1])
            )
        gaps = sorted(set(selected_gaps))
    return [(low + high) / 2 for low, high in gaps]


def fit(
    rows: list[list[float]], labels: list[int], settings: AdditiveSettings
) -> Callable:
    """Fit the additive model and return a function that scores a row."""
    edges = [compute_bin_edges(values, settings.bins) for values in zip(*rows)]
    intercept = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
    trees = []

    def score(row: list[float]) -> float:
        tree_sum = sum(tree(row) for tree in trees)
        return 1 / (1 + math.exp(-intercept - settings.learning_rate * tree_sum))

    def score_samples() -> list[tuple]:
        return [(row, label, score(row)) for row, label in zip(rows, labels)]

    def compute_leaf_value(samples: list[tuple]) -> float:
        hessian = math.fsum(prob * (1 - prob) for *_, prob in samples)
        return sum_residuals(samples) / (hessian + settings.leaf_penalty)

    def sum_residuals(samples: list[tuple]) -> float:
        return math.fsum(label - prob for _, label, prob in samples)

    def compute_gain(leaves) -> float:
        return math.fsum(
            compute_leaf_value(samples) * sum_residuals(samples) for samples in leaves
        )

    def split_samples(
        samples: list[tuple], feature: int, edge: float
    ) -> list[list[tuple]]:
        return [
            [sample for sample in samples if (sample[0][feature] > edge) == is_right]
            for is_right in (False, True)
        ]

    def list_splits(*features: int) -> list[tuple[int, float]]:
        return [(feature, edge) for feature in features for edge in edges[feature]]

    def grow_tree(samples: list[tuple], term: tuple, depth: int) -> Callable:
        children = {
            split: split_samples(samples, *split)
            for split in list_splits(*term)
            if depth
        }
        valid_splits = [
            split
            for split in children
            if min(map(len, children[split])) >= settings.min_leaf_rows
        ]
        best_split = max(
            valid_splits, key=lambda split: compute_gain(children[split]), default=None
        )
        if best_split is None or compute_gain(children[best_split]) <= compute_gain(
            [samples]
        ):
            return lambda row, value=compute_leaf_value(samples): value
        left, right = (
            grow_tree(child, term, depth - 1) for child in children[best_split]
        )
        return lambda row: (
            right(row) if row[best_split[0]] > best_split[1] else left(row)
        )

    def score_interaction(pair: tuple[int, int]) -> float:
        return max(
            compute_gain(
                quadrant
                for half in split_samples(scored_samples, *first)
                for quadrant in split_samples(half, *second)
            )
            for first, second in product(*map(list_splits, pair))
        )

    splittable_features = [
        feature for feature, feature_edges in enumerate(edges) if feature_edges
    ]
    for feature in splittable_features * settings.cycles:
        trees.append(grow_tree(score_samples(), (feature,), settings.depth))
    scored_samples = score_samples()
    pairs = sorted(
        combinations(splittable_features, 2), key=score_interaction, reverse=True
    )[: settings.interactions]
    for pair in pairs * settings.interaction_cycles:
        trees.append(grow_tree(score_samples(), pair, settings.depth))
    return score
