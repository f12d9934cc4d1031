"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

A row's log-odds are a sum of lookup table entries: one table per feature, indexed by bin, and one
per selected feature pair. The tables are trained by cyclic boosting, where each update fits a
shallow tree on only that table's features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveSettings:
    bins: int = 48
    cycles: int = 40
    interactions: int = 6
    interaction_cycles: int = 15
    learning_rate: float = 0.05
    depth: int = 2
    min_leaf_rows: int = 2
    leaf_penalty: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """Additive classifier. Each term's table has one axis per feature, binned by ``edges``."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binned(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_compute_bin_edges(values, settings.bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(edges, intercept, {})
    booster = _Booster(model, features, labels, settings)
    non_constant = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    booster.boost([(feature,) for feature in non_constant], settings.cycles)
    pairs = sorted(
        combinations(non_constant, 2), key=booster.interaction_strength, reverse=True
    )
    booster.boost(pairs[: settings.interactions], settings.interaction_cycles)
    return model


class _Booster:
    """Adds trees to a model's lookup tables and updates the training predictions."""

    def __init__(
        self,
        model: AdditiveModel,
        features: np.ndarray,
        labels: np.ndarray,
        settings: AdditiveSettings,
    ):
        self._model = model
        self._labels = labels
        self._settings = settings
        self._bins = model.binned(features)
        self._log_odds = np.full(len(labels), model.intercept)
        self._predicted = _logistic(self._log_odds)

    def boost(self, terms: list[Term], cycles: int) -> None:
        for term in terms * cycles:
            step = self._settings.learning_rate * self._tree(
                self._sums(term), self._settings.depth
            )
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]
            self._predicted = _logistic(self._log_odds)

    def interaction_strength(self, pair: Term) -> float:
        """Return the loss reduction from the best four-quadrant split of a feature pair."""
        top_left = self._sums(pair).cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        return float(sum(map(self._gain, quadrants)).max())

    def _sums(self, term: Term) -> np.ndarray:
        """Build a histogram of residual sums, Hessian sums and row counts over a term's bins."""
        shape = [len(self._model.edges[feature]) + 1 for feature in term]
        bin_indices = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        weights = (
            self._labels - self._predicted,
            self._predicted * (1 - self._predicted),
            None,
        )
        hist = [np.bincount(bin_indices, weight, np.prod(shape)) for weight in weights]
        return np.reshape(hist, [3, *shape])

    def _tree(self, hist: np.ndarray, depth: int) -> np.ndarray:
        """Fit a greedy tree to the histogram and return the Newton step for each bin."""
        total = hist.reshape(3, -1).sum(axis=1)
        best_gain, best_split = self._gain(total), None
        for axis in range(1, hist.ndim) if depth else ():
            bin_sums = (
                np.moveaxis(hist, axis, 1).reshape(3, hist.shape[axis], -1).sum(axis=2)
            )
            left = bin_sums.cumsum(axis=1)
            right = total[:, None] - left
            is_valid_split = (
                np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
            )
            gains = (self._gain(left) + self._gain(right)) * is_valid_split
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (axis, int(gains.argmax()) + 1)
        if best_split is None:
            return np.full(
                hist.shape[1:], total[0] / (total[1] + self._settings.leaf_penalty)
            )
        axis, split_index = best_split
        subtrees = [
            self._tree(child, depth - 1)
            for child in np.split(hist, [split_index], axis)
        ]
        return np.concatenate(subtrees, axis - 1)

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._settings.leaf_penalty)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: most at quantiles, some at the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    ranks = np.linspace(0, len(values), max_bins - len(gap_indices) + 1)[1:-1]
    quantile_indices = np.searchsorted(counts.cumsum(), ranks).clip(
        max=len(midpoints) - 1
    )
    return midpoints[np.union1d(gap_indices, quantile_indices)]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
