"""Decompose boosted tree predictions into a base value and per-feature contributions.

A split node's value is the mean leaf value of the rows that reach it. Each change in value along
the decision path is attributed to the feature that was split on, so the root values and all
contributions sum to the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.models import trees
from emberfit.models.tree_tables import TreeScorer
from emberfit.sources.workspace import materialize


def recount_leaves(nodes: DataFrame, df: DataFrame, group_col: str | None) -> DataFrame:
    """Recompute each leaf's ``row_count`` from ``df`` and return the materialized node table."""
    leaf_counts = TreeScorer(nodes).count_leaf_rows(df, group_col)
    updated_nodes = nodes.drop("row_count").join(
        leaf_counts, ["model_key", "tree_no", "node_no"], "left"
    )
    return materialize(updated_nodes, "recounted-trees")


def explain_by_group(
    df: DataFrame,
    nodes: DataFrame,
    group_col: str | None,
    features: Sequence[str],
    output_col: str = "prediction",
) -> DataFrame:
    """Add the prediction, its ``base_value``, and the ``contributions`` in ``features`` order.

    Leaves are weighted by ``row_count``, which comes from training unless ``recount_leaves`` was
    applied. A split that no row reached uses the unweighted mean of its children. Features with
    missing values get contributions as usual. All three columns are null if the group has no model.
    """
    scorer = TreeScorer(nodes)
    if unlisted_features := set(scorer.features) - set(features):
        raise ValueError(f"the trees also split on {sorted(unlisted_features)}")
    feature_indices = np.array([features.index(name) for name in scorer.features], int)
    num_features = len(features)

    def explain(model: Iterable[np.ndarray], feature_table: np.ndarray) -> np.ndarray:
        row_indices = np.arange(feature_table.shape[2])
        result = np.zeros((2 + num_features, len(row_indices)))
        for tree in model:
            node_ids = trees.route(tree, feature_table)
            values = _compute_node_values(tree)
            result[0] += values.take(node_ids)
            result[1] += values[0]
            if len(tree) > 1:
                parent_ids = np.append(
                    0, np.flatnonzero(tree["feature"] != trees.LEAF).repeat(2)
                )
                deltas = values - values[parent_ids]
                offsets = feature_indices[tree["feature"][parent_ids]] * len(
                    row_indices
                )
                for _ in range(tree["depth"][-1]):
                    np.add.at(
                        result[2:].ravel(),
                        offsets.take(node_ids) + row_indices,
                        deltas.take(node_ids),
                    )
                    node_ids = parent_ids.take(node_ids)
        return result.T

    explanation = F.col(quoted(output_col))
    columns = {
        output_col: explanation[0],
        "base_value": explanation[1],
        "contributions": F.slice(explanation, 3, num_features),
    }
    return scorer.with_walk(
        df, group_col, output_col, explain, is_array=True
    ).withColumns(columns)


def _compute_node_values(tree: np.ndarray) -> np.ndarray:
    """Compute node values bottom-up, iterating in reverse because children follow their parent."""
    values, row_counts, left_children = (
        tree[name].tolist() for name in ("value", "rows", "left")
    )
    for split in np.flatnonzero(tree["feature"] != trees.LEAF)[::-1].tolist():
        left = left_children[split]
        right = left_children[split] + 1
        row_counts[split] = row_counts[left] + row_counts[right]
        left_weight = row_counts[left] / row_counts[split] if row_counts[split] else 0.5
        values[split] = left_weight * values[left] + (1 - left_weight) * values[right]
    return np.array(values)
