"""DuckDB reference queries for testing the stored trees' predictions and feature contributions."""

from emberfit.plans.pair_features import FEATURES
from emberfit.plans.pair_features_sql import FLAT_FEATURES


def _tree_traversal_sql(condition: str) -> str:
    return f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT source, id, type, [{", ".join(FEATURES)}]::DOUBLE[] AS features
    FROM {FLAT_FEATURES} WHERE {condition}
), visits(source, id, type, tree_no, node_no) AS (
    SELECT source, id, type, tree_no, node_no FROM pairs JOIN coupling_trees USING (type)
    WHERE node_no = 0
    UNION ALL
    SELECT source, id, type, tree_no,
        if(coalesce(features[feature_no + 1] <= threshold, missing_left), left_no, right_no)
    FROM visits JOIN coupling_trees USING (type, tree_no, node_no)
        JOIN pairs USING (source, id, type)
    WHERE NOT is_leaf
), reached AS MATERIALIZED (
    SELECT source, id, node_id AS leaf_id, leaf_value
    FROM visits JOIN coupling_trees USING (type, tree_no, node_no) WHERE is_leaf
), sums AS (
    SELECT id, sum(leaf_value) AS predictions FROM reached WHERE source = 'test' GROUP BY id
)"""


STORED_TREE_PREDICTIONS = f"""{_tree_traversal_sql("source = 'test'")}
SELECT id, predictions FROM pairs LEFT JOIN sums USING (id)
"""

FEATURE_CONTRIBUTIONS = f"""{_tree_traversal_sql("true")}, steps AS MATERIALIZED (
    SELECT child.node_id, parent.node_id AS parent_id, parent.feature_no
    FROM coupling_trees child JOIN (
        SELECT * REPLACE (unnest([left_no, right_no]) AS node_no) FROM coupling_trees
    ) parent USING (type, tree_no, node_no)
), paths(leaf_id, leaf_value, node_id, chance) AS (
    SELECT node_id, leaf_value, node_id, 1::DOUBLE FROM coupling_trees WHERE is_leaf
    UNION ALL
    SELECT leaf_id, leaf_value, parent_id, chance / 2 FROM paths JOIN steps USING (node_id)
), node_values AS MATERIALIZED (
    SELECT node_id, coalesce(sum(seen * leaf_value) / sum(seen), sum(chance * leaf_value)) AS value
    FROM paths LEFT JOIN (
        SELECT leaf_id, count(*) AS seen FROM reached WHERE source = 'train' GROUP BY leaf_id
    ) USING (leaf_id) GROUP BY node_id
), credits AS (
    SELECT id, feature_no, sum(child.value - parent.value) AS credit
    FROM reached JOIN paths USING (leaf_id) JOIN steps USING (node_id)
        JOIN node_values child USING (node_id) JOIN node_values parent ON parent.node_id = parent_id
    WHERE source = 'test' GROUP BY id, feature_no
), listed AS (
    SELECT id, list(coalesce(credit, 0) ORDER BY feature_no) AS contributions
    FROM (SELECT id, unnest(range({len(FEATURES)})) AS feature_no FROM sums)
        LEFT JOIN credits USING (id, feature_no)
    GROUP BY id
), bases AS (
    SELECT type, sum(value) AS base_value FROM coupling_trees JOIN node_values USING (node_id)
    WHERE node_no = 0 GROUP BY type
)
SELECT id, predictions, base_value, contributions
FROM pairs LEFT JOIN sums USING (id) LEFT JOIN bases USING (type) LEFT JOIN listed USING (id)
WHERE source = 'test'
"""
