"""DuckDB SQL equivalents of ``training_sets``."""

from __future__ import annotations

from emberfit.plans.pair_features_sql import (
    FEATURE_NAMES,
    FLAT_FEATURES,
    PACKED_COLUMNS,
)

_RECORDS = f"""(
    SELECT id, type, [{", ".join(f"{name}::DOUBLE" for name in FEATURE_NAMES)}] AS features,
           scalar_coupling_constant::DOUBLE AS label
    FROM {FLAT_FEATURES}
    WHERE source = 'train' AND type IS NOT NULL AND scalar_coupling_constant IS NOT NULL)"""


def _scaled_features_sql(group_expr: str) -> str:
    """Build a query that standardizes features with training statistics per ``group_expr``."""
    scaler_aggs = ", ".join(f"""avg({name}) AS mean_of_{name},
            CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END
                AS scale_of_{name}""" for name in FEATURE_NAMES)
    scaled = ", ".join(
        f"({n} - mean_of_{n}) / scale_of_{n} AS {n}" for n in FEATURE_NAMES
    )
    return f"""
        WITH features AS (SELECT *, {group_expr} AS scaler FROM {FLAT_FEATURES}),
             scalers AS (SELECT scaler, {scaler_aggs} FROM features WHERE source = 'train' GROUP BY 1)
        SELECT source, id, type, {PACKED_COLUMNS}
        FROM (SELECT source, id, type, {scaled} FROM features LEFT JOIN scalers USING (scaler))"""


ONE_TYPE_MATRIX = f"SELECT id, features, label FROM {_RECORDS} WHERE type = '1JHC'"

TRAINING_SET_SUMMARY = f"""
    SELECT type, count(*) AS row_count, avg(label) AS label_mean,
           sum(len(features) - list_count(features))::BIGINT AS null_features,
           coalesce(sum(list_sum([abs(value) FOR value IN features])), 0) AS feature_abs_sum
    FROM {_RECORDS}
    GROUP BY type"""

SCALED_FEATURES = _scaled_features_sql("'all'")

FEATURES_SCALED_BY_TYPE = _scaled_features_sql("type")
