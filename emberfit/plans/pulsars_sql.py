"""DuckDB SQL for scoring candidates with the stored pulsar network."""

from __future__ import annotations

from emberfit.plans.networks_sql import dense_logits_sql
from emberfit.sources.schemas import CANDIDATE_FEATURES

_FEATURE_VALUES = f"""(
    SELECT candidate_id, target_class, unnest(range(8)) AS place,
           unnest({list(CANDIDATE_FEATURES)}) AS feature,
           unnest([{", ".join(CANDIDATE_FEATURES)}]) AS value
    FROM pulsar_candidates
    WHERE {" AND ".join(f"isfinite({name})" for name in CANDIDATE_FEATURES)})"""

CANDIDATE_SCALER = f"""
    SELECT feature, count(*) AS row_count, avg(value) AS feature_mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS feature_scale
    FROM {_FEATURE_VALUES}
    WHERE target_class IN (0, 1)
    GROUP BY feature"""

_STANDARDIZED = f"""(
    SELECT candidate_id AS id, target_class AS label,
           list((value - feature_mean) / feature_scale ORDER BY place) AS signal
    FROM {_FEATURE_VALUES} JOIN ({CANDIDATE_SCALER}) USING (feature)
    GROUP BY ALL)"""

CANDIDATE_SCORES = f"""
    SELECT id AS candidate_id, signal[1] AS logit_0, signal[2] AS logit_1,
           (logit_1 > logit_0)::INT AS predicted_class
    FROM {dense_logits_sql("pulsar_mlp", _STANDARDIZED)}"""

THRESHOLD_CURVE = f"""
    WITH judged AS MATERIALIZED (
        SELECT logit_1 - logit_0 AS score, target_class = 1 AS is_pulsar
        FROM ({CANDIDATE_SCORES}) JOIN pulsar_candidates USING (candidate_id)
        WHERE target_class IN (0, 1) AND isfinite(score)
    )
    SELECT DISTINCT score AS threshold, count(*) OVER down AS flagged,
           (sum(is_pulsar::INT) OVER down)::BIGINT AS true_positives,
           flagged - true_positives AS false_positives,
           true_positives / flagged AS pulsar_precision,
           true_positives / nullif(sum(is_pulsar::INT) OVER (), 0) AS pulsar_recall,
           false_positives / nullif(sum(1 - is_pulsar::INT) OVER (), 0) AS false_positive_rate,
           (SELECT avg((1 + sign(pulsar.score - noise.score)) / 2) FROM judged pulsar, judged noise
            WHERE pulsar.is_pulsar AND NOT noise.is_pulsar) AS roc_auc
    FROM judged WINDOW down AS (ORDER BY score DESC)"""
