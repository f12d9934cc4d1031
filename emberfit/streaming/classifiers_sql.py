"""DuckDB reference queries for the ``classifiers`` output tables once all input is processed."""

from __future__ import annotations

from emberfit.plans import digit_scoring_sql, pulsars_sql

CANDIDATE_SCALER = pulsars_sql.CANDIDATE_SCALER

SCORES_OF_ALL_CANDIDATES = f"""
    SELECT *
    FROM (SELECT candidate_id FROM pulsar_candidates)
    LEFT JOIN ({pulsars_sql.CANDIDATE_SCORES}) USING (candidate_id)"""

IMAGE_CLASSES = f"""
    SELECT image_id, predicted_class, list_max(logits) AS best_logit
    FROM ({digit_scoring_sql.DIGIT_LOGITS})"""

ACCURACY_PER_DIGIT = f"""
    SELECT label, count(*) AS row_count, count(*) FILTER (hit) AS hits,
           hits / row_count AS accuracy, avg(loss) AS mean_loss
    FROM ({digit_scoring_sql.LOSSES_AND_RANKS})
    GROUP BY label"""
