"""DuckDB reference queries for the ``digit_scoring`` jobs that use the stored MLP."""

from __future__ import annotations

from emberfit.plans.image_preparation_sql import VALID_IMAGES
from emberfit.plans.networks_sql import dense_logits_sql

_RESCALED_IMAGES = f"""(
    SELECT image_id AS id, label, [pixel::DOUBLE / 255 FOR pixel IN pixels] AS signal
    FROM {VALID_IMAGES})"""

DIGIT_LOGITS = f"""
    SELECT id AS image_id, label, signal AS logits,
           list_position(signal, list_max(signal)) - 1 AS predicted_class
    FROM {dense_logits_sql("digit_mlp", _RESCALED_IMAGES)}"""

NEW_IMAGE_CLASSES = (
    f"SELECT * EXCLUDE (label) FROM ({DIGIT_LOGITS}) WHERE label IS NULL"
)

LOSSES_AND_RANKS = f"""
    SELECT image_id, label,
           ln(list_sum([exp(z - logits[label + 1]) FOR z IN logits])) AS loss,
           1 + len([z FOR z IN logits IF z > logits[label + 1]])::INT AS label_rank,
           logits[label + 1] = list_max(logits) AS hit
    FROM ({DIGIT_LOGITS})
    WHERE label BETWEEN 0 AND 9"""

TOP_K_HITS = f"""
    SELECT k::INT AS k, count(label_rank) AS row_count, count(*) FILTER (label_rank <= k) AS hits,
           hits / nullif(row_count, 0) AS accuracy
    FROM (SELECT unnest(range(1, 11)) AS k, label_rank
          FROM (SELECT label_rank FROM ({LOSSES_AND_RANKS}) UNION ALL SELECT NULL))
    GROUP BY k"""
