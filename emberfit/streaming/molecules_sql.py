"""DuckDB reference queries for the ``molecules`` tables after all input has been processed."""

from __future__ import annotations

from emberfit.plans import loading_sql, pair_features_sql

ACCEPTED_PAIR_LINES = f"""
    SELECT * EXCLUDE (accepted) FROM ({loading_sql.VALIDATED_PAIR_LINES}) WHERE accepted"""

FIRST_ATOMS = f"SELECT * EXCLUDE (copies) FROM ({pair_features_sql.DEDUPED_ATOMS})"

TEST_PAIR_COORDINATES = f"""
    SELECT * EXCLUDE (source, atom_index_0, atom_index_1, type)
    FROM ({pair_features_sql.PAIR_COORDINATES})
    WHERE source = 'test'"""

TRAINING_ENDPOINT_STATISTICS = f"""
    SELECT * EXCLUDE (source) FROM ({pair_features_sql.ENDPOINT_STATISTICS}) WHERE source = 'train'"""
