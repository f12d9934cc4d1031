"""DuckDB SQL equivalents of ``updates``, recomputed in full rather than incrementally."""

from __future__ import annotations

from emberfit.plans.loading_sql import VALIDATED_PAIR_LINES, validated_lines_sql
from emberfit.plans.pair_features_sql import (
    ALL_PAIRS,
    DEDUPED_ATOMS,
    PACKED_COLUMNS,
    flat_features_sql,
)
from emberfit.sources.schemas import STRUCTURES

MERGED_ATOMS = f"""
    SELECT molecule_name, atom_index, atom, x, y, z, coalesce(file_name, 'stored') AS origin
    FROM (({DEDUPED_ATOMS})
          UNION ALL BY NAME
          SELECT * FROM ({validated_lines_sql(STRUCTURES)}) WHERE accepted AND molecule_name IS NOT NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY molecule_name, atom_index ORDER BY file_name NULLS FIRST, line_no)"""

_UPSERTED_PAIRS = f"""(
    SELECT *
    FROM (SELECT * FROM {ALL_PAIRS} WHERE source = 'train'
          UNION ALL BY NAME
          SELECT 'train' AS source, * FROM ({VALIDATED_PAIR_LINES}) WHERE accepted)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY file_name DESC NULLS LAST, line_no DESC))"""

REFRESHED_FEATURES = f"""
    SELECT id, type, scalar_coupling_constant, {PACKED_COLUMNS}
    FROM {flat_features_sql(_UPSERTED_PAIRS)}"""
