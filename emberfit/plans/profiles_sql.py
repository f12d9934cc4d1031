"""DuckDB SQL equivalents of ``profiles``, excluding the sketches because they are approximate."""

from __future__ import annotations

from emberfit.plans.pair_features_sql import ALL_PAIRS, FEATURE_NAMES, FLAT_FEATURES
from emberfit.sources.schemas import MOLECULAR_TABLES

_INPUT_COLUMNS = [
    (table.name, name, dtype, f"NOT isnan(t.{name})" if dtype == "float" else "true")
    for table in MOLECULAR_TABLES
    for name, dtype in table.columns.items()
]

_NARROW_INTEGER = """
    CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
         WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
         WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
         ELSE 'bigint' END"""
_NARROW_FLOAT = """
    CASE WHEN greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float'
         ELSE 'double' END"""
_FITS_HALF = "coalesce(greatest(-min_value, max_value) < 65504, false)"
_NARROW_TYPES = {"tinyint": "'tinyint'", "float": _NARROW_FLOAT}

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS column_type,
               count(*) AS row_count, count(t.{name}) FILTER ({not_nan}) AS non_null
        FROM {table} t"""
    for table, name, dtype, not_nan in _INPUT_COLUMNS
)

COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               (min(t.{name}) FILTER ({not_nan}))::DOUBLE AS min_value,
               (max(t.{name}) FILTER ({not_nan}))::DOUBLE AS max_value,
               {_NARROW_TYPES.get(dtype, _NARROW_INTEGER)} AS narrow_type,
               {_FITS_HALF if dtype == "float" else "NULL::BOOLEAN"} AS fits_half
        FROM {table} t"""
    for table, name, dtype, not_nan in _INPUT_COLUMNS
    if dtype != "string"
)

FEATURE_VALUES = f"""
    SELECT source, unnest({FEATURE_NAMES}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURE_NAMES)}]) AS value
    FROM {FLAT_FEATURES}"""

FEATURE_RANGES = f"""
    SELECT source, feature, count(value) AS non_null,
           min(value) AS min_value, max(value) AS max_value,
           CASE WHEN starts_with(feature, 'count_') THEN {_NARROW_INTEGER} ELSE {_NARROW_FLOAT} END
               AS narrow_type
    FROM ({FEATURE_VALUES}
          UNION ALL
          SELECT source, unnest({FEATURE_NAMES}), NULL FROM (VALUES ('train'), ('test')) s(source))
    GROUP BY source, feature"""

TYPE_SUMMARY = f"""
    SELECT type,
           count(*) FILTER (source = 'train') AS train_rows,
           count(*) FILTER (source = 'test') AS test_rows,
           count(DISTINCT molecule_name) FILTER (source = 'train') AS train_molecules,
           count(target) AS target_count, avg(target) AS target_mean,
           stddev_samp(target) AS target_std, min(target) AS target_min, max(target) AS target_max
    FROM (SELECT *, scalar_coupling_constant::DOUBLE AS target FROM {ALL_PAIRS})
    WHERE type IS NOT NULL
    GROUP BY type"""

MEAN_PREDICTOR_ERRORS = """
    WITH errors AS (
        SELECT type, scalar_coupling_constant::DOUBLE AS target,
               abs(target - avg(target) OVER (PARTITION BY type)) AS error
        FROM coupling_train
        WHERE type IS NOT NULL AND isfinite(scalar_coupling_constant))
    SELECT type, count(*) AS row_count, avg(target) AS target_mean, avg(error) AS mae,
           (SELECT avg(error) FROM errors) AS overall_mae
    FROM errors
    GROUP BY type"""
