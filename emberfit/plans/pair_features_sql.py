"""DuckDB SQL equivalents of ``pair_features``, using plain joins and window functions."""

from __future__ import annotations

AXES = "xyz"
ENDS = "01"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def dedup_first_sql(table: str, keys: str = "molecule_name, atom_index") -> str:
    rank = f"row_number() OVER (PARTITION BY {keys} ORDER BY row_no)"
    return f"(SELECT * FROM {table} QUALIFY {rank} = 1)"


def _expand_axes(pattern: str) -> list[str]:
    return [pattern.replace("@", axis) for axis in AXES]


# Feature table columns, in order. An @ expands to the three axes, packed into one array.
_LAYOUT = """
    x_0 y_0 z_0 x_1 y_1 z_1
    c_@_0 min_@_0 max_@_0 count_@_0 std_@_0 distance_0
    c_@_1 min_@_1 max_@_1 count_@_1 std_@_1 distance_1
    x_diff y_diff z_diff
    mean_dev_@_0 var_@_0 vec_center_0_@ mean_dev_@_1 var_@_1 vec_center_1_@
""".split()

FEATURE_NAMES = [name for item in _LAYOUT for name in dict.fromkeys(_expand_axes(item))]
PACKED_COLUMNS = ", ".join(
    (
        f"[{', '.join(_expand_axes(item))}] AS {item.replace('@', 'a')}"
        if "@" in item
        else item
    )
    for item in _LAYOUT
)

ALL_PAIRS = f"""(
    SELECT 'train' AS source,
           * REPLACE ({finite_or_null("scalar_coupling_constant")} AS scalar_coupling_constant)
    FROM coupling_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM coupling_test)"""

DEDUPED_ATOMS = f"""
    SELECT molecule_name, atom_index, row_no, atom,
           {finite_or_null("x")} AS x, {finite_or_null("y")} AS y, {finite_or_null("z")} AS z,
           count(*) OVER (PARTITION BY molecule_name, atom_index) AS copies
    FROM structures
    QUALIFY row_no = min(row_no) OVER (PARTITION BY molecule_name, atom_index)"""


def pair_coordinates_sql(pairs_sql: str) -> str:
    return f"""(
        SELECT p.*,
               a.atom AS atom_0, a.x AS x_0, a.y AS y_0, a.z AS z_0,
               b.atom AS atom_1, b.x AS x_1, b.y AS y_1, b.z AS z_1,
               {", ".join(_expand_axes("b.@::DOUBLE - a.@::DOUBLE AS @_diff"))}
        FROM {pairs_sql} p
        LEFT JOIN ({DEDUPED_ATOMS}) a
               ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
        LEFT JOIN ({DEDUPED_ATOMS}) b
               ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1)"""


def flat_features_sql(pairs_sql: str) -> str:
    statistics, derived = [], []
    for end in ENDS:
        derived.append(
            " + ".join(_expand_axes(f"c_@_{end} * c_@_{end}")) + f" AS distance_{end}"
        )
        for axis in AXES:
            column = f"{axis}_{end}"
            statistics += [
                f"CASE WHEN molecule_name IS NOT NULL THEN {agg_func}({column}::DOUBLE)"
                f" OVER molecule END AS {prefix}_{column}"
                for prefix, agg_func in zip(
                    ("c", "min", "max", "count", "std"),
                    ("avg", "min", "max", "count", "stddev_samp"),
                )
            ]
            derived += [
                f"{column} - c_{column} AS mean_dev_{column}",
                f"std_{column} * std_{column} AS var_{column}",
                f"mean_dev_{column} / nullif(distance_{end}, 0) AS vec_center_{end}_{axis}",
            ]
    double_casts = ", ".join(
        f"{a}_{end}::DOUBLE AS {a}_{end}" for end in ENDS for a in AXES
    )
    return f"""(
        SELECT *, {", ".join(derived)}
        FROM (SELECT * REPLACE ({double_casts}), {", ".join(statistics)}
              FROM {pair_coordinates_sql(pairs_sql)}
              WINDOW molecule AS (PARTITION BY source, molecule_name)))"""


FLAT_FEATURES = flat_features_sql(ALL_PAIRS)

PAIR_COORDINATES = f"SELECT * EXCLUDE (scalar_coupling_constant) FROM {pair_coordinates_sql(ALL_PAIRS)}"

ENDPOINT_STATISTICS = f"""
    SELECT source, molecule_name, pair_end, count(*) AS pair_rows,
           {", ".join(_expand_axes("avg(@::DOUBLE) AS c_@"))},
           {", ".join(_expand_axes("min(@::DOUBLE) AS min_@"))},
           {", ".join(_expand_axes("max(@::DOUBLE) AS max_@"))},
           {", ".join(_expand_axes("count(@) AS count_@"))},
           {", ".join(_expand_axes("stddev_samp(@::DOUBLE) AS std_@"))},
           c_x * c_x + c_y * c_y + c_z * c_z AS distance
    FROM (SELECT source, molecule_name, unnest([0, 1]) AS pair_end,
                 {", ".join(_expand_axes("unnest([@_0, @_1]) AS @"))}
          FROM {pair_coordinates_sql(ALL_PAIRS)}
          WHERE molecule_name IS NOT NULL)
    GROUP BY source, molecule_name, pair_end"""

FEATURE_TABLE = f"""
    SELECT source, id, type, scalar_coupling_constant, {PACKED_COLUMNS} FROM {FLAT_FEATURES}"""
