"""DuckDB SQL equivalents of ``side_tables``."""

from __future__ import annotations

from emberfit.plans.pair_features_sql import ENDS, finite_or_null, dedup_first_sql

_SHIELDING = ("xx", "yx", "zx", "xy", "yy", "zy", "xz", "yz", "zz")
_PER_ATOM_TABLES = ("structures", "mulliken_charges", "shielding_tensors")
_PER_MOLECULE_TABLES = ("dipole_moments", "potential_energy")


def _endpoint_columns(end: str) -> str:
    columns = [("structures", axis) for axis in "xyz"] + [
        ("mulliken_charges", "mulliken_charge")
    ]
    columns += [("shielding_tensors", component) for component in _SHIELDING]
    exprs = (
        f"{finite_or_null(f'{table}_{end}.{name}')} AS {name}_{end}"
        for table, name in columns
    )
    return f"structures_{end}.atom AS atom_{end}, {', '.join(exprs)}"


def _is_matched(table: str) -> str:
    same_molecule = f"SELECT 1 FROM {table} t WHERE t.molecule_name = p.molecule_name"
    if table in _PER_MOLECULE_TABLES:
        return f"EXISTS ({same_molecule})"
    return " AND ".join(
        f"EXISTS ({same_molecule} AND t.atom_index = p.atom_index_{end})"
        for end in ENDS
    )


_ATOM_JOINS = " ".join(
    f"""LEFT JOIN {dedup_first_sql(table)} {table}_{end}
               ON {table}_{end}.molecule_name = p.molecule_name
              AND {table}_{end}.atom_index = p.atom_index_{end}"""
    for end in ENDS
    for table in _PER_ATOM_TABLES
)

MASTER_TABLE = f"""
    SELECT p.id, p.molecule_name, p.type,
           {finite_or_null("p.scalar_coupling_constant")} AS scalar_coupling_constant,
           {finite_or_null("d.x")} AS dipole_x, {finite_or_null("d.y")} AS dipole_y, {finite_or_null("d.z")} AS dipole_z,
           {finite_or_null("e.potential_energy")} AS potential_energy,
           {_endpoint_columns("0")}, {_endpoint_columns("1")}
    FROM coupling_train p
    LEFT JOIN (SELECT DISTINCT * FROM dipole_moments) d ON d.molecule_name = p.molecule_name
    LEFT JOIN (SELECT DISTINCT * FROM potential_energy) e ON e.molecule_name = p.molecule_name
    {_ATOM_JOINS}"""

UNMATCHED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{table}' AS table_name, count(*) AS pair_rows,
               count(*) FILTER (NOT is_matched) AS unmatched_rows,
               count(DISTINCT molecule_name) FILTER (NOT is_matched) AS unmatched_molecules
        FROM (SELECT molecule_name, {_is_matched(table)} AS is_matched FROM coupling_{source} p)"""
    for source in ("train", "test")
    for table in _PER_ATOM_TABLES + _PER_MOLECULE_TABLES
)

CONTRIBUTION_CHECKS = f"""
    SELECT p.id,
           {finite_or_null("c.fc::DOUBLE + c.sd::DOUBLE + c.pso::DOUBLE + c.dso::DOUBLE")}
               AS contribution_sum,
           CASE WHEN c.row_no IS NULL THEN 'unmatched'
                WHEN contribution_sum IS NULL OR isfinite(scalar_coupling_constant) IS NOT TRUE
                THEN 'incomplete'
                WHEN abs(contribution_sum - scalar_coupling_constant::DOUBLE) <= 0.01::DOUBLE
                THEN 'agrees'
                ELSE 'differs' END AS status
    FROM coupling_train p
    LEFT JOIN {dedup_first_sql("coupling_contributions", "molecule_name, atom_index_0, atom_index_1")} c
    USING (molecule_name, atom_index_0, atom_index_1)"""
