"""Edge-case rows for every input table. All data, including malformed CSV lines, is synthetic."""

from __future__ import annotations

from math import inf, nan

import pyarrow as pa

# The same word in two Unicode normalization forms, which must remain distinct molecule names.
COMPOSED, DECOMPOSED = "café", "café"

FIRST_ID = 1 << 40

# Spark's variable substitution would replace these if they were interpolated into SQL text.
# The coupling type has enough pairs to split.
VARIABLE_MOLECULE = "mol${x}"
VARIABLE_TYPE = "t${x}"

# Rows omit the leading id or row number, which is assigned sequentially from FIRST_ID.
ROWS_WITH_IDS = {
    "structures": [
        ("triangle", 0, "H", 0.0, 0.0, 0.0),
        ("triangle", 1, "H", 3.0, 0.0, 0.0),
        ("triangle", 2, "C", 0.0, 6.0, 0.0),
        ("triangle", 2, "N", 9.0, 9.0, 9.0),
        ("triangle", 65536, "O", 7.0, 7.0, 7.0),
        ("origin", 0, "H", 0.0, 0.0, 0.0),
        ("gaps", 0, None, nan, inf, None),
        ("gaps", 0, "H", 1.0, 1.0, 1.0),
        ("gaps", -1, "C", 1.0, -inf, 2.0),
        ("far", 0, "H", 1000.0001, 0.1, 0.1),
        ("far", 32767, "H", 1000.0002, 0.1, 0.1),
        (COMPOSED, 0, "H", 1.0, 2.0, 3.0),
        ("", 0, "", 4.0, 5.0, 6.0),
        (VARIABLE_MOLECULE, 0, "H", 1.0, 2.0, 3.0),
        (VARIABLE_MOLECULE, 1, "C", 2.0, 4.0, 7.0),
    ],
    "coupling_train": [
        ("triangle", 0, 1, "2JHH", 1.0),
        ("triangle", 0, 2, "1JHC", 2.0),
        ("triangle", 1, 2, None, 3.0),
        ("origin", 0, 5, "1JHC", 4.0),
        ("gaps", 0, -1, "1JHC", inf),
        ("gaps", -1, -1, "1JHC", nan),
        ("gaps", 0, 0, "no target", None),
        ("far", 0, 32767, "it's/odd=\\", 5.0),
        ("far", 32767, 0, "it's/odd=\\", 6.0),
        (COMPOSED, 0, 0, "1jhc", 7.0),
        (DECOMPOSED, 0, 0, "", 8.0),
        ("Triangle ", 0, 1, "1JHC", 9.0),
        ("", 0, 0, "1JHC", 10.0),
        (None, 0, 1, "1JHC", 11.0),
        (None, 0, 1, None, None),
        *[
            (VARIABLE_MOLECULE, idx, 1 - idx, VARIABLE_TYPE, 12.0 + idx)
            for idx in (0, 1)
        ]
        * 110,
    ],
    "coupling_test": [
        ("triangle", 2, 0, "1JHC"),
        ("triangle", 2, 0, "1JHC"),
        ("gaps", 0, -1, "no target"),
        ("far", 0, 32767, "it's/odd=\\"),
        (DECOMPOSED, 0, 0, ""),
        (None, 0, 1, "2JHH"),
        ("unknown", 0, 1, None),
        *[(VARIABLE_MOLECULE, idx, 1 - idx, VARIABLE_TYPE) for idx in (0, 1)] * 3,
    ],
    "mulliken_charges": [
        ("triangle", 0, None),
        ("triangle", 0, 0.5),
        ("origin", 5, inf),
    ],
    "shielding_tensors": [
        ("origin", 5, *[1.0] * 8, 70000.0),
        ("gaps", 0, nan, *[2.0] * 8),
    ],
    "coupling_contributions": [
        ("triangle", 0, 1, "other", 0.25, 0.25, 0.25, 0.25),
        ("triangle", 0, 1, "2JHH", 9.0, 9.0, 9.0, 9.0),
        ("triangle", 2, 0, "1JHC", 2.0, 0.0, 0.0, 0.0),
        ("triangle", 1, 2, None, 3.0, 0.02, 0.0, 0.0),
        ("origin", 0, 5, "1JHC", 4.0, nan, 0.0, 0.0),
        ("gaps", 0, -1, "1JHC", 1.0, 1.0, 1.0, 1.0),
        ("far", 0, 127, "1JHC", 1.0, 1.0, 1.0, 1.0),
    ],
    "pulsar_candidates": [
        (*[1.0] * 8, 1),
        (*[1.0] * 8, None),
        (*[1.0] * 8, 2),
        (*[1.0] * 8, 1 << 32),
        (*[1.0] * 7, nan, 0),
        (*[1.0] * 7, None, 1),
        (-inf, *[1.0] * 7, 1),
    ],
    "digit_images": [
        (None, 1),
        ([], None),
        ([0] * 783, 2),
        ([0] * 785, 2),
        ([0] * 783 + [None], 3),
        ([None] * 784, 3),
        ([0] * 783 + [256], 4),
        ([-1] + [0] * 783, None),
        ([0] * 784, 5),
        ([0] * 784, None),
        ([255] * 784, 10),
        ([255] * 784, 1 << 32),
    ],
}

PAIR_HEADER = "id,molecule_name,atom_index_0,atom_index_1,type,scalar_coupling_constant"

CSV_FILES = {
    "odd_1/coupling_train.csv": [
        PAIR_HEADER,
        '-1,"a,""b""",+1,007," 1JHC ",1.e2',
        '-2,NA,0,1,"",-.5E-1',
        "-3,short,0,1",
        "",
        PAIR_HEADER,
        "-4,m,0,1,1JHC,1.0,surplus",
        '-5,"open,0,1,1JHC,1.0',
        '-6,in"side,0,1,1JHC,1.0',
        '-7,"after"wards,0,1,1JHC,1.0',
        "-8,m,32768,1,1JHC,1.0",
        "-9,m,1.0,1,1JHC,1.0",
        "-10,m, 1,1,1JHC,1.0",
        "-11,m,0,1,1JHC,1e39",
        "-12,m,0,1,1JHC,Infinity",
        "-13,m,0,1,1JHC,1.5f",
        "-14,m,NaN,1,1JHC,1.0",
        "9223372036854775808,m,0,1,1JHC,1.0",
        '-15,"' + 'long ""text"", ' * 5000 + '",0,1,1JHC,NaN',
        f"{FIRST_ID},origin,0,0,1JHC,1.0",
        f"{FIRST_ID + 7},,0,0,,",
        f"-16,{VARIABLE_MOLECULE},1,1,{VARIABLE_TYPE},1.0",
    ],
    "odd_2/coupling_train.csv": [
        '"TYPE",note,Atom_Index_1,atom_index_0,ID,molecule_name',
        f"2JHH,,0,-1,{FIRST_ID},far",
        f"2JHH,,0,-1,{FIRST_ID},gaps",
    ],
    "odd_3/coupling_train.csv": ['id,"molecule_name', "1,m"],
    "odd_4/coupling_train.csv": [PAIR_HEADER],
    "odd_5/not_coupling_train.csv": [
        "a,b,c,d,a",
        "1,1,9223372036854775808,,x",
        "-2,2.5,1,NA",
    ],
    "odd_6/coupling_test.csv": ["", "1,m,0,1,1JHC"],
    "odd_1/structures.csv": [
        "molecule_name,atom_index,atom,x,y,z",
        "triangle,0,F,5,5,5",
        "origin,5,,,,",
        "origin,5,C,1,1,1",
        ",0,H,1,1,1",
        f"{VARIABLE_MOLECULE},0,F,5,5,5",
    ],
    "odd_2/structures.csv": ["Z,atom_index,molecule_name", "2,5,origin", "3,6,origin"],
    "odd_1/dipole_moments.csv": ["molecule_name,X,Y,Z", ",,,", "m,one,2,3"],
    "odd_1/pulsar_candidates.csv": [
        "a,b,c,Target_Class,d,e,f,g,h",
        "1,2,3,1,4,5,6,7,8",
        '"1",2,3,NA,4,5,6,7,8e-1',
        "1,2,3,1.0,4,5,6,7,8",
        "1,2,3,0,4,5,6,7,1e999",
        "1,2,3,0,4,5,6,7",
    ],
    "odd_2/pulsar_candidates.csv": ["a,b,c,d,e,f,g,h", "1,2,3,4,5,6,7,8"],
    "odd_3/pulsar_candidates.csv": [
        "a,b,c,d,e,f,g,h,i,target_class",
        "1,2,3,4,5,6,7,8,9,0",
    ],
}

ROWS_WITHOUT_IDS = {
    "dipole_moments": [("triangle", 1.0, nan, None)] * 2,
    "potential_energy": [("origin", -inf), (DECOMPOSED, -40.0), (DECOMPOSED, -40.0)],
    "network_weights": [],
    "csv_lines": [
        (name, line_no, text)
        for name, lines in CSV_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ],
}

TABLES = [*ROWS_WITH_IDS, *ROWS_WITHOUT_IDS]


def with_edge_case_rows(name: str, table: pa.Table) -> pa.Table:
    """Append the table's edge-case rows in reverse, since results must not depend on row order."""
    if name in ROWS_WITH_IDS:
        rows = [
            (row_id, *row) for row_id, row in enumerate(ROWS_WITH_IDS[name], FIRST_ID)
        ]
    else:
        rows = ROWS_WITHOUT_IDS[name]
    records = [
        dict(zip(table.column_names, row, strict=True)) for row in reversed(rows)
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])
