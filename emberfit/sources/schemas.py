"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

AXES = ("x", "y", "z")
SHIELDING_COMPONENTS = ("xx", "yx", "zx", "xy", "yy", "zy", "xz", "yz", "zz")
CONTRIBUTION_TERMS = ("fc", "sd", "pso", "dso")
TARGET = "scalar_coupling_constant"

CANDIDATE_FEATURES = (
    "profile_mean",
    "profile_std",
    "profile_kurtosis",
    "profile_skewness",
    "curve_mean",
    "curve_std",
    "curve_kurtosis",
    "curve_skewness",
)
CANDIDATE_LABEL = "target_class"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True, eq=False)
class Table:
    """The name and schema of an input table.

    ``fields`` are the columns in its CSV files. ``position`` names the column that holds a row's
    index within its file: stored tables include it, and it is generated when a CSV file is read.
    ``csv_alias`` is another name under which the CSV file is commonly published. All fields are
    required unless listed in ``optional``.
    """

    name: str
    fields: Mapping[str, str]
    position: str | None = None
    csv_alias: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        return ({self.position: "bigint"} if self.position else {}) | dict(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _float_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "float")


def _atom_key_fields(index_type: str) -> dict[str, str]:
    return {"molecule_name": "string", "atom_index": index_type}


def _pair_key_fields(index_type: str) -> dict[str, str]:
    return {
        "molecule_name": "string",
        "atom_index_0": index_type,
        "atom_index_1": index_type,
        "type": "string",
    }


TRAIN_PAIRS = Table(
    "coupling_train",
    {"id": "bigint"} | _pair_key_fields("smallint") | _float_fields(TARGET),
    csv_alias="train",
)
TEST_PAIRS = Table(
    "coupling_test", {"id": "bigint"} | _pair_key_fields("smallint"), csv_alias="test"
)
STRUCTURES = Table(
    "structures",
    _atom_key_fields("int") | {"atom": "string"} | _float_fields(*AXES),
    "row_no",
    optional=("atom",),
)
DIPOLES = Table("dipole_moments", {"molecule_name": "string"} | _float_fields(*AXES))
ENERGIES = Table(
    "potential_energy", {"molecule_name": "string"} | _float_fields("potential_energy")
)
CHARGES = Table(
    "mulliken_charges",
    _atom_key_fields("smallint") | _float_fields("mulliken_charge"),
    "row_no",
)
SHIELDING = Table(
    "shielding_tensors",
    _atom_key_fields("smallint") | _float_fields(*SHIELDING_COMPONENTS),
    "row_no",
    csv_alias="magnetic_shielding_tensors",
)
CONTRIBUTIONS = Table(
    "coupling_contributions",
    _pair_key_fields("tinyint") | _float_fields(*CONTRIBUTION_TERMS),
    "row_no",
    csv_alias="scalar_coupling_contributions",
)
MOLECULAR_TABLES = (
    TRAIN_PAIRS,
    TEST_PAIRS,
    STRUCTURES,
    DIPOLES,
    ENERGIES,
    CHARGES,
    SHIELDING,
    CONTRIBUTIONS,
)

CANDIDATES = Table(
    "pulsar_candidates",
    dict.fromkeys(CANDIDATE_FEATURES, "double") | {CANDIDATE_LABEL: "bigint"},
    "candidate_id",
    optional=(CANDIDATE_LABEL,),
)
IMAGES = Table(
    "digit_images",
    {"pixels": "array<smallint>", "label": "bigint"},
    "image_id",
    optional=("label",),
)
NETWORK_WEIGHTS = Table(
    "network_weights",
    {
        "layer_name": "string",
        "model_name": "string",
        "layer_no": "int",
        "shape": "array<int>",
        "kernel": "array<float>",
        "bias": "array<float>",
    },
)
COUPLING_TREES = Table(
    "coupling_trees",
    {
        "type": "string",
        "tree_no": "int",
        "node_no": "int",
        "is_leaf": "boolean",
        "feature_no": "int",
        "threshold": "double",
        "missing_left": "boolean",
        "left_no": "int",
        "right_no": "int",
        "leaf_value": "double",
    },
)
CSV_LINES = Table(
    "csv_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
