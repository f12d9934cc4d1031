"""The 59 atom-pair features, derived from endpoint coordinates and per-molecule statistics.

Molecule statistics are computed over pair rows, so an atom counts once per pair it is an endpoint
of. The data is skewed: one molecule may hold a third of all pairs, which rules out window functions
over the pairs. Instead, pairs are pre-aggregated to counts per atom, then to one row per molecule.
That summary is joined back to the pairs in a single join: a broadcast join if there are few enough
molecules, otherwise a join with hot molecules salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions import aggregates, geometry
from emberfit.functions.sql import without_whole_stage_codegen
from emberfit.operators.columns import null_non_finite, union_with_source
from emberfit.operators.joins import (
    ENDS,
    PACKED_POINTS,
    join_endpoints,
    can_pack,
    dedup_first,
    has_packable_endpoints,
    join_summary,
    pack_points,
    unpack_endpoints,
)
from emberfit.operators.parallelism import repartition_small_input
from emberfit.operators.skew import HotKeys, find_hot_keys
from emberfit.sources.schemas import AXES, STRUCTURES, TARGET, TEST_PAIRS, TRAIN_PAIRS
from emberfit.sources.tables import read_table

MOLECULE = "molecule_name"
ATOM_KEY = [MOLECULE, "atom_index"]
SOURCES = {"train": TRAIN_PAIRS, "test": TEST_PAIRS}

# Above this size there are too many molecules to broadcast, so the join itself shuffles the pairs.
SMALL_PAIR_BYTES_PER_CORE = 1 << 20

STATISTICS = ("c", "min", "max", "count", "std")
ENDPOINT_STATISTICS = [f"{name}_{axis}" for name in STATISTICS for axis in AXES] + [
    "distance"
]


def _feature_layout() -> dict[str, list[str]]:
    """Map each column of the published feature table to the features it contains."""

    def scalar_columns(*names: str) -> dict[str, list[str]]:
        return {name: [name] for name in names}

    def array_columns(*patterns: str) -> dict[str, list[str]]:
        return {p.format("a"): [p.format(axis) for axis in AXES] for p in patterns}

    layout = scalar_columns(*(f"{axis}_{end}" for end in ENDS for axis in AXES))
    for end in ENDS:
        layout |= array_columns(*(f"{name}_{{}}_{end}" for name in STATISTICS))
        layout |= scalar_columns(f"distance_{end}")
    layout |= scalar_columns(*(f"{axis}_diff" for axis in AXES))
    for end in ENDS:
        layout |= array_columns(
            f"mean_dev_{{}}_{end}", f"var_{{}}_{end}", f"vec_center_{end}_{{}}"
        )
    return layout


FEATURE_LAYOUT = _feature_layout()
FEATURES = [name for names in FEATURE_LAYOUT.values() for name in names]
FEATURE_SCHEMA = ", ".join(
    f"{name} {'bigint' if name.startswith('count_') else 'double'}" for name in FEATURES
)


def first_atom_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate atoms, keeping the first row in file order and the row count as ``copies``."""
    structures = read_table(spark, input_dir, STRUCTURES)
    return null_non_finite(
        dedup_first(structures, ATOM_KEY, ["row_no"], copies="copies")
    )


def attach_pair_atoms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each pair with both atoms' element and coordinates, and their displacement."""
    return join_pair_coordinates(
        read_pairs(spark, input_dir).drop(TARGET), read_atoms(spark, input_dir)
    )


def molecule_end_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute centroid, bounding box, counts and standard deviation per molecule and endpoint."""
    atom_counts = count_atom_uses(read_pairs(spark, input_dir), ["source"])
    return aggregate_endpoint_statistics(
        atom_counts, read_atoms(spark, input_dir), ["source"]
    )


def pair_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature table for all training and test pairs."""
    return pack_features(
        build_all_features(spark, input_dir), "source", "id", "type", TARGET
    )


def read_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the training and test pairs, tagged by ``source``. Non-finite targets become null."""
    tables = {
        source: read_table(spark, input_dir, table) for source, table in SOURCES.items()
    }
    return null_non_finite(union_with_source("source", tables))


def read_atoms(spark: SparkSession, input_dir: str) -> DataFrame:
    return dedup_atoms(read_table(spark, input_dir, STRUCTURES))


def dedup_atoms(df: DataFrame) -> DataFrame:
    """Keep the first row for each atom and replace non-finite values with null."""
    return null_non_finite(dedup_first(df, ATOM_KEY, ["row_no"]).drop("row_no"))


def build_all_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ``derive_features`` on training and test pairs, with separate statistics per source."""
    return derive_features(
        read_pairs(spark, input_dir), read_atoms(spark, input_dir), ["source"]
    )


def build_training_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ``derive_features`` on the training pairs."""
    return derive_features(
        read_table(spark, input_dir, TRAIN_PAIRS), read_atoms(spark, input_dir)
    )


def find_hot_molecules(pairs: DataFrame) -> HotKeys:
    return find_hot_keys(pairs, [MOLECULE], row_id=["id"])


def join_pair_coordinates(pairs: DataFrame, atoms: DataFrame) -> DataFrame:
    """Add the columns of ``atoms`` for both endpoints, and the displacement along each axis."""
    with_coords = join_endpoints(
        pairs, atoms, MOLECULE, "atom_index", find_hot_molecules(pairs)
    )
    return with_coords.withColumns(_displacements())


def count_atom_uses(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each atom's pairs per endpoint, as ``uses_0`` and ``uses_1``. Supports streaming."""
    endpoints = (
        "posexplode(array(atom_index_0, atom_index_1)) AS (pair_end, atom_index)"
    )
    return (
        pairs.where(f"{MOLECULE} IS NOT NULL")
        .selectExpr(*group_cols, MOLECULE, endpoints)
        .groupBy(*group_cols, MOLECULE, F.expr("int(atom_index) AS atom_index"))
        .agg(*(F.expr(f"count_if(pair_end = {end}) AS uses_{end}") for end in ENDS))
    )


def aggregate_molecule_statistics(
    atom_counts: DataFrame, atoms: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``pair_rows``, endpoint statistics and referenced atom coordinates per molecule.

    Window partitions are bounded: each holds one row per atom index, and a pair's index is a
    smallint. Atoms are summed in index order, so a rerun is bit-identical and reuses its saved trees.
    """
    keys = [*group_cols, MOLECULE]
    order_by = ["atom_index"]
    means, stddevs, statistics = {}, {}, {}
    for end, axis in product(ENDS, AXES):
        weight = f"uses_{end}"
        mean = f"c_{axis}_{end}"
        stddev = f"std_{axis}_{end}"
        means[mean] = aggregates.group_mean(axis, weight, keys, order_by)
        stddevs[stddev] = aggregates.weighted_std(axis, weight, mean, keys, order_by)
        statistics |= {
            mean: F.max(mean),
            f"min_{axis}_{end}": aggregates.group_min(axis, weight),
            f"max_{axis}_{end}": aggregates.group_max(axis, weight),
            f"count_{axis}_{end}": aggregates.group_count(axis, weight),
            stddev: F.max(stddev),
        }
    distances = {
        f"distance_{end}": geometry.centroid_sq_norm(
            *(f"c_{axis}_{end}" for axis in AXES)
        )
        for end in ENDS
    }
    return (
        atom_counts.join(atoms, ATOM_KEY, "left")
        .withColumns(means)
        .withColumns(stddevs)
        .groupBy(*keys)
        .agg(
            F.expr("sum(uses_0) AS pair_rows"),
            pack_points("atom_index", AXES),
            *(statistic.alias(name) for name, statistic in statistics.items()),
        )
        .withColumns(distances)
    )


def aggregate_endpoint_statistics(
    atom_counts: DataFrame, atoms: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``aggregate_molecule_statistics`` to one row per molecule and ``pair_end``."""
    endpoint_structs = ", ".join(
        f"struct({end} AS pair_end, pair_rows, "
        + ", ".join(f"{name}_{end} AS {name}" for name in ENDPOINT_STATISTICS)
        + ")"
        for end in ENDS
    )
    molecule_stats = aggregate_molecule_statistics(atom_counts, atoms, group_cols)
    return molecule_stats.selectExpr(
        *group_cols, MOLECULE, f"inline(array({endpoint_structs}))"
    )


def derive_features(
    pairs: DataFrame,
    atoms: DataFrame,
    group_cols: Sequence[str] = (),
    enriched_pairs: DataFrame | None = None,
) -> DataFrame:
    """Add the 59 ``FEATURES`` columns to ``pairs``, or to ``enriched_pairs`` if given.

    ``enriched_pairs`` is a copy of ``pairs`` with extra columns. Molecule statistics cover all given
    pairs with the same ``group_cols`` values, so filter by type or target afterwards: filtering
    first would change the features.
    """
    atoms = atoms.select(*ATOM_KEY, *AXES)
    molecule_stats = aggregate_molecule_statistics(
        count_atom_uses(pairs, group_cols), atoms, group_cols
    )
    df = repartition_small_input(
        pairs if enriched_pairs is None else enriched_pairs,
        "id",
        SMALL_PAIR_BYTES_PER_CORE,
    )
    with_stats = join_summary(
        df, molecule_stats, [*group_cols, MOLECULE], row_id=["id"]
    )
    with_coords = unpack_endpoints(with_stats, "atom_index", AXES)
    if not can_pack([atoms], "atom_index"):
        # Only pairs with an atom index outside the packed range need a join per endpoint.
        is_packable = F.expr(has_packable_endpoints("atom_index"))
        hot_keys = find_hot_molecules(pairs.where(~is_packable))
        out_of_range_pairs = with_stats.where(~is_packable).drop(PACKED_POINTS)
        with_coords = with_coords.where(is_packable).unionByName(
            join_endpoints(out_of_range_pairs, atoms, MOLECULE, "atom_index", hot_keys)
        )
    derived_cols = _displacements()
    for end, axis in product(ENDS, AXES):
        coord = f"{axis}_{end}"
        centroid = f"c_{axis}_{end}"
        derived_cols |= {
            coord: F.expr(f"double({coord})"),
            f"mean_dev_{coord}": geometry.mean_deviation(coord, centroid),
            f"var_{coord}": geometry.group_variance(f"std_{coord}"),
            f"vec_center_{end}_{axis}": geometry.centered_vector(
                coord, centroid, f"distance_{end}"
            ),
        }
    feature_exprs = _alias_expressions({name: name for name in FEATURES})
    return with_coords.withColumns(derived_cols).selectExpr(*df.columns, *feature_exprs)


def pack_features(
    features: DataFrame, *leading: str, trailing: Sequence[str] = ()
) -> DataFrame:
    """Convert to the published schema, packing a feature's three axes into an array like ``c_a_0``."""
    packed = {
        column: f"array({', '.join(names)})" if len(names) > 1 else column
        for column, names in FEATURE_LAYOUT.items()
    }
    return features.selectExpr(*leading, *_alias_expressions(packed), *trailing)


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    columns = columns | {"x_diff": without_whole_stage_codegen(columns["x_diff"])}
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def _displacements() -> dict[str, Column]:
    return {
        f"{axis}_diff": geometry.pair_displacement(f"{axis}_0", f"{axis}_1")
        for axis in AXES
    }
