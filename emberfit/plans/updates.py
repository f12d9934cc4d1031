"""Incrementally update stored tables from delivered CSV files.

Each job creates its table on the first run. It then computes only the rows affected by the
deliveries and commits them in a single write, so it is idempotent and safe to interrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.operators.columns import null_non_finite
from emberfit.operators.joins import dedup_first, dedup_last, filter_matching_rows
from emberfit.plans.pair_features import (
    ATOM_KEY,
    MOLECULE,
    derive_features,
    dedup_atoms,
    pack_features,
    read_atoms,
)
from emberfit.sources.deliveries import accepted_lines, parse_lines, read_raw_lines
from emberfit.sources.schemas import AXES, STRUCTURES, TARGET, TRAIN_PAIRS
from emberfit.sources.tables import read_table
from emberfit.sources.versioned import VersionedTable
from emberfit.sources.workspace import materialize, output_folder

DELIVERY_ORDER = ["file_name", "line_no"]


def merge_structure_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly delivered atoms to the ``atoms`` table, keeping the first row per atom.

    ``origin`` is 'stored' or the name of the atom's source file.
    """
    table = VersionedTable(
        spark, f"{output_folder(spark, output_dir, 'merged-atoms')}/atoms"
    )
    if not table.exists():
        table.replace(
            read_atoms(spark, input_dir).withColumn("origin", F.lit("stored"))
        )
    incoming = accepted_lines(parse_lines(read_raw_lines(spark, input_dir), STRUCTURES))
    deduped = dedup_first(
        incoming.where(f"{MOLECULE} IS NOT NULL"), ATOM_KEY, DELIVERY_ORDER
    )
    deduped = materialize(deduped, "delivered-atoms")
    # Filter the existing atoms first so the anti-join does not shuffle the whole table.
    new_atoms = deduped.join(
        filter_atoms_by_molecule(table.read(), deduped), ATOM_KEY, "left_anti"
    )
    table.append(new_atoms.selectExpr(*ATOM_KEY, "atom", *AXES, "file_name AS origin"))
    return table.read()


def refresh_pair_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered training pairs by id into the stored ``pair_features`` table.

    Keeps the last delivered row per id. Features are recomputed only for molecules that gained or
    lost a pair. Pairs and features share one table, so they always stay consistent.
    """
    folder = output_folder(spark, output_dir, "refreshed-features")
    table = VersionedTable(spark, f"{folder}/pair_features", keys=["id"])
    structures = read_table(spark, input_dir, STRUCTURES)
    if not table.exists():
        pairs = null_non_finite(read_table(spark, input_dir, TRAIN_PAIRS))
        table.replace(derive_features(pairs, dedup_atoms(structures)))
    lines = accepted_lines(parse_lines(read_raw_lines(spark, input_dir), TRAIN_PAIRS))
    incoming = dedup_last(lines, ["id"], DELIVERY_ORDER).drop(*DELIVERY_ORDER)
    affected = find_affected_pairs(
        table.read(), materialize(incoming, "delivered-pairs")
    )
    table.upsert(
        derive_features(
            affected, dedup_atoms(filter_atoms_by_molecule(structures, affected))
        )
    )
    return pack_features(table.read(), "id", "type", TARGET)


def find_affected_pairs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the pairs whose features change when ``incoming`` is upserted by id into ``existing``.

    These are the incoming pairs plus all other pairs in their new or previous molecules.
    """
    existing = existing.select(*incoming.columns)
    replaced = existing.join(incoming, "id", "left_semi")
    molecules = incoming.select(MOLECULE).union(replaced.select(MOLECULE))
    related = filter_matching_rows(existing, molecules, MOLECULE, ["id"]).join(
        incoming, "id", "left_anti"
    )
    return materialize(related.unionByName(incoming), "revised-pairs")


def filter_atoms_by_molecule(atoms: DataFrame, molecules: DataFrame) -> DataFrame:
    """Return the atoms whose molecule name appears in ``molecules``."""
    return filter_matching_rows(atoms, molecules, MOLECULE)
