"""Streaming jobs that incrementally maintain molecular tables from new files, atoms and pairs.

Stored atoms and pairs are clustered by molecule into as many buckets of at most ``bucket_bytes``
as needed. A micro-batch reads only the pages containing its molecules, so its cost scales with
the batch size rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberfit.models.tree_tables import TreeScorer
from emberfit.models.trees import BoostingSettings
from emberfit.operators.columns import null_non_finite
from emberfit.operators.joins import join_endpoints, dedup_first
from emberfit.plans.coupling_models import SETTINGS, export_coupling_models
from emberfit.plans.pair_features import (
    ATOM_KEY,
    FEATURE_SCHEMA,
    MOLECULE,
    count_atom_uses,
    derive_features,
    aggregate_endpoint_statistics,
    find_hot_molecules,
    join_pair_coordinates,
    pack_features,
    read_atoms,
)
from emberfit.plans.updates import find_affected_pairs
from emberfit.sources import deliveries
from emberfit.sources.buckets import BUCKET_BYTES, BucketSpec
from emberfit.sources.schemas import CSV_LINES, STRUCTURES, TEST_PAIRS, TRAIN_PAIRS
from emberfit.sources.tables import stream_table
from emberfit.sources.versioned import VersionedTable
from emberfit.sources.workspace import checkpoint, output_folder
from emberfit.streaming.runner import (
    for_each_batch,
    state_on_disk,
    upsert_changed_groups,
    upsert_streaming_aggregate,
)

PAIR_COORDINATES_SCHEMA = f"""{TEST_PAIRS.ddl},
    atom_0 string, x_0 float, y_0 float, z_0 float, atom_1 string, x_1 float, y_1 float, z_1 float,
    x_diff double, y_diff double, z_diff double"""

# Estimated on-disk size of a pair with its features and prediction. Used only as a layout hint.
PREDICTED_PAIR_BYTES = 200


def stream_pair_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new training-pair CSV files into ``pairs`` and ``rejected_lines``.

    Each file is validated against its own header, so all its lines must arrive in the same batch.
    """
    base_dir = output_folder(spark, output_dir, "streamed-pair-files")
    schema = f"file_name string, line_no bigint, {TRAIN_PAIRS.ddl}"
    accepted_table = VersionedTable(spark, f"{base_dir}/pairs", schema=schema)
    rejected_table = VersionedTable(spark, f"{base_dir}/rejected_lines")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = deliveries.parse_lines(lines_df, TRAIN_PAIRS).persist()
        try:
            accepted_table.append(deliveries.accepted_lines(parsed_df), batch_id)
            rejected_table.append(deliveries.rejected_lines(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    stream_df = stream_table(spark, input_dir, CSV_LINES, files_per_batch)
    for_each_batch(
        stream_df.where(deliveries.belongs_to_table(TRAIN_PAIRS)),
        base_dir,
        process_batch,
    )
    return accepted_table.read()


def stream_first_atoms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Deduplicate into ``atoms``, keeping each atom's lowest ``row_no`` regardless of arrival order."""
    base_dir = output_folder(spark, output_dir, "streamed-atoms")
    stream_df = stream_table(spark, input_dir, STRUCTURES, files_per_batch)
    deduped_df = null_non_finite(dedup_first(stream_df, ATOM_KEY, ["row_no"]))
    with state_on_disk(spark):
        return upsert_streaming_aggregate(
            deduped_df, base_dir, "atoms", ATOM_KEY, BucketSpec(MOLECULE, bucket_bytes)
        )


def stream_attach_late_atoms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Join pairs to deduplicated atoms in ``located_pairs``, whichever side arrives first.

    A stream-stream outer join can neither wait indefinitely nor retract a row, so both sides are
    stored. Each batch joins its new pairs and rejoins those whose atoms it inserted or updated.
    """
    base_dir = output_folder(spark, output_dir, "streamed-located-pairs")
    open_table = _molecule_table_factory(spark, base_dir, bucket_bytes)
    atoms_table = open_table("atoms", ATOM_KEY, STRUCTURES.ddl)
    pairs_table = open_table("located_pairs", ["id"], PAIR_COORDINATES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_atoms_df = batch_df.where("row_no IS NOT NULL").select(
            *STRUCTURES.columns
        )
        changed_df = null_non_finite(
            dedup_first(incoming_atoms_df, ATOM_KEY, ["row_no"])
        )
        if atoms_table.exists(before=batch_id):
            changed_df = _filter_new_or_earlier_atoms(
                changed_df, atoms_table.matching(incoming_atoms_df, before=batch_id)
            )
        changed_df = atoms_table.upsert(changed_df, batch_id)
        pairs_df = batch_df.where("id IS NOT NULL").select(*TEST_PAIRS.columns)
        if pairs_table.exists(before=batch_id):
            existing_pairs_df = pairs_table.matching(
                changed_df, before=batch_id
            ).select(*TEST_PAIRS.columns)
            pairs_df = checkpoint(
                pairs_df.union(_filter_pairs_by_endpoint(existing_pairs_df, changed_df))
            )
        pairs_table.upsert(
            join_pair_coordinates(
                pairs_df, atoms_table.matching(pairs_df).drop("row_no")
            ),
            batch_id,
        )

    combined_df = stream_table(
        spark, input_dir, TEST_PAIRS, files_per_batch
    ).unionByName(
        stream_table(spark, input_dir, STRUCTURES, files_per_batch),
        allowMissingColumns=True,
    )
    for_each_batch(combined_df, base_dir, process_batch)
    return pairs_table.read().drop("atom_index_0", "atom_index_1", "type")


def stream_molecule_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Update each molecule's centroid, bounding box and spread in ``molecule_stats`` as pairs arrive.

    The streaming state holds only a usage count per atom. The counts are exact, so the
    statistics do not depend on how the pairs were batched.
    """
    base_dir = output_folder(spark, output_dir, "streamed-molecule-stats")
    open_table = _molecule_table_factory(spark, base_dir, bucket_bytes)
    atoms_table = _snapshot_atoms(spark, input_dir, open_table)
    counts_df = count_atom_uses(
        stream_table(spark, input_dir, TRAIN_PAIRS, files_per_batch)
    )
    usage_table = open_table("atom_uses", ATOM_KEY, counts_df.schema)
    schema = aggregate_endpoint_statistics(
        usage_table.read(before=0), atoms_table.read(before=0)
    ).schema
    stats_table = open_table("molecule_stats", [MOLECULE, "pair_end"], schema)

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        changed_df = upsert_changed_groups(usage_table, changed_df, batch_id)
        usage_df = (
            usage_table.matching(changed_df)
            if usage_table.exists(before=batch_id)
            else changed_df
        )
        stats_table.upsert(
            aggregate_endpoint_statistics(usage_df, atoms_table.matching(changed_df)),
            batch_id,
        )

    with state_on_disk(spark):
        for_each_batch(counts_df, base_dir, process_batch, "update")
    return stats_table.read()


def stream_predict_couplings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: BoostingSettings = SETTINGS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Upsert features and a prediction for every incoming test pair into ``predictions``.

    A new pair changes its molecule's statistics, so the molecule's existing pairs are rescored
    too. The models are trained on the first call and read from ``models`` on later calls.
    """
    base_dir = output_folder(spark, output_dir, "streamed-couplings")
    models_table = VersionedTable(spark, f"{base_dir}/models")
    if not models_table.exists():
        export_coupling_models(spark, input_dir, base_dir, settings)
    open_table = _molecule_table_factory(spark, base_dir, bucket_bytes)
    scorer = TreeScorer(models_table.read())
    atoms_table = _snapshot_atoms(spark, input_dir, open_table)
    predictions_table = open_table(
        "predictions", ["id"], f"{TEST_PAIRS.ddl}, {FEATURE_SCHEMA}, predictions double"
    )

    def process_batch(pairs_df: DataFrame, batch_id: int) -> None:
        expected_bytes = pairs_df.count() * PREDICTED_PAIR_BYTES
        if predictions_table.exists(before=batch_id):
            pairs_df = find_affected_pairs(
                predictions_table.matching(pairs_df, before=batch_id), pairs_df
            )
        features_df = derive_features(pairs_df, atoms_table.matching(pairs_df))
        predictions_table.upsert(
            scorer.predict(features_df, "type", "predictions"), batch_id, expected_bytes
        )

    for_each_batch(
        stream_table(spark, input_dir, TEST_PAIRS, files_per_batch),
        base_dir,
        process_batch,
    )
    return pack_features(
        predictions_table.read(), "id", "type", trailing=["predictions"]
    )


def _molecule_table_factory(
    spark: SparkSession, base_dir: str, max_bytes: int
) -> Callable[..., VersionedTable]:
    """Return a function that opens a table under ``base_dir``, bucketed by molecule."""

    def open_table(name: str, keys: Sequence[str], schema) -> VersionedTable:
        return VersionedTable(
            spark, f"{base_dir}/{name}", keys, schema, BucketSpec(MOLECULE, max_bytes)
        )

    return open_table


def _snapshot_atoms(
    spark: SparkSession, input_dir: str, open_table: Callable[..., VersionedTable]
) -> VersionedTable:
    """Snapshot the static atoms so they are deduplicated once rather than in every batch."""
    atoms_df = read_atoms(spark, input_dir)
    table = open_table("atoms", ATOM_KEY, atoms_df.schema)
    table.append(atoms_df, number=0)
    return table


def _filter_new_or_earlier_atoms(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming atoms that are new or have a lower ``row_no`` than the existing row."""
    return (
        incoming_df.join(
            existing_df.selectExpr(*ATOM_KEY, "row_no AS known_row_no"),
            ATOM_KEY,
            "left",
        )
        .where("known_row_no IS NULL OR row_no < known_row_no")
        .drop("known_row_no")
    )


def _filter_pairs_by_endpoint(pairs_df: DataFrame, atoms_df: DataFrame) -> DataFrame:
    flags_df = atoms_df.selectExpr(*ATOM_KEY, "true AS found")
    joined_df = join_endpoints(
        pairs_df, flags_df, MOLECULE, "atom_index", find_hot_molecules(pairs_df)
    )
    return joined_df.where("found_0 OR found_1").select(*pairs_df.columns)
