"""Test streaming jobs with input randomly split into batches and ingested over multiple runs."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from emberfit.plans import image_preparation_sql, loading_sql
from emberfit.sources import buckets
from emberfit.sources.versioned import VersionedTable, read_output
from emberfit.streaming import (
    classifiers,
    classifiers_sql,
    molecules,
    molecules_sql,
    runner,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    read_input,
    get_scan_metric,
    write_input,
)


class IncrementalInputFolder:
    """An input folder that receives ``streamed_tables`` in three parts, never splitting a CSV file."""

    def __init__(self, spark, root: Path, source_dir: str, *streamed_tables: str):
        self.spark = spark
        self.input_dir = str(root / "input")
        self.output_dir = str(root / "output")
        self._tables = {name: read_input(source_dir, name) for name in streamed_tables}
        for name in {"structures", "coupling_train", "network_weights"} - set(
            streamed_tables
        ):
            write_input(root / "input", name, read_input(source_dir, name))

    def deliver(self, *part_ids: int) -> None:
        for name, table in self._tables.items():
            _, group_ids = np.unique(table[0].to_numpy(), return_inverse=True)
            row_part_ids = np.random.default_rng(0).integers(0, 3, len(table))[
                group_ids
            ]
            folder = Path(self.input_dir) / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            for part_id in part_ids:
                path = folder / f"{part_id}.parquet"
                pq.write_table(table.filter(row_part_ids == part_id), path)
                # Spark processes files in modification time order, so timestamps must be unique.
                os.utime(path, (1e9 + part_id,) * 2)

    def run(self, job, **options):
        return job(
            self.spark, self.input_dir, self.output_dir, files_per_batch=1, **options
        )


@pytest.fixture
def arriving(spark, tmp_path):
    return partial(IncrementalInputFolder, spark, tmp_path)


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Crash a stream after its first write of version 1, before Spark commits, then restart it."""

    def run(source: IncrementalInputFolder, job, **options):
        original_write = VersionedTable._write

        def write_then_crash(table, save, kind, number, *args):
            result = original_write(table, save, kind, number, *args)
            if number == 1:
                raise RuntimeError("made-up crash")
            return result

        source.deliver(0, 1)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(VersionedTable, "_write", write_then_crash)
            source.run(job, **options)
        source.deliver(2)
        return source.run(job, **options)

    return run


UPSERTING_STREAMS = {
    molecules.stream_first_atoms: (["structures"], molecules_sql.FIRST_ATOMS),
    molecules.stream_attach_late_atoms: (
        ["coupling_test", "structures"],
        molecules_sql.TEST_PAIR_COORDINATES,
    ),
    molecules.stream_molecule_stats: (
        ["coupling_train"],
        molecules_sql.TRAINING_ENDPOINT_STATISTICS,
    ),
    classifiers.stream_candidate_scaler: (
        ["pulsar_candidates"],
        classifiers_sql.CANDIDATE_SCALER,
    ),
    classifiers.stream_image_accuracy: (
        ["digit_images"],
        classifiers_sql.ACCURACY_PER_DIGIT,
    ),
}


@pytest.mark.parametrize("job", UPSERTING_STREAMS)
def test_upsert_stream_recovers_from_crash(odd_dir, arriving, run_with_a_crash, job):
    streamed_tables, sql = UPSERTING_STREAMS[job]
    assert_same_rows(
        run_with_a_crash(arriving(odd_dir, *streamed_tables), job),
        run_duckdb_query(odd_dir, sql),
    )


@pytest.mark.parametrize("job", list(UPSERTING_STREAMS)[:3])
def test_upsert_stream_recovers_from_crash_as_bucket_count_grows(
    odd_dir, arriving, run_with_a_crash, configure, job
):
    configure("spark.sql.shuffle.partitions", 2)
    streamed_tables, sql = UPSERTING_STREAMS[job]
    source = arriving(odd_dir, *streamed_tables)
    assert_same_rows(
        run_with_a_crash(source, job, bucket_bytes=6000), run_duckdb_query(odd_dir, sql)
    )
    assert list(Path(source.output_dir).glob("*/*2-merged_*/bucket_no=1"))


def test_small_batch_reads_only_matching_pages_and_writes_only_changed_rows(
    spark, medium_dir, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setitem(buckets.PAGE_OPTIONS, "parquet.page.row.count.limit", 100)
    job = partial(molecules.stream_molecule_stats, bucket_bytes=500_000)
    source = IncrementalInputFolder(spark, tmp_path, medium_dir, "coupling_train")
    pairs = read_input(medium_dir, "coupling_train")
    molecule_names = pc.unique(pairs["molecule_name"])[:100]
    is_late = pc.field("molecule_name").isin(molecule_names) & (
        pc.field("atom_index_1") < 2
    )
    write_input(
        tmp_path / "input/coupling_train.parquet", "bulk", pairs.filter(~is_late)
    )
    source.run(job)

    atom_rows_scanned = []
    original_matching = VersionedTable.matching

    def matching_with_metrics(table, rows):
        if table.path.endswith("/atoms"):
            atom_rows_scanned.append(
                get_scan_metric(original_matching(table, rows), "numOutputRows")
            )
        return original_matching(table, rows)

    monkeypatch.setattr(VersionedTable, "matching", matching_with_metrics)
    write_input(
        tmp_path / "input/coupling_train.parquet", "late", pairs.filter(is_late)
    )
    assert_same_rows(
        source.run(job),
        run_duckdb_query(medium_dir, molecules_sql.TRAINING_ENDPOINT_STATISTICS),
    )
    assert 0 < sum(atom_rows_scanned) < len(read_input(medium_dir, "structures")) / 5
    first_batch_bytes, second_batch_bytes = (
        sum(
            path.stat().st_size
            for path in tmp_path.glob(f"output/*/{batch_id:012d}-*/**/*.parquet")
        )
        for batch_id in (0, 1)
    )
    assert 0 < second_batch_bytes < first_batch_bytes / 20


def test_per_atom_state_uses_rocksdb_state_store(spark, tiny_dir, tmp_path):
    molecules.stream_first_atoms(spark, tiny_dir, str(tmp_path))
    assert runner.ROCKS_DB in (tmp_path / "stream_checkpoint/offsets/0").read_text()
    assert spark.conf.get(runner.STATE_STORE_SETTING, None) is None


def test_crash_between_table_writes_does_not_drop_or_duplicate_lines(
    spark, odd_dir, arriving, run_with_a_crash
):
    source = arriving(odd_dir, "csv_lines")
    accepted_df = run_with_a_crash(source, molecules.stream_pair_files)
    assert_same_rows(
        accepted_df, run_duckdb_query(odd_dir, molecules_sql.ACCEPTED_PAIR_LINES)
    )
    rejected_df = read_output(spark, f"{source.output_dir}/rejected_lines")
    sql = f"SELECT file_name, line_no FROM ({loading_sql.VALIDATED_PAIR_LINES}) WHERE NOT accepted"
    assert_same_rows(
        rejected_df.select("file_name", "line_no"), run_duckdb_query(odd_dir, sql)
    )


def test_classifies_images_once_and_quarantines_malformed_images(
    spark, odd_dir, arriving
):
    source = arriving(odd_dir, "digit_images")
    for part_ids in ([0], [1, 2], []):
        source.deliver(*part_ids)
        result_df = source.run(classifiers.stream_classify_images)
    assert_same_rows(
        result_df, run_duckdb_query(odd_dir, classifiers_sql.IMAGE_CLASSES)
    )
    quarantined_df = spark.read.parquet(f"{source.output_dir}/images").where(
        "NOT usable"
    )
    malformed_sql = f"""SELECT image_id, status FROM ({image_preparation_sql.IMAGE_STATUSES})
                    WHERE status IN ('no_pixels', 'wrong_size', 'bad_pixel')"""
    assert_same_rows(
        quarantined_df.select("image_id", "status"),
        run_duckdb_query(odd_dir, malformed_sql),
    )


def test_streamed_scores_match_reference_sql(spark, odd_dir):
    scores_df = classifiers.stream_score_candidates(spark, odd_dir)
    assert_same_rows(
        scores_df, run_duckdb_query(odd_dir, classifiers_sql.SCORES_OF_ALL_CANDIDATES)
    )


def test_candidate_scaler_is_not_refit_after_restart(odd_dir, arriving):
    source = arriving(odd_dir, "pulsar_candidates")
    source.deliver(0)
    _, first_batch_features, _ = brute_force.load_labeled_candidates(source.input_dir)
    source.run(classifiers.stream_score_candidates)
    source.deliver(1, 2)
    scores = source.run(classifiers.stream_score_candidates).toPandas()
    scores = scores.set_index("candidate_id")

    ids, features, _ = brute_force.load_labeled_candidates(odd_dir)
    layers = brute_force.load_layers(odd_dir, "pulsar_mlp")
    expected = brute_force.logits(
        layers, brute_force.standardize(features, first_batch_features)
    )
    assert len(scores) == len(read_input(odd_dir, "pulsar_candidates"))
    np.testing.assert_allclose(
        scores.loc[ids, ["logit_0", "logit_1"]], expected, atol=1e-10
    )


def test_single_pass_digit_training_meets_accuracy_threshold(spark, medium_dir):
    predictions = classifiers.stream_train_digits(spark, medium_dir).toPandas()
    test_predictions = predictions[predictions.split == "test"]
    assert 0.17 <= len(test_predictions) / len(predictions) <= 0.23
    assert (test_predictions.predicted_class == test_predictions.label).mean() >= 0.7
