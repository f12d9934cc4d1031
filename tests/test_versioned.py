import re
from pathlib import Path

import pytest

from emberfit.sources import buckets, versioned
from emberfit.sources.buckets import BucketSpec
from emberfit.sources.versioned import VersionedTable, read_output, write_output
from tests.helpers import (
    collect_sorted_tuples,
    assert_same_rows,
    get_executed_plan,
    get_scan_metric,
)


@pytest.fixture
def rows(spark):
    def create_df(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(key, value)"
        )

    return create_df


def create_atoms_df(spark, start: int, stop: int, seed: int = 0):
    """Create 20 rows with incompressible values for each molecule in [start, stop)."""
    return spark.range(20 * start, 20 * stop, numPartitions=2).selectExpr(
        "'mol ' || (id DIV 20) AS name",
        "int(id % 20) AS place",
        f"xxhash64({seed}, id) AS value",
    )


def create_atom_table(
    spark, folder, max_bytes: int = buckets.BUCKET_BYTES
) -> VersionedTable:
    return VersionedTable(
        spark, str(folder), ["name", "place"], None, BucketSpec("name", max_bytes)
    )


def bytes_in(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def test_rerun_replaces_content_without_deleting_previous_version(
    spark, rows, tmp_path
):
    first_df = write_output(rows((1, "old")), str(tmp_path))
    write_output(rows((2, "new")), str(tmp_path))
    assert collect_sorted_tuples(read_output(spark, str(tmp_path))) == [(2, "new")]
    assert collect_sorted_tuples(first_df) == [(1, "old")]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows((1, "kept")), number=0)
    failing_df = spark.range(8).selectExpr(
        "int(id) key", "if(id = 7, raise_error('stop'), 'x') value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, number=1)
    assert not table.has_version(1)
    assert collect_sorted_tuples(read_output(spark, str(tmp_path))) == [(1, "kept")]
    table.replace(rows((2, "retried")), number=1)
    assert collect_sorted_tuples(table.read()) == [(2, "retried")]


def test_write_with_same_version_number_is_idempotent(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(rows((1, "a")), number=0)
    table.append(rows((1, "b")), number=1)
    assert collect_sorted_tuples(table.append(rows((1, "replayed")), number=1)) == [
        (1, "b")
    ]
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (1, "b")]
    assert collect_sorted_tuples(table.read(before=1)) == [(1, "a")]


def test_read_returns_latest_upsert_before_and_after_compaction(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id in range(5):
        updates = {9: f"v{batch_id}", batch_id: f"v{batch_id}"}
        table.upsert(rows(*updates.items()).coalesce(1), batch_id)
        expected |= updates
        assert collect_sorted_tuples(
            read_output(spark, str(tmp_path), ["key"])
        ) == sorted(expected.items())
    assert [version[:2] for version in table.versions()] == [
        (3, "merged"),
        (4, "changed"),
    ]
    with pytest.raises(ValueError, match="needs its keys"):
        read_output(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read(before=2)) == [
        (0, "v0"),
        (1, "v1"),
        (9, "v1"),
    ]


def test_small_upserts_are_compacted_without_rewriting_base_version(spark, tmp_path):
    table = create_atom_table(spark, tmp_path, 200_000)
    table.upsert(create_atoms_df(spark, 0, 3000))
    base_version = table.versions()[0]
    bytes_before = bytes_in(tmp_path)
    for batch_id in range(1, 11):
        table.upsert(
            create_atoms_df(spark, 0, 100 if batch_id % 5 else 0, seed=batch_id)
        )
    assert table.versions()[0] == base_version and len(table.versions()) <= 5
    assert bytes_in(tmp_path) - bytes_before < bytes_before / 2
    expected_df = create_atoms_df(spark, 0, 100, seed=9).union(
        create_atoms_df(spark, 100, 3000)
    )
    assert_same_rows(read_output(spark, str(tmp_path), table.keys), expected_df)
    assert_same_rows(
        table.matching(create_atoms_df(spark, 5, 7), before=9),
        create_atoms_df(spark, 5, 7, seed=8),
    )


def test_bytes_written_grow_almost_linearly_with_batch_count():
    live_sizes, cumulative_bytes = [], [0]
    for _ in range(3200):
        live_sizes.append(1)
        sizes_to_merge = live_sizes[versioned.find_merge_start(live_sizes) :]
        live_sizes[len(live_sizes) - len(sizes_to_merge) :] = (
            [sum(sizes_to_merge)] if sizes_to_merge else []
        )
        cumulative_bytes.append(cumulative_bytes[-1] + 1 + sum(sizes_to_merge))
        assert len(live_sizes) <= 18
    assert cumulative_bytes[200] < 5 * 200 and cumulative_bytes[3200] < 7 * 3200


def test_bucket_count_grows_to_keep_buckets_within_size_limit(spark, tmp_path):
    bucket_counts = []
    for batch_id in range(6):
        table = create_atom_table(spark, tmp_path, 60_000)
        table.upsert(create_atoms_df(spark, 50 << batch_id, 100 << batch_id), batch_id)
        bucket_counts.append(table.versions()[0].buckets)
    assert (
        bucket_counts == sorted(bucket_counts)
        and bucket_counts[-1] >= 10 * bucket_counts[0]
    )
    assert max(map(bytes_in, tmp_path.glob("*/bucket_no=*"))) <= 60_000
    assert_same_rows(table.read(), create_atoms_df(spark, 50, 3200))


def test_lookup_scans_similar_row_count_in_10x_larger_table(spark, tmp_path):
    rows_scanned = []
    for num_molecules in (10_000, 100_000):
        table = create_atom_table(spark, tmp_path / str(num_molecules))
        table.append(create_atoms_df(spark, 0, num_molecules))
        matched_df = table.matching(create_atoms_df(spark, 500, 600))
        assert_same_rows(matched_df, create_atoms_df(spark, 500, 600))
        rows_scanned.append(get_scan_metric(matched_df, "numOutputRows"))
    assert rows_scanned[1] < 1.3 * rows_scanned[0] and rows_scanned[1] < 110_000
    assert table.versions()[0].buckets > 1
    assert (
        get_scan_metric(table.matching(create_atoms_df(spark, 7, 8)), "numFiles") == 1
    )


def test_lookup_prunes_pages_when_keys_exceed_single_filter_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "VALUES_PER_FILTER", 10)
    monkeypatch.setattr(buckets, "BYTES_PER_FILTER", 1 << 19)
    table = create_atom_table(spark, tmp_path, 1 << 20)
    table.append(create_atoms_df(spark, 0, 10_000))
    num_buckets = table.versions()[0].buckets
    for num_molecules in (11, 35):
        matched_df = table.matching(create_atoms_df(spark, 0, num_molecules))
        assert_same_rows(matched_df, create_atoms_df(spark, 0, num_molecules))
        assert get_scan_metric(matched_df, "numOutputRows") <= 1100 * num_molecules
        assert (
            get_scan_metric(matched_df, "numFiles") < num_buckets + num_molecules / 10
        )
    dense_lookup_df = table.matching(create_atoms_df(spark, 0, 10 * num_buckets + 1))
    assert "Join" in get_executed_plan(dense_lookup_df)
    assert_same_rows(dense_lookup_df, create_atoms_df(spark, 0, 10 * num_buckets + 1))


def test_multi_filter_lookup_returns_only_latest_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "VALUES_PER_FILTER", 3)
    monkeypatch.setattr(buckets, "BYTES_PER_FILTER", 10_000)
    table = create_atom_table(spark, tmp_path, 20_000)
    for seed, num_molecules in enumerate((300, 6, 3)):
        table.upsert(create_atoms_df(spark, 0, num_molecules, seed))
    assert len(table.versions()) == 3 < table.versions()[0].buckets
    expected_df = (
        create_atoms_df(spark, 0, 3, 2)
        .union(create_atoms_df(spark, 3, 6, 1))
        .union(create_atoms_df(spark, 6, 9))
    )
    assert_same_rows(table.matching(create_atoms_df(spark, -2, 9)), expected_df)


@pytest.mark.parametrize("listed", [400, 0], ids=["filtered", "joined"])
def test_lookup_matches_edge_case_keys_exactly_and_ignores_nulls(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(buckets, "MAX_LISTED_VALUES", listed)
    names = ["it's ${x}", "", "é" * 300, "mol 1 ", None]
    schema = "name string, place int, value bigint"
    edge_cases_df = spark.createDataFrame(
        [(name, 0, 1) for name in names], schema
    ).coalesce(1)
    table = create_atom_table(spark, tmp_path, 20_000)
    table.upsert(
        create_atoms_df(spark, 0, 200).union(
            edge_cases_df.selectExpr("name", "place", "0L")
        )
    )
    table.upsert(edge_cases_df.dropna())
    table.upsert(edge_cases_df.limit(0))
    assert_same_rows(table.matching(edge_cases_df), edge_cases_df.dropna())
    assert table.matching(edge_cases_df.limit(0)).collect() == []


def test_interrupted_compaction_completes_on_batch_replay(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_compact", lambda *_: 1 / 0)
        create_atom_table(spark, tmp_path, 20_000).upsert(
            create_atoms_df(spark, 0, 100), 0
        )
    # Simulate partial output left by the interrupted compaction.
    (tmp_path / "000000000000-merged_0_3-torn/bucket_no=0").mkdir(parents=True)
    for _ in range(2):
        table = create_atom_table(spark, tmp_path, 20_000)
        assert_same_rows(
            table.upsert(create_atoms_df(spark, 0, 1, seed=1), 0),
            create_atoms_df(spark, 0, 100),
        )
    assert [version.kind for version in table.versions()] == ["merged"]
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 2
    assert_same_rows(table.read(), create_atoms_df(spark, 0, 100))


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert (
        VersionedTable(spark, str(tmp_path / "t"), schema="key int").read().collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path / "t"))


def test_merge_on_read_does_not_shuffle_wide_table(
    spark, configure, monkeypatch, tmp_path
):
    def create_wide_df(ids_df, key_expr: str, seed: int):
        value_exprs = (f"hash(id, {seed}, {i}) AS value_{i}" for i in range(20))
        return ids_df.selectExpr(f"{key_expr} AS key", *value_exprs)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    monkeypatch.setattr(versioned, "MIN_MASKED_BYTES", 0)
    base_df = create_wide_df(
        spark.range(6000, numPartitions=2), "nullif(id % 5000, 8)", 0
    )
    updates_df = create_wide_df(spark.range(1100, 5200, 7, 1), "id", 1)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(base_df)
    table.upsert(updates_df)
    merged_df = read_output(spark, str(tmp_path), ["key"])
    assert merged_df.columns == base_df.columns
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        base_df.join(updates_df, "key", "left_anti").union(updates_df)
    )
    assert not re.search(
        r"Exchange hashpartitioning|\bSort\b", get_executed_plan(merged_df)
    )


@pytest.mark.parametrize("expected_bytes, writes", [(150_000, 1), (30_000, 2), (0, 2)])
def test_upsert_with_accurate_size_estimate_writes_once(
    spark, tmp_path, expected_bytes, writes
):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark, str(tmp_path), ["key"], wide_df.schema, BucketSpec("key", 40_000)
        )

    wide_df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS key", "sha2(string(id), 256) text"
    )
    open_table().upsert(wide_df, 3, expected_bytes)
    open_table().upsert(wide_df, 3, expected_bytes)
    (version,) = open_table().versions()
    assert version.buckets > 4 and len(list(tmp_path.iterdir())) == writes
    updates_df = wide_df.where("key < 5").selectExpr("key", "'new' AS text")
    open_table().upsert(updates_df, expected_bytes=expected_bytes)
    assert_same_rows(open_table().read(), wide_df.where("key >= 5").union(updates_df))
    assert_same_rows(open_table().matching(updates_df), updates_df)
