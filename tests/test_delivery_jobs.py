import pyarrow as pa
import pytest

from emberfit.plans import loading, loading_sql, updates, updates_sql
from emberfit.sources.schemas import SHIELDING
from emberfit.sources.versioned import VersionedTable, read_output
from tests.helpers import assert_same_rows, run_duckdb_query, read_input


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory):
    """Write the csv_lines table out as CSV files and return their root directory."""
    root_dir = tmp_path_factory.mktemp("csv-files")
    lines = read_input(odd_dir, "csv_lines").to_pandas().sort_values("line_no")
    for name, file_lines in lines.groupby("file_name"):
        (root_dir / name).parent.mkdir(exist_ok=True)
        (root_dir / name).write_text(
            "".join(f"{text}\n" for text in file_lines.line_text), "utf-8"
        )
    return str(root_dir)


def test_pair_line_validation_matches_sql_and_expected_values(spark, odd_dir):
    table = loading.read_pair_files(spark, odd_dir).toArrow()
    assert_same_rows(table, run_duckdb_query(odd_dir, loading_sql.VALIDATED_PAIR_LINES))

    rows = [tuple(row.values()) for row in table.to_pylist()]
    lines = {row[1]: row[2:] for row in rows if row[0] == "odd_1/coupling_train.csv"}
    assert sorted(line_no for line_no, line in lines.items() if line[0]) == [
        2,
        3,
        4,
        19,
        20,
        21,
        22,
    ]
    assert lines[2] == (True, -1, 'a,"b"', 1, 7, " 1JHC ", 100.0)
    assert lines[3] == (True, -2, None, 0, 1, None, pytest.approx(-0.05))
    assert lines[6] == (False, *[None] * 6)
    assert 5 not in lines


def test_inferred_types_match_sql_and_expected_values(spark, odd_dir):
    table = loading.infer_csv_schemas(spark, odd_dir).toArrow()
    assert_same_rows(table, run_duckdb_query(odd_dir, loading_sql.INFERRED_COLUMNS))

    rows = sorted(tuple(row.values()) for row in table.to_pylist())
    assert not {"odd_3/coupling_train.csv", "odd_6/coupling_test.csv"} & {
        row[0] for row in rows
    }
    assert [row[2:] for row in rows if row[0] == "odd_5/not_coupling_train.csv"] == [
        ("a", "bigint", 2),
        ("b", "double", 2),
        ("c", "double", 2),
        ("d", "double", 0),
        ("a", "string", 1),
    ]


@pytest.mark.parametrize("source", ["odd_dir", "csv_dir"])
def test_candidate_lines_match_sql_for_table_and_file_sources(
    spark, odd_dir, source, request
):
    lines_df = loading.read_candidate_files(spark, request.getfixturevalue(source))
    assert_same_rows(lines_df, run_duckdb_query(odd_dir, loading_sql.CANDIDATE_LINES))


def test_load_writes_typed_tables_and_rejected_lines(
    spark, odd_dir, csv_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    counts = loading.load_molecule_files(spark, csv_dir, output_dir).toArrow()
    assert_same_rows(counts, run_duckdb_query(odd_dir, loading_sql.LOAD_COUNTS))
    validated_sql = loading_sql.validated_lines_sql(SHIELDING)
    accepted_sql = f"SELECT * EXCLUDE (accepted) FROM ({validated_sql}) WHERE accepted"
    assert_same_rows(
        read_output(spark, f"{output_dir}/shielding_tensors"),
        run_duckdb_query(odd_dir, accepted_sql),
    )

    rejected_rows = read_output(spark, f"{output_dir}/rejected_lines").collect()
    rejection_reasons = {
        row.line_no: row.fault
        for row in rejected_rows
        if row.file_name == "odd_1/coupling_train.csv"
    }
    assert len(rejected_rows) == sum(counts["rejected_rows"].to_pylist())
    assert [rejection_reasons[line_no] for line_no in (7, 8, 11)] == [
        "more fields than the header",
        "broken quoting",
        "no smallint in atom_index_0",
    ]

    reload_counts_df = loading.load_molecule_files(spark, empty_dir, output_dir)
    assert_same_rows(
        reload_counts_df, run_duckdb_query(empty_dir, loading_sql.LOAD_COUNTS)
    )
    assert read_output(spark, f"{output_dir}/shielding_tensors").isEmpty()


@pytest.mark.parametrize(
    "job, sql, table_name",
    [
        (updates.merge_structure_files, updates_sql.MERGED_ATOMS, "atoms"),
        (
            updates.refresh_pair_features,
            updates_sql.REFRESHED_FEATURES,
            "pair_features",
        ),
    ],
    ids=["atoms", "features"],
)
def test_update_is_incremental_and_idempotent(
    spark, odd_dir, tmp_path, job, sql, table_name
):
    expected: pa.Table = run_duckdb_query(odd_dir, sql)
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)
    snapshot, delta, _ = VersionedTable(spark, str(tmp_path / table_name)).versions()
    assert snapshot.kind == "full" != delta.kind
    assert 0 < spark.read.parquet(delta.path).count() < len(expected)
