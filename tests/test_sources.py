from pathlib import Path
from types import SimpleNamespace

import pytest

from emberfit.sources import candidates, csv_files, images, schemas, workspace
from emberfit.sources.tables import read_table
from tests.helpers import (
    collect_sorted_tuples,
    assert_same_rows,
    read_input,
    write_input,
)


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_declared_types_resolve_by_name_and_others_are_inferred(spark, tmp_path):
    path = write(
        tmp_path / "t.csv", "B,a,other,note", '1,2,0.5,"say ""hi"", twice"', "NA,,1,x"
    )
    df = csv_files.read_csv_typed(
        spark, path, {"a": "tinyint", "b": "float", "absent": "int"}
    )
    assert df.dtypes == [
        ("b", "float"),
        ("a", "tinyint"),
        ("other", "double"),
        ("note", "string"),
    ]
    assert collect_sorted_tuples(df) == [
        (1.0, 2, 0.5, 'say "hi", twice'),
        (None, None, 1.0, "x"),
    ]


def test_value_out_of_range_for_declared_type_fails_scan(spark, tmp_path):
    path = write(tmp_path / "t.csv", "a", "300")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_files.read_csv_typed(spark, path, {"a": "tinyint"}).collect()


def test_float_columns_accept_inf_and_nan_variants_but_reject_text(spark, tmp_path):
    path = write(
        tmp_path / "t.csv", "a", "inf", "-inf", "nan", "Infinity", "-INF", "NaN", "1e-2"
    )
    values = [
        row.a
        for row in csv_files.read_csv_typed(spark, path, {"a": "double"}).collect()
    ]
    assert str(values) == "[inf, -inf, nan, inf, -inf, nan, 0.01]"
    path = write(tmp_path / "u.csv", "a", "one")
    with pytest.raises(Exception, match="no float in column a: one"):
        csv_files.read_csv_typed(spark, path, {"a": "float"}).collect()


def test_numeric_columns_with_nan_or_inf_are_inferred_as_double(spark, tmp_path):
    lines = [
        "a,b.c,only,late,text,word,empty,whole",
        "1.5,2,nan,,1,x,,1",
        "nan,inf,NA,1,inf,1,,2",
    ]
    path = write(tmp_path / "t.csv", *lines, "NaN,-inf,-INF,infinity,info,nan,,3")
    df = csv_files.read_csv_inferred(spark, path)
    assert [dtype for _, dtype in df.dtypes] == ["double"] * 4 + ["string"] * 3 + [
        "int"
    ]
    assert [str(row[:5]) for row in df.collect()] == [
        "(1.5, 2.0, nan, None, '1')",
        "(nan, inf, None, 1.0, 'inf')",
        "(nan, -inf, -inf, inf, 'info')",
    ]
    typed_df = csv_files.read_csv_typed(spark, path, {"whole": "int"})
    assert typed_df.dtypes == df.dtypes and str(typed_df.collect()) == str(df.collect())


def test_schema_inference_handles_header_only_and_all_numeric_files(spark, tmp_path):
    assert (
        csv_files.read_csv_inferred(spark, write(tmp_path / "t.csv", "a,b")).collect()
        == []
    )
    numeric_df = csv_files.read_csv_inferred(
        spark, write(tmp_path / "u.csv", "a,b", "1,0.5")
    )
    assert numeric_df.dtypes == [("a", "int"), ("b", "double")]


def test_table_with_special_characters_round_trips_through_csv(
    spark, tiny_dir, tmp_path
):
    source_df = read_table(spark, tiny_dir, schemas.SHIELDING)
    names = [' a,"b" ', "back\\slash", "é ${x}"]
    rows = [(-i, name, 0, *[float("inf")] * 9) for i, name in enumerate(names, 1)]
    df = source_df.union(spark.createDataFrame(rows, source_df.schema))
    csv_files.write_csv(df, f"{tmp_path}/shielding_tensors.csv")
    assert_same_rows(read_table(spark, str(tmp_path), schemas.SHIELDING), df)


def test_missing_required_column_is_named_in_error(spark, tiny_dir, tmp_path):
    write(tmp_path / "potential_energy.csv", "molecule,potential_energy", "m,1")
    with pytest.raises(ValueError, match="potential_energy lacks .*molecule_name"):
        read_table(spark, str(tmp_path), schemas.ENERGIES)
    write_input(tmp_path, "coupling_train", read_input(tiny_dir, "coupling_test"))
    with pytest.raises(ValueError, match=schemas.TARGET):
        read_table(spark, str(tmp_path), schemas.TRAIN_PAIRS)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    input_dir = tmp_path / "in box+1"
    lines_by_file = {
        "a b/long%20.csv": [f"line {i}" if i % 7 else "" for i in range(1, 900)],
        "./top.csv": ["header", "row"],
    }
    for name, lines in lines_by_file.items():
        write(input_dir / name, *lines)
    write(input_dir / "notes.txt", "no CSV file")
    assert sorted(
        map(tuple, csv_files.read_csv_lines(spark, str(input_dir)).collect())
    ) == sorted(
        (name, i, text)
        for name, lines in lines_by_file.items()
        for i, text in enumerate(lines, 1)
    )


def test_csv_rows_are_numbered_in_file_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    for part, indexes in enumerate((range(300), range(300, 700))):
        lines = (f"{index},m,0.5,," for index in indexes)
        write(
            tmp_path / "structures.csv" / f"{part}.csv",
            "atom_index,molecule_name,X,Y,Z",
            *lines,
        )
    df = read_table(spark, str(tmp_path), schemas.STRUCTURES)
    assert dict(df.dtypes) == schemas.STRUCTURES.columns
    assert sorted(map(tuple, df.collect())) == [
        (index + 1, "m", index, None, 0.5, None, None) for index in range(700)
    ]


def test_missing_table_is_named_in_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="structures"):
        read_table(spark, str(tmp_path), schemas.STRUCTURES)


def test_candidate_csv_label_column_is_resolved_by_name(spark, tmp_path):
    path = write(
        tmp_path / "signals.csv",
        "a,b,TARGET_CLASS,c,d,e,f,g,Skewness of the curve",
        "1,2,1,3,4,5,6,7,8.5",
        "1,oops,0,3,4,5,6,7,8",
        "1,2,0.5,3,4,5,6,7,8",
    )
    assert candidates.read_candidates(spark, path).count() == 3
    assert collect_sorted_tuples(candidates.read_labeled_candidates(spark, path)) == [
        (1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.5, 1)
    ]
    with pytest.raises(ValueError, match="eight features"):
        candidates.read_candidates(
            spark, write(tmp_path / "short.csv", "a,target_class", "1,0")
        )


def test_reads_images_from_csv_with_one_column_per_pixel(spark, tmp_path):
    pixels = [i % 256 for i in range(784)]
    write(
        tmp_path / "digit_images.csv",
        ",".join(["label", *(f"p{i}" for i in range(784))]),
        ",".join(map(str, [3, "smudge", *pixels[1:]])),
        ",".join(map(str, [7, *pixels])),
    )
    assert collect_sorted_tuples(images.read_labeled_images(spark, str(tmp_path))) == [
        (2, pixels, 7)
    ]


def test_new_folder_returns_unique_paths_under_shared_folder(spark):
    shared_dir = workspace.shared_folder(spark)
    assert workspace.new_folder(spark, "job").startswith(shared_dir)
    assert workspace.new_folder(spark, "job") != workspace.new_folder(spark, "job")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
