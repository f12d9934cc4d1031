"""Read and write well-formed CSV files, and read unvalidated files as numbered raw lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.operators.joins import join_summary
from emberfit.sources import files
from emberfit.sources.schemas import FLOAT_TYPES
from emberfit.sources.workspace import materialize

CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "NA", "nanValue": "NaN"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring each column's type from all of its values.

    Numeric columns containing ``nan``, ``inf``, ``-inf`` or ``infinity`` (case-insensitive) become
    doubles. Spark infers these as strings, so string columns are scanned again unless the first
    row already shows they are non-numeric. Columns with no values remain strings.
    """
    raw_df = spark.read.csv(path, inferSchema=True, enforceSchema=False, **CSV_OPTIONS)

    def check_numeric(df: DataFrame, names: list[str]) -> dict[str, bool | None]:
        columns = (F.col(quoted(name)) for name in names)
        checks = [
            F.every(F.when(col != "", col.try_cast("double").isNotNull()))
            for col in columns
        ]
        return dict(zip(names, df.select(*checks).first())) if names else {}

    precheck = check_numeric(
        raw_df.limit(1), [name for name, dtype in raw_df.dtypes if dtype == "string"]
    )
    is_numeric = check_numeric(
        raw_df, [name for name, result in precheck.items() if result is not False]
    )
    return raw_df.withColumns(
        {name: _parse_float(name, "double") for name in is_numeric if is_numeric[name]}
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    infer_others: bool = True,
) -> DataFrame:
    """Read CSV files with a header, applying ``column_types`` by case-insensitive column name.

    Spark applies a schema by position, so the schema is built in header order. Declared columns
    missing from the files are omitted. Undeclared columns are inferred if ``infer_others`` is set,
    which costs a second scan, and otherwise read as strings. Floats accept ``inf``, ``-inf``,
    ``infinity`` and ``nan`` (case-insensitive). A value that does not match its type fails the job.
    """
    declared = {name.lower(): (name, dtype) for name, dtype in column_types.items()}
    source_dtypes = spark.read.csv(path, **CSV_OPTIONS).dtypes
    if infer_others and any(name.lower() not in declared for name, _ in source_dtypes):
        source_dtypes = read_csv_inferred(spark, path).dtypes
    columns = [
        declared.get(name.lower(), (name, dtype)) for name, dtype in source_dtypes
    ]
    # Spark's CSV reader accepts one spelling per special value, whereas a cast accepts them all.
    float_casts = {
        name: _parse_float(name, dtype)
        for name, dtype in columns
        if dtype in FLOAT_TYPES
    }
    schema = ", ".join(
        f"{quoted(name)} {'string' if name in float_casts else dtype}"
        for name, dtype in columns
    )
    raw_df = spark.read.csv(
        path, schema, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    return raw_df.withColumns(float_casts)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV that round-trips through the readers above, keeping quotes and outer whitespace."""
    trim_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.csv(path, header=True, escape=CSV_OPTIONS["escape"], **trim_options)


def _parse_float(name: str, dtype: str) -> Column:
    text = F.col(quoted(name))
    parse_error = F.raise_error(F.concat(F.lit(f"no {dtype} in column {name}: "), text))
    return F.when(text != "", F.coalesce(text.try_cast(dtype), parse_error))


def number_rows(scan_df: DataFrame, column: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, in file order and consecutive across files."""
    return _with_file_row_numbers(scan_df, column, "ORDER BY _file, _start").drop(
        "_file"
    )


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the CSV files under ``input_dir`` as ``(file_name, line_no, line_text)``.

    ``file_name`` is relative to ``input_dir``; top-level files appear as ``./NAME``.
    """
    lines = spark.read.text(input_dir, recursiveFileLookup=True, pathGlobFilter="*.csv")
    root = files.absolute_path(spark, input_dir).rstrip("/") + "/"
    path_expr = "url_decode(replace(regexp_replace(_file, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"
    return (
        _with_file_row_numbers(lines, "line_no", "PARTITION BY _file ORDER BY _start")
        .withColumn("_name", F.expr(f"substring({path_expr}, {len(root) + 1})"))
        .selectExpr(
            "if(contains(_name, '/'), _name, './' || _name) AS file_name",
            "line_no",
            "value AS line_text",
        )
    )


def _with_file_row_numbers(
    scan_df: DataFrame, column: str, window_spec: str
) -> DataFrame:
    """Add ``_file`` and a row number without shuffling each file into a single partition.

    Spark's generated ids are consecutive within a file split, so a running total of per-split row
    counts converts them to row numbers. The ids depend on how the scan was split, so they are
    materialized before being used twice.
    """
    with_ids = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _id",
        ),
        "numbered-rows",
    )
    offsets = (
        with_ids.groupBy("_file", "_start")
        .agg(F.expr("count(*) AS rows"), F.expr("max(_id) AS last_id"))
        .selectExpr(
            "_file", "_start", f"sum(rows) OVER ({window_spec}) - last_id AS _shift"
        )
    )
    return join_summary(
        with_ids, offsets, ["_file", "_start"], row_id=["_id"]
    ).selectExpr(
        "_file", f"_id + _shift AS {quoted(column)}", *map(quoted, scan_df.columns)
    )
