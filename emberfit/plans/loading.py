"""CSV ingestion from an input directory containing raw files or a ``csv_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.operators.columns import filter_equals, union_all
from emberfit.operators.parallelism import run_concurrently
from emberfit.sources import deliveries
from emberfit.sources.schemas import (
    CANDIDATE_FEATURES,
    CANDIDATE_LABEL,
    CANDIDATES,
    MOLECULAR_TABLES,
    TRAIN_PAIRS,
    Table,
)
from emberfit.sources.versioned import write_output
from emberfit.sources.workspace import checkpoint, materialize, output_folder


def read_pair_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each data line of the training-pair files. Fields are null unless ``accepted``."""
    parsed = deliveries.parse_lines(
        deliveries.read_raw_lines(spark, input_dir), TRAIN_PAIRS
    )
    return parsed.selectExpr(
        "file_name",
        "line_no",
        "fault IS NULL AS accepted",
        *(f"if(fault IS NULL, {name}, NULL) AS {name}" for name in TRAIN_PAIRS.fields),
    )


def load_molecule_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files of all eight molecular tables and return load counts per table.

    Writes each typed table, with every row's source file and line, plus ``rejected_lines``. Lines
    are split into fields once and staged by table, so each load scans only its own partition.
    """
    folder = output_folder(spark, output_dir, "molecule-files")
    cases = " ".join(
        f"WHEN {deliveries.belongs_to_table(t)} THEN '{t.name}'"
        for t in MOLECULAR_TABLES
    )
    table_name = F.expr(f"CASE {cases} END")
    lines = deliveries.read_raw_lines(spark, input_dir).where(table_name.isNotNull())
    headers = checkpoint(deliveries.extract_file_headers(lines))
    tokenized = deliveries.split_lines(lines, headers).withColumn(
        "table_name", table_name
    )
    staged = materialize(tokenized, "split-lines", "table_name")

    def load_table(table: Table) -> tuple[DataFrame, DataFrame]:
        name_expr = f"'{table.name}' AS table_name"
        table_lines = filter_equals(staged, "table_name", table.name)
        parsed = deliveries.bind_fields(table_lines, table)
        stored = write_output(
            deliveries.accepted_lines(parsed), f"{folder}/{table.name}"
        )
        null_count = " + ".join(f"int({name} IS NULL)" for name in table.fields)
        return (
            stored.selectExpr(
                name_expr, "1 AS accepted_rows", f"{null_count} AS null_values"
            ),
            deliveries.rejected_lines(parsed).selectExpr(name_expr, "*"),
        )

    accepted, rejected = zip(
        *run_concurrently(spark, load_table, MOLECULAR_TABLES).values()
    )
    quarantined = write_output(union_all(rejected), f"{folder}/rejected_lines")
    table_names = tuple(table.name for table in MOLECULAR_TABLES)
    partial_counts = [
        spark.sql(f"SELECT explode(array{table_names}) AS table_name"),
        headers.select(table_name.alias("table_name"), F.expr("1 AS file_count")),
        quarantined.selectExpr("table_name", "1 AS rejected_rows"),
        *accepted,
    ]
    count_cols = ("file_count", "accepted_rows", "rejected_rows", "null_values")
    return (
        union_all(partial_counts)
        .groupBy("table_name")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )


def infer_csv_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each column of each file.

    A column with no non-null values defaults to double.
    """
    lines = deliveries.read_raw_lines(spark, input_dir)
    headers = checkpoint(deliveries.extract_file_headers(lines))
    type_rank = f"""
        CASE WHEN {deliveries.try_cast_field("value", "bigint")} IS NOT NULL THEN 0
             WHEN {deliveries.is_number("value")} THEN 1 ELSE 2 END"""
    column_stats = (
        deliveries.split_lines(lines, headers)
        .where("fault IS NULL")
        .selectExpr("file_name", "posexplode(fields) AS (column_no, value)")
        .where(f"{deliveries.null_if_missing('value')} IS NOT NULL")
        .groupBy("file_name", "column_no")
        .agg(F.expr(f"max({type_rank}) AS needed"), F.expr("count(*) AS non_null"))
    )
    return (
        headers.selectExpr(
            "file_name", "posexplode(header) AS (column_no, column_name)"
        )
        .join(column_stats, ["file_name", "column_no"], "left")
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            "array('bigint', 'double', 'string')[coalesce(needed, 1)] AS inferred_type",
            "coalesce(non_null, 0) AS non_null",
        )
    )


def read_candidate_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse ``features`` and ``label`` from pulsar candidate lines with eight finite features.

    The files declare no schema: the label is resolved by name, and all other columns are features.
    A label must be 0, 1 or missing.
    """
    lines = deliveries.read_raw_lines(spark, input_dir).where(
        deliveries.belongs_to_table(CANDIDATES)
    )
    num_features = len(CANDIDATE_FEATURES)
    label_index = f"int(array_position(header, '{CANDIDATE_LABEL}')) - 1"
    features = ", ".join(
        deliveries.try_cast_field(
            f"get(fields, {i} + int(label_at BETWEEN 0 AND {i}))", "double"
        )
        for i in range(num_features)
    )
    return (
        deliveries.split_lines(lines)
        .withColumn("label_at", F.expr(label_index))
        .where(f"fault IS NULL AND size(header) - int(label_at >= 0) = {num_features}")
        .selectExpr(
            "file_name",
            "line_no",
            f"array({features}) AS features",
            f"{deliveries.null_if_missing('get(fields, label_at)')} AS label",
        )
        .where(
            f"size(array_compact(features)) = {num_features} AND coalesce(label, '0') IN ('0', '1')"
        )
        .withColumn("label", F.expr("try_cast(label AS bigint)"))
    )
