"""Batch and streaming readers for the input tables in a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from emberfit.sources import files
from emberfit.sources.csv_files import number_rows, read_csv_typed
from emberfit.sources.schemas import Table


def parquet_path(folder: str, table: Table) -> str:
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def has_parquet(spark: SparkSession, folder: str, table: Table) -> bool:
    return not folder.endswith(".csv") and files.exists(
        spark, parquet_path(folder, table)
    )


def csv_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Resolve the table's CSV path in ``folder``, which may also point directly to the file."""
    if folder.endswith(".csv"):
        return folder
    for name in filter(None, (table.name, table.csv_alias)):
        path = f"{folder.rstrip('/')}/{name}.csv"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{folder} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from ``NAME.parquet``, falling back to ``NAME.csv``.

    Either may be a single file or a folder of part files. Missing optional columns are filled with
    nulls; missing required columns raise ``ValueError``.
    """
    if has_parquet(spark, folder, table):
        parquet_df = spark.read.schema(table.ddl).parquet(parquet_path(folder, table))
        if (
            file_columns := files.read_parquet_columns(parquet_df)
        ) and _missing_columns(table, file_columns):
            # A column that is missing from the files may still be a partition column.
            _require_columns(
                table, spark.read.parquet(parquet_path(folder, table)).columns
            )
        return parquet_df
    csv_df = read_csv_typed(
        spark, csv_path(spark, folder, table), table.columns, infer_others=False
    )
    _require_columns(table, csv_df.columns)
    if table.position and table.position not in csv_df.columns:
        csv_df = number_rows(csv_df, table.position)
    actual_columns = set(csv_df.columns)
    return csv_df.selectExpr(
        *(
            name if name in actual_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def _missing_columns(table: Table, actual_columns: Iterable[str]) -> set[str]:
    return set(table.fields) - set(table.optional) - set(map(str.lower, actual_columns))


def _require_columns(table: Table, actual_columns: Iterable[str]) -> None:
    if missing := _missing_columns(table, actual_columns):
        raise ValueError(f"{table.name} lacks the columns {sorted(missing)}")


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {table.name: read_table(spark, folder, table) for table in tables}


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark ignores files far older than the newest it has seen, but late files must still be read.
    reader = reader.option("maxFileAge", "36500d")
    # A streaming source path must be a folder or a glob. This glob also matches a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.name}.parquet}}")
