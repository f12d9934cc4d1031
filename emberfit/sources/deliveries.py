"""Parse and validate delivered CSV files line by line against each file's own header.

Deliveries are untrusted and differ in column order, and every line must either be loaded into a
typed table or be quarantined with its file name and line number. Spark's CSV reader takes one
schema per scan and tolerates malformed quoting, so this module parses a table of raw lines with
built-in string functions instead.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.sql import evaluate_once, is_finite
from emberfit.operators.joins import join_summary
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.csv_files import read_csv_lines
from emberfit.sources.schemas import CSV_LINES, FLOAT_TYPES, INTEGER_TYPES, Table
from emberfit.sources.tables import has_parquet, read_table

# Regexes for a CSV field, an integer and a float. Possessive quantifiers keep matching linear and
# prevent stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_FLOAT = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Strings that are parsed as null.
_NULL_MARKERS = "('', 'NA', 'NaN')"


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from the folder's ``csv_lines`` table, falling back to its CSV files."""
    if has_parquet(spark, folder, CSV_LINES):
        return read_table(spark, folder, CSV_LINES)
    return read_csv_lines(spark, folder)


def belongs_to_table(table: Table) -> str:
    """Return a SQL predicate that matches lines from the table's files."""
    return f"endswith(file_name, '/{table.name}.csv')"


def is_integer(expr: str) -> str:
    return f"{expr} RLIKE r'{_INTEGER}'"


def is_number(expr: str) -> str:
    return f"{expr} RLIKE r'{_FLOAT}'"


def null_if_missing(expr: str) -> str:
    return f"if({expr} IN {_NULL_MARKERS}, NULL, {expr})"


def try_cast_field(expr: str, data_type: str) -> str:
    """Return SQL that casts a field to ``data_type``, or to null if malformed or out of range."""
    cast_expr = f"try_cast({expr} AS {data_type})"
    if data_type in INTEGER_TYPES:
        return f"if({is_integer(expr)}, {cast_expr}, NULL)"
    if data_type in FLOAT_TYPES:
        return f"if({is_number(expr)} AND {is_finite(cast_expr)}, {cast_expr}, NULL)"
    return expr


def _fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or gives null for malformed quoting."""
    unquoted = """if(startswith(_f, '"'), replace(substr(_f, 2, length(_f) - 2), '""', '"'), _f)"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {line} RLIKE r'\\A{_FIELD}(?:,{_FIELD})*+\\z'
             THEN transform(regexp_extract_all({line} || ',', r'({_FIELD}),'), _f -> {unquoted})
        END"""


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``(file_name, header_line_no, header)``.

    ``header`` is null if that line is empty or has malformed quoting.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.expr("min(line_no) AS header_line_no"),
        F.expr("nullif(min_by(line_text, line_no), '') AS text"),
    )
    return first_lines.selectExpr(
        "file_name", "header_line_no", f"{_fields('text')} AS header"
    )


def split_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split non-empty data lines into ``fields`` and attach their file's lowercased ``header``.

    ``fault`` is null if the line's fields can be mapped to its header.
    """
    headers = extract_file_headers(lines) if headers is None else headers
    # Column names are ASCII, and lower() would make every new executor load Unicode case tables.
    lower_expr = f"translate(_name, '{ascii_uppercase}', '{ascii_lowercase}')"
    headers = headers.withColumn(
        "header", F.expr(f"transform(header, _name -> {lower_expr})")
    )
    error_expr = """
        CASE WHEN fields IS NULL THEN 'broken quoting'
             WHEN header IS NULL THEN 'no usable header'
             WHEN size(fields) > size(header) THEN 'more fields than the header' END"""
    non_empty_lines = repartition_small_input(lines.where("line_text != ''"), "line_no")
    return (
        join_summary(non_empty_lines, headers, ["file_name"], row_id=["line_no"])
        .where("line_no > header_line_no")
        .selectExpr(
            *CSV_LINES.columns, "header", evaluate_once(fields=_fields("line_text"))
        )
        .selectExpr("*", f"{error_expr} AS fault")
    )


def bind_fields(split_df: DataFrame, table: Table) -> DataFrame:
    """Map the output of ``split_lines`` to the table's typed columns by header name.

    ``fault`` holds the rejection reason, or null for an accepted line. A rejected line keeps its
    ``line_text``, and its typed columns are undefined. Integer fields are not nullable.
    """
    raw_exprs = []
    cast_exprs = {}
    error_exprs = ["fault"]
    for name, data_type in table.fields.items():
        raw_col = f"_text_{name}"
        field_expr = f"get(fields, int(array_position(header, '{name}')) - 1)"
        raw_exprs.append(f"{null_if_missing(field_expr)} AS {raw_col}")
        cast_exprs[name] = try_cast_field(raw_col, data_type)
        if data_type in INTEGER_TYPES:
            error_exprs.append(f"if({name} IS NULL, 'no {data_type} in {name}', NULL)")
        elif data_type in FLOAT_TYPES:
            error_exprs.append(
                f"if({name} IS NULL AND {raw_col} IS NOT NULL, 'no {data_type} in {name}', NULL)"
            )
    return (
        split_df.selectExpr(*CSV_LINES.columns, "fault", *raw_exprs)
        .selectExpr("*", evaluate_once(**cast_exprs))
        .selectExpr(
            *CSV_LINES.columns,
            *table.fields,
            f"coalesce({', '.join(error_exprs)}) AS fault",
        )
        .withColumn("line_text", F.expr("if(fault IS NULL, NULL, line_text)"))
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the lines of one table's files into typed columns."""
    return bind_fields(split_lines(lines.where(belongs_to_table(table))), table)


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the typed columns of the accepted lines."""
    return parsed_df.where("fault IS NULL").drop("line_text", "fault")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines as ``(file_name, line_no, line_text, fault)``."""
    return parsed_df.where("fault IS NOT NULL").select(*CSV_LINES.columns, "fault")
