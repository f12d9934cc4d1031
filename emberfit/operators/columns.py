"""Helpers for selecting, renaming and combining columns and rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import double_array, is_finite, quoted, string_literal
from emberfit.sources.schemas import FLOAT_TYPES


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise KeyError(f"no such columns: {missing}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``KeyError`` if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def suffix_columns(df: DataFrame, names: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the given column names."""
    require_columns(df, names)
    return df.withColumnsRenamed({name: name + suffix for name in names})


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace ``feature_cols`` with a ``features`` array of doubles, in the given order."""
    require_columns(df, feature_cols)
    other_cols = [quoted(name) for name in df.columns if name not in feature_cols]
    return df.selectExpr(*other_cols, f"{double_array(feature_cols)} AS features")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"if({is_finite(quoted(name))}, {quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in FLOAT_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Return the rows where ``column`` equals ``value``."""
    return df.where(F.col(quoted(column)) == F.lit(value))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``."""
    return (
        df.selectExpr(quoted(column)).where(f"{quoted(column)} IS NOT NULL").distinct()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source(
    source_col: str, dfs_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Combine DataFrames with ``union_all``, prepending each source name as ``source_col``."""
    return union_all(
        df.selectExpr(f"{string_literal(source)} AS {quoted(source_col)}", "*")
        for source, df in dfs_by_source.items()
    )
