"""Test helpers for creating a local session, comparing results, and reading and writing inputs."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def create_local_session() -> SparkSession:
    """Create a local session, sized for a few thousand rows, that retries a failed task once."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-Xmn400m -XX:MaxHeapFreeRatio=100")
        .config("spark.buffer.pageSize", "512k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def run_duckdb_query(input_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types, nulls and values, ignoring row order and float rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by ``repr``."""
    return sorted(map(tuple, df.collect()), key=repr)


def read_input(input_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def write_input(input_dir: Path, name: str, table: pa.Table) -> None:
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / f"{name}.parquet")


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric over the file scans. The query must contain only scans, filters and projections."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())
    )


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    assert (
        actual.is_null().to_pylist() == expected.is_null().to_pylist()
    ), f"nulls of {name}"
    if pa.types.is_list(expected.type):
        lengths = [
            pc.list_value_length(column).to_pylist() for column in (actual, expected)
        ]
        assert lengths[0] == lengths[1], f"lengths of {name}"
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, f"type of {name}"
    if pa.types.is_floating(expected.type):
        rtol = max(tolerance, 2e-7) if expected.type == pa.float32() else tolerance
        np.testing.assert_allclose(actual, expected, rtol, tolerance, err_msg=name)
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"values of {name}"
