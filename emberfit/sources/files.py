"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_CALL = 1 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists. Local paths bypass the JVM for the write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        local_path = Path(absolute_path(spark, path))
        local_path.parent.mkdir(parents=True, exist_ok=True)
        with local_path.open("xb") as file:
            file.write(content)
        return
    with closing(fs.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), BYTES_PER_CALL):
            stream.write(content[offset : offset + BYTES_PER_CALL])


def is_small_input(df: DataFrame, max_files: int, max_bytes: int) -> bool:
    """Return whether ``df`` has input files and their count and total size are below the limits."""
    paths = df._jdf.inputFiles()
    if not 0 < len(paths) < max_files:
        return False
    resolved = (_resolve_hadoop_path(df.sparkSession, unquote(path)) for path in paths)
    return (
        sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)
        < max_bytes
    )


def read_parquet_columns(df: DataFrame) -> list[str]:
    """Read column names from the first input file's Parquet footer, without a Spark job."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return []
    _, hadoop_path = _resolve_hadoop_path(spark, unquote(paths[0]))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the path resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )
