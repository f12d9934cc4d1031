"""Versioned Parquet tables that an interrupted or retried run cannot corrupt.

Every write goes to a new numbered folder and is committed once its ``_SUCCESS`` marker exists.
Nothing is overwritten or deleted, so writes are atomic for readers.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from emberfit.functions.sql import quote_columns
from emberfit.operators.columns import union_all
from emberfit.operators.joins import filter_matching_rows, unmatched_rows
from emberfit.sources import files
from emberfit.sources.buckets import FOLDER_COLUMN, HASH_COLUMN, BucketSpec, BucketScan

# Version kinds. By name, a compacted (merged) version sorts after the write with the same number,
# which it includes.
ADDED = "added"
CHANGED = "changed"
FULL = "full"
MERGED = "merged"

# Size-tiered compaction: a version is compacted with all later ones once they total this multiple
# of its size. This limits write amplification, and a read scans only a few versions per size tier.
GROWTH_BEFORE_MERGE = 2.5

# A new write has one file per task. Above this fraction of a bucket, it is bucketed immediately.
MAX_UNSORTED_FRACTION = 1 / 16

# For a version at least this large and wide, drop superseded rows by position to avoid shuffling it.
MIN_MASKED_BYTES = 64 << 20
MIN_MASKED_COLUMNS = 16

_FULL_SCAN = (BucketScan(),)
_ROW_POSITION_EXPRS = (
    "xxhash64(_metadata.file_path) AS _file",
    "_metadata.row_index AS _row",
)
_VERSION_NUMBER = (
    r"bigint(regexp_extract(_metadata.file_path, r'.*/(\d{12})-[^/]+/')) AS _version"
)


class Version(NamedTuple):
    """A committed write. It supersedes the writes numbered from ``since`` through ``number``."""

    number: int
    kind: str
    path: str
    since: float = math.inf
    buckets: int = 1

    @classmethod
    def at(cls, folder: str) -> Version:
        number, label, _ = folder.rpartition("/")[2].split("-")
        kind, *suffix_parts = label.split("_")
        return cls(
            int(number),
            kind,
            folder,
            *([0] if kind == FULL else map(int, suffix_parts)),
        )


class VersionedTable:
    """A merge-on-read table stored as ``<path>/<number>-<kind>-<attempt>/*.parquet``.

    It consists of the latest full version plus the rows appended or upserted since. An upserted
    row replaces the older row with the same ``keys``. Concurrent writers are not supported.

    A table with keys is compacted by version size as it grows. With ``buckets``, each compacted
    version gets a bucket count based on its size, so ``matching`` can prune most of the data.

    A write may specify its version number, such as a streaming batch ID. Numbers must not decrease,
    and such writes are idempotent: repeating one that is already committed is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._buckets = buckets
        self._writes: dict[tuple[int, str], Version] = {}
        self._bytes_in = cache(partial(files.total_bytes, spark))

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the committed versions in the latest snapshot, or the one preceding ``before``."""
        self._catch_up()
        active = []
        upper_bound = math.inf if before is None else before
        for version in reversed(self._writes.values()):
            if version.number < upper_bound:
                active.append(version)
                upper_bound = min(upper_bound, version.since)
        return active[::-1]

    def exists(self, before: int | None = None) -> bool:
        return bool(self.versions(before))

    def has_version(self, number: int) -> bool:
        self._catch_up()
        return any((number, kind) in self._writes for kind in (ADDED, CHANGED, FULL))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. A table that was never written is empty if its schema is known."""
        return self._merge(self.versions(before))

    def matching(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the table's rows whose bucket column value appears in ``rows``."""
        versions = self.versions(before)
        bucket_scans = self._buckets.probes_for(
            rows, {version.buckets for version in versions} - {1}
        )
        scanned_df = self._merge(versions, bucket_scans)
        if bucket_scans[0].condition is None:
            return filter_matching_rows(
                scanned_df, rows, self._buckets.column, self.keys
            )
        return scanned_df

    def replace(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored copy."""
        self._schema = df.schema
        return self._scan(
            [
                self._write(
                    _parquet_write_fn(df.write.partitionBy(*partition_by)), FULL, number
                )
            ]
        )

    def replace_with_local(self, rows: pa.Table, number: int | None = None) -> None:
        """Like ``replace``, but without a Spark job, for a model or other data on the driver."""
        self._write(partial(self._save_local, rows), FULL, number)

    def append_local(self, rows: pa.Table, number: int | None = None) -> None:
        """Like ``append``, but without a Spark job, for a table with neither keys nor buckets."""
        self._write(partial(self._save_local, rows), ADDED, number)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append rows and return their stored copy."""
        return self._extend(df, ADDED, number)

    def upsert(
        self, df: DataFrame, number: int | None = None, expected_bytes: int = 0
    ) -> DataFrame:
        """Upsert rows, which must have unique, non-null keys, and return their stored copy.

        A large write is bucketed directly if ``expected_bytes`` is given. Otherwise, or if it
        exceeds the capacity of those buckets, it is rewritten once its size is known.
        """
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        return self._extend(df, CHANGED, number, expected_bytes)

    def _save_local(self, rows: pa.Table, folder: str) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(rows, buffer, use_dictionary=False, write_statistics=False)
        files.write_bytes(
            self.spark, f"{folder}/rows.parquet", buffer.getvalue().to_pybytes()
        )
        files.write_bytes(self.spark, f"{folder}/_SUCCESS", b"")

    def _extend(
        self, df: DataFrame, kind: str, number: int | None, expected_bytes: int = 0
    ) -> DataFrame:
        self._schema = df.schema
        number = self._next_number() if number is None else number
        num_buckets = self._buckets.count_for(expected_bytes) if self._buckets else 1
        suffix = f"_{number}_{num_buckets}" if num_buckets > 1 else ""
        new_version = self._write(self._laid_out(df, num_buckets), kind, number, suffix)
        if self.keys and (versions := self.versions())[-1] == new_version:
            sizes = [self._bytes_in(version.path) for version in versions]
            capacity_in_buckets = (
                new_version.buckets
                if new_version.buckets > 1
                else MAX_UNSORTED_FRACTION
            )
            if versions_to_compact := versions[find_merge_start(sizes) :]:
                self._compact(versions_to_compact)
            elif (
                self._buckets
                and sizes[-1] > capacity_in_buckets * self._buckets.max_bytes
            ):
                self._compact([new_version])
        return self._scan([new_version])

    def _compact(self, versions: Sequence[Version]) -> None:
        total_bytes = sum(self._bytes_in(version.path) for version in versions)
        num_buckets = self._buckets.count_for(total_bytes) if self._buckets else 1
        merged_df = self._merge(versions)
        if num_buckets == 1:
            merged_df = (
                merged_df.repartition(1)
                if self._buckets
                else merged_df.hint("rebalance")
            )
        suffix = f"_{min(versions[0].number, versions[0].since)}_{num_buckets}"
        self._write(
            self._laid_out(merged_df, num_buckets), MERGED, versions[-1].number, suffix
        )

    def _laid_out(self, df: DataFrame, buckets: int) -> Callable[[str], None]:
        return _parquet_write_fn(
            self._buckets.writer(df, buckets) if self._buckets else df.write
        )

    def _write(
        self,
        write_fn: Callable[[str], None],
        kind: str,
        number: int | None,
        suffix: str = "",
    ) -> Version:
        self._catch_up()
        if number is None:
            number = self._next_number()
        if (number, kind) not in self._writes:
            write_fn(
                f"{self.path}/{number:012d}-{kind}{suffix}-{uuid.uuid4().hex[:12]}"
            )
            self._catch_up()
        return self._writes[number, kind]

    def _next_number(self) -> int:
        self._catch_up()
        return max((number + 1 for number, _ in self._writes), default=0)

    def _catch_up(self) -> None:
        """Discover versions committed since the latest cached one. Older folders are not checked."""
        new_versions = []
        for folder in files.glob_descending(self.spark, f"{self.path}/[0-9]*-*-*"):
            if (version := Version.at(folder))[:2] in self._writes:
                break
            if files.exists(self.spark, f"{folder}/_SUCCESS"):
                new_versions.append(version)
        self._writes |= {version[:2]: version for version in reversed(new_versions)}

    def _merge(
        self,
        versions: Sequence[Version],
        bucket_scans: Sequence[BucketScan] = _FULL_SCAN,
    ) -> DataFrame:
        base, deltas = versions[:1], versions[1:]
        if all(version.kind == ADDED for version in deltas):
            return self._scan(versions, bucket_scans)
        if not self.keys:
            raise ValueError(
                f"{self.path} has upserted rows, so reading it needs its keys"
            )
        # The base version is the large one, so only filter it; deduplicate just the deltas.
        changes_df = self._scan(deltas, bucket_scans, _VERSION_NUMBER)
        unchanged_df = self._unchanged(*base, bucket_scans, changes_df)
        if len(deltas) > 1 and changes_df.inputFiles():
            rank_expr = f"row_number() OVER (PARTITION BY {quote_columns(self.keys)} ORDER BY _version DESC)"
            changes_df = changes_df.selectExpr("*", f"{rank_expr} AS _rank").where(
                "_rank = 1"
            )
        return changes_df.drop("_version", "_rank").unionByName(unchanged_df)

    def _unchanged(
        self, base: Version, bucket_scans: Sequence[BucketScan], changes_df: DataFrame
    ) -> DataFrame:
        base_df = self._scan([base], bucket_scans)
        is_wide_scan = (
            bucket_scans is _FULL_SCAN and len(base_df.columns) >= MIN_MASKED_COLUMNS
        )
        if not is_wide_scan or self._bytes_in(base.path) < MIN_MASKED_BYTES:
            return base_df.join(changes_df, self.keys, "left_anti")
        base_df = self._scan([base], bucket_scans, *_ROW_POSITION_EXPRS)
        return unmatched_rows(base_df, changes_df, self.keys, "_file", "_row").drop(
            "_file", "_row"
        )

    def _scan(
        self,
        versions: Sequence[Version],
        bucket_scans: Sequence[BucketScan] = _FULL_SCAN,
        *extra_exprs: str,
    ) -> DataFrame:
        """Read the versions' rows selected by ``bucket_scans``, adding ``extra_exprs`` as columns."""
        resolved_scans = (
            (self._paths(versions, scan), scan.condition) for scan in bucket_scans
        )
        if not (
            non_empty_scans := [
                (paths, condition) for paths, condition in resolved_scans if paths
            ]
        ):
            if self._schema is None:
                raise FileNotFoundError(f"no finished version in {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = self.spark.read.option(
            "recursiveFileLookup", any(v.buckets > 1 for v in versions)
        )
        if self._schema is not None:
            hash_fields = (
                [StructField(HASH_COLUMN, LongType())] if self._buckets else []
            )
            reader = reader.schema(StructType([*self._schema, *hash_fields]))
        dfs = []
        for paths, condition in non_empty_scans:
            df = reader.parquet(*paths).selectExpr("*", *extra_exprs)
            dfs.append(df if condition is None else df.where(condition))
        return union_all(dfs).drop(HASH_COLUMN)

    def _paths(self, versions: Sequence[Version], scan: BucketScan) -> list[str]:
        paths = []
        for version in versions:
            if scan.buckets and version.buckets > 1:
                bucket_ids = sorted(scan.buckets[version.buckets])
                bucket_paths = (
                    f"{version.path}/{FOLDER_COLUMN}={bucket_id}"
                    for bucket_id in bucket_ids
                )
                paths += filter(partial(files.exists, self.spark), bucket_paths)
            else:
                paths.append(version.path)
        return paths


def find_merge_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest version due for compaction, or ``len(sizes)`` if none is."""
    later_totals = (sum(sizes[index + 1 :]) for index in range(len(sizes)))
    needs_compaction = [
        total >= GROWTH_BEFORE_MERGE * size for size, total in zip(sizes, later_totals)
    ]
    return [*needs_compaction, True].index(True)


def write_output(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the output table at ``path`` with ``df`` and return the stored copy."""
    return VersionedTable(df.sparkSession, path).replace(df, partition_by=partition_by)


def read_output(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read the latest snapshot of the output at ``path``. Tables with upserts require ``keys``."""
    return VersionedTable(spark, path, keys).read()


def _parquet_write_fn(writer: DataFrameWriter) -> Callable[[str], None]:
    return writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet
