"""Write compressed records to files in id order, with byte-identical output across runs.

Shards are id ranges that depend only on the data, not on its partitioning. A task writes a shard's
records to a temporary file, rolls over to a new file at a compressed size limit, and names each
finished file by its content hash, so task retries are idempotent. Files become visible to readers
once listed in the manifest, which Spark commits after all tasks have succeeded.

Executors access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.llm.batches import map_batches, slice_batches
from emberfit.sources.files import full_uri
from emberfit.sources.versioned import read_output, write_output

MANIFEST_SCHEMA = (
    "file string, shard bigint, part bigint, first_id bigint, last_id bigint, records bigint, "
    "units bigint, bytes bigint, sha256 string"
)

# Number of ids sampled per shard when choosing boundaries. Oversampling balances shard sizes.
SAMPLES_PER_SHARD = 16
MAX_SHARDS = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """Target input size per shard, and compressed size and record limits per file.

    Shards grow beyond ``shard_bytes`` if there would be more than ``MAX_SHARDS`` of them.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 256 << 20
    file_records: int = 500_000


def compute_shard_bounds(sizes_df: DataFrame, layout: ShardLayout) -> np.ndarray:
    """Compute shard boundary ids from a materialized table of ``id`` and ``bytes``.

    Ids are sampled deterministically by hash, with probability proportional to record size.
    """
    weight = F.col("bytes") + 64
    total_weight = sizes_df.agg(F.sum(weight)).first()[0] or 0
    sample_interval = max(
        max(layout.shard_bytes, total_weight // MAX_SHARDS) // SAMPLES_PER_SHARD, 1
    )
    sample = (
        sizes_df.where(F.pmod(F.xxhash64("id"), F.lit(sample_interval)) < weight)
        .select("id")
        .toArrow()
    )
    return np.unique(sample["id"])[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def assign_shards(bounds: np.ndarray, ids: pa.Array) -> np.ndarray:
    return np.searchsorted(bounds, np.asarray(ids), side="right").astype(np.int32)


class FileFormat:
    """Hooks for writing format-specific file metadata. Each file uses its own instance."""

    suffix = ""

    def note(self, row: dict) -> None:
        """Collect metadata for a row after its record has been written."""

    def trailer(self) -> bytes:
        return b""


def write_shards(
    records_df: DataFrame,
    num_shards: int,
    folder: str,
    format_factory: Callable[[], FileFormat],
    layout: ShardLayout,
) -> DataFrame:
    """Write ``(shard, id, units, record)`` rows, and return the committed manifest.

    ``units`` is a format-specific count, such as tokens. A file rolls over after the record that
    reaches its limit, so files are never empty and records are never split.
    """
    uri = _resolve_and_check_uri(records_df.sparkSession, folder)

    def write_partition(batches):
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for (shard, part), keyed_rows in groupby(
            _assign_rows_to_files(rows, layout), itemgetter(0)
        ):
            entry = _write_file(
                uri, shard, part, map(itemgetter(1), keyed_rows), format_factory()
            )
            yield pa.RecordBatch.from_pylist([entry])

    sorted_df = records_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "id", "record"
    )
    return write_output(
        map_batches(sorted_df, write_partition, MANIFEST_SCHEMA), _manifest_path(folder)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed manifest, with each file's id range, counts, size and digest."""
    return read_output(spark, _manifest_path(folder))


def map_files(
    manifest_df: DataFrame,
    folder: str,
    read_file: Callable[[pa.NativeFile, dict], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Open each file in ``manifest_df`` and apply ``read_file``, using one task per shard."""
    spark = manifest_df.sparkSession
    uri = _resolve_and_check_uri(spark, folder)

    def read_partition(batches):
        fs, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                if file.size() != entry["bytes"]:
                    raise ValueError(
                        f"{entry['file']} does not have the size that was committed"
                    )
                yield from read_file(file, entry)

    num_shards = (
        read_manifest(spark, folder)
        .selectExpr("coalesce(max(shard), 0) + 1")
        .first()[0]
    )
    return manifest_df.repartitionById(num_shards, F.expr("int(shard)")).mapInArrow(
        read_partition, schema
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for Arrow by mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub("^s3[an]:", "s3:", uri)


def _resolve_and_check_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder's URI for executors, validating it to fail fast before the shuffle."""
    uri = to_arrow_uri(full_uri(spark, folder))
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        hint = "name a shared mount, or a store for which pyarrow.fs is set up"
        raise ValueError(f"Arrow cannot open {uri}: {hint}") from error
    return uri


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def _assign_rows_to_files(
    rows: Iterable[dict], layout: ShardLayout
) -> Iterator[tuple[tuple[int, int], dict]]:
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        part = size = count = 0
        for row in shard_rows:
            yield (shard, part), row
            size, count = size + len(row["record"]), count + 1
            if size >= layout.file_bytes or count >= layout.file_records:
                part, size, count = part + 1, 0, 0


def _write_file(
    uri: str, shard: int, part: int, rows: Iterable[dict], file_format: FileFormat
) -> dict:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
    digest, ids, units = hashlib.sha256(), [], 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:

        def append(content: bytes) -> None:
            stream.write(content)
            digest.update(content)

        for row in rows:
            append(row["record"])
            file_format.note(row)
            ids.append(row["id"])
            units += row["units"]
        append(file_format.trailer())
        size = stream.tell()
    file_name = f"{shard:06d}-{part:05d}-{digest.hexdigest()[:16]}{file_format.suffix}"
    fs.move(temp_path, f"{folder}/{file_name}")
    return {
        "file": file_name,
        "shard": shard,
        "part": part,
        "first_id": ids[0],
        "last_id": ids[-1],
        "records": len(ids),
        "units": units,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }
