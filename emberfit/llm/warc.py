"""Read and write web pages as deterministic, byte-for-byte reproducible WARC archives."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberfit.llm.batches import SLICE_BYTES, map_batches, slice_batches
from emberfit.llm.corpus import select_keyed_texts
from emberfit.llm.shards import (
    FileFormat,
    ShardLayout,
    map_files,
    read_manifest,
    compute_shard_bounds,
    assign_shards,
    write_shards,
)
from emberfit.llm.warc_records import record_to_page, build_page_record, parse_records
from emberfit.operators.joins import join_summary
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import materialize

RECORDS_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, record_id string, url string, html string, file string"
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class WarcFormat(FileFormat):
    """Concatenated gzip members, one per record, with no file header or footer."""

    suffix = ".warc.gz"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime = EPOCH,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write one WARC record per page, ordered by id, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisits of it. Headers, record ids and
    digests are derived deterministically from the row and ``captured_at``.

    Null HTML is written as an empty payload, and a missing URL defaults to ``urn:page:ID``. Records
    are never split, regardless of size. Rows with a null id are dropped, and duplicate ids keep the
    first row ordered by HTML and URL. Other columns are ignored. Empty input produces no files.
    """
    pages_df = select_keyed_texts(pages, id_col, html=html_col, url=url_col)
    pages_df = pages_df.selectExpr("id", "url", "binary(coalesce(html, '')) AS payload")
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    digest_expr = "unhex(sha2(payload, 256)) AS digest"
    digests = materialize(
        pages_df.selectExpr("id", "url", "length(payload) bytes", digest_expr),
        "digests",
    )
    bounds = compute_shard_bounds(digests, layout)
    revisits = _find_revisits(digests.where(F.col("bytes") >= min_revisit_bytes))
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_records(batches):
        for batch in slice_batches(batches):
            records, sizes = [], []
            for row in batch.to_pylist():
                original = row["original"] and tuple(row["original"].values())
                records.append(
                    build_page_record(
                        row["id"], row["url"], row["payload"], warc_date, original
                    )
                )
                sizes.append(len(row["payload"]))
            columns = [assign_shards(bounds, batch["id"]), batch["id"], sizes, records]
            yield pa.record_batch(columns, ["shard", "id", "units", "record"])

    joined_df = join_summary(
        repartition_small_input(pages_df, "id"), revisits, ["id"], ["id"]
    )
    records_df = map_batches(
        joined_df, encode_records, "shard int, id bigint, units bigint, record binary"
    )
    return write_shards(records_df, len(bounds) + 1, output_dir, WarcFormat, layout)


def read_warc(spark: SparkSession, input_dir: str, with_html: bool = True) -> DataFrame:
    """Read the records committed by ``write_warc`` and verify their digests.

    A revisit has a null ``html``, and its ``refers_to`` is the id of the page whose response holds
    the payload. If ``with_html`` is false, payloads are still read and verified, but are dropped
    within the reading task.
    """
    full_schema = StructType.fromDDL(RECORDS_SCHEMA)
    output_schema = StructType(
        [field for field in full_schema if with_html or field.name != "html"]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def read_file(file, entry):
        pages, buffered_bytes = [], 0
        for fields, block in parse_records(gzip.GzipFile(fileobj=file, mode="rb")):
            pages.append(record_to_page(fields, block) | {"file": entry["file"]})
            if (buffered_bytes := buffered_bytes + len(block)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    return map_files(
        read_manifest(spark, input_dir), input_dir, read_file, output_schema.toDDL()
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the ``id`` of each duplicate page, with the id and URL of its ``original``."""
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("id", "url")).alias("original"), F.count("*").alias("copies")
    )
    duplicate_groups = originals.where("copies > 1").drop("copies")
    duplicates = join_summary(
        digests.select("id", "digest"), duplicate_groups, ["digest"], ["id"], "inner"
    )
    return duplicates.where("id != original.id").select("id", "original")
