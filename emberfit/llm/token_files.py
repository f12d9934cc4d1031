"""Store a tokenized corpus in compressed files with random access to individual documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from emberfit.functions.sql import quoted
from emberfit.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    with_computed_columns,
)
from emberfit.llm.seekable import SeekableFormat, TokenFile, checksum
from emberfit.llm.shards import (
    ShardLayout,
    map_files,
    read_manifest,
    compute_shard_bounds,
    assign_shards,
    write_shards,
)
from emberfit.llm.vocabulary import Vocabulary, build_library_encoder, read_tokenizer
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import materialize


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    eos_token_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Encode texts with the ``tokenizers`` library, write them in id order, return the manifest.

    Each document ends with ``eos_token_id``; a null or empty text yields only that token. Documents
    are compressed before the single shuffle, each as one frame regardless of length.

    Rows with duplicate ids, as in an upsampled mix, are all written consecutively. Rows with a null
    id are dropped. Other columns are ignored, and an empty table produces no files.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    vocabulary = Vocabulary.parse(tokenizer_json)
    byte_width = 2 if max(len(vocabulary.tokens) - 1, eos_token_id) < 1 << 16 else 4
    texts_df = documents_df.select(
        F.col(quoted(id_col)).cast("bigint").alias("id"),
        F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")).alias("text"),
    ).where("id IS NOT NULL")
    sizes_df = materialize(
        texts_df.selectExpr("id", "octet_length(text) AS bytes"), "text-sizes"
    )
    bounds = compute_shard_bounds(sizes_df, layout)

    def tokenize_and_compress(batches):
        encoder = build_library_encoder(tokenizer_json, vocabulary)
        compressor = ZstdCompressor(level=1)
        for batch in slice_batches(batches):
            encoded, eos_bytes = encoder.encode(batch["text"]), eos_token_id.to_bytes(
                byte_width, "little"
            )
            payloads = [
                ids.astype(f"<u{byte_width}").tobytes() + eos_bytes
                for ids in encoded.rows()
            ]
            columns = {
                "shard": assign_shards(bounds, batch["id"]),
                "id": batch["id"],
                "units": encoded.sizes + 1,
                "checksum": list(map(checksum, payloads)),
                "record": list(map(compressor.compress, payloads)),
            }
            yield pa.record_batch(columns)

    schema = "shard int, id bigint, units bigint, checksum bigint, record binary"
    frames_df = map_batches(
        repartition_small_input(texts_df, "id"), tokenize_and_compress, schema
    )
    return write_shards(
        frames_df, len(bounds) + 1, folder, partial(SeekableFormat, byte_width), layout
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide token offset ``start``, and token ``ids``.

    If ``requested_ids_df`` gives a single column of document ids, only files that may contain them
    are opened and only their frames are decompressed. A checksum mismatch raises an error. With
    ``packed``, token ids are returned as little-endian int32 bytes, which is cheaper than an array.
    """
    preceding_files = Window.orderBy("shard", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("units").over(preceding_files), F.lit(0))
    manifest_df = read_manifest(spark, folder).withColumn("start", start_offset)
    if requested_ids_df is not None:
        manifest_df = manifest_df.join(
            _group_requested_ids_by_file(manifest_df, requested_ids_df), "file"
        )

    def read_file(file, entry):
        token_file = TokenFile(file)
        doc_indices = np.flatnonzero(
            np.isin(token_file.doc_ids, entry.get("wanted", token_file.doc_ids))
        )
        batch_numbers = (
            np.diff(token_file.starts)[doc_indices].cumsum() * 4 // SLICE_BYTES
        )
        for batch_indices in np.split(
            doc_indices, np.flatnonzero(np.diff(batch_numbers)) + 1
        ):
            ids = [token_file.ids_at(index) for index in batch_indices.tolist()]
            if ids:
                values = np.concatenate(ids).astype("<i4")
                offsets = lengths_to_offsets(list(map(len, ids)))
                ids_array = (
                    _pack_as_binary(values, offsets)
                    if packed
                    else to_list_array(values, offsets)
                )
                columns = [
                    token_file.doc_ids[batch_indices],
                    entry["start"] + token_file.starts[batch_indices],
                    ids_array,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    ids_type = "binary" if packed else "array<int>"
    return map_files(
        manifest_df, folder, read_file, f"doc_id bigint, start bigint, ids {ids_type}"
    )


def _pack_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, offsets * values.itemsize).cast(pa.binary())


def _group_requested_ids_by_file(
    manifest_df: DataFrame, requested_ids_df: DataFrame
) -> DataFrame:
    """Group requested ids by file id range. The ranges (one per file) ship in the task closure."""
    ranges = (
        manifest_df.orderBy("shard", "part")
        .select("file", "first_id", "last_id")
        .toArrow()
    )
    file_names, first_ids, last_ids = (
        column.to_numpy(zero_copy_only=False) for column in ranges.columns
    )

    def find_candidate_files(ids):
        starts = np.searchsorted(last_ids, ids)
        ends = np.searchsorted(first_ids, ids, side="right")
        candidate_files = [file_names[start:end] for start, end in zip(starts, ends)]
        return (pa.array(candidate_files, pa.list_(pa.string())),)

    ids_df = (
        requested_ids_df.toDF("id").selectExpr("bigint(id) AS id").dropna().distinct()
    )
    id_files_df = with_computed_columns(
        ids_df, "id", lambda: find_candidate_files, "files array<string>"
    )
    by_file = id_files_df.selectExpr("explode(files) AS file", "id").groupBy("file")
    return by_file.agg(F.collect_list("id").alias("wanted"))
