"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark counts pieces by length, and ``packing_plan`` converts that histogram into packing patterns.
Pieces are then sorted by length, using range partitions that can split a frequent length, and each
piece's rank determines its sequence and offset. This packs the whole corpus in a single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.llm.batches import (
    to_binary_array,
    list_offsets,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    get_text_buffers,
)
from emberfit.llm.corpus import with_rank
from emberfit.llm.packing_plan import PackingPattern, plan_sequences
from emberfit.llm.vocabulary import Vocabulary, build_library_encoder, read_tokenizer
from emberfit.sources.workspace import materialize

# Bounds driver memory: one count is collected per length, and each length yields a few patterns.
MAX_CAPACITY = 1 << 17

# Each round swaps about half of the sequence ids, so this is ample for 2 ** 40 sequences.
SHUFFLE_ROUNDS = 96


def chunk_documents(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, ``start``, ``length`` and ``ids``.

    Token ids match those of the ``tokenizers`` library, with ``end_id`` appended. Documents longer
    than ``capacity`` are split so that every piece except the first is full. The ids are serialized
    as little-endian 32-bit integers.

    Null or empty text yields one piece containing only the end id. Duplicate rows yield duplicate
    pieces, and rows with a null id are dropped. Other columns are ignored, and empty input returns
    an empty result.
    """
    _validate_capacity(capacity)
    definition = read_tokenizer(tokenizer_path)
    vocabulary = Vocabulary.parse(definition)
    rows = documents.select(
        F.col(quoted(doc_id)).cast("bigint").alias("id"),
        F.col(quoted(text)).cast("string").alias("text"),
    )

    def tokenize_and_split(batches):
        encoder = build_library_encoder(definition, vocabulary)
        for batch in slice_batches(batches):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values.astype("<u4"), encoded.offsets[1:], end_id)
            counts = encoded.sizes // capacity + 1
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(0 * counts, counts)
            ends = (encoded.sizes % capacity + 1)[row_idx] + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            pieces = {
                "doc_id": batch["id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(lengths) * ids.itemsize
                ).cast(pa.binary()),
            }
            yield pa.record_batch(pieces)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(rows.where("id IS NOT NULL"), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, length: str = "length", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset 0. Placement of
    equal-length pieces is deterministic for the given rows and ``seed``, regardless of order or
    partitioning. Adjacent sequences share the same piece lengths; see ``shuffle_sequences``.

    Duplicate rows are packed separately. Rows whose length is null or not between 1 and the
    capacity get nulls. Existing columns with the same names are replaced, and empty input returns
    an empty result.
    """
    _validate_capacity(capacity)
    size, pieces = F.col(quoted(length)), pieces.drop("sequence_id", "offset")
    hashable_columns = [
        quoted(name)
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    rows = pieces.select(
        F.when(size.between(1, capacity), size)
        .otherwise(0)
        .cast("int")
        .alias("length"),
        F.xxhash64(F.lit(seed), *hashable_columns).alias("draw"),
        # Break ties between exact duplicates so the sort can spread them across tasks too.
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("row"),
    )
    materialized = materialize(rows, "pieces")
    histogram = materialized.groupBy("length").count().toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["count"].to_numpy()
    slots = _build_slot_table(
        plan_sequences(np.append(0, counts[1:])), unplaced=counts[0]
    )

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def get_placement(ranks: pa.Array) -> pa.Array:
        matched_slots = slots[:, np.searchsorted(slots[0], ranks, side="right") - 1]
        first_rank, lengths, first_sequence, num_sequences, first_offset = matched_slots
        piece_idx, sequence_idx = np.divmod(
            np.asarray(ranks) - first_rank, num_sequences
        )
        columns = [first_sequence + sequence_idx, first_offset + piece_idx * lengths]
        is_unplaced = pa.array(lengths == 0)
        return pa.StructArray.from_arrays(
            columns, ["sequence_id", "offset"], mask=is_unplaced
        )

    ranked = with_rank(
        materialized.orderBy("length", "draw", "copy").select("row"), "ranked-pieces"
    )
    return ranked.withColumn("place", get_placement("rank")).select("row.*", "place.*")


def shuffle_sequences(packed: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly permute the sequence ids from ``pack_pieces`` so any id range is a random sample.

    Ids remain contiguous from 0, and no rows are moved. Uses the swap-or-not shuffle (Hoang et al.,
    2012): each round pairs every id with its reflection about a random point, and a hash decides
    whether they swap. Null ids, other columns and empty input are left unchanged.
    """
    num_sequences = (packed.agg(F.max("sequence_id")).first()[0] or 0) + 1

    def swap_or_not(sequence_id: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.xxhash64(F.lit(seed), round_no) % num_sequences - sequence_id,
            num_sequences,
        )
        should_swap = (
            F.xxhash64(F.lit(seed), round_no, F.greatest(sequence_id, partner)) < 0
        )
        return F.when(should_swap, partner).otherwise(sequence_id)

    rounds = F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS))
    return packed.withColumn(
        "sequence_id", F.reduce(rounds, F.col("sequence_id"), swap_or_not)
    )


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Group packed ``chunk_documents`` output into sequences of ``ids`` and ordered ``pieces``.

    The pieces mark document boundaries for attention masking. A full-length piece is already a
    complete sequence and bypasses the shuffle. Empty input returns an empty result.
    """
    metadata_columns = ["offset", "length", "doc_id", "piece"]
    part = F.struct(*metadata_columns, "ids")
    is_full = F.col("length") == capacity
    full_pieces = packed.where(is_full).select(
        "sequence_id", F.array(part).alias("parts")
    )
    grouped_pieces = (
        packed.where(~is_full)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(part)))
    )
    return full_pieces.union(grouped_pieces).select(
        "sequence_id",
        F.reduce("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pad_sequences(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Pad ``assemble_sequences`` output to ``capacity``, as ``sequence_id`` and three arrays.

    ``input_ids`` holds the token ids, right-padded with ``pad_id``. ``position_ids`` restart at 0
    for each piece. ``segment_ids`` number the pieces from 1; a token should attend only within its
    segment. Both are 0 for padding, so it is identifiable even when ``pad_id`` equals the end id.

    Null ids or pieces are treated as empty. The job fails if a sequence exceeds the capacity or its
    piece lengths do not sum to its token count. Each input row, including duplicates, yields one
    row, without a shuffle. Other columns are ignored, and empty input returns an empty result.
    """
    _validate_capacity(capacity)
    names = ["sequence_id", "input_ids", "position_ids", "segment_ids"]

    def pad_batches(batches):
        for batch in slice_batches(batches):
            data, offsets = get_text_buffers(batch["ids"])
            lengths = batch["lengths"].flatten()
            piece_offsets = list_offsets(batch["lengths"])
            lengths = np.asarray(lengths, np.int64)
            piece_counts = np.diff(piece_offsets)
            token_counts = np.diff(lengths_to_offsets(lengths)[piece_offsets])
            if (
                4 * token_counts != np.diff(offsets)
            ).any() or token_counts.max() > capacity:
                raise ValueError(
                    f"a sequence does not fit its pieces or {capacity} tokens"
                )
            arrays = np.zeros((3, len(batch), capacity), np.int32)
            arrays[0] = pad_id
            arrays[:, np.arange(capacity) < token_counts[:, None]] = (
                data.view("<u4"),
                concat_ranges(0 * lengths, lengths),
                concat_ranges(np.ones_like(piece_counts), piece_counts).repeat(lengths),
            )
            row_offsets = np.arange(len(batch) + 1) * capacity
            columns = (to_list_array(array.ravel(), row_offsets) for array in arrays)
            yield pa.record_batch([batch["sequence_id"], *columns], names)

    rows = sequences.selectExpr(
        "bigint(sequence_id) sequence_id", "ids", "pieces.length lengths"
    )
    schema = ", ".join(
        ["sequence_id bigint", *(f"{name} array<int>" for name in names[1:])]
    )
    return map_batches(rows, pad_batches, schema)


def _validate_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"a sequence holds between 1 and {MAX_CAPACITY} tokens")


def _build_slot_table(patterns: Sequence[PackingPattern], unplaced: int) -> np.ndarray:
    """Build a lookup table with one column per (pattern, length), sorted by length and thus rank.

    Each column holds the first rank, length, first sequence id, sequence count and first offset.
    """
    slots = [(unplaced, 0, 0, 1, 0)]
    first_sequence = 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            slots.append(
                (count * num_sequences, length, first_sequence, num_sequences, offset)
            )
            offset += count * length
        first_sequence += num_sequences
    table = np.array(sorted(slots, key=lambda slot: slot[1:]), np.int64).T
    table[0] = lengths_to_offsets(table[0])[:-1]
    return table
