"""Format conversations as training text with loss masks."""

from __future__ import annotations

import hashlib
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberfit.functions.sql import quoted
from emberfit.llm.batches import map_batches, slice_batches, iter_complete_groups
from emberfit.llm.chat_template import apply_chat_template, parse_turns, unescape
from emberfit.llm.corpus import join_lookup, with_rank
from emberfit.sources.workspace import materialize

FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, piece bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, is_whole boolean"
)
SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)

# Spark collects a sample of the range partitioning keys to the driver, so text in those keys is
# truncated to this length. Sorting still uses the full text.
RANGE_KEY_CHARS = 256


def format_chats(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    section_turns: int = 4096,
    piece_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each conversation's ``formatted`` text and the ``loss_spans`` of its assistant turns.

    Span offsets are in code points and end-exclusive. Each conversation produces one row unless it
    is too large. Long conversations are distributed across tasks in sections of ``section_turns``
    turns, regardless of turn numbering, and split at turn boundaries once they exceed
    ``piece_bytes``. The resulting rows have ``is_whole`` set to false, and concatenating them in
    ``section`` and ``piece`` order gives the full text.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null text or role is treated as an empty string, and rows with a
    null conversation id are dropped. Other columns are ignored. Empty input gives an empty result.
    """
    valid_df = turns.select(
        F.col(quoted(conv_id)).cast("bigint").alias("conv_id"),
        F.col(quoted(turn)).cast("bigint").alias("turn"),
        _to_valid_utf8(role).alias("role"),
        _to_valid_utf8(text).alias("text"),
    ).where("conv_id IS NOT NULL")
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
    section_window = Window.partitionBy("conv_id", "section").orderBy(*sort_cols)
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    is_last = ~F.col("is_long") & F.lead("conv_id").over(section_window).isNull()
    bytes_before = F.sum(F.octet_length("role") + F.octet_length("text") + 16).over(
        preceding_window
    )
    chunked_df = (
        _with_section(valid_df, section_turns)
        .withColumns(
            {"bytes_before": F.coalesce(bytes_before, F.lit(0)), "ends": is_last}
        )
        .withColumn("piece", F.expr(f"bytes_before DIV {int(piece_bytes)}"))
        .sortWithinPartitions("conv_id", "section", *sort_cols)
    )

    def format_pieces(batches):
        keys = ["conv_id", "section", "piece"]
        for batch, group_offsets in iter_complete_groups(batches, keys):
            is_first_turn = (np.asarray(batch["section"]) == 0) & (
                np.asarray(batch["bytes_before"]) == 0
            )
            formatted_cols = apply_chat_template(
                batch["role"], batch["text"], is_first_turn, group_offsets
            )
            is_whole = (
                is_first_turn[group_offsets[:-1]]
                & np.asarray(batch["ends"])[group_offsets[1:] - 1]
            )
            columns = [
                *batch.select(keys).take(group_offsets[:-1]).columns,
                *formatted_cols,
                is_whole,
            ]
            yield pa.record_batch(
                columns, [*keys, "formatted", "loss_spans", "is_whole"]
            )

    return map_batches(chunked_df, format_pieces, FORMATTED_SCHEMA)


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute counts and digests per conversation.

    One digest covers each turn's role and text, both newline-terminated. The other covers the
    unescaped text in the loss spans. Single-row conversations are hashed before the shuffle.
    Hashing is sequential, so the pieces of a split conversation are shuffled to a single task,
    which streams through them one at a time.
    """
    spark_schema = StructType.fromDDL(SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    summary_type = pa.struct(to_arrow_schema(spark_schema))

    def summarize_whole_chats(batches):
        for batch in slice_batches(batches):
            rows = batch.to_pylist()
            summaries = [
                (
                    _summarize_conversation(row["conv_id"], [row])
                    if row["is_whole"]
                    else None
                )
                for row in rows
            ]
            pieces = pa.StructArray.from_arrays(
                batch.columns, batch.schema.names, mask=batch[-1]
            )
            yield pa.record_batch(
                {"summary": pa.array(summaries, summary_type), "piece": pieces}
            )

    def summarize_split_chats(batches):
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("conv_id", "summary"))
        summaries = (
            summary
            or dict(
                zip(
                    arrow_schema.names,
                    _summarize_conversation(conv_id, map(itemgetter("piece"), group)),
                )
            )
            for (conv_id, summary), group in groups
        )
        for chunk in batched(summaries, 4096):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    pieces_df = formatted.select(*StructType.fromDDL(FORMATTED_SCHEMA).names)
    partial_schema = (
        StructType().add("summary", spark_schema).add("piece", pieces_df.schema)
    )
    sorted_df = (
        map_batches(pieces_df, summarize_whole_chats, partial_schema)
        .withColumn("conv_id", F.coalesce("summary.conv_id", "piece.conv_id"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece.section", "piece.piece")
    )
    return map_batches(sorted_df, summarize_split_chats, SUMMARY_SCHEMA)


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))
    )


def _with_section(df: DataFrame, section_turns: int) -> DataFrame:
    """Add ``section``: the turn's index divided by ``section_turns``, or 0 in short conversations.

    Only long conversations are sorted. They are range-partitioned, so each may span partitions.
    """
    long_convs_df = df.groupBy("conv_id").count().where(F.col("count") > section_turns)
    long_convs_df = materialize(long_convs_df.select("conv_id"), "long-conversations")
    unsplit_df = df.selectExpr("*", "0L AS section", "false AS is_long")
    if long_convs_df.isEmpty():
        return unsplit_df
    sort_prefix = ["conv_id", F.asc_nulls_last("turn"), "role"]
    long_turns_df = join_lookup(df, long_convs_df, "conv_id", "left_semi", hot=True)
    partitioned_df = long_turns_df.repartitionByRange(
        *sort_prefix, F.substring("text", 1, RANGE_KEY_CHARS)
    )
    ranked_df = with_rank(
        partitioned_df.sortWithinPartitions(*sort_prefix, "text"), "long-turns"
    )
    min_ranks_df = materialize(
        ranked_df.groupBy("conv_id").agg(F.min("rank").alias("first")), "first-turns"
    )
    sectioned_df = join_lookup(ranked_df, min_ranks_df, "conv_id", hot=True).selectExpr(
        *df.columns,
        f"(rank - first) DIV {int(section_turns)} AS section",
        "true AS is_long",
    )
    return join_lookup(
        unsplit_df, long_convs_df, "conv_id", "left_anti", hot=True
    ).union(sectioned_df)


def _summarize_conversation(conv_id: int, pieces) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["formatted"])
        for role, text in parse_turns(piece["formatted"]):
            num_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["formatted"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        conv_id,
        num_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
