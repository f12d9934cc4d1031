"""Random splits and batch samples determined by a seed and row keys, regardless of partitioning."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import double_literal, quoted, seeded_hash
from emberfit.operators.columns import distinct_values
from emberfit.sources.workspace import checkpoint

HASH_BITS = 64
BUCKET_BITS = 12

# The split cutoff search narrows the candidates until at most this many rows need sorting.
MAX_RANKED_ROWS = 10_000

# Oversampling margin for the batch prefilter, in standard deviations.
SAMPLE_MARGIN = 5

MAX_NUMBERING_BUCKETS = 1 << 16


class HoldoutSplit(NamedTuple):
    """``side`` assigns a key to 'test' or 'train'; ``total`` counts the keys in both splits."""

    side: Column
    total: int


def compute_holdout_split(
    keys: DataFrame, key: str, fraction: float, seed: int = 0
) -> HoldoutSplit:
    """Assign exactly ``ceil(fraction * N)`` of N unique keys to the test set, lowest hashes first.

    To avoid a global sort, the cutoff is found by counting keys per hash prefix and narrowing to
    the bucket that contains it. Each iteration collects at most 4,096 counts. The split expression
    is a comparison with the cutoff, so applying it needs no join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    hash_expr = seeded_hash("split", seed, key)
    tie_break = f"string({quoted(key)})"
    candidates_df = checkpoint(
        keys.selectExpr(f"{hash_expr} AS draw", f"{tie_break} AS tie_break")
    )
    total = cutoff_rank = None
    for shift in range(HASH_BITS - BUCKET_BITS, 0, -BUCKET_BITS):
        bucket_expr = f"shiftright(draw, {shift})"
        histogram = (
            candidates_df.groupBy(F.expr(f"{bucket_expr} AS bucket")).count().toArrow()
        )
        buckets, counts = (
            column.to_numpy() for column in histogram.sort_by("bucket").columns
        )
        if total is None:
            total = int(counts.sum())
            cutoff_rank = math.ceil(Fraction(str(fraction)) * total)
        if cutoff_rank == 0:
            return HoldoutSplit(F.lit("train"), total)
        bucket_index = np.searchsorted(counts.cumsum(), cutoff_rank)
        cutoff_rank -= int(counts[:bucket_index].sum())
        candidates_df = candidates_df.where(f"{bucket_expr} = {buckets[bucket_index]}")
        if counts[bucket_index] <= MAX_RANKED_ROWS:
            break
    lowest_hashes_df = candidates_df.orderBy("draw", "tie_break").limit(cutoff_rank)
    (cutoff,) = lowest_hashes_df.selectExpr("max(struct(draw, tie_break))").first()
    at_cutoff = (F.expr(hash_expr) == cutoff.draw) & (
        F.expr(tie_break) <= cutoff.tie_break
    )
    is_test = (F.expr(hash_expr) < cutoff.draw) | at_cutoff
    return HoldoutSplit(F.when(is_test, "test").otherwise("train"), total)


def train_test_split(
    df: DataFrame, row_id: str, test_fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``split``: 'test' for a random ``test_fraction`` of rows (rounded up), else 'train'."""
    return df.withColumn(
        "split", compute_holdout_split(df, row_id, test_fraction, seed).side
    )


def split_labeled(
    df: DataFrame, row_id: str, is_labeled: str, test_fraction: float, seed: int = 0
) -> tuple[DataFrame, int]:
    """Split rows matching ``is_labeled`` as in ``train_test_split`` and mark the rest as 'new'.

    Also returns the labeled row count, a by-product of computing the split.
    """
    split_expr, total = compute_holdout_split(
        df.where(is_labeled), row_id, test_fraction, seed
    )
    return (
        df.withColumn("split", F.when(F.expr(is_labeled), split_expr).otherwise("new")),
        total,
    )


def group_holdout_split(
    df: DataFrame, group: str, test_fraction: float, seed: int = 0
) -> Column:
    """Return a group-level train/test assignment, sampling groups uniformly regardless of size."""
    return compute_holdout_split(
        distinct_values(df, group), group, test_fraction, seed
    ).side


def bernoulli_split(row_id: str, test_fraction: float, seed: int = 0) -> Column:
    """Assign each row to 'test' with probability ``test_fraction``, otherwise to 'train'.

    No row count is needed, so this works on streaming DataFrames.
    """
    is_test = _hash_below_fraction(seeded_hash("split", seed, row_id), test_fraction)
    return F.expr(f"if({is_test}, 'test', 'train')")


def sample_batch(
    df: DataFrame,
    row_id: str,
    size: int,
    seed: int = 0,
    step: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows without replacement (all rows if fewer), independently per ``step``.

    Selects the rows with the lowest hashes. A plain top-k would send ``size`` rows from every
    partition to one task, so a prefilter first keeps slightly more than ``size`` rows overall. The
    sampling fraction is doubled in the rare case that too few pass. Pass a known row count as
    ``rows`` to skip counting.
    """
    hash_expr = seeded_hash(f"batch {step}", seed, row_id)
    fraction = (size + SAMPLE_MARGIN * math.sqrt(size + 1)) / max(rows or df.count(), 1)
    while fraction < 1:
        candidates_df = checkpoint(df.where(_hash_below_fraction(hash_expr, fraction)))
        if candidates_df.count() >= size:
            df = candidates_df
            break
        fraction *= 2
    return df.orderBy(F.expr(hash_expr), quoted(row_id)).limit(size)


def sample_epoch(
    df: DataFrame, row_id: str, batch_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``N // batch_size`` independent batches, adding ``batch_no`` and ``slot``.

    Rows are indexed 0..N-1, each batch samples distinct indexes with Floyd's algorithm (Bentley and
    Floyd, 1987), and a single join fetches the rows. The cost is linear in N.
    """
    indexed_df, row_count = _with_contiguous_index(df, row_id, seed)
    candidate = f"pmod(xxhash64({seeded_hash('epoch', seed, 'id')}, _top), _top + 1)"
    sample_expr = f"""
        aggregate(sequence({row_count - batch_size}L, {row_count - 1}L), CAST(array() AS array<bigint>),
                  (_drawn, _top) ->
                      array_append(_drawn, if(array_contains(_drawn, {candidate}), _top, {candidate})))"""
    slots_df = df.sparkSession.range(row_count // batch_size).selectExpr(
        "id AS batch_no", f"posexplode({sample_expr}) AS (slot, _number)"
    )
    # Force a sort-merge join: both sides have about N rows, but Spark underestimates slots_df
    # because it is exploded from a small range.
    return slots_df.hint("merge").join(indexed_df, "_number").drop("_number")


def _hash_below_fraction(hash_expr: str, fraction: float) -> str:
    return f"shiftright({hash_expr}, 11) / {2**53}D + 0.5D < {double_literal(fraction)}"


def _with_contiguous_index(
    df: DataFrame, row_id: str, seed: int
) -> tuple[DataFrame, int]:
    """Add ``_number`` (0..N-1 in hash order) and also return N. Buckets are ranked in parallel."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_bits = (min(16 * num_partitions, MAX_NUMBERING_BUCKETS) - 1).bit_length()
    hash_expr = seeded_hash("numbering", seed, row_id)
    bucketed_df = df.selectExpr(
        "*",
        f"int(shiftrightunsigned({hash_expr}, {HASH_BITS - prefix_bits})) AS _bucket",
    )
    histogram = bucketed_df.groupBy("_bucket").count().toArrow()
    counts = np.zeros(1 << prefix_bits, np.int64)
    counts[histogram["_bucket"].to_numpy()] = histogram["count"].to_numpy()
    offsets = ", ".join(f"{offset}L" for offset in counts.cumsum() - counts)
    rank = f"row_number() OVER (PARTITION BY _bucket ORDER BY {hash_expr}, {quoted(row_id)})"
    indexed_df = bucketed_df.selectExpr(
        "*", f"array({offsets})[_bucket] + {rank} - 1 AS _number"
    )
    return indexed_df.drop("_bucket"), int(counts.sum())
