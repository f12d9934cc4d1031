"""Tiled pairwise comparison within buckets, with bounded work and memory per task.

A bucket's members are hashed into blocks of bounded size, and a tile is a pair of blocks. This
distributes a large bucket across many tasks without materializing its pairs as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.llm.batches import iter_complete_groups

TILE_KEYS = ("bucket", "low", "high")


def deal_into_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member of a ``bucket`` to every tile that includes its ``block``.

    A member's block is paired with the blocks from ``start`` (inclusive) to ``reach`` (exclusive).
    """
    exploded_df = members.withColumn(
        "other", F.explode(F.sequence("start", F.col("reach") - 1))
    )
    tile_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return repartition_by_tile(
        exploded_df.withColumns(tile_cols).drop("other", "start", "reach")
    )


def repartition_by_tile(tiled_df: DataFrame) -> DataFrame:
    return tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "id"
    )


def iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of tiled members along with the row slices of each tile's two blocks.

    The two slices are equal when a block is paired with itself.
    """
    for batch, offsets in iter_complete_groups(batches, TILE_KEYS):
        block, low, high = (
            np.asarray(batch[name]) for name in ("block", "low", "high")
        )
        tile_slices = []
        for start, end in pairwise(offsets.tolist()):
            if low[start] == high[start]:
                if end - start > 1:
                    tile_slices.append((slice(start, end), slice(start, end)))
            elif (
                start
                < (split := start + np.searchsorted(block[start:end], high[start]))
                < end
            ):
                tile_slices.append((slice(start, split), slice(split, end)))
        yield batch, tile_slices
