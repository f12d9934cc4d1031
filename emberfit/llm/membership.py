"""Filter a wide table by a table of ids without shuffling all of its rows.

Small id sets are broadcast. Larger ones are loaded into a size-capped Bloom filter, and only rows
that pass it go through the exact join. Beyond roughly a hundred million ids the filter saturates
and its false positive rate rises, so the cost approaches that of a plain join. The result is the
same either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.llm import corpus

# Each id sets four bits in one 64-bit word, giving about 0.5% false positives. Capped at 64 MB.
IDS_PER_WORD = 4
MAX_WORDS = 1 << 23

_MASK = " | ".join(f"shiftleft(1L, (hash(id) >> {6 * bit}) & 63)" for bit in range(4))


def bloom_filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``id`` is in the materialized ``ids``, possibly with false positives."""
    if (num_ids := ids.count()) <= corpus.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(ids), "id", "left_semi")
    return df.where(_build_bloom_predicate(ids, num_ids))


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``id`` is not in the materialized ``ids`` (an anti join)."""
    if (num_ids := ids.count()) <= corpus.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(ids), "id", "left_anti")
    might_match = _build_bloom_predicate(ids, num_ids)
    return df.where(~might_match).unionByName(
        df.where(might_match).join(ids, "id", "left_anti")
    )


def _build_bloom_predicate(ids: DataFrame, num_ids: int) -> Column:
    words = np.zeros(min(num_ids // IDS_PER_WORD + 1, MAX_WORDS), np.int64)
    word_index = F.expr(f"int(pmod(xxhash64(id), {len(words)})) AS word_no")
    nonzero_words = (
        ids.groupBy(word_index).agg(F.expr(f"bit_or({_MASK}) AS word")).toArrow()
    )
    words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
    broadcast_words = ids.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def might_contain(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            ~broadcast_words.value[word_indices.to_numpy()] & masks.to_numpy() == 0
        )

    return might_contain(word_index, F.expr(_MASK))
