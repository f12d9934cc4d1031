"""Hash-bucketed Parquet layout that lets point lookups read only a few pages."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted, seeded_hash

BUCKET_BYTES = 32 << 20
HASH_COLUMN = "_bucket_hash"
FOLDER_COLUMN = "bucket_no"

# Parquet uses per-page min/max statistics to skip pages that cannot match a filter. Dictionary
# encoding is disabled because reading any page would require reading the whole dictionary.
PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": False,
}

# Lookup values are collected and inlined into filters. Planning one filter takes about as long as
# scanning 100 MB, so a table gets one per BYTES_PER_FILTER of data. Larger sets of values fall back
# to a join against their buckets.
VALUES_PER_FILTER = 400
BYTES_PER_FILTER = 256 << 20
MAX_LISTED_VALUES = 20_000


class BucketScan(NamedTuple):
    """A table scan: the buckets to read, keyed by bucket count, and a row filter.

    If neither is set, this is a full table scan.
    """

    buckets: Mapping[int, Collection[int]] | None = None
    condition: Column | None = None


class BucketSpec(NamedTuple):
    """A layout sorted and range-partitioned by a hash of ``column``, which is immutable per key.

    Each hash range is a bucket directory, with enough buckets to keep each within ``max_bytes``.
    A bucket only overflows if a single skewed value is about that large, and it then spans several
    files.
    """

    column: str
    max_bytes: int = BUCKET_BYTES

    def count_for(self, size: int) -> int:
        """Return the bucket count for ``size`` bytes, targeting 50% fill to allow for hash skew."""
        return max(math.ceil(2 * size / self.max_bytes), 1)

    def writer(self, df: DataFrame, count: int) -> DataFrameWriter:
        """Return a writer for ``count`` buckets. One bucket needs no partitioning or shuffle."""
        partition_cols = [FOLDER_COLUMN] if count > 1 else []
        if partition_cols:
            # Rebalancing produces one file per bucket, but splits oversized buckets.
            df = df.withColumn(*partition_cols, F.expr(self._number(count))).hint(
                "rebalance", *partition_cols
            )
        hashed = df.withColumn(HASH_COLUMN, F.expr(self._hash))
        ordered = hashed.sortWithinPartitions(*partition_cols, HASH_COLUMN)
        return ordered.write.partitionBy(*partition_cols).options(**PAGE_OPTIONS)

    def probes_for(
        self, rows: DataFrame, bucket_counts: Collection[int]
    ) -> list[BucketScan]:
        """Plan scans for the non-null values of ``rows`` in files with the given bucket counts.

        Each filter covers a batch of adjacent hashes, so it reads only a few buckets. If there are
        too many values to inline, a single scan without a row filter is returned.
        """
        max_filters = math.ceil(
            max(bucket_counts, default=1) / self.count_for(BYTES_PER_FILTER)
        )
        limit = min(max_filters * VALUES_PER_FILTER, MAX_LISTED_VALUES)
        hashed = rows.selectExpr(
            f"{self._hash} AS hash", f"{quoted(self.column)} AS value"
        )
        if len(lookup_rows := hashed.dropna().distinct().take(limit + 1)) <= limit:
            batches = list(batched(sorted(lookup_rows), VALUES_PER_FILTER)) or [()]
            return [self._probe(batch, bucket_counts) for batch in batches]
        bucket_aggs = (f"collect_set({self._number(count)})" for count in bucket_counts)
        return [
            BucketScan(
                dict(zip(bucket_counts, rows.selectExpr(*bucket_aggs).first()))
                if bucket_counts
                else None
            )
        ]

    def _probe(
        self, batch: Sequence[Row], bucket_counts: Collection[int]
    ) -> BucketScan:
        """Build the scan for one batch of lookup values.

        Each hash gets its own equality predicate, because Parquet checks a page only against the
        min and max of an IN list.
        """
        hash_filter = (
            " OR ".join(f"{HASH_COLUMN} = {row.hash}L" for row in batch) or "false"
        )
        value_filter = F.col(quoted(self.column)).isin([row.value for row in batch])
        buckets = {
            count: {row.hash // _hashes_per_bucket(count) for row in batch}
            for count in bucket_counts
        }
        return BucketScan(buckets, value_filter & F.expr(hash_filter))

    @property
    def _hash(self) -> str:
        return f"shiftrightunsigned({seeded_hash('bucket', 0, self.column)}, 1)"

    def _number(self, count: int) -> str:
        return f"int({self._hash} DIV {_hashes_per_bucket(count)})"


def _hashes_per_bucket(count: int) -> int:
    """Return the width of each bucket's hash range, given ``count`` buckets."""
    return (1 << 63) // count + 1
