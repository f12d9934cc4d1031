"""Cached blocks of training rows for iterative, distributed aggregation.

Both trainers repeat the same job: broadcast the current model, compute a few vectors from each
partition, and sum the vectors. ``RowBlocks`` is the dataset that this job runs on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from itertools import batched, groupby
from typing import Any, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberfit.models.arrays import from_packed, to_matrix
from emberfit.models.packed_sums import unpack
from emberfit.sources.workspace import checkpoint, default_setting

# Partial sums up to this total size are collected directly to the driver. Larger ones are
# tree-aggregated on the executors, with each task merging at most FAN_IN partial sums per key.
MAX_COLLECTED_BYTES = 32 << 20
FAN_IN = 64

VECTORS_PER_BATCH = 8

# Spark defaults to 64 MB Arrow batches, and a Python worker holds several copies of each batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_SUMS_SCHEMA = "key bigint, source int, dtype string, vector binary"

PartialSumFn = Callable[[Iterator[np.ndarray], Any], Iterable[tuple[int, np.ndarray]]]
FinalizeFn = Callable[[int, np.ndarray, Any], np.ndarray]


class RowBlocks:
    """Rows packed into binary blocks that tasks read as NumPy records without deserialization.

    ``rows`` must have a column for each field of the ``record`` dtype. Partitioning and order are
    preserved. Blocks are checkpointed and cached, so losing an executor only requires a reread.
    """

    def __init__(self, rows: DataFrame, record: np.dtype, rows_per_block: int):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (_batch_to_records(batch, record) for batch in batches)
            for block in _rebatch_records(records, rows_per_block):
                yield pa.record_batch({"block": [block.tobytes()]})

        self._blocks = checkpoint(
            rows.select(*record.names).mapInArrow(pack_blocks, "block binary")
        )
        self.record = record
        self.tasks = self._blocks.rdd.getNumPartitions()
        self._blocks.persist()

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def update(self, update_fn: Callable[[np.ndarray, Any], None], model: Any) -> None:
        """Modify each block in place with ``update_fn(block, model)`` and checkpoint the result."""
        record = self.record

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(np.copy, _unpacked(batches, record)):
                update_fn(block, broadcast_model.value)
                yield pa.record_batch({"block": [block.tobytes()]})

        with self._pass_with(model) as broadcast_model:
            updated_df = checkpoint(
                self._blocks.mapInArrow(update_partition, self._blocks.schema)
            )
        self._blocks.unpersist()
        self._blocks = updated_df.persist()

    def add_up(
        self,
        partial_sum_fn: PartialSumFn,
        model: Any,
        partial_bytes: int,
        finalize_fn: FinalizeFn | None = None,
        merge_on_executors: bool = False,
    ) -> dict[int, np.ndarray]:
        """Run ``partial_sum_fn(blocks, model)`` on each partition and sum its vectors by key.

        ``model`` is broadcast and must consist of plain containers and arrays. ``partial_bytes``
        is an upper bound on the total size of all tasks' vectors. If a task emits only one vector
        for a key, that vector may use a ``packed_sums`` encoding. ``finalize_fn`` can reduce each
        total before it is collected. ``merge_on_executors`` forces executor-side aggregation even
        when there are few partial sums. Sums follow partition order, so results are bitwise
        reproducible.
        """
        record = self.record

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for key, vector in partial_sum_fn(
                _unpacked(batches, record), broadcast_model.value
            ):
                totals[key] = totals[key] + vector if key in totals else vector
            partition_id = TaskContext.get().partitionId()
            for keys in batched(list(totals), VECTORS_PER_BATCH):
                yield _partials_to_batch(
                    [_PartialSum(key, partition_id, totals.pop(key)) for key in keys]
                )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _partials_to_batch(list(_merge_partials(_read_partials(batches))))

        def merge_and_finalize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _partials_to_batch(
                _finalize_totals(
                    _merge_partials(_read_partials(batches)),
                    finalize_fn,
                    broadcast_model.value,
                )
            )

        with self._pass_with(model) as broadcast_model:
            sums_df = self._blocks.mapInArrow(sum_partition, _SUMS_SCHEMA)
            if (
                partial_bytes <= MAX_COLLECTED_BYTES
                and self.tasks <= FAN_IN
                and not merge_on_executors
            ):
                partials = sorted(
                    _read_partials(sums_df.toArrow().to_batches()), key=lambda p: p[:2]
                )
                totals = _finalize_totals(_merge_partials(partials), finalize_fn, model)
            else:
                num_sources = self.tasks
                while num_sources > FAN_IN:
                    sums_df = _group_partial_sums(sums_df).applyInArrow(
                        merge, _SUMS_SCHEMA
                    )
                    num_sources = math.ceil(num_sources / FAN_IN)
                sums_df = _group_partial_sums(sums_df).applyInArrow(
                    merge_and_finalize, _SUMS_SCHEMA
                )
                totals = _read_partials(sums_df.toArrow().to_batches())
            return {total.key: total.vector for total in totals}

    @contextmanager
    def _pass_with(self, model: Any) -> Iterator[Broadcast]:
        """Broadcast the model and cap the Arrow batch size so large blocks arrive one at a time."""
        spark = self._blocks.sparkSession
        broadcast_model = spark.sparkContext.broadcast(model)
        try:
            with default_setting(spark, BATCH_BYTES_SETTING, BATCH_BYTES):
                yield broadcast_model
        finally:
            broadcast_model.destroy()


def repartition_by_task(
    rows: DataFrame, num_partitions: int, partition_expr: str, *sort_cols: str
) -> DataFrame:
    """Repartition by the id from the SQL expression ``partition_expr`` and sort each partition."""
    return rows.repartitionById(
        num_partitions, F.expr(f"int({partition_expr})")
    ).sortWithinPartitions(*sort_cols)


class _PartialSum(NamedTuple):
    key: int
    source: int
    vector: np.ndarray


def _batch_to_records(batch: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    records = np.empty(batch.num_rows, record)
    for name in record.names:
        column, shape = batch[name], record[name].shape
        if column.type in (pa.binary(), pa.large_binary()):
            records[name] = from_packed(column, record[name].base).reshape(-1, *shape)
        else:
            records[name] = (
                to_matrix(column, *shape) if shape else column.to_numpy(False)
            )
    return records


def _unpacked(
    batches: Iterable[pa.RecordBatch], record: np.dtype
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(block.as_buffer(), record)
        for batch in batches
        for block in batch[0]
    )


def _rebatch_records(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Rebatch records into blocks of ``size`` rows. The last block may be smaller."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= size:
            *full_blocks, remainder = np.split(
                np.concatenate(buffer), range(size, num_buffered + 1, size)
            )
            yield from full_blocks
            buffer, num_buffered = [remainder], len(remainder)
    if num_buffered:
        yield np.concatenate(buffer)


def _group_partial_sums(sums_df: DataFrame) -> GroupedData:
    """Group partial sums by key and range of ``FAN_IN`` consecutive sources, sorted by source."""
    group_cols = ["key", "neighbourhood"]
    sums_df = sums_df.selectExpr("*", f"source DIV {FAN_IN} AS neighbourhood")
    return (
        sums_df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "source")
        .groupBy(*group_cols)
    )


def _partials_to_batch(partials: Sequence[_PartialSum]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array([partial.key for partial in partials], pa.int64()),
            "source": pa.array([partial.source for partial in partials], pa.int32()),
            "dtype": pa.array(
                [partial.vector.dtype.str for partial in partials], pa.string()
            ),
            "vector": pa.array(
                [partial.vector.tobytes() for partial in partials], pa.binary()
            ),
        }
    )


def _read_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[_PartialSum]:
    for batch in batches:
        for key, source, dtype, vector in zip(*batch.columns[:4]):
            values = np.frombuffer(vector.as_buffer(), dtype.as_py())
            yield _PartialSum(key.as_py(), source.as_py(), values)


def _merge_partials(partials: Iterable[_PartialSum]) -> Iterator[_PartialSum]:
    """Merge sorted partial sums by key and range of ``FAN_IN`` sources, in double precision."""
    for (key, source), group in groupby(
        partials, lambda p: (p.key, p.source // FAN_IN)
    ):
        total = unpack(next(group).vector).astype(np.float64)
        for partial in group:
            total += unpack(partial.vector)
        yield _PartialSum(key, source, total)


def _finalize_totals(
    totals: Iterable[_PartialSum], finalize_fn: FinalizeFn | None, model: Any
) -> list[_PartialSum]:
    if finalize_fn is None:
        return list(totals)
    return [
        total._replace(vector=finalize_fn(total.key, total.vector, model))
        for total in totals
    ]
