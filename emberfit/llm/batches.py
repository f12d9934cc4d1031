"""Utilities for processing a task's Arrow batches in slices of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from emberfit.functions.sql import quoted

# Kernels need tens of bytes of scratch memory per input byte.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a small batch size, unless the session already configures one.

    With Spark's 64 MB default, the JVM and every Python worker hold several large copies in memory.
    The setting is read at execution time, so it is left set on the session.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return df.mapInArrow(func, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES``."""
    for batch in batches:
        rows_per_slice = (
            math.ceil(len(batch) / max(round(batch.nbytes / SLICE_BYTES), 1)) or 1
        )
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def with_computed_columns(
    df: DataFrame,
    column: str,
    kernel_factory: Callable[[], Kernel],
    fields: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), followed by ``fields`` computed from ``column``.

    Each task calls ``kernel_factory`` to create its own kernel, which maps a slice of the column to
    one array per field. Computed fields replace existing columns of the same name.
    """
    new_schema = StructType.fromDDL(fields)
    new_names = {name.lower() for name in new_schema.names}
    keep_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_names
    ]
    input_cols = keep_cols if column in keep_cols else [*keep_cols, column]
    input_df = _with_positional_names(df.select(*map(quoted, input_cols)))
    schema = StructType(input_df.schema.fields[: len(keep_cols)] + new_schema.fields)
    names = schema.names
    column_index = input_cols.index(column)

    def apply_kernel(batches):
        kernel = kernel_factory()
        for batch in slice_batches(batches):
            computed = kernel(batch.column(column_index))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep_cols)], *computed], names
            )

    return map_batches(input_df, apply_kernel, schema).toDF(
        *keep_cols, *new_schema.names
    )


def map_slices(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``transform`` to each slice. It may filter or modify rows but must keep the schema."""
    input_df = _with_positional_names(df)
    names = df.columns
    positional_names = input_df.columns

    def apply_transform(batches):
        for batch in slice_batches(batches):
            yield transform(batch.rename_columns(names)).rename_columns(
                positional_names
            )

    return map_batches(input_df, apply_transform, input_df.schema).toDF(*names)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` cannot resolve dotted or duplicate names."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets. The input must be sorted by ``keys``.

    Each group is buffered in memory, so the caller must limit group sizes.
    """
    pending_group = None
    for batch in slice_batches(batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = group_offsets(batch, keys)[:-1]
        pending_group = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``keys``, plus the end offset."""
    is_group_start = np.arange(len(batch)) == 0
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        one_is_null = pc.xor(previous.is_null(), current.is_null())
        is_group_start[1:] |= np.asarray(
            pc.coalesce(pc.not_equal(previous, current), one_is_null)
        )
    return np.append(np.flatnonzero(is_group_start), len(batch))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary array. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and its byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(array: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``array.flatten()``, plus the end offset."""
    return lengths_to_offsets(np.asarray(pc.list_value_length(array).fill_null(0)))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
