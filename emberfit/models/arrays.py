"""Array utilities for converting between Arrow and NumPy inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Just below the upper limit of glibc's dynamic mmap threshold.
REUSED_ARRAY_BYTES = 31 << 20


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the non-null vectors into a matrix, one per row. Null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, width)


def to_vectors(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list array, inserting nulls where ``valid_mask`` is false."""
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.concatenate([[0], valid_mask.cumsum() * matrix.shape[1]])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into bytes, which Spark copies in bulk rather than per element."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_packed(rows: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Unpack all non-null ``to_packed`` rows into one flat array."""
    if not len(rows := rows.drop_null().cast(pa.large_binary())):
        return np.empty(0, dtype)
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(data[start:end], dtype)


def reuse_freed_memory() -> None:
    """Make the allocator retain up to 62 MB of freed memory for later arrays in this process.

    Otherwise glibc returns it to the OS, and every training step incurs page faults on its feature
    maps. The trim threshold is twice the largest block freed so far; see mallopt(3).
    """
    np.empty(REUSED_ARRAY_BYTES, np.uint8)
