"""Compact encodings for per-task partial sums, which dominate boosting's shuffle volume at scale.

Empty entries are omitted and the rest are split into byte planes, so repeated high-order bytes
compress well. Sibling histogram subtraction is not used to halve the volume: pipelined trees update
the residuals between levels, so a parent's sums would be stale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Sums are quantized to this many bits of the histogram's largest magnitude (about float32 precision).
SUM_BITS = 21

_SPARSE, _HISTOGRAMS = range(2)


def pack_sparse(vector: np.ndarray) -> np.ndarray:
    """Losslessly encode a sparse float32 vector."""
    is_nonzero = vector != 0
    return _serialize_planes(
        [_SPARSE, len(vector)],
        [np.packbits(is_nonzero), *_to_byte_planes(vector[is_nonzero])],
    )


def pack_histograms(histograms: np.ndarray) -> np.ndarray:
    """Encode row counts and sums of shape (2, histograms, bins). Only the sums are quantized."""
    counts = histograms[0].astype(np.int32)
    sums = histograms[1]
    _, exponents = np.frexp(abs(sums).max(axis=1, keepdims=True))
    quantized = np.rint(np.ldexp(sums, SUM_BITS - exponents)[counts > 0]).astype(
        np.int32
    )
    planes = [
        *_to_byte_planes(counts),
        *_to_byte_planes(exponents),
        *_to_byte_planes(quantized + (1 << SUM_BITS)),
    ]
    return _serialize_planes([_HISTOGRAMS, counts.shape[1]], planes)


def unpack(vector: np.ndarray) -> np.ndarray:
    """Decode a packed uint8 array into a flat numeric array. Return other dtypes unchanged."""
    if vector.dtype != np.uint8:
        return vector
    encoding, width, planes = _deserialize_planes(vector)
    if encoding == _SPARSE:
        values = np.zeros(width, np.float32)
        values[np.unpackbits(planes[0], count=width).view(bool)] = _from_byte_planes(
            planes[1:], np.float32
        )
        return values
    counts, exponents, quantized = (
        _from_byte_planes(planes[start : start + 4], np.int32) for start in (0, 4, 8)
    )
    sums = np.zeros(len(counts), np.float32)
    sums[counts > 0] = quantized - (1 << SUM_BITS)
    sums = np.ldexp(sums.reshape(-1, width), exponents[:, None] - SUM_BITS)
    return np.concatenate([counts, sums.ravel()], dtype=np.float64)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.ravel().view(np.uint8).reshape(-1, 4).T)


def _from_byte_planes(planes: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.stack(planes, axis=1).view(dtype).ravel()


def _serialize_planes(header: list[int], planes: list[np.ndarray]) -> np.ndarray:
    """Serialize the header, plane count, raw and compressed sizes, and zstd-compressed planes."""
    frames = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    metadata = np.array(
        [*header, len(planes), *map(len, planes), *map(len, frames)], np.uint32
    )
    return np.frombuffer(b"".join([metadata.tobytes(), *frames]), np.uint8)


def _deserialize_planes(packed: np.ndarray) -> tuple[int, int, list[np.ndarray]]:
    encoding, width, num_planes = np.frombuffer(packed, np.uint32, 3).tolist()
    header = np.frombuffer(packed, np.uint32, 3 + 2 * num_planes)
    raw_sizes, frame_sizes = header[3:].reshape(2, -1)
    frames = np.split(packed[header.nbytes :], frame_sizes.cumsum()[:-1])
    planes = (
        pa.decompress(frame, size, "zstd") for frame, size in zip(frames, raw_sizes)
    )
    return encoding, width, [np.frombuffer(plane, np.uint8) for plane in planes]
