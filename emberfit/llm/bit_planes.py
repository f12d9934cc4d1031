"""Exact dot products of integer vectors stored as bit planes.

Plane ``j`` packs bit ``j`` of 64 two's complement components into each word and has weight
``2 ** j``. The last plane holds the sign bits, so its weight is negated. A dot product is the sum,
over all pairs of planes, of both weights times the popcount of the planes' bitwise AND. Bit plane
arrays have shape (vectors, planes, words).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emberfit.llm.batches import list_offsets, to_list_array, lengths_to_offsets

WORD_BITS = 64


def pack_bit_planes(components: np.ndarray) -> pa.ListArray:
    """Pack each row of 64-bit integers into a list of words, using the fewest bit planes needed."""
    n_rows, dimensions = components.shape
    magnitudes = np.bitwise_or.reduce(components ^ (components >> 63), axis=1)
    n_planes = 1 + np.searchsorted(1 << np.arange(63), magnitudes, side="right")
    padded = np.pad(components, ((0, 0), (0, -dimensions % WORD_BITS)))
    planes = np.empty(
        (n_rows, n_planes.max(initial=1), padded.shape[1] // WORD_BITS), np.int64
    )
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits((padded >> bit) & 1 == 1, 1, "little").view("<i8")
    words = planes[np.arange(planes.shape[1]) < n_planes[:, None]]
    return to_list_array(words.ravel(), lengths_to_offsets(n_planes * planes.shape[2]))


def to_bit_planes(packed: pa.Array, dimensions: int) -> np.ndarray:
    """Convert packed vectors to a dense array, sign-extending those with fewer planes."""
    words_per_plane = -(-dimensions // WORD_BITS)
    words = np.asarray(packed.flatten()).view(np.uint64).reshape(-1, words_per_plane)
    offsets = list_offsets(packed)[:, None] // words_per_plane
    n_planes = np.diff(offsets, axis=0).max(initial=1)
    return words[np.minimum(offsets[:-1] + np.arange(n_planes), offsets[1:] - 1)]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all vector-to-centroid squared distances, as Python ints if int64 could overflow."""
    n_planes = max(vectors.shape[1], centroids.shape[1])
    dtype = _integer_type(4**n_planes * vectors.shape[2] * WORD_BITS)
    sq_norm_sums = (
        _dot(vectors, vectors, dtype) + _dot(centroids, centroids, dtype)[:, None]
    )
    return (sq_norm_sums - 2 * _dot(centroids[:, None], vectors[None], dtype)).T


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum the vectors element-wise, using the set-bit count at each position of each plane."""
    bits = np.unpackbits(planes.astype("<u8").view(np.uint8), axis=2, bitorder="little")
    dtype = _integer_type(len(planes) << planes.shape[1])
    return np.array(_plane_weights(planes.shape[1]), dtype) @ bits.sum(
        0, np.uint32
    ).astype(dtype)


def _dot(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    """Compute dot products as weighted popcounts, broadcasting over all but the last two axes."""
    left, right = (
        np.moveaxis(operand, (-2, -1), (0, 1)).copy() for operand in (left, right)
    )
    total = 0
    for left_weight, left_plane in zip(_plane_weights(len(left)), left):
        for right_weight, right_plane in zip(_plane_weights(len(right)), right):
            popcount = np.bitwise_count(left_plane & right_plane).sum(0, np.int64)
            total += popcount.astype(dtype, copy=False) * (left_weight * right_weight)
    return total


def _plane_weights(n_planes: int) -> list[int]:
    return [*(1 << bit for bit in range(n_planes - 1)), -(1 << (n_planes - 1))]


def _integer_type(bound: int) -> type:
    return np.int64 if bound < 1 << 63 else object
