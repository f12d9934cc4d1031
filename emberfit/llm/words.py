"""Vectorized tokenization of texts into 64-bit word and shingle hashes.

Words are split on ASCII whitespace, and only A-Z are lowercased.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from emberfit.llm.batches import (
    list_offsets,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
    get_text_buffers,
)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = get_text_buffers(texts)
    is_space = is_white_space(data)
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(is_boundary[:-1] & ~is_space), offsets)
    )


def hash_parts(parts: pa.ListArray) -> RaggedArray:
    """Hash the non-empty strings in each list."""
    flattened = parts.flatten().cast(pa.large_binary())
    encoded = flattened.dictionary_encode()
    unique_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(encoded.dictionary)), np.uint64
    )
    hashes = RaggedArray(
        unique_hashes[np.asarray(encoded.indices)], list_offsets(parts)
    )
    return hashes.where(np.asarray(pc.binary_length(flattened)) > 0)


def hash_words(texts: pa.Array) -> RaggedArray:
    return hash_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )


def build_shingle_sets(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    counts = np.minimum(words.sizes, np.maximum(words.sizes - shingle_size + 1, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = words.values[starts]
    for offset in range(1, shingle_size):
        next_words = words.values.take(starts + offset, mode="clip")
        hashes = mix_hashes(hashes) + next_words * (starts + offset < text_ends)
    return distinct_per_row(RaggedArray(hashes, lengths_to_offsets(counts)))


def distinct_per_row(ragged: RaggedArray) -> RaggedArray:
    sorted_rows = RaggedArray(ragged.values.copy(), ragged.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return sorted_rows.where(is_first[:-1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a non-linear bijective mix so that combined hashes depend on word order."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))
