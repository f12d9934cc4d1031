"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.llm.batches import get_text_buffers
from emberfit.llm.words import (
    RaggedArray,
    distinct_per_row,
    hash_parts,
    hash_words,
    build_shingle_sets,
)

SENTENCE_MARKS = ".,;:?'\"()-"

# Each class defines a feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_mark_share": SENTENCE_MARKS.encode(),
    "symbol_share": "".join(
        sorted(set(string.punctuation) - set(SENTENCE_MARKS))
    ).encode(),
    "white_space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "doubled_word_share",
    "distinct_triple_share",
    "distinct_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for a null or empty text."""
    texts = texts.cast(pa.string())
    text_bytes = RaggedArray(*get_text_buffers(texts))
    counts = np.array(
        [np.bincount(row, minlength=256) for row in text_bytes.rows()]
    ).reshape(-1, 256)
    frequencies = counts / np.maximum(text_bytes.sizes, 1)[:, None]
    class_counts = [
        counts[:, list(members)].sum(axis=1) for members in BYTE_CLASSES.values()
    ]
    words = hash_words(texts)
    lines = hash_parts(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        [
            *(_ratio(count, text_bytes.sizes) for count in class_counts),
            -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(axis=1),
            words.sizes,
            _ratio(text_bytes.sizes, words.sizes),
            _ratio(words.sizes, lines.sizes),
            _ratio(distinct_per_row(words).sizes, words.sizes),
            _ratio(_find_consecutive_duplicates(words).sizes, words.sizes),
            _ratio(build_shingle_sets(words, 3).sizes, words.sizes - 2),
            _ratio(distinct_per_row(lines).sizes, lines.sizes),
        ]
    )


def _find_consecutive_duplicates(words: RaggedArray) -> RaggedArray:
    """Return the words that equal the preceding word in the same row."""
    is_duplicate = np.zeros(len(words.values) + 1, bool)
    is_duplicate[1:-1] = words.values[1:] == words.values[:-1]
    is_duplicate[words.offsets] = False
    return words.where(is_duplicate[:-1])


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
