"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Both run in a single pass without a shuffle. The fixed-size vocabulary is loaded on the submitting
machine and serialized with the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from emberfit.llm.batches import (
    to_binary_array,
    list_offsets,
    to_list_array,
    to_python_list,
    get_text_buffers,
    with_computed_columns,
)
from emberfit.llm.prefix_encoder import PrefixEncoder
from emberfit.llm.vocabulary import Vocabulary, WordCache, read_tokenizer

# Byte-level pre-tokenization pattern: splits text into pieces that are encoded independently.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def encode_texts(
    df: DataFrame,
    text: str = "text",
    tokenizer_path: str | None = None,
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text, returning the ``keep`` columns (default: all) and the token ``ids``.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. There is no
    truncation, padding or special token insertion, but special tokens that appear in the text are
    mapped to their ids.

    Null or empty text produces an empty id list, and texts of any length are encoded in full. The
    output has one row per input row, including duplicates, so empty input gives an empty result.
    The new columns replace existing columns of the same name.
    """
    codec = _load_codec(read_tokenizer(tokenizer_path))

    def create_kernel():
        word_cache = WordCache(codec.vocabulary, codec.encode_words)

        def encode(texts):
            ids = to_list_array(*word_cache.encode(texts))
            return (ids, codec.decode(ids)) if with_decoded else (ids,)

        return encode

    fields = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_computed_columns(df, text, create_kernel, fields, keep)


def decode_ids(
    df: DataFrame,
    ids: str = "ids",
    tokenizer_path: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each id list, returning the ``keep`` columns (default: all) and the ``decoded`` text.

    Special tokens are included in the output. A null list decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Empty input gives an empty
    result.
    """
    codec = _load_codec(read_tokenizer(tokenizer_path))

    def decode(id_lists):
        return (codec.decode(id_lists),)

    return with_computed_columns(df, ids, lambda: decode, "decoded string", keep)


class Codec:
    """BPE codec that combines the prefix encoder with pre-tokenization and added-token handling."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._encoder = PrefixEncoder(vocabulary)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        escaped_tokens = map(
            regex.escape, sorted(vocabulary.added, key=len, reverse=True)
        )
        self._added_token = regex.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

    def encode_words(self, words: list[str]) -> np.ndarray:
        if self._added_token.search(" ".join(words)):
            words = [part for word in words for part in self._added_token.split(word)]
        pieces = []
        added_tokens = self.vocabulary.added
        added_ids_by_index = {}
        for word in words:
            if word in added_tokens:
                added_ids_by_index[len(pieces)] = added_tokens[word]
                pieces.append(word)
            elif word.removeprefix(" ").isalpha():
                pieces.append(word)
            else:
                pieces += self._pieces(word)
        data, offsets = get_text_buffers(pa.array(pieces, pa.large_string()))
        last_tokens = self._encoder.last_tokens(data, offsets)
        for piece_index, token_id in added_ids_by_index.items():
            last_tokens[offsets[piece_index + 1] - 1] = token_id
        return self._encoder.follow_back_pointers(last_tokens, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self._tokens) - 1
        ids = np.asarray(pc.fill_null(id_lists.flatten(), -1))
        token_bytes = self._tokens.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        data, offsets = get_text_buffers(token_bytes)
        texts = to_python_list(to_binary_array(data, offsets[list_offsets(id_lists)]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _pieces(self, word: str) -> list[str]:
        if word.lstrip().isprintable():
            return self._piece.findall(word)
        # Whether a recently assigned character is a letter depends on the Unicode version, so
        # fall back to the tokenizers library to match the version it uses.
        pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(word)
        return [word[start:end] for _, (start, end) in pieces]


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(Vocabulary.parse(definition))
