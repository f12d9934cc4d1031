"""Byte-level BPE vocabularies and tokenization with a word-level cache."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emberfit.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_python_list,
    get_text_buffers,
)
from emberfit.llm.words import RaggedArray, is_white_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-task cache limit (about 70 MB). Frequent words appear early, so are cached before it fills.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

# Words are concatenated to amortize the tokenizer's per-text overhead.
WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to the one in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, ``(left, right, merged)`` merge rules by rank, and added tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        """Parse a ``tokenizers`` JSON definition. Only plain byte-level BPE is supported."""
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        byte_decoder = _unicode_to_byte_map()
        for token_text, token_id in vocab.items():
            tokens[token_id] = token_text.translate(byte_decoder).encode(
                "latin-1", errors="ignore"
            )
        for token_text, token_id in added.items():
            tokens[token_id] = token_text.encode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(tokens, np.array(merges, np.int64).reshape(-1, 3), added)

    @property
    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.tokens), np.int64)


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 to non-printable bytes. Printable Latin-1 needs no mapping."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=0x100)
    )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        spec["normalizer"],
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("end_of_word_suffix", "continuing_subword_prefix")),
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [token["lstrip"], token["rstrip"], token["single_word"]]
        unsupported_options.append(any(map(str.isspace, token["content"])))
    if any(unsupported_options):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, without a normalizer"
        )


class WordCache:
    """Text encoder that caches token ids so each distinct word is encoded once.

    Tokens never span a transition from non-whitespace to whitespace, or from a letter to
    punctuation. Texts are split into words at these boundaries, so a text's token ids are the
    concatenation of its words' ids. ``encode_words`` returns the concatenated ids of a word list.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_words: Callable[[list[str]], np.ndarray]
    ):
        self._encode_words = encode_words
        self._token_lengths = vocabulary.lengths
        self._marks = [
            ord(mark) for mark in ",.!" if mark not in "".join(vocabulary.added)
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, offsets = get_text_buffers(texts)
        boundaries = self._word_cuts(data, offsets)
        dict_array = to_binary_array(data, boundaries).dictionary_encode()
        words = to_python_list(dict_array.dictionary)
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        has_capacity = len(self._known) < MAX_CACHED_WORDS
        for index, ids in zip(
            cache_misses, self._encode_anew([words[index] for index in cache_misses])
        ):
            encoded[index] = ids
            if has_capacity and len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = ids
        ids, id_offsets = get_text_buffers(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return RaggedArray(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_space = is_white_space(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1-E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        for mark in self._marks:
            is_boundary[1:-1] |= follows_letter & (data[1:] == mark)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_anew(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        texts = [word.decode(errors="replace") for word in words]
        ids = np.asarray(self._encode_words(texts), np.int32)
        # Tokenization is lossless, so cumulative token byte lengths locate each word's last id.
        word_offsets = get_text_buffers(pa.array(texts))[1]
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), word_offsets
        )
        return to_python_list(to_binary_array(ids, id_offsets * 4))


def build_library_encoder(tokenizer_json: str, vocabulary: Vocabulary) -> WordCache:
    """Build a cached ``tokenizers`` encoder with no truncation, padding or added special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(vocabulary, partial(_encode_words, tokenizer))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    """Encode words, joining them only where whitespace follows non-whitespace (a token boundary)."""
    chunks, can_extend = [], False
    for word in words:
        if can_extend and word[0] in " \n" and len(chunks[-1]) < WORDS_PER_CALL:
            chunks[-1].append(word)
        else:
            chunks.append([word])
        can_extend = word[-1] != " " and word[-1].isprintable()
    encodings = (
        tokenizer.encode_batch_fast(["".join(chunk)], add_special_tokens=False)[0]
        for chunk in chunks
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
