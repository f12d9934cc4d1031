r"""Chat template rendering, escaping and parsing. Conversations are batched into one buffer.

A conversation starts with ``<s>``, and each turn is wrapped in a pair of control tokens::

    <s><<SYS>>system text<</SYS>>[INST]user text[/INST][REPLY]assistant text</s>

Custom roles include their name: ``[ROLE]tool[SAYS]text[/SAYS]``. Role names and texts are escaped
by doubling backslashes and inserting a backslash after the first character of any control token,
as in ``<\/s>``. Every control token in the output therefore comes from the template, and
unescaping restores the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_text_buffers,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAME = "[ROLE]"
NAMED_MARKS = ("[SAYS]", "[/SAYS]")
TRAINED_ROLE = "assistant"

# Role markers come first, so role r has its opening and closing markers at indices 2r and 2r + 1.
CONTROL_TOKENS = (
    *(
        marker
        for markers in (*ROLE_MARKERS.values(), NAMED_MARKS)
        for marker in markers
    ),
    NAME,
    BOS_TOKEN,
)
CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")


def escape(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    if pc.any(pc.match_substring_regex(texts, CONTROL_TOKEN_PATTERN.pattern)).as_py():
        for token in CONTROL_TOKENS:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text) if "\\" in text else text


def apply_chat_template(
    roles: pa.Array,
    texts: pa.Array,
    is_first_turn: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans for each group of turns.

    ``is_first_turn`` flags turns that start a conversation, and ``group_offsets`` delimits the
    groups. Each turn consists of six possibly empty segments, gathered from a shared pool of
    control tokens, role names and texts. The segment lengths determine the output offsets, which
    are used to map each output byte to its source index in the pool.
    """
    turn_indices = np.arange(len(roles))
    role_ids = np.asarray(
        pc.index_in(roles, pa.array(ROLE_MARKERS)).fill_null(len(ROLE_MARKERS))
    )
    is_custom_role = role_ids == len(ROLE_MARKERS)
    pool = pa.concat_arrays(
        [pa.array([*CONTROL_TOKENS, ""], roles.type), escape(roles), escape(texts)]
    )
    empty_index = len(CONTROL_TOKENS)
    layout = {
        "begin": np.where(is_first_turn, CONTROL_TOKENS.index(BOS_TOKEN), empty_index),
        "name_mark": np.where(is_custom_role, CONTROL_TOKENS.index(NAME), empty_index),
        "name": np.where(is_custom_role, empty_index + 1 + turn_indices, empty_index),
        "opener": 2 * role_ids,
        "text": empty_index + 1 + len(turn_indices) + turn_indices,
        "closer": 2 * role_ids + 1,
    }
    segments = np.column_stack(list(layout.values())).ravel()

    pool_bytes, pool_offsets = get_text_buffers(pool)
    byte_offsets = lengths_to_offsets(np.diff(pool_offsets)[segments])
    output = pa.allocate_buffer(byte_offsets[-1])
    shifts = pool_offsets[segments] - byte_offsets[:-1]
    for start in range(0, byte_offsets[-1], SLICE_BYTES):
        output_slice = np.frombuffer(output, np.uint8)[start : start + SLICE_BYTES]
        overlap_lengths = np.diff(byte_offsets.clip(start, start + len(output_slice)))
        source_indices = np.repeat(shifts, overlap_lengths) + np.arange(
            start, start + len(output_slice)
        )
        np.take(pool_bytes, source_indices, out=output_slice, mode="clip")
    formatted = to_binary_array(output, byte_offsets[group_offsets * len(layout)]).cast(
        pa.string()
    )

    char_offsets = lengths_to_offsets(np.asarray(pc.utf8_length(pool))[segments])
    group_starts = np.repeat(
        char_offsets[group_offsets[:-1] * len(layout)], np.diff(group_offsets)
    )
    loss_turns = np.flatnonzero(role_ids == list(ROLE_MARKERS).index(TRAINED_ROLE))
    loss_segments = loss_turns * len(layout) + list(layout).index("text")
    bounds = char_offsets[[loss_segments, loss_segments + 1]] - group_starts[loss_turns]
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return formatted, to_list_array(spans, np.searchsorted(loss_turns, group_offsets))


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the original, unescaped role and text of each turn."""
    role_by_end_marker = {
        end_marker: role for role, (_, end_marker) in ROLE_MARKERS.items()
    }
    parts = CONTROL_TOKEN_PATTERN.split(formatted)
    for content, token in zip(parts[::2], parts[1::2]):
        if token == NAMED_MARKS[0]:
            role_by_end_marker[NAMED_MARKS[1]] = unescape(content)
        elif token in role_by_end_marker:
            yield role_by_end_marker[token], unescape(content)
