"""Detect and redact secrets: known patterns and tokens that are indistinguishable from random.

The first pass grades the corpus's distinct long tokens and counts the grades by encoding and
length. This fixed-size histogram determines the threshold that holds each stratum to the target
false discovery rate. The second pass reports the findings. No text is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from emberfit.functions.sql import quoted
from emberfit.llm.batches import (
    map_slices,
    to_python_list,
    slice_batches,
    with_computed_columns,
)
from emberfit.llm.randomness import (
    P_VALUE_THRESHOLDS,
    RandomnessResult,
    judge,
    min_reportable_grade,
)


class Rule(NamedTuple):
    """A regex rule. The secret captured by ``group`` must have at least ``shortest`` characters.

    ``hint`` is a prefilter that Arrow evaluates much faster. Texts that don't match it are skipped.
    """

    pattern: str
    group: int
    shortest: int
    hint: str


class Span(NamedTuple):
    """A finding, with code point offsets. In an assignment, the name precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


SECRET_NAMES = "password|passwd|secret|token|api_?key"

# Match values assigned to sensitive names, cloud access key IDs, and long lowercase hex strings.
RULES = {
    "assign": Rule(
        rf"""(?ai)({SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
        hint=f"(?i){SECRET_NAMES}",
    ),
    "access": Rule("AKIA[A-Z0-9]+", group=0, shortest=18, hint="AKIA"),
    "hex": Rule("[0-9a-f]{16,}", group=0, shortest=16, hint="[0-9a-f]{16}"),
}
LONG_TOKEN = Rule(
    "[A-Za-z0-9+/_-]{20,}", group=0, shortest=20, hint="[A-Za-z0-9+/_-]{20}"
)
ALPHANUMERIC_SEGMENT = re.compile("[A-Za-z0-9]{20,}")

SPANS_FIELD = "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": "string"} | dict.fromkeys(Span._fields[1:], "int64"))
)

GradeThresholds = Mapping[tuple[str, int], int]


def find_secrets(
    df: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus the ``secrets`` detected in each text.

    Each secret is a ``Span`` over the full match, with an exclusive end. Its kind is a key of
    ``RULES``, or ``random_ENCODING`` for a token that passes the randomness tests and is not
    covered by a rule's span. Long segments of a token are also tested separately, to catch keys
    after a prefix or inside a path. Spans are sorted by start, then by kind in the order above.

    Null or empty text has no spans, and texts are never truncated. Each input row, including
    duplicates, produces one output row, so empty input produces empty output. Any existing
    ``secrets`` column is overwritten.
    """
    thresholds = calibrate(df, text, false_discovery_rate)

    def scan_texts(texts):
        spans_by_row = _find_spans(texts, thresholds)
        return (
            pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))], SPANS_TYPE
            ),
        )

    return with_computed_columns(df, text, lambda: scan_texts, SPANS_FIELD, keep)


def redact_secrets(
    df: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    placeholder: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each value detected by ``find_secrets`` with a placeholder.

    Overlapping values share one placeholder. If ``length`` names a column, it is updated with the
    character count of each modified text. All rows and columns are preserved. Rows without secrets,
    including those with null text, are unchanged, as is an empty DataFrame.
    """
    thresholds = calibrate(df, text, false_discovery_rate)

    def redact_batch(batch):
        spans_by_row = _find_spans(batch[text], thresholds)
        rows = sorted(spans_by_row)
        originals = zip(rows, _decode_rows(batch[text], rows))
        redacted = [
            _replace(original, spans_by_row[row], placeholder)
            for row, original in originals
        ]
        batch = _replace_column_values(batch, text, rows, redacted)
        return (
            _replace_column_values(batch, length, rows, list(map(len, redacted)))
            if length
            else batch
        )

    return map_slices(df, redact_batch)


def calibrate(df: DataFrame, text: str, false_discovery_rate: float) -> GradeThresholds:
    """Compute the minimum reportable grade per encoding and length class from all tokens in ``df``.

    Tokens are deduplicated first. Otherwise, a frequently copied secret would look like many false
    positives.
    """

    def grade_tokens(batches):
        for batch in slice_batches(batches):
            tokens = {match[0] for _, match in _iter_candidate_tokens(batch.column(0))}
            results = (
                (xxh3_64_digest(token.encode()), judge(token)) for token in tokens
            )
            if rows := [
                {"digest": digest} | result._asdict()
                for digest, result in results
                if result
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "digest binary, encoding string, length_class bigint, grade bigint"
    grades_df = (
        df.select(quoted(text)).toDF("text").mapInArrow(grade_tokens, schema).distinct()
    )
    grade_counts = defaultdict(lambda: np.zeros(len(P_VALUE_THRESHOLDS) + 1))
    for *stratum, grade, num_tokens in (
        grades_df.groupBy(*RandomnessResult._fields).count().collect()
    ):
        grade_counts[tuple(stratum)][grade] = num_tokens
    return {
        key: min_reportable_grade(grade_counts[key], false_discovery_rate)
        for key in grade_counts
    }


def _find_spans(texts: pa.Array, thresholds: GradeThresholds) -> dict[int, list[Span]]:
    """Return the detected spans keyed by row index, omitting rows with no findings."""
    spans_by_row = defaultdict(list)
    for kind, rule in RULES.items():
        for row, match in _iter_rule_matches(texts, rule):
            spans_by_row[row].append(Span(kind, *match.span(), match.start(rule.group)))
    cached_judge = cache(judge)
    for row, match in _iter_candidate_tokens(texts):
        result = cached_judge(match[0])
        if result and result.grade >= thresholds.get(
            result[:2], len(P_VALUE_THRESHOLDS)
        ):
            spans_by_row[row].append(
                Span(f"random_{result.encoding}", *match.span(), match.start())
            )
    return {
        row: list(_sort_and_filter_spans(spans)) for row, spans in spans_by_row.items()
    }


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans sorted by start, skipping random tokens contained in another span."""
    max_end = 0
    for span in sorted(spans, key=attrgetter("start")):
        if span.kind in RULES or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _iter_candidate_tokens(texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
    """Yield each long token, followed by its long segments if it contains separators."""
    for row, token in _iter_rule_matches(texts, LONG_TOKEN):
        yield row, token
        if not token[0].isalnum():
            yield from (
                (row, segment)
                for segment in ALPHANUMERIC_SEGMENT.finditer(
                    token.string, *token.span()
                )
            )


def _iter_rule_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    prefilter_mask = pc.match_substring_regex(texts.cast(pa.large_binary()), rule.hint)
    rows = pc.indices_nonzero(prefilter_mask).to_pylist()
    for row, text in zip(rows, _decode_rows(texts, rows)):
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.shortest:
                yield row, match


def _decode_rows(texts: pa.Array, rows: list[int]) -> list[str]:
    selected = texts.cast(pa.large_binary()).take(pa.array(rows, pa.int64()))
    return [text.decode(errors="replace") for text in to_python_list(selected)]


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=attrgetter("value_start")):
        if span.value_start >= cursor:
            parts += [text[cursor : span.value_start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _replace_column_values(
    batch: pa.RecordBatch, name: str, rows: list[int], values: list
) -> pa.RecordBatch:
    if not rows:
        return batch
    update_mask = np.isin(np.arange(len(batch)), rows)
    column = pc.replace_with_mask(
        batch[name], update_mask, pa.array(values, batch[name].type)
    )
    return batch.set_column(
        batch.schema.get_field_index(name), batch.field(name), column
    )
