"""Detect and collapse consecutively repeated passages, such as those from generation loops."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_ranges,
    get_text_buffers,
    with_computed_columns,
)
from emberfit.llm.run_search import Runs, RunSettings, search_runs
from emberfit.llm.words import RaggedArray, is_white_space

OUTPUT_FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Cross-multiply to compare exponents exactly. Ties go to the earlier run.
MAX_EXPONENT_RUN = """reduce(
    runs, get(runs, 0),
    (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""


def find_periodic_runs(
    documents: DataFrame,
    text: str = "text",
    settings: RunSettings = RunSettings(),
    keep: Sequence[str] | None = None,
    single_spaces: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus each text's ``runs`` and ``collapsed`` form.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words
    whose smallest period is ``period``. Runs use zero-based word positions and are sorted by
    ``start``, then period. They may overlap or be nested.

    Collapsing removes every word that falls after the first period of any run, along with its
    preceding whitespace. A text without runs is unchanged unless ``single_spaces`` is set, which
    joins the remaining words with single spaces.

    Null text is treated as empty and has no runs. Texts are never truncated, and the search uses
    up to 200 bytes of memory per word. Each input row, including duplicates, produces one output
    row, with no shuffle. The two new columns overwrite existing columns of the same name. Empty
    input produces empty output.
    """

    def find_and_collapse_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, offsets = get_text_buffers(texts)
        starts, ends = _word_bounds(data, offsets)
        words_and_gaps = to_binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        word_ids = np.asarray(words.dictionary_encode().indices)
        word_offsets = np.searchsorted(starts, offsets)
        runs = search_runs(RaggedArray(word_ids, word_offsets), settings)
        is_repeated = _repeated_word_mask(runs, word_offsets)
        if single_spaces:
            retained = RaggedArray(np.arange(len(words)), word_offsets).where(
                ~is_repeated
            )
            space = pa.scalar(b" ", pa.large_binary())
            collapsed = pc.binary_join(
                to_list_array(words.take(retained.values), retained.offsets), space
            )
        else:
            drop_idx = np.flatnonzero(is_repeated)
            keep_mask = np.ones(len(data), bool)
            keep_mask[
                concat_ranges(ends[drop_idx - 1], ends[drop_idx] - ends[drop_idx - 1])
            ] = False
            collapsed = to_binary_array(*RaggedArray(data, offsets).where(keep_mask))
        spans = pa.StructArray.from_arrays(runs[1:], Runs._fields[1:])
        runs_by_text = to_list_array(
            spans, np.searchsorted(runs.row, np.arange(len(offsets)))
        )
        return runs_by_text, collapsed.view(pa.large_string()).cast(pa.string())

    return with_computed_columns(
        documents, text, lambda: find_and_collapse_runs, OUTPUT_FIELDS, keep
    )


def collapse_periodic_runs(
    documents: DataFrame,
    text: str = "text",
    settings: RunSettings = RunSettings(),
    length: str | None = None,
) -> DataFrame:
    """Replace each text with its collapsed form from ``find_periodic_runs``.

    If ``length`` names a column, it is updated with the character count of each modified text.
    Rows without runs, including those with null text, are unchanged, as is an empty DataFrame.
    Duplicate rows are preserved, and so are all other columns, whatever their names.
    """
    columns = documents.columns
    temp_cols = [f"_{i}" for i in range(len(columns))]
    text_col = temp_cols[columns.index(text)]
    flagged_df = documents.toDF(*temp_cols).withColumn(
        "has_text", F.col(text_col).isNotNull()
    )
    runs_df = find_periodic_runs(
        flagged_df, text_col, settings, flagged_df.drop(text_col).columns
    )
    updates = {text_col: F.when(F.col("has_text"), F.col("collapsed"))}
    if length:
        length_field = runs_df.schema[temp_cols[columns.index(length)]]
        char_count = F.length("collapsed").cast(length_field.dataType)
        updates[length_field.name] = F.coalesce(
            F.when(F.size("runs") > 0, char_count), length_field.name
        )
    return runs_df.withColumns(updates).select(*temp_cols).toDF(*columns)


def summarize_runs(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Return ``n_runs``, the run with the highest exponent, and two SHA-256 digests for each row.

    ``exponent_milli`` is that run's length-to-period ratio in thousandths. Ties go to the first
    run, and the run fields are null if there are no runs. One digest covers a
    ``start,length,period`` line per run, and the other covers the collapsed words. See
    ``find_periodic_runs`` for edge cases.
    """
    runs_df = find_periodic_runs(
        documents, text, settings, [doc_id], single_spaces=True
    )
    lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return runs_df.selectExpr("*", f"{MAX_EXPONENT_RUN} AS strongest").selectExpr(
        quoted(doc_id),
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(concat_ws('', {lines_expr}), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = is_white_space(data)
    can_start = np.append(True, is_space)
    can_end = np.append(is_space, True)
    can_start[offsets] = can_end[offsets] = True
    return (
        np.flatnonzero(can_start[:-1] & ~is_space),
        np.flatnonzero(can_end[1:] & ~is_space) + 1,
    )


def _repeated_word_mask(runs: Runs, word_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that fall inside any run, after its first period."""
    starts = word_offsets[runs.row] + runs.start
    deltas = np.zeros(word_offsets[-1] + 1, np.int32)
    np.add.at(deltas, starts + runs.period, 1)
    np.add.at(deltas, starts + runs.length, -1)
    return deltas[:-1].cumsum(dtype=np.int32) > 0
