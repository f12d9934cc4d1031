"""Builders for small test corpora and reference implementations of the operators."""

from __future__ import annotations

import hashlib
import os
import random
import re
from fractions import Fraction
from itertools import combinations, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id size score ids decoded secrets payload vector row rank count component bucket copies label "
    "shard section leaf kept a.b"
).split()


def create_df(spark, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(map(list, zip(*rows))) or [[] for _ in arrow_schema]
    return spark.createDataFrame(pa.table(columns, arrow_schema)).coalesce(3)


def create_documents_df(spark, texts) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def create_embeddings_df(spark, vectors) -> DataFrame:
    return create_df(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def generate_random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def find_connected_components(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    components = find_connected_components(shingles, edges)
    return {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def reference_source_targets(
    sizes: dict[str | None, int], mixture
) -> dict[str | None, float]:
    """Compute each source's target size, cycling the weights and capping one source at a time."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(map(Fraction, mixture.weights))))
    targets = {}
    budget = Fraction(mixture.total_share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            mixture.max_repeats * sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return {source: float(target) for source, target in targets.items()}


def cosine_similarity_matrix(vectors) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    return np.array([(matrix * row).sum(axis=1) for row in matrix]) / np.outer(
        norms, norms
    )


def fail_first_task_attempt() -> None:
    """Fail the first attempt of a stage's first task to simulate executor loss."""
    if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("made-up loss of a task")


def reference_runs(
    words, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each periodic run by trying every period."""
    words = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_repeat = np.concatenate(
            [[False], words[period:] == words[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_run_summary(words: list[str]) -> tuple:
    """Return the run count, the run with the most repeats, and digests of the runs and retained words."""
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    retained_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, retained_text)
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )
