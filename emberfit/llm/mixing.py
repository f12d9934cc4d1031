"""Mix sources to target weights using balanced sampling.

For a source with sampling rate ``rate``, every document is repeated ``floor(rate)`` times. The cube
method samples the fractional part, so that both word and document counts meet their targets. Its
flight phase runs on chunks of bounded size, regardless of source size. Undecided units are
regrouped into fewer chunks until one chunk per source remains, which then runs the landing phase.

Sources stay in a DataFrame throughout, so high-cardinality sources such as web hosts are supported.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from emberfit.functions.sql import quoted
from emberfit.llm.batches import with_computed_columns
from emberfit.llm.corpus import join_lookup, deduplicate_by_id, with_rank
from emberfit.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from emberfit.llm.words import count_words
from emberfit.sources.workspace import materialize

CHUNK_UNITS = 2048

# A bounded-width join key that is non-null even when the source is null.
SOURCE_KEY = "coalesce(unhex(sha2(source, 256)), X'') AS source_key"
SAMPLING_RATE = "(target / greatest(source_size, 1))"

DECISIONS_SCHEMA = (
    "id bigint, size bigint, source string, source_size bigint, target double, chunks bigint, "
    "probability double"
)


@dataclass(frozen=True)
class Mixture:
    """Settings for splitting ``total_share`` times the corpus word count across sources by weight.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a
    sequence cycled over the sources in code-point order, nulls last. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    total_share: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per document.

    The columns are ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of its
    source, the number of words ``taken`` from it, its ``source`` and its number of ``copies``.

    The result is deterministic for the given rows and seed, regardless of order or partitioning.
    Null text has size 0, and a null source is treated as its own source. A source with no words
    yields no copies. Rows with a null id are dropped, and duplicate ids keep the first row ordered
    by text and source. Other columns are ignored, and empty input returns an empty result.
    """
    return _build_sampling_plan(
        _to_sampling_units(documents, doc_id, text, source), mixture
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat each row by its number of copies in ``plan_mix``, preserving all columns."""
    units = _to_sampling_units(documents, doc_id, text, source)
    copies = (
        _build_sampling_plan(units, mixture)
        .where("copies > 0")
        .selectExpr("doc_id AS id", "copies")
    )
    sampled = join_lookup(
        units.select("id", "row"), materialize(copies, "copies"), "id"
    )
    return sampled.selectExpr("inline(array_repeat(row, copies))")


def with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``target`` word count to a DataFrame of ``source`` and ``source_size``."""
    weighted = _with_weight(sources, mixture.weights)
    max_words = F.col("source_size") * mixture.max_repeats
    target = F.least(F.col("weight") * _words_per_weight(weighted, mixture), max_words)
    return weighted.select(*sources.columns, target.alias("target"))


def _to_sampling_units(
    documents: DataFrame, doc_id: str, text: str, source: str
) -> DataFrame:
    return deduplicate_by_id(documents, doc_id, text, source).select(
        F.col(quoted(doc_id)).cast("bigint").alias("id"),
        F.col(quoted(text)).cast("string").alias("text"),
        F.col(quoted(source)).cast("string").alias("source"),
        F.struct("*").alias("row"),
    )


def _build_sampling_plan(units: DataFrame, mixture: Mixture) -> DataFrame:
    def compute_sizes(texts):
        return (count_words(texts),)

    word_counts = with_computed_columns(
        units, "text", lambda: compute_sizes, "size bigint", ["id", "source"]
    )
    word_counts = materialize(word_counts, "word-counts")
    totals = word_counts.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / CHUNK_UNITS).alias("chunks"),
    )
    sources = with_targets(totals, mixture).selectExpr("*", SOURCE_KEY).drop("source")
    joined = join_lookup(
        word_counts.selectExpr("*", SOURCE_KEY), sources, "source_key", hot=True
    )
    pending = joined.drop("source_key").selectExpr(
        "*", f"{SAMPLING_RATE} % 1 AS probability"
    )
    decided = _round_probabilities(
        pending, sources.agg(F.max("chunks")).first()[0] or 1, mixture.seed
    )
    copies_expr = f"int(floor({SAMPLING_RATE}) + probability)"
    return decided.selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        f"size * {copies_expr} AS taken",
        "source",
        f"{copies_expr} AS copies",
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Materialize the sources and assign each a ``weight`` by name or by rank."""
    if not isinstance(weights, Mapping):
        cyclic_weight = F.lit(list(map(float, weights)))[F.col("rank") % len(weights)]
        ranked = with_rank(sources.orderBy(F.asc_nulls_last("source")), "sources")
        return ranked.withColumn("weight", cyclic_weight)
    rows = [(name, float(weight)) for name, weight in weights.items()]
    weight_lookup = sources.sparkSession.createDataFrame(
        rows, "name string, weight double"
    )
    joined = sources.join(
        weight_lookup, sources.source.eqNullSafe(weight_lookup.name), "left"
    )
    return materialize(joined.fillna({"weight": 0}), "sources")


def _words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Return the words per unit of weight after redistributing the excess from capped sources.

    Each iteration halves either the excess or the uncapped weight, so it converges quickly. Integer
    totals are collected per distinct weight, which keeps the sums independent of partitioning.
    """
    aggregates = F.count("*").alias("sources"), F.sum("source_size").alias("words")
    words_per_weight = 0.0
    while True:
        is_capped = (
            F.col("weight") * words_per_weight
            > F.col("source_size") * mixture.max_repeats
        )
        groups = (
            sources.groupBy("weight", is_capped.alias("is_full"))
            .agg(*aggregates)
            .collect()
        )
        word_budget = mixture.total_share * sum(group.words for group in groups)
        word_budget -= mixture.max_repeats * sum(
            group.words for group in groups if group.is_full
        )
        uncapped_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.is_full
        )
        if not uncapped_weight or word_budget / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = word_budget / uncapped_weight


def _round_probabilities(pending: DataFrame, max_chunks: int, seed: int) -> DataFrame:
    """Round each unit's inclusion ``probability`` to 0 or 1 using the cube method."""

    def sample_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.drop_columns("chunk").sort_by("id")
        ids, sizes, probabilities = map(
            np.asarray, chunk.select(["id", "size", "probability"])
        )
        rng = np.random.default_rng([seed, xxh3_64_intdigest(ids.tobytes())])
        probabilities = run_flight_phase(probabilities, sizes, rng)
        if chunk["chunks"][0].as_py() == 1:
            probabilities = run_landing_phase(probabilities, sizes, rng)
        return chunk.drop_columns("probability").append_column(
            "probability", [probabilities]
        )

    fan_in, decided = CHUNK_UNITS // LANDING_UNITS, []
    for level in count():
        chunk = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id"), "chunks").alias(
            "chunk"
        )
        chunks = pending.select("*", chunk).groupBy("source", "chunk")
        decisions = chunks.applyInArrow(sample_chunk, DECISIONS_SCHEMA)
        if max_chunks <= fan_in**level:
            return reduce(DataFrame.union, decided, decisions).drop("chunks")
        decisions = materialize(decisions, "flight")
        decided.append(decisions.where("probability % 1 = 0"))
        undecided = decisions.where("probability % 1 > 0")
        pending = undecided.withColumn("chunks", F.ceil(F.col("chunks") / fan_in))
