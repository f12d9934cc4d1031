"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Deduplicate documents with identical shingle sets, then hash the rest into LSH buckets by band.
2. Compare each bucket member with one or two pivots, repeating while many candidate pairs remain.
   This connects a large group of near-duplicates with work linear in its size.
3. Compare the candidate pairs that are still in different components in tiles of bounded size.

Candidate pairs are filtered by a Bayesian test on their signatures, then verified exactly on their
full shingle sets. The sets are never stored; they are recomputed from text for pairs that pass.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from emberfit.functions.sql import quoted
from emberfit.llm.batches import with_computed_columns
from emberfit.llm.components import connected_components, with_component
from emberfit.llm.corpus import select_keyed_texts, join_lookup, deduplicate_by_id
from emberfit.llm.membership import exclude_ids
from emberfit.llm.minhash import MinHashSettings
from emberfit.llm.verification import ALL_BANDS, find_verified_links
from emberfit.llm.words import hash_words, build_shingle_sets
from emberfit.operators.parallelism import repartition_small_input
from emberfit.sources.workspace import materialize

BLOCK_ROWS = 512
PIVOTS_PER_DOCUMENT = 2

# A bucket is hot if it has at least HOT_BUCKET_PROBES members in a 1-in-PROBE_EVERY sample of sets.
PROBE_EVERY = 64
HOT_BUCKET_PROBES = 4

# Up to this many unresolved pairs per bucket member, tiling is cheaper than another pivot round.
PAIRS_PER_MEMBER = 8


def find_near_duplicate_groups(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Two documents are linked if the Jaccard similarity of their word shingles meets the threshold.
    Each connected component is labelled with its smallest id, and that document is kept.

    Text that is null or has no words has no shingles and is never linked. Text is never truncated.
    Rows with a null id are dropped, and duplicate ids keep the first row ordered by text. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _build_duplicate_groups(
        select_keyed_texts(documents, doc_id, payload=text), settings
    )


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, preserving all columns."""
    rows = deduplicate_by_id(documents, doc_id, text).select(
        F.col(quoted(doc_id)).cast("bigint").alias("id"),
        F.col(quoted(text)).cast("string").alias("payload"),
        F.struct("*").alias("row"),
    )
    groups = _build_duplicate_groups(rows.select("id", "payload"), settings)
    duplicate_ids = materialize(
        groups.where("NOT kept").selectExpr("doc_id AS id"), "near-copies"
    )
    return exclude_ids(rows, duplicate_ids).select("row.*")


def _build_duplicate_groups(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketches = materialize(_compute_signatures(texts, settings), "sketches")
    distinct_sets = materialize(
        sketches.where("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        ),
        "distinct-sets",
    )
    labels = _label_components(
        distinct_sets.select("id", "size", "signature"), texts, settings
    )
    duplicated_sets = materialize(
        distinct_sets.where("copies > 1").select("fingerprint", "id"), "copied-sets"
    )
    documents = sketches.selectExpr("id AS doc_id", "size AS n_shingles", "fingerprint")
    joined = join_lookup(documents, duplicated_sets, "fingerprint", "left", hot=True)
    labelled = with_component(
        joined.withColumn("id", F.coalesce("id", "doc_id")), labels, hot=True
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def compute_sketches(payloads):
        sets = build_shingle_sets(hash_words(payloads), settings.shingle_words)
        return (
            sets.sizes,
            pa.array([xxh3_128_digest(row.tobytes()) for row in sets.rows()]),
            pa.array([row.tobytes() for row in settings.signatures(sets)]),
        )

    fields = "size bigint, fingerprint binary, signature binary"
    return with_computed_columns(
        repartition_small_input(texts, "id"),
        "payload",
        lambda: compute_sketches,
        fields,
        ["id"],
    )


def _label_components(
    sets: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute connected component labels for the distinct shingle sets."""

    def merge_components(labels: DataFrame, blocks: DataFrame) -> DataFrame:
        return connected_components(
            labels.union(find_verified_links(blocks, sets, texts, settings))
        )

    labels = sets.selectExpr("id", "id AS component").limit(0)
    members = _filter_shared_buckets(sets, settings).withColumn(
        "component", F.col("id")
    )
    prev_num_pairs = math.inf
    for iteration in itertools.count():
        members = _filter_unresolved_buckets(members)
        num_members, num_pairs = members.selectExpr(
            "count(*)", "sum(double(others))"
        ).first()
        if num_members == 0:
            return labels
        if iteration > 0 and (
            num_pairs <= PAIRS_PER_MEMBER * num_members
            or num_pairs > prev_num_pairs / 2
        ):
            return merge_components(labels, _build_unresolved_pair_blocks(members))
        labels = merge_components(labels, _build_pivot_blocks(members, iteration))
        relabelled = with_component(members.select("bucket", "band", "id"), labels)
        members = materialize(relabelled, "relabelled-members")
        prev_num_pairs = num_pairs


def _explode_bands(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    width = settings.band_width
    bucket_keys = ", ".join(
        f"xxhash64({band}, substring(signature, {band * width + 1}, {width}))"
        for band in range(settings.bands)
    )
    return sets.selectExpr("id", f"posexplode(array({bucket_keys})) AS (band, bucket)")


def _filter_shared_buckets(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of buckets with more than one set, using a single shuffle of all bands.

    Hot buckets are detected by sampling. They need no count, so they are salted by id to avoid skew.
    """
    probes = _explode_bands(
        sets.where(F.pmod(F.xxhash64("id"), F.lit(PROBE_EVERY)) == 0), settings
    )
    hot_buckets = (
        probes.groupBy("bucket").count().where(F.col("count") >= HOT_BUCKET_PROBES)
    )
    bands = join_lookup(
        _explode_bands(sets, settings),
        materialize(hot_buckets, "crowded"),
        "bucket",
        "left",
        True,
    )
    bands = bands.selectExpr(
        "bucket", "band", "id", "if(count IS NULL, NULL, id) AS apart"
    )
    counted = bands.withColumn(
        "members", F.count("*").over(Window.partitionBy("bucket", "apart"))
    )
    shared = counted.where("members > 1 OR apart IS NOT NULL").select(
        "bucket", "band", "id"
    )
    return materialize(shared, "shared-bands")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds ``main``, the bucket's largest component, and ``others``, the count of members outside it.
    """
    sizes = members.groupBy("bucket", "component").count()
    buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    buckets = materialize(buckets.where("others > 0"), "open-buckets")
    return materialize(
        join_lookup(members, buckets, "bucket", hot=True), "bucket-members"
    )


def _build_pivot_blocks(members: DataFrame, iteration: int) -> DataFrame:
    """Build blocks pairing each member with the most frequent random pivots of its buckets."""
    random_pivot = F.min_by(
        F.struct("id", "component"), F.xxhash64(F.lit(iteration), "id")
    )
    pivots = members.groupBy("bucket").agg(random_pivot.alias("pivot"))
    joined = join_lookup(members, materialize(pivots, "pivots"), "bucket", hot=True)
    pivot_counts = (
        joined.where("component != pivot.component")
        .groupBy("id", "component", "pivot")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "pivot.id")
    )
    pairs = pivot_counts.withColumn("rank", rank).where(
        F.col("rank") <= PIVOTS_PER_DOCUMENT
    )
    endpoints = "stack(2, id, component, true, pivot.id, pivot.component, false)"
    return _build_bipartite_blocks(
        pairs.selectExpr(
            "pivot.id AS bucket", f"{endpoints} AS (id, component, is_many)"
        )
    )


def _build_unresolved_pair_blocks(members: DataFrame) -> DataFrame:
    """Build blocks covering all pairs that share a bucket and are not yet connected.

    Members outside the main component are compared with each other within their bucket. A main
    component is compared with the other members of all its buckets at once, so a large group of
    near-duplicates is shuffled once rather than once per band.
    """
    non_main = members.where("component != main AND others > 1").selectExpr(
        "bucket",
        "band",
        "id",
        "component",
        f"int(ceil(others / {BLOCK_ROWS})) AS reach",
    )
    non_main_blocks = non_main.selectExpr(
        "*", "0 AS start", "pmod(hash(id), reach) AS block"
    )
    by_main = members.selectExpr(
        "main AS bucket", "id", "component", "component = main AS is_many"
    )
    return non_main_blocks.unionByName(_build_bipartite_blocks(by_main))


def _build_bipartite_blocks(sides: DataFrame) -> DataFrame:
    """Build blocks pairing rows across the two sides of each ``bucket``, never within a side."""
    sides = materialize(sides.distinct(), "sides")
    block_counts = sides.groupBy("bucket").agg(
        F.expr(f"int(ceil(count_if(NOT is_many) / {BLOCK_ROWS})) AS few"),
        F.expr(f"int(ceil(count_if(is_many) / {BLOCK_ROWS})) AS many"),
    )
    return join_lookup(
        sides, materialize(block_counts, "blocks"), "bucket", hot=True
    ).selectExpr(
        "bucket",
        f"{ALL_BANDS} AS band",
        "id",
        "component",
        "if(is_many, few, few + many) AS reach",
        "if(is_many, 0, few) AS start",
        "if(is_many, few + pmod(hash(id), many), pmod(hash(id), few)) AS block",
    )
