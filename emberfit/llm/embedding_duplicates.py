"""Group near-duplicate embeddings using Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with high cosine similarity are close, so their quantised Gaussian projections tend to
match. Each hash table buckets the vectors by a few such projections. Only a short sketch of
additional projections is replicated to every table; full vectors are joined in for exact
verification, tile by tile, where sketches are close. A pair is counted in the first table where it
collides, and each tile emits only counts and a spanning forest, so even a very large duplicate
group produces few rows.

By the triangle inequality, vectors within half the threshold angle of a pivot form a clique. In
heavily skewed buckets, the links within such a clique are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.llm.batches import (
    list_offsets,
    to_list_array,
    map_batches,
    get_text_buffers,
    with_computed_columns,
)
from emberfit.llm.components import (
    connected_components,
    build_star_forest,
    with_component,
)
from emberfit.llm.corpus import join_lookup
from emberfit.llm.pairing import deal_into_tiles, repartition_by_tile, iter_tiles
from emberfit.llm.vectors import (
    as_matrix,
    select_keyed_vectors,
    paired_cosines,
    normalize_rows,
)
from emberfit.operators.joins import join_summary
from emberfit.sources.workspace import materialize

BLOCK_ROWS = 1024

# For buckets with at most this many blocks, tiled comparison is cheaper than clique detection.
TILED_BLOCKS = 4

# Well above the rounding error of a cosine. Pairs this close to the threshold are rechecked.
COSINE_MARGIN = 1e-9

# Number of sketch comparisons that cost about as much as shuffling a sketch to one more table.
STRANGERS_PER_BUCKET = 1024

# A multiple of the maximum distance between linked vectors. About four minimises the table count.
BUCKET_WIDTH = 4

# A sketch stores one byte per projection, quantised to SKETCH_STEPS steps per standard deviation.
# Tuning picks the shortest length that keeps the fraction of a tile fetched unnecessarily within
# MAX_FALSE_POSITIVE_RATE.
SKETCH_LENGTHS = (32, 48, 64, 96, 128, 192, 256)
SKETCH_STEPS = 32
MAX_FALSE_POSITIVE_RATE = 0.05

# LSH parameters are tuned on all pairs in a sample of this size. It affects cost, not recall.
TUNING_ROWS = 500
MAX_PROJECTIONS = 40


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each keyed by ``projections`` bins of the given ``width``.

    ``sketch_reach`` is the maximum distance between the sketches of linked vectors.
    """

    tables: int
    projections: int
    width: float
    seed: int
    sketch_bytes: int = SKETCH_LENGTHS[0]
    sketch_reach: float = math.inf

    @classmethod
    def tuned(
        cls,
        rows: int,
        threshold: float,
        miss_probability: float,
        seed: int,
        sample: np.ndarray = np.eye(2, 64),
    ) -> PStableLSH:
        """Choose the cheapest table and projection counts that satisfy ``miss_probability``.

        Dissimilar pairs in the ``sample`` of unit vectors estimate the false positives per bucket,
        so vectors with a common direction get more projections and longer sketches. A tenth of
        the miss probability is allocated to the sketches, whose squared distance is bounded using
        the chi-squared tail bound of Laurent and Massart (2000).
        """
        radius = math.sqrt(2 - 2 * threshold)
        width = BUCKET_WIDTH * radius
        neg_log_p = -math.log(0.1 * miss_probability)
        cosines = sample @ sample.T
        is_dissimilar = np.triu(cosines < threshold)
        distances, inverse = np.unique_inverse(
            np.sqrt(2 - 2 * cosines[is_dissimilar]).astype("f2")
        )
        collision_probs = np.array(
            [collision_probability(d, width) for d in distances.tolist()]
        )
        rows_per_pair = rows / max(math.comb(len(sample), 2), 1)

        def required_tables(projections: int) -> int:
            table_recall = collision_probability(radius, width) ** projections
            return math.ceil(
                math.log(0.9 * miss_probability) / math.log1p(-table_recall)
            )

        def estimate_collisions(projections: int) -> np.ndarray:
            return rows_per_pair * (collision_probs**projections)[inverse]

        def estimate_cost(projections: int) -> float:
            return required_tables(projections) * (
                STRANGERS_PER_BUCKET + estimate_collisions(projections).sum()
            )

        projections = min(range(1, MAX_PROJECTIONS + 1), key=estimate_cost)
        for length in SKETCH_LENGTHS:
            chi_bound = math.sqrt(
                length + 2 * math.sqrt(length * neg_log_p) + 2 * neg_log_p
            )
            sketch_radius = radius * chi_bound * SKETCH_STEPS + math.sqrt(length)
            hashes = cls(
                required_tables(projections),
                projections,
                width,
                seed,
                length,
                sketch_radius,
            )
            sketches = hashes.sketches(sample).astype(np.float32)
            is_false_positive = hashes.are_close(sketches, sketches)[is_dissimilar]
            if (
                estimate_collisions(projections) @ is_false_positive
                <= MAX_FALSE_POSITIVE_RATE
                or length >= 2 * sample.shape[1]
            ):
                break
        return hashes

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key per table. Keys differ by table and dimension."""
        rng = np.random.default_rng([self.seed, units.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((units.shape[1], math.prod(shape)))
        projected = (units @ directions).reshape(-1, *shape) / self.width + rng.random(
            shape
        )
        bin_hashes = np.floor(projected).astype(np.int64) * rng.integers(
            1 << 62, size=shape
        )
        return bin_hashes.sum(axis=2) + rng.integers(1 << 62, size=self.tables)

    def sketches(self, units: np.ndarray) -> np.ndarray:
        """Compute an int8 random-projection sketch of each unit vector.

        Orthogonal directions estimate distances with lower variance than independent ones.
        """
        dimensions = units.shape[1]
        rng = np.random.default_rng([self.seed, dimensions, self.sketch_bytes])
        num_frames = math.ceil(self.sketch_bytes / dimensions)
        shape = (num_frames, dimensions, min(dimensions, self.sketch_bytes))
        directions = np.hstack(np.linalg.qr(rng.standard_normal(shape)).Q)
        projected = units @ directions[:, : self.sketch_bytes] * math.sqrt(dimensions)
        return np.rint(projected * SKETCH_STEPS).clip(-127, 127).astype(np.int8)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the sketches within ``sketch_reach``, using dot products."""
        slack = self.sketch_reach**2 / 4
        left_bound, right_bound = (
            np.square(side).sum(axis=1) / 2 - slack for side in (left, right)
        )
        return left @ right.T - right_bound >= left_bound[:, None]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one Gaussian projection maps two points to the same bin."""
    ratio = width / distance / math.sqrt(2)
    return math.erf(ratio) + math.expm1(-(ratio**2)) / (ratio * math.sqrt(math.pi))


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.95,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two vectors are linked if their cosine similarity is greater than or equal to ``threshold``.
    It is computed as ``a.b / sqrt(a.a * b.b)`` on the original vectors, in double precision. A pair
    exactly at the threshold is missed with ``miss_probability``, and closer pairs far less often.
    Each connected component is labelled with its smallest id, and that vector is marked as kept.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked, nor
    are vectors of different lengths. Rows with a null id are dropped, and duplicate ids keep the
    first row ordered by vector. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    keyed = select_keyed_vectors(embeddings, vec_id, vector)
    distinct = keyed.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct.where("vector IS NOT NULL"), "distinct-vectors")
    sample = _sample(distinct)
    hashes = PStableLSH.tuned(
        distinct.count(), threshold, miss_probability, seed, sample
    )
    links = materialize(_find_links(distinct, hashes, threshold), "findings")
    labels = connected_components(links.where("id != root").select("id", "root"))
    degrees = materialize(
        links.groupBy("id").agg(F.sum("links").alias("links")), "degrees"
    )

    renamed = keyed.withColumnRenamed("id", "vec_id")
    id_map = join_summary(renamed, distinct.where("copies > 1"), ["vector"], ["vec_id"])
    id_map = id_map.selectExpr(
        "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies, 1) copies"
    )
    labelled = with_component(
        join_lookup(id_map, degrees, "id", "left", hot=True), labels, hot=True
    )
    return labelled.selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "component AS component_id",
        "vec_id = component AS kept",
    )


def _find_links(distinct: DataFrame, hashes: PStableLSH, threshold: float) -> DataFrame:
    """Return rows of ``id``, a partial ``links`` count and a ``root`` in the same component."""
    hashed = materialize(_hash_vectors(distinct, hashes), "hashed-vectors")
    vectors = distinct.selectExpr("*", "bigint(NULL) AS clique", "0L AS links")
    members = _explode_hash_tables(hashed.selectExpr("*", "bigint(NULL) AS clique"))
    oversized = _find_oversized_buckets(members)
    skewed = oversized.where(F.col("other_blocks") > TILED_BLOCKS).select(
        "bucket", "pivot"
    )
    if not skewed.isEmpty():
        cliques = _find_cliques(
            join_lookup(members, skewed, "bucket", hot=True), distinct, threshold
        )
        vectors = materialize(
            join_lookup(distinct, cliques, "id", "left"), "vectors-with-cliques"
        )
        members = _explode_hash_tables(join_lookup(hashed, cliques, "id", "left"))
        oversized = _find_oversized_buckets(members)
    tiled = deal_into_tiles(_assign_blocks(members, oversized))
    payloads = vectors.selectExpr(
        "id", "vector", "copies", "coalesce(clique, id) AS clique"
    )
    tile_links = _compare_tile_members(
        _filter_by_sketch_distance(tiled, hashes).join(payloads, "id"),
        hashes,
        threshold,
    )
    return tile_links.union(vectors.where("links > 0").select("id", "links", "clique"))


def _group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean row mask for each distinct vector length."""
    lengths = np.diff(list_offsets(vectors))
    return (lengths == length for length in np.unique(lengths))


def _sample(distinct: DataFrame) -> np.ndarray:
    """Sample vectors by id hash, and return those of the most common length as unit vectors."""
    sampled = (
        distinct.orderBy(F.xxhash64("id"), "id").limit(TUNING_ROWS).select("vector")
    )
    if not len(vectors := sampled.toArrow()["vector"].combine_chunks()):
        return np.eye(1)
    return normalize_rows(
        as_matrix(vectors.filter(max(_group_by_dimension(vectors), key=np.sum)))
    )


def _hash_vectors(vectors: DataFrame, hashes: PStableLSH) -> DataFrame:
    def hash_batch(batch):
        keys = np.empty((len(batch), hashes.tables), np.int64)
        sketches = np.empty((len(batch), hashes.sketch_bytes), np.int8)
        for mask in _group_by_dimension(batch):
            units = normalize_rows(as_matrix(batch.filter(mask)))
            keys[mask], sketches[mask] = hashes.keys(units), hashes.sketches(units)
        key_lists = to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * hashes.tables
        )
        return key_lists, pa.array([sketch.tobytes() for sketch in sketches])

    fields = "keys array<bigint>, sketch binary"
    return with_computed_columns(vectors, "vector", lambda: hash_batch, fields, ["id"])


def _explode_hash_tables(hashed: DataFrame) -> DataFrame:
    """Explode to one row per vector and hash table, with its clique, sketch and bucket."""
    return hashed.selectExpr(
        "id", "clique", "sketch", "posexplode(keys) AS (table_no, bucket)"
    )


def _find_oversized_buckets(members: DataFrame) -> DataFrame:
    """Materialize the buckets larger than one block, each with a pseudorandom ``pivot``.

    ``main`` is the bucket's largest clique, if any, and gets separate blocks from other members.
    """
    clique_stats = members.groupBy("bucket", "clique").agg(
        F.expr("count(*) AS members"),
        F.expr("count(clique) AS linked"),
        F.expr("min_by(id, xxhash64(id)) AS id"),
    )
    buckets = clique_stats.groupBy("bucket").agg(
        F.expr("sum(members) AS size"),
        F.expr("min_by(id, xxhash64(id)) AS pivot"),
        F.expr("max_by(clique, linked) AS main"),
        F.expr(f"int(ceil(max(linked) / {BLOCK_ROWS})) AS main_blocks"),
        F.expr(
            f"int(ceil((sum(members) - max(linked)) / {BLOCK_ROWS})) AS other_blocks"
        ),
    )
    return materialize(buckets.where(F.col("size") > BLOCK_ROWS), "crowded-buckets")


def _find_cliques(
    members: DataFrame, distinct: DataFrame, threshold: float
) -> DataFrame:
    """Find cliques by comparing each member with the most frequent pivot across its buckets.

    Members near the same pivot get their smallest id as ``clique`` and their intra-clique degree
    as ``links``.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + COSINE_MARGIN

    def compute_cosines(pairs):
        cosines = np.empty(len(pairs))
        sides = pairs.flatten()
        for mask in _group_by_dimension(sides[0]):
            cosines[mask] = paired_cosines(
                *(as_matrix(side.filter(mask)) for side in sides)
            )
        return (cosines,)

    pivots = materialize(
        members.groupBy("id").agg(F.mode("pivot", True).alias("pivot")), "pivots"
    )
    centres = distinct.selectExpr("id AS pivot", "vector AS centre")
    centres = centres.join(pivots.select("pivot").distinct(), "pivot")
    paired = join_summary(
        join_lookup(distinct, pivots, "id"), centres, ["pivot"], ["id"], "inner"
    )
    paired = paired.where("array_size(vector) = array_size(centre)")
    paired = paired.selectExpr(
        "id", "copies", "pivot", "struct(vector, centre) AS pair"
    )
    scored = with_computed_columns(
        paired, "pair", lambda: compute_cosines, "cosine double", paired.columns[:-1]
    )
    scored = materialize(scored.where(F.col("cosine") >= min_cosine), "near-pivots")
    totals = scored.groupBy("pivot").agg(
        F.min("id").alias("clique"), F.sum("copies").alias("size")
    )
    cliques = join_lookup(
        scored, materialize(totals, "clique-sizes"), "pivot", hot=True
    )
    return materialize(
        cliques.selectExpr("id", "clique", "size - copies AS links"), "cliques"
    )


def _assign_blocks(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign blocks so all pairs in a bucket are compared, except those within its main clique."""
    with_counts = join_lookup(members, oversized, "bucket", "left", hot=True)
    with_counts = with_counts.fillna({"main_blocks": 0, "other_blocks": 1})
    main_block = "other_blocks + pmod(hash(id), main_blocks)"
    return with_counts.where("other_blocks > 0").selectExpr(
        *members.drop("clique").columns,
        "0 AS start",
        "other_blocks + if(clique = main, 0, main_blocks) AS reach",
        f"if(clique = main, {main_block}, pmod(hash(id), other_blocks)) AS block",
    )


def _filter_by_sketch_distance(tiled: DataFrame, hashes: PStableLSH) -> DataFrame:
    """Keep the members of each tile that are in at least one candidate pair with close sketches."""

    def filter_candidates(batches):
        for batch, tile_slices in iter_tiles(batches):
            packed = get_text_buffers(batch["sketch"])[0].view(np.int8)
            sketches = packed.reshape(len(batch), -1).astype(np.float32)
            is_candidate = np.zeros(len(batch), bool)
            for left, right in tile_slices:
                is_close = hashes.are_close(sketches[left], sketches[right])
                if left == right:
                    np.fill_diagonal(is_close, False)
                is_candidate[left] |= is_close.any(axis=1)
                is_candidate[right] |= is_close.any(axis=0)
            yield batch.drop_columns("sketch").filter(is_candidate)

    return map_batches(tiled, filter_candidates, tiled.drop("sketch").schema)


def _compare_tile_members(
    members: DataFrame, hashes: PStableLSH, threshold: float
) -> DataFrame:
    """Return each linked vector's ``root`` and count of ``links`` outside its clique, per tile."""

    def compare_tiles(batches):
        for batch, tile_slices in iter_tiles(batches):
            metadata = batch.select(["id", "copies", "clique", "table_no"])
            ids, copies, cliques, tables = map(np.asarray, metadata.columns)
            for left, right in tile_slices:
                matrix = as_matrix(batch["vector"][left.start : right.stop])
                split = right.start - left.start
                edges = (
                    _find_new_links(
                        matrix, split, hashes, tables[left.start], threshold
                    )
                    + left.start
                )
                edges = edges[:, cliques[edges[0]] != cliques[edges[1]]]
                if edges.size:
                    degrees = np.bincount(
                        edges.ravel(), copies[edges[::-1].ravel()]
                    ).astype(np.int64)
                    roots = np.arange(len(degrees))
                    linked = np.flatnonzero(degrees)
                    leaves, centres = build_star_forest(*edges)
                    roots[leaves] = centres
                    columns = [ids[linked], degrees[linked], ids[roots[linked]]]
                    yield pa.record_batch(columns, ["id", "links", "root"])

    return map_batches(
        repartition_by_tile(members),
        compare_tiles,
        "id bigint, links bigint, root bigint",
    )


def _find_new_links(
    matrix: np.ndarray, split: int, hashes: PStableLSH, table_no: int, threshold: float
) -> np.ndarray:
    """Return the linked row pairs that did not collide in an earlier hash table.

    Only pairs across ``split`` are compared, or all pairs if ``split`` is 0.
    """
    units = normalize_rows(matrix)
    cosines = (units[:split] if split else units) @ units[split:].T
    candidates = np.nonzero(cosines >= threshold - COSINE_MARGIN)
    edges = np.array(candidates) + [[0], [split]]
    is_linked = cosines[candidates] >= threshold + COSINE_MARGIN
    borderline = np.flatnonzero(~is_linked)
    for chunk in np.split(borderline, range(BLOCK_ROWS, len(borderline), BLOCK_ROWS)):
        is_linked[chunk] = paired_cosines(*matrix[edges[:, chunk]]) >= threshold
    edges = edges[:, is_linked & (edges[0] < edges[1])]
    if edges.size:
        for keys in hashes.keys(units).T[:table_no]:
            edges = edges[:, keys[edges[0]] != keys[edges[1]]]
    return edges
