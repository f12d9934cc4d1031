"""K-means on embeddings in exact integer arithmetic, so results do not depend on partitioning.

Vectors are quantized and materialized once as bit planes, at most a quarter of their float size.
Each iteration is a single scan: tasks find the nearest centroids using popcounts and compute
partial sums per cluster, which Spark then aggregates. Vectors are never shuffled, regardless of
cluster skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import is_finite, quoted
from emberfit.llm import bit_planes
from emberfit.llm.batches import map_batches, with_computed_columns
from emberfit.llm.vectors import as_matrix
from emberfit.models.arrays import to_vectors
from emberfit.sources.workspace import materialize

# Centroids are collected to the driver and sent to every task, so cap them at 32 MB of integers.
MAX_CENTROID_VALUES = 1 << 22
MAX_COMPONENT = 2.0**62
MAX_LONG = (1 << 63) - 1

DISTANCES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ClusterSettings:
    """K-means parameters. Each vector component ``x`` is quantized to ``floor(scale * x)``."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: float = 64
    seed: int = 1

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale) <= 0:
            raise ValueError("clusters, dimensions and scale must be positive")
        if self.clusters * self.dimensions > MAX_CENTROID_VALUES:
            raise ValueError(
                f"the centroids may hold at most {MAX_CENTROID_VALUES} numbers"
            )


class Clustering(NamedTuple):
    """Cluster assignments and per-cluster statistics from a k-means run.

    ``members`` contains ``vec_id``, ``cluster`` and the squared ``distance`` to the centroid.
    ``clusters`` contains ``cluster``, its integer ``centroid``, its ``size``, and the sum of
    squared distances within the cluster (``cluster_inertia``) and overall (``inertia``).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: ClusterSettings = ClusterSettings(),
    start: DataFrame | None = None,
) -> Clustering:
    """Run Lloyd's algorithm and assign each vector to the nearest final centroid.

    Centroids are initialized from the vectors with the smallest SHA-256 of ``<seed>:<id>``, in hash
    order, so there are never more centroids than vectors. Each iteration updates a centroid to the
    floored mean of its vectors. Empty clusters keep their centroid. Distance ties go to the lowest
    cluster id.

    To warm-start, pass the saved ``clusters`` of a previous run as ``start``. Cluster ids are
    preserved, and on the same vectors the two runs are equivalent to one longer run. A table that
    does not match the settings raises ``ValueError``, as in ``assign_to_clusters``.

    Rows with a null id are dropped, as are vectors that are null, have the wrong length or contain
    a null or non-finite component. Zero vectors are valid, and rows are not deduplicated.
    Quantized components are clipped to +/- 2 ** 62, and a distance or inertia that overflows 64
    bits is returned as null. Other columns are ignored. Empty input gives no members or clusters.
    """
    packed = materialize(
        _quantize_and_pack(embeddings, vec_id, vector, settings), "bit-planes"
    )
    centroids = (
        _init_centroids(packed, settings)
        if start is None
        else _load_centroids(start, settings)
    )
    for _ in range(settings.rounds):
        centroids, prev_centroids = _update_centroids(packed, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break
    members_df = materialize(
        _assign_nearest_centroid(packed, centroids), "cluster-members"
    )
    return Clustering(members_df, _summarize_clusters(members_df, centroids))


def assign_to_clusters(
    embeddings: DataFrame,
    clusters: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Assign new vectors to the saved ``clusters`` of a previous run, returning ``members`` rows.

    Scans the input once without updating the centroids. Pass the settings used for that run.
    Raises ``ValueError`` if ``clusters`` is empty or incompatible with the configured cluster count
    or dimensions. Invalid rows, duplicates and ties are handled as in ``cluster_embeddings``.
    """
    return _assign_nearest_centroid(
        _quantize_and_pack(embeddings, vec_id, vector, settings),
        _load_centroids(clusters, settings),
    )


def _load_centroids(clusters: DataFrame, settings: ClusterSettings) -> np.ndarray:
    centroids_df = (
        clusters.select("cluster", "centroid")
        .orderBy("cluster")
        .limit(settings.clusters + 1)
    )
    columns = centroids_df.toArrow().to_pydict()
    cluster_ids = columns["cluster"]
    centroids = columns["centroid"]
    if not cluster_ids or cluster_ids != list(
        range(min(len(cluster_ids), settings.clusters))
    ):
        raise ValueError(f"expected 1 to {settings.clusters} clusters, numbered from 0")
    if any(len(centroid or ()) != settings.dimensions for centroid in centroids):
        raise ValueError(f"every centroid must have {settings.dimensions} components")
    return np.array(centroids, np.int64)


def _quantize_and_pack(
    df: DataFrame, vec_id: str, vector: str, settings: ClusterSettings
) -> DataFrame:
    def pack_vectors(vectors):
        with np.errstate(over="ignore"):
            scaled = np.floor(as_matrix(vectors) * settings.scale)
        return (
            bit_planes.pack_bit_planes(
                scaled.clip(-MAX_COMPONENT, MAX_COMPONENT).astype(np.int64)
            ),
        )

    vectors_df = df.select(
        F.col(quoted(vec_id)).cast("bigint").alias("id"),
        F.col(quoted(vector)).alias("vector"),
    )
    is_valid_vector = f"array_size(vector) = {settings.dimensions} AND forall(vector, x -> {is_finite('x')})"
    valid_df = vectors_df.where(f"id IS NOT NULL AND {is_valid_vector}")
    return with_computed_columns(
        valid_df, "vector", lambda: pack_vectors, "planes array<bigint>", ["id"]
    )


def _init_centroids(packed: DataFrame, settings: ClusterSettings) -> np.ndarray:
    hashed_df = packed.selectExpr(
        f"sha2('{int(settings.seed)}:' || string(id), 256) AS draw", "planes"
    )
    sample = hashed_df.orderBy("draw", "planes").limit(settings.clusters).toArrow()
    planes = bit_planes.to_bit_planes(
        sample["planes"].combine_chunks(), settings.dimensions
    )
    vectors = [
        bit_planes.component_sums(vector_planes)[: settings.dimensions]
        for vector_planes in planes[:, None]
    ]
    return np.array(vectors, np.int64).reshape(-1, settings.dimensions)


def _update_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Each row of totals holds a cluster's sums followed by its count."""
    dimensions = centroids.shape[1]

    def compute_partial_sums(batches):
        totals = np.zeros((len(centroids), dimensions + 1), object)
        for _, planes, labels, _ in _nearest(batches, centroids):
            for cluster in np.unique(labels):
                cluster_planes = planes[labels == cluster]
                totals[cluster, :-1] += bit_planes.component_sums(cluster_planes)[
                    :dimensions
                ].astype(object)
                totals[cluster, -1] += len(cluster_planes)
        flat_indices = np.flatnonzero(totals)
        decimal_totals = pa.array(
            totals.ravel()[flat_indices].tolist(), pa.decimal128(38)
        )
        yield pa.record_batch({"place": flat_indices, "total": decimal_totals})

    partial_sums_df = map_batches(
        packed, compute_partial_sums, "place bigint, total decimal(38, 0)"
    )
    aggregated = (
        partial_sums_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((len(centroids), dimensions + 1), object)
    totals.ravel()[aggregated["place"].to_numpy()] = list(
        map(int, aggregated["total"].to_pylist())
    )
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _assign_nearest_centroid(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_clusters(batches):
        for ids, _, labels, distances in _nearest(batches, centroids):
            clipped_distances = np.minimum(distances, MAX_LONG).astype(np.int64)
            columns = [
                ids,
                labels.astype(np.int32),
                pa.array(clipped_distances, mask=distances > MAX_LONG),
            ]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return map_batches(
        packed, assign_clusters, "vec_id bigint, cluster int, distance bigint"
    )


def _nearest(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield ids, bit planes, nearest centroid indices and squared distances per batch slice."""
    num_clusters, dimensions = centroids.shape
    centroid_planes = bit_planes.to_bit_planes(
        bit_planes.pack_bit_planes(centroids), dimensions
    )
    for batch in batches:
        chunk_size = max(DISTANCES_PER_BATCH // num_clusters, 1)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            planes = bit_planes.to_bit_planes(chunk["planes"], dimensions)
            distances = bit_planes.squared_distances(planes, centroid_planes)
            yield chunk["id"], planes, distances.argmin(axis=1), distances.min(axis=1)


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance_expr = f"coalesce(CAST(distance AS decimal(28, 0)), {MAX_LONG + 1})"
    totals_df = members_df.groupBy("cluster").agg(
        F.count("*"), F.sum(F.expr(distance_expr))
    )
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in totals_df.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)

    def to_int64_or_null(values: list[int]) -> pa.Array:
        return pa.array(
            [value if value <= MAX_LONG else None for value in values], pa.int64()
        )

    clusters = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": to_vectors(centroids),
        "size": to_int64_or_null(sizes),
        "cluster_inertia": to_int64_or_null(inertias),
        "inertia": to_int64_or_null([sum(inertias)] * len(centroids)),
    }
    return members_df.sparkSession.createDataFrame(pa.table(clusters))
