import hashlib
import math

import numpy as np
import pytest

from emberfit.llm import bit_planes, clustering, jobs
from emberfit.llm.clustering import (
    ClusterSettings,
    assign_to_clusters,
    cluster_embeddings,
)
from emberfit.llm.jobs_sql import INTEGER_CLUSTERS
from tests.helpers import collect_sorted_tuples, assert_same_rows, run_duckdb_query
from tests.llm.helpers import (
    fail_first_task_attempt,
    create_embeddings_df,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(
    rows, settings: ClusterSettings
) -> tuple[list[tuple], list[list[int]]]:
    """Return cluster assignments and centroids, computed with arbitrary-precision integers."""
    points = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
    ]

    def hash_point_id(point) -> str:
        return hashlib.sha256(f"{settings.seed}:{point[0]}".encode()).hexdigest()

    def find_nearest(vector) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [
        vector for _, vector in sorted(points, key=hash_point_id)[: settings.clusters]
    ]
    for _ in range(settings.rounds):
        labels = [find_nearest(vector)[0] for _, vector in points]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest(vector)) for vec_id, vector in points),
        centroids,
    )


def assert_matches_reference(result, rows, settings: ClusterSettings) -> None:
    members, centroids = reference_kmeans(rows, settings)
    assert sorted(result.members.collect()) == members
    distances = [
        [member[2] for member in members if member[1] == i]
        for i in range(len(centroids))
    ]
    inertia = sum(map(sum, distances))
    assert sorted(result.clusters.collect()) == [
        (i, centroid, len(distances[i]), sum(distances[i]), inertia)
        for i, centroid in enumerate(centroids)
    ]


@pytest.mark.parametrize("dimensions", [1, 64, 130])
@pytest.mark.parametrize("bits", [0, 1, 7, 27, 28, 62])
def test_bit_plane_distances_and_sums_are_exact(bits, dimensions):
    rng = np.random.default_rng(bits)
    rows = (
        rng.integers(-(1 << bits), 1 << bits, (12, dimensions))
        >> np.arange(12)[:, None]
    )
    rows[0], rows[1], rows[2] = -(1 << bits), (1 << bits) - 1, 0
    planes = bit_planes.to_bit_planes(bit_planes.pack_bit_planes(rows), dimensions)
    subset_planes = bit_planes.to_bit_planes(
        bit_planes.pack_bit_planes(rows)[1:4], dimensions
    )
    exact_rows = rows.astype(object)
    expected = ((exact_rows[:, None] - exact_rows[1:4]) ** 2).sum(axis=2)
    assert planes.shape == (12, bits + 1, math.ceil(dimensions / 64))
    assert (
        bit_planes.squared_distances(planes, subset_planes).tolist()
        == expected.tolist()
    )
    assert (
        bit_planes.component_sums(planes)[:dimensions].tolist()
        == exact_rows.sum(axis=0).tolist()
    )


def test_matches_reference_with_duplicates_ties_and_task_failures(
    spark, as_on_a_cluster, monkeypatch
):
    vectors = np.random.default_rng(0).normal(0, 0.02, (300, 64))
    vectors[::3] = vectors[0]
    original_nearest = clustering._nearest

    def find_nearest_then_fail(batches, centroids):
        yield from original_nearest(batches, centroids)
        fail_first_task_attempt()

    monkeypatch.setattr(clustering, "_nearest", find_nearest_then_fail)
    result = cluster_embeddings(create_embeddings_df(spark, vectors.tolist()))
    assert_matches_reference(result, list(enumerate(vectors)), ClusterSettings())
    assert result.clusters.where("size = 0").count() > 0


def test_matches_reference_with_custom_settings(spark):
    settings = ClusterSettings(clusters=3, rounds=20, dimensions=70, scale=1e6, seed=5)
    vectors = np.random.default_rng(1).normal(size=(60, 70))
    result = cluster_embeddings(
        create_embeddings_df(spark, vectors.tolist()), settings=settings
    )
    assert_matches_reference(result, list(enumerate(vectors)), settings)


def test_drops_invalid_vectors_and_caps_clusters_at_vector_count(spark):
    valid_rows = [
        (1, [0.0] * 64),
        (2, [-0.001] * 64),
        (2, [-0.001] * 64),
        (-3, [1e3] * 64),
    ]
    non_finite_vectors = [
        [0.5] * 63 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (None, [0.5] * 64),
        *enumerate([None, [], [0.5] * 63, [0.5] * 65, *non_finite_vectors], 10),
    ]
    df = with_conflicting_columns(create_df(spark, valid_rows + invalid_rows, SCHEMA))
    result = cluster_embeddings(
        df.selectExpr("*", "1 AS cluster", "2 AS planes", "3 AS draw")
    )
    assert_matches_reference(result, valid_rows, ClusterSettings())
    assert result.clusters.count() == 4


def test_large_components_are_exact_until_int64_overflow(spark):
    settings = ClusterSettings(clusters=2, dimensions=2)
    rows = list(enumerate([[1e15, 0.0], [1e15 + 3, 1.0], [-1e15, 0.0], [-1e15, 2.0]]))
    assert_matches_reference(
        cluster_embeddings(create_df(spark, rows, SCHEMA), settings=settings),
        rows,
        settings,
    )
    overflow_df = create_embeddings_df(spark, [[1.7e308], [-1e30]])
    members_df, clusters_df = cluster_embeddings(
        overflow_df, settings=ClusterSettings(1, 1, 1)
    )
    assert collect_sorted_tuples(members_df) == [(0, 0, None), (1, 0, None)]
    assert collect_sorted_tuples(clusters_df) == [(0, [0], 2, None, None)]


@pytest.mark.parametrize("vectors", [[], [None]])
def test_returns_no_clusters_without_valid_vectors(spark, vectors):
    assert [
        df.collect() for df in cluster_embeddings(create_embeddings_df(spark, vectors))
    ] == [[], []]


@pytest.mark.parametrize(
    "change", [{"clusters": 0}, {"scale": 0}, {"clusters": 1 << 20}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        ClusterSettings(**change)


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.assign_clusters(spark, small_dir),
        run_duckdb_query(small_dir, INTEGER_CLUSTERS),
    )


def test_warm_start_matches_uninterrupted_run(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 4))
    df = create_embeddings_df(spark, vectors.tolist())
    settings = ClusterSettings(5, 1, 4)
    initial = cluster_embeddings(df, settings=settings)
    resumed = cluster_embeddings(
        df.repartition(3), settings=settings, start=initial.clusters
    )
    assert_matches_reference(
        resumed, list(enumerate(vectors)), ClusterSettings(5, 2, 4)
    )
    assert resumed.clusters.first().inertia < initial.clusters.first().inertia
    resumed_empty = cluster_embeddings(
        df.limit(0), settings=settings, start=initial.clusters
    )
    assert collect_sorted_tuples(resumed_empty.clusters) == [
        (*row[:2], 0, 0, 0) for row in collect_sorted_tuples(initial.clusters)
    ]


def test_assigns_new_vectors_to_nearest_stored_cluster(spark, tmp_path):
    train_vectors, new_vectors = np.random.default_rng(2).normal(size=(2, 40, 64))
    result = cluster_embeddings(
        create_embeddings_df(spark, train_vectors.tolist()),
        settings=ClusterSettings(rounds=1),
    )
    result.clusters.write.parquet(str(tmp_path / "clusters"))
    clusters_df = spark.read.parquet(str(tmp_path / "clusters"))
    centroids = np.array([row.centroid for row in sorted(clusters_df.collect())])
    vectors = np.vstack([train_vectors, new_vectors])
    distances = ((np.floor(64 * vectors)[:, None] - centroids) ** 2).sum(axis=2)
    df = with_conflicting_columns(
        create_embeddings_df(spark, [*vectors.tolist(), None, [1.0]])
    )
    members = sorted(assign_to_clusters(df, clusters_df).collect())
    assert members == list(
        zip(range(80), distances.argmin(axis=1), distances.min(axis=1))
    )
    assert members[:40] == sorted(result.members.collect())
    assert (
        assign_to_clusters(create_embeddings_df(spark, []), clusters_df).collect() == []
    )


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [(1, [0])],
        [(0, [0])] * 2,
        [(0, None)],
        [(0, [0, 0])],
        [*enumerate([[0]] * 3)],
    ],
)
def test_rejects_stored_clusters_incompatible_with_settings(spark, stored):
    clusters_df = create_df(spark, stored, "cluster int, centroid array<bigint>")
    with pytest.raises(ValueError):
        assign_to_clusters(
            create_embeddings_df(spark, []),
            clusters_df,
            settings=ClusterSettings(2, 1, 1),
        )
