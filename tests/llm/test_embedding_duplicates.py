import math

import numpy as np
import pyarrow as pa
import pytest

from emberfit.llm import embedding_duplicates, jobs
from emberfit.llm.embedding_duplicates import (
    PStableLSH,
    collision_probability,
    find_embedding_duplicate_groups,
)
from emberfit.llm.jobs_sql import COSINE_COMPONENTS
from emberfit.llm.vectors import normalize_rows
from tests.helpers import assert_same_rows, run_duckdb_query, write_input
from tests.llm.helpers import (
    collect_by_id,
    find_connected_components,
    cosine_similarity_matrix,
    create_embeddings_df,
    create_df,
    with_conflicting_columns,
)


def generate_clustered_vectors() -> np.ndarray:
    """Generate isolated vectors, a loose near-threshold cluster, a tight cluster and duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 24))
    loose_noise = rng.normal(0, 0.27, (80, 24))
    tight_noise = rng.normal(0, 0.02, (120, 24))
    vectors = np.vstack(
        [
            centres,
            centres[0] + loose_noise,
            5 * (centres[1] + tight_noise),
            [centres[1]] * 150,
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


def brute_force_duplicate_groups(vectors: np.ndarray) -> dict[int, tuple]:
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    }


def test_collision_probability_matches_observed_rate():
    bucket_keys = PStableLSH(20_000, 1, 1.2, seed=0).keys(
        np.array([[1, 0, 0], [0.8, 0.6, 0]])
    )
    expected = collision_probability(math.hypot(0.2, 0.6), 1.2)
    assert (bucket_keys[0] == bucket_keys[1]).mean() == pytest.approx(
        expected, abs=0.015
    )


def test_tuning_scales_projections_and_tables_with_row_count():
    small_lsh, large_lsh = (
        PStableLSH.tuned(num_rows, 0.95, 1e-4, 0) for num_rows in (10**4, 10**8)
    )
    assert (
        small_lsh.projections < large_lsh.projections
        and small_lsh.tables < large_lsh.tables
    )


def generate_anisotropic_vectors(num_rows: int, mean_cosine: float) -> np.ndarray:
    """Generate random unit vectors with a common direction and the given mean cosine similarity."""
    noise = normalize_rows(np.random.default_rng(2).normal(size=(num_rows, 64)))
    return normalize_rows(
        math.sqrt(mean_cosine) / 8 + math.sqrt(1 - mean_cosine) * noise
    )


def test_tuning_uses_more_projections_and_longer_sketches_for_anisotropic_vectors():
    isotropic_lsh, anisotropic_lsh = (
        PStableLSH.tuned(
            10**6, 0.95, 1e-4, 0, generate_anisotropic_vectors(500, mean_cosine)
        )
        for mean_cosine in (0, 0.7)
    )
    assert (
        anisotropic_lsh.projections > isotropic_lsh.projections
        and anisotropic_lsh.sketch_bytes > isotropic_lsh.sketch_bytes
    )
    held_out_vectors = generate_anisotropic_vectors(1500, 0.7)[500:]
    bucket_keys = anisotropic_lsh.keys(held_out_vectors)
    sketches = anisotropic_lsh.sketches(held_out_vectors).astype(np.float32)
    assert (
        10**6 * (bucket_keys[:500] == bucket_keys[500:]).mean()
        < embedding_duplicates.BLOCK_ROWS
    )
    assert anisotropic_lsh.are_close(sketches[:500], sketches[500:]).mean() < 1e-4


def test_finds_all_injected_duplicates_in_anisotropic_vectors(spark):
    vectors = generate_anisotropic_vectors(1200, 0.7)
    orthogonal = normalize_rows(vectors[:300] - vectors[300:600])
    orthogonal = normalize_rows(
        orthogonal - vectors[:300] * (orthogonal * vectors[:300]).sum(1)[:, None]
    )
    vectors = np.vstack(
        [vectors, 0.951 * vectors[:300] + math.sqrt(1 - 0.951**2) * orthogonal]
    )
    groups = collect_by_id(
        find_embedding_duplicate_groups(create_embeddings_df(spark, vectors.tolist()))
    )
    assert (
        groups == brute_force_duplicate_groups(vectors)
        and sum(row[0] for row in groups.values()) == 600
    )


def test_matches_pairs_at_cosine_threshold_but_not_just_below(spark):
    # Both vectors have squared norm 20 and their dot product is 19, so the cosine is exactly 0.95.
    threshold_pair = [[3, 2, 2, 1, 1, 1], [2, 3, 2, 1, 1, 1]]
    perturbation = [[0] * 6, [-1e-12, 0, 0, 0, 0, 0]]
    vectors = np.zeros((60, 2, 6 * 60))
    for pair in range(60):
        scales = [[pair + 1], [7 * pair + 3]]
        vectors[pair, :, 6 * pair : 6 * pair + 6] = (
            np.add(threshold_pair, pair % 2 * np.array(perturbation)) * scales
        )
    groups = collect_by_id(
        find_embedding_duplicate_groups(
            create_embeddings_df(spark, np.vstack(vectors).tolist())
        )
    )
    assert [groups[vec_id][0] for vec_id in range(120)] == [1, 1, 0, 0] * 30


def test_links_are_counted_once_across_tables_and_tiles(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 40)
    monkeypatch.setattr(embedding_duplicates, "STRANGERS_PER_BUCKET", 10)
    vectors = generate_clustered_vectors()
    groups_df = find_embedding_duplicate_groups(
        create_embeddings_df(spark, vectors.tolist())
    )
    assert collect_by_id(groups_df) == brute_force_duplicate_groups(vectors)


def test_counts_links_in_large_group_without_enumerating_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 20)
    original_deal_into_tiles = embedding_duplicates.deal_into_tiles
    tiles_per_member = []

    def record_tiles_per_member(members_df):
        tiles_per_member.append(members_df.selectExpr("avg(reach - start)").first()[0])
        return original_deal_into_tiles(members_df)

    monkeypatch.setattr(
        embedding_duplicates, "deal_into_tiles", record_tiles_per_member
    )
    rng = np.random.default_rng(1)
    # The dense group fills 40 blocks; increasingly noisy vectors fall on both sides of the threshold.
    noise_scales = np.append(np.full(800, 0.02), np.linspace(0.1, 0.5, 20))
    vectors = np.ones(24) + noise_scales[:, None] * rng.normal(
        size=(len(noise_scales), 24)
    )
    vectors = np.vstack([vectors, vectors[::100], rng.normal(size=(20, 24))])
    groups_df = find_embedding_duplicate_groups(
        create_embeddings_df(spark, vectors.tolist())
    )
    assert collect_by_id(groups_df) == brute_force_duplicate_groups(vectors)
    assert tiles_per_member[0] < 4


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 0.0]), (3, [1.0, -0.0])]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.1, 0.0])]
    rows += enumerate(invalid_vectors, 10)
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    expected_duplicates = {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    expected_duplicates |= {4: (1, 4, True), 5: (1, 4, False)}
    expected_singletons = {
        vec_id: (0, vec_id, True) for vec_id in range(10, 10 + len(invalid_vectors))
    }
    assert (
        collect_by_id(find_embedding_duplicate_groups(embeddings_df))
        == expected_duplicates | expected_singletons
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicate_groups(create_embeddings_df(spark, [])).collect() == []
    )


def test_job_matches_brute_force_sql(spark, tmp_path):
    vectors = [*generate_clustered_vectors(), None]
    write_input(
        tmp_path, "embeddings", pa.table({"vec_id": range(501), "embedding": vectors})
    )
    groups_df = jobs.group_similar_embeddings(spark, str(tmp_path))
    assert_same_rows(groups_df, run_duckdb_query(tmp_path, COSINE_COMPONENTS))
