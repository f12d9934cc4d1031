import math

import numpy as np
import pytest

from emberfit.llm import jobs
from emberfit.llm.kmeans_tree import KMeansTree
from emberfit.llm.neighbours import TreeIndex, find_nearest_neighbours
from emberfit.llm.tiered_tree import OVERSIZE_FACTOR, SearchSettings
from emberfit.llm.vectors import select_keyed_vectors, normalize_rows
from tests.helpers import collect_sorted_tuples, read_input
from tests.llm.helpers import (
    cosine_similarity_matrix,
    create_embeddings_df,
    create_df,
    with_conflicting_columns,
)


def brute_force_neighbours(vectors, query_ids, k: int) -> list[tuple]:
    scores = cosine_similarity_matrix(vectors)
    np.fill_diagonal(scores, -np.inf)
    return [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id])
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:k], 1
        )
    ]


def recall(actual, expected) -> float:
    pair_sets = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pair_sets[0] & pair_sets[1]) / len(pair_sets[1])


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(2000, 8)))
    tree = KMeansTree.fit(unit_vectors, leaf_rows=10, branching=4, seed=0)
    assert len(tree.centres) > 1 + 4
    for vector, leaf in zip(unit_vectors[:30], tree.assign(unit_vectors)):
        visit_order = list(tree.best_bins_first(vector))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_calibration_probes_few_leaves_on_clustered_data_and_generalizes_to_new_queries(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[np.arange(3000) % 30] + rng.normal(
        0, 0.3, (3000, 16)
    )
    vectors_df = select_keyed_vectors(
        create_embeddings_df(spark, vectors.tolist()), "vec_id", "embedding"
    )
    index = TreeIndex(
        vectors_df, 3000, SearchSettings(branching=8, fit_rows=1500, shard_rows=200)
    )
    num_probes = index.calibrate(vectors_df.where("id < 200"), 5)
    assert 1 < num_probes < index.tree.top.leaves / 4
    queries_df = vectors_df.where("id >= 2700")
    expected = brute_force_neighbours(vectors, range(2700, 3000), 5)
    assert recall(index.search(queries_df, 5, num_probes).collect(), expected) >= 0.9
    assert recall(index.search(queries_df, 5, 1).collect(), expected) < 0.9


def test_maintains_leaf_size_and_recall_on_data_100x_the_training_sample(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(200, 12)).repeat(100, 0) + rng.normal(
        0, 0.25, (20_000, 12)
    )
    vectors[:3000] = vectors[0] * 2.0 ** (np.arange(3000) % 300)[:, None]
    vectors_df = select_keyed_vectors(
        create_embeddings_df(spark, vectors.tolist()), "vec_id", "embedding"
    )
    settings = SearchSettings(fit_rows=200, calibration_queries=150, shard_rows=1000)
    index = TreeIndex(vectors_df, len(vectors), settings)
    leaf_assignments = index.tree.rows.select("id", "leaf").toPandas().sort_values("id")
    assert (
        leaf_assignments.id.tolist() == list(range(len(vectors)))
        and index.tree.top.leaves < 40
    )
    leaf_sizes = leaf_assignments.leaf[3000:].value_counts()
    assert (
        16 < leaf_sizes.mean() < 48
        and leaf_sizes.max() < 1.3 * OVERSIZE_FACTOR * settings.leaf_rows
    )

    num_probes = index.calibrate(vectors_df.where("id >= 3000 AND id % 100 > 0"), 5)
    assert num_probes < len(leaf_sizes) / 20
    unit_vectors = normalize_rows(vectors)
    query_ids = range(3000, 20_000, 100)
    expected = [
        (query_id, 0, neighbour_id)
        for query_id in query_ids
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    ]
    actual = index.search(
        vectors_df.where("id >= 3000 AND id % 100 = 0"), 5, num_probes
    ).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_searches_vectors_of_different_dimensions_separately(spark):
    dimensions = np.random.default_rng(6).permutation(
        np.repeat([2, 3, 4, 5, 6], [7, 2, 1, 90, 50])
    )
    vectors = [
        np.random.default_rng(vec_id).normal(size=dim)
        for vec_id, dim in enumerate(dimensions)
    ]
    expected = []
    for vec_ids in (
        np.flatnonzero(dimensions == dimension) for dimension in set(dimensions)
    ):
        group_neighbours = brute_force_neighbours(
            [vectors[vec_id] for vec_id in vec_ids],
            range(len(vec_ids)),
            min(3, len(vec_ids) - 1),
        )
        expected += [
            (vec_ids[query], rank, vec_ids[neighbour])
            for query, rank, neighbour, _ in group_neighbours
        ]
    embeddings_df = create_embeddings_df(spark, vectors)
    actual = find_nearest_neighbours(
        embeddings_df, embeddings_df, 3, settings=SearchSettings(recall=1.0)
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_splits_skewed_duplicates_and_breaks_ties_by_lowest_id(spark, as_on_a_cluster):
    vectors = np.random.default_rng(2).normal(size=(600, 12))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, vectors.tolist())
    settings = SearchSettings(recall=1.0, shard_rows=40)
    queries_df = embeddings_df.where("vec_id < 40")
    actual = sorted(
        find_nearest_neighbours(
            embeddings_df, queries_df, 4, settings=settings
        ).collect()
    )
    expected = brute_force_neighbours(vectors, range(40), 4)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-15
    )


def test_prunes_excess_duplicate_candidates_without_changing_results(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 12))
    vectors[::3] = vectors[0]
    vectors_df = select_keyed_vectors(
        create_embeddings_df(spark, vectors.tolist()), "vec_id", "embedding"
    )
    index = TreeIndex(vectors_df, 600, SearchSettings(shard_rows=100))
    expected_candidate_ids = [
        vec_id for vec_id in range(600) if vec_id % 3 or vec_id <= 12
    ]
    assert (
        sorted(row.id for row in index.contenders(4).collect())
        == expected_candidate_ids
    )
    actual = index.search(vectors_df, 4, index.tree.top.leaves).collect()
    expected_neighbours = brute_force_neighbours(vectors, range(600), 4)
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected_neighbours]


def test_splits_both_rows_and_queries_of_oversized_leaf(spark, as_on_a_cluster):
    vectors = np.random.default_rng(4).normal(size=(300, 12))
    vectors[::3] = vectors[0] * 2.0 ** np.arange(100)[:, None]
    embeddings_df = create_embeddings_df(spark, vectors.tolist())
    settings = SearchSettings(recall=1.0, shard_rows=30, lane_queries=25)
    actual = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id < 120"), 4, settings=settings
    ).collect()
    expected = brute_force_neighbours(vectors, range(120), 4)
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(1, [1e200, 0.0]), (1, [1e200, 0.0]), (2, [0.0, 1e-200]), (3, [-2.0, 0.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id != 3"), 5
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
    ]


@pytest.mark.parametrize(
    "vectors, asking", [([], True), ([[1.0]], True), ([[1.0], [2.0]], False)]
)
def test_returns_no_neighbours_without_rows_candidates_or_queries(
    spark, vectors, asking
):
    embeddings_df = create_embeddings_df(spark, vectors)
    assert (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.where(str(asking))
        ).collect()
        == []
    )


def test_job_achieves_90_percent_recall(spark, small_dir):
    vectors = (
        read_input(small_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    neighbours_df = jobs.search_neighbours(spark, small_dir)
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 50), 5)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = neighbours_df.collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
