import random
from collections import Counter

import numpy as np
import pytest

from emberfit.llm import cube, jobs, mixing
from emberfit.llm.mixing import Mixture, mix_sources, plan_mix, with_targets
from tests.helpers import read_input
from tests.llm.helpers import (
    WORD_PATTERN,
    collect_by_id,
    reference_source_targets,
    create_df,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id bigint, text string, source string"


def collect_source_targets(spark, source_sizes: dict, mixture: Mixture) -> dict:
    sources_df = create_df(
        spark, source_sizes.items(), "source string, source_size bigint"
    )
    return dict(with_targets(sources_df, mixture).select("source", "target").collect())


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 6, 60) ** 4
    inclusion_probs = rng.random(60)
    results = np.array(
        [cube.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )
    assert (
        max(len(cube.find_undecided(result)) for result in results)
        <= cube.LANDING_UNITS
    )
    np.testing.assert_allclose(results @ sizes, inclusion_probs @ sizes)
    np.testing.assert_allclose(results.sum(axis=1), inclusion_probs.sum())
    np.testing.assert_allclose(results.mean(axis=0), inclusion_probs, atol=0.05)


def test_landing_phase_selects_sample_closest_to_target_total():
    selection = cube.run_landing_phase(
        np.full(4, 0.45), np.array([1, 10, 40, 45]), np.random.default_rng(0)
    )
    assert selection.tolist() == [0, 0, 0, 1]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    mixture = Mixture(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
    targets = collect_source_targets(
        spark, {None: 400, "a": 1000, "B": 10, "é": 590}, mixture
    )
    assert targets == pytest.approx({None: 800, "a": 1000, "B": 20, "é": 1180})
    assert collect_source_targets(
        spark, {"a": 10, "b": 90}, Mixture({"a": 1}, 1.0)
    ) == {"a": 20, "b": 0}
    assert collect_source_targets(spark, {None: 60, "": 40}, Mixture({None: 0.1})) == {
        None: 100,
        "": 0,
    }


def test_assigns_weights_in_code_point_order_for_many_sources(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    prefixes = "aZé\uffee😀"
    source_names = [None, *(f"{rng.choice(prefixes)}{i}" for i in range(120_000))]
    source_sizes = {name: int(rng.lognormvariate(5, 2)) for name in source_names}
    actual = collect_source_targets(spark, source_sizes, jobs.DEFAULT_MIXTURE)
    expected = reference_source_targets(source_sizes, jobs.DEFAULT_MIXTURE)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[name] for name in expected], list(expected.values()), 1e-12
    )


def test_plan_preserves_all_rows_with_skewed_sources(spark, as_on_a_cluster):
    rows = [
        (doc_id, "w " * (doc_id % 7), f"s{doc_id % 40}" if doc_id % 3 else None)
        for doc_id in range(600)
    ]
    rows.append((600, "not the null source", ""))
    source_sizes, sampled_sizes = Counter(), Counter()
    plan = plan_mix(
        create_df(spark, rows, CORPUS_SCHEMA), jobs.DEFAULT_MIXTURE
    ).collect()
    assert sorted((row.doc_id, row.source) for row in plan) == [
        row[::2] for row in rows
    ]
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_source_targets(source_sizes, jobs.DEFAULT_MIXTURE)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=3)


def test_balances_large_source_across_chunks_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "CHUNK_UNITS", 60)
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(0, 300), rng.choice("aaab"))
        for doc_id in range(1500)
    ]
    mixture = Mixture({"a": 1, "b": 1}, total_share=0.8)
    plan = (
        plan_mix(create_df(spark, rows, CORPUS_SCHEMA), mixture)
        .toPandas()
        .sort_values("doc_id")
    )
    for _, source_plan in plan.groupby("source"):
        target = source_plan.target.iloc[0]
        sampling_rate = source_plan.target.iloc[0] / source_plan["size"].sum()
        assert (
            abs(source_plan.taken.sum() - target) <= 20
            and abs(source_plan.copies.sum() - sampling_rate * len(source_plan)) < 1
        )
        assert set(source_plan.copies) == {int(sampling_rate), int(sampling_rate) + 1}
    repartitioned_plan_df = plan_mix(
        create_df(spark, rows[::-1], CORPUS_SCHEMA).repartition(4), mixture
    ).orderBy("doc_id")
    assert [
        row.copies for row in repartitioned_plan_df.collect()
    ] == plan.copies.tolist()


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(1, None, "empty"), (2, " ", "empty"), (3, "a b", None), (3, "a b", None)]
    rows += [(4, "w " * 99_998, "long"), (None, "no id", "long")]
    corpus_df = with_conflicting_columns(create_df(spark, rows, CORPUS_SCHEMA))
    assert collect_by_id(plan_mix(corpus_df, Mixture(total_share=3))) == {
        1: (0, 0, 0.0, 0, "empty", 0),
        2: (0, 0, 0.0, 0, "empty", 0),
        3: (2, 2, 4.0, 4, None, 2),
        4: (99_998, 99_998, 199_996.0, 199_996, "long", 2),
    }
    mixed_df = mix_sources(corpus_df, Mixture(total_share=3))
    assert mixed_df.dtypes == corpus_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {3: 2, 4: 2}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_df(spark, [], CORPUS_SCHEMA), Mixture()).collect() == []


def test_job_samples_each_source_close_to_its_target(spark, small_dir):
    plan = jobs.plan_source_mix(spark, small_dir).toPandas().sort_values("doc_id")
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert plan["size"].tolist() == [len(WORD_PATTERN.findall(text)) for text in texts]
    assert (plan.taken <= 2 * plan["size"]).all()
    source_totals = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.03)
