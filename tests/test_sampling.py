import numpy as np
import pytest

from emberfit.functions.sql import seeded_hash
from emberfit.operators import sampling
from tests.helpers import collect_sorted_tuples, get_executed_plan


def ids(df):
    return {row.id for row in df.select("id").collect()}


@pytest.mark.parametrize(
    "rows, share, held_out",
    [(11, 0.3, 4), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0), (5, 1, 5)],
)
def test_split_rounds_test_size_up(spark, rows, share, held_out):
    split_df = sampling.train_test_split(spark.range(rows), "id", share)
    assert sorted(row.split for row in split_df.collect()) == (
        ["test"] * held_out + ["train"] * (rows - held_out)
    )


def test_split_matches_full_sort_regardless_of_search_depth(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 1)
    df = spark.range(30_000)
    hashed_df = df.selectExpr("id", f"{seeded_hash('split', 0, 'id')} AS hash")
    expected_df = hashed_df.orderBy("hash").limit(9000)
    split_df = sampling.train_test_split(df.repartition(5), "id", 0.3)
    assert ids(split_df.where("split = 'test'")) == ids(expected_df)


def test_split_varies_by_seed_and_avoids_shuffle(spark):
    first_df, second_df = (
        sampling.train_test_split(spark.range(1000), "id", 0.5, seed).where(
            "split = 'test'"
        )
        for seed in (0, 1)
    )
    assert 200 < len(ids(first_df) & ids(second_df)) < 300
    assert "Exchange" not in get_executed_plan(first_df)


def test_group_holdout_keeps_groups_intact_and_weights_them_equally(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 'hot', string(id % 9)) AS name")
    split_df = df.withColumn(
        "split", sampling.group_holdout_split(df, "name", 0.25)
    ).distinct()
    assert (
        sorted(row.split for row in split_df.collect()) == ["test"] * 3 + ["train"] * 7
    )


def test_split_handles_special_characters_in_cutoff_key(spark):
    df = spark.createDataFrame([(f" ${{x}} {i}",) for i in range(8)], "name string")
    assert (
        sampling.train_test_split(df, "name", 0.25).where("split = 'test'").count() == 2
    )


def test_unlabeled_rows_are_assigned_to_new_split(spark):
    df = spark.range(20).selectExpr(
        "id", "if(id < 10, 1, if(id < 15, 9, NULL)) AS label"
    )
    split_df, num_labeled = sampling.split_labeled(df, "id", "label IN (0, 1)", 0.3)
    assert num_labeled == 10
    assert collect_sorted_tuples(split_df.groupBy("split").count()) == [
        ("new", 10),
        ("test", 3),
        ("train", 7),
    ]


def test_bernoulli_split_approximates_test_fraction(spark):
    split_df = spark.range(20_000).select(
        sampling.bernoulli_split("id", 0.2).alias("split")
    )
    assert split_df.where("split = 'test'").count() == pytest.approx(4000, rel=0.05)


def test_sample_batch_is_deterministic_and_varies_by_step(spark):
    df = spark.range(1000)
    batch_ids = ids(sampling.sample_batch(df, "id", 50))
    assert len(batch_ids) == 50
    assert batch_ids == ids(sampling.sample_batch(df.repartition(3), "id", 50))
    assert len(batch_ids & ids(sampling.sample_batch(df, "id", 50, step=1))) < 10
    assert collect_sorted_tuples(sampling.sample_batch(spark.range(3), "id", 50)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_sample_batch_widens_prefilter_when_row_count_is_overestimated(spark):
    df = spark.range(1000)
    batch_df = sampling.sample_batch(df, "id", 50, rows=8000)
    assert ids(batch_df) == ids(sampling.sample_batch(df, "id", 50, rows=1))


def test_sample_epoch_returns_full_independent_batches_of_distinct_rows(spark):
    df = spark.range(5020).selectExpr("id * 3 AS id", "id AS payload")
    epoch_df = sampling.sample_epoch(df, "id", 50)
    samples = epoch_df.toPandas()
    assert sorted(zip(samples.batch_no, samples.slot)) == list(np.ndindex(100, 50))
    assert (samples.groupby("batch_no").id.nunique() == 50).all()
    assert (samples.id == samples.payload * 3).all()
    assert samples.id.nunique() / 5020 == pytest.approx(1 - np.exp(-1), abs=0.02)
    assert collect_sorted_tuples(epoch_df) == collect_sorted_tuples(
        sampling.sample_epoch(df.repartition(3), "id", 50)
    )


@pytest.mark.parametrize("rows, drawn", [(49, 0), (50, 50)])
def test_sample_epoch_drops_incomplete_batch(spark, rows, drawn):
    assert ids(sampling.sample_epoch(spark.range(rows), "id", 50)) == set(range(drawn))
