from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberfit.functions import aggregates, geometry, images, scores, sql


def evaluate_columns(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*columns).collect()
    ]


def test_literals_and_identifiers_preserve_special_characters(spark):
    text = "it's a \\ `quote`,\n${x} or \\${env:HOME}"
    name = "a`b.c"
    row = spark.sql(
        f"SELECT {sql.string_literal(text)} AS {sql.quoted(name)},"
        f" 1 - {sql.double_literal(-1e-300)}, {sql.double_literal(0.1)}, {sql.double_literal(nan)}"
    ).first()
    assert row[name] == text
    assert row[1:] == (1.0, 0.1, None)


def test_seeded_hash_depends_on_seed_and_purpose_but_not_integer_type(spark):
    hashes_df = spark.sql("SELECT 17Y AS small, 17L AS large").selectExpr(
        sql.seeded_hash("split", 0, "small"),
        sql.seeded_hash("split", 0, "large"),
        sql.seeded_hash("split", 1, "large"),
        sql.seeded_hash("shard", 0, "large"),
    )
    tinyint_hash, *bigint_hashes = hashes_df.first()
    assert tinyint_hash == bigint_hashes[0]
    assert len(set(bigint_hashes)) == 3


def test_cross_entropy_is_exact_and_does_not_overflow(spark):
    rows = [([2.0, 1.0, 0.0], 0), ([1000.0, 0.0, 0.0], 2), ([1e300, -1e300, 0.0], 0)]
    losses = evaluate_columns(
        spark, "z array<double>, y bigint", rows, scores.cross_entropy("z", "y")
    )
    assert np.ravel(losses) == pytest.approx([0.407606, 1000, 0], abs=1e-6)


def test_tied_label_is_in_top_k_while_argmax_returns_first_class(spark):
    columns = (
        scores.argmax_class("z"),
        scores.label_rank("z", "y"),
        scores.in_top_k("z", "y"),
        scores.in_top_k("z", "y", 3),
    )
    rows = [([1.0, 1.0, 0.0], 1), ([1.0, 1.0, 0.0], 2)]
    assert evaluate_columns(spark, "z array<double>, y bigint", rows, *columns) == [
        (0, 1, True, True),
        (0, 3, False, True),
    ]


def test_in_top_k_is_false_for_invalid_logits_or_labels(spark):
    rows = [([nan, 0.0], 0), ([inf, 0.0], 0), (None, 0)]
    rows += [([1.0, 0.0], label) for label in (-1, 2, 1 << 40, None)]
    hits = evaluate_columns(
        spark, "z array<double>, y bigint", rows, scores.in_top_k("z", "y", 2)
    )
    assert hits == [(False,)] * len(rows)


def test_softmax_share(spark):
    rows = [([0.0, np.log(3).item()],), ([-1000.0, 1000.0],)]
    probabilities = evaluate_columns(
        spark, "z array<double>", rows, scores.softmax_share("z", 1)
    )
    assert np.ravel(probabilities) == pytest.approx([0.75, 1.0])


@pytest.mark.parametrize("shape", [(4, 4, 1), (5, 6, 3)])
def test_reshape_flatten_and_pool_match_numpy(spark, shape):
    height, width, channels = shape
    image = np.random.default_rng(0).integers(0, 256, shape)
    image_row, null_row = (
        spark.createDataFrame(
            [(image.ravel().tolist(),), (None,)], "pixels array<smallint>"
        )
        .withColumn("grid", images.reshape_images("pixels", *shape))
        .select(
            "grid",
            images.flatten_maps("grid"),
            images.max_pool("pixels", *shape),
            images.rescale_pixels("pixels"),
        )
        .collect()
    )
    blocks = image[: height // 2 * 2].reshape(height // 2, 2, width // 2, 2, channels)
    assert list(image_row) == [
        image.tolist(),
        image.ravel().tolist(),
        blocks.max(axis=(1, 3)).ravel().tolist(),
        (image.ravel() / 255).tolist(),
    ]
    assert list(null_row) == [None] * 4


def test_geometry_returns_null_for_zero_divisor_or_null_operand(spark):
    columns = (
        geometry.centroid_sq_norm("a", "b"),
        geometry.pair_displacement("a", "b"),
        geometry.mean_deviation("a", "b"),
        geometry.group_variance("a"),
        geometry.centered_vector("a", "b", "c"),
    )
    rows = [(3.0, 4.0, 2.0), (3.0, 4.0, 0.0), (None, 4.0, 2.0)]
    assert evaluate_columns(spark, "a double, b double, c double", rows, *columns) == [
        (25.0, 1.0, -1.0, 9.0, -0.5),
        (25.0, 1.0, -1.0, 9.0, None),
        (None,) * 5,
    ]


def test_weighted_statistics_match_unweighted_statistics_on_repeated_rows(spark):
    rows = [
        ("a", 1e9 + 1, 2),
        ("a", 1e9 + 2, 3),
        ("a", nan, 4),
        ("a", 0.0, 0),
        ("b", 5.0, 1),
    ]
    counts_df = spark.createDataFrame(
        [*rows, ("c", None, 2)], "key string, x double, n int"
    )
    agg_funcs = (
        aggregates.group_count,
        aggregates.group_mean,
        aggregates.group_min,
        aggregates.group_max,
    )
    unweighted_df = (
        counts_df.selectExpr("key", "explode(array_repeat(x, n)) AS x")
        .groupBy("key")
        .agg(*(func("x") for func in agg_funcs), aggregates.group_std("x"))
    )
    weighted_df = (
        counts_df.withColumn("mean", aggregates.group_mean("x", "n", over=["key"]))
        .groupBy("key")
        .agg(
            *(func("x", "n") for func in agg_funcs),
            aggregates.weighted_std("x", "n", "mean"),
        )
    )
    for result_df in (unweighted_df, weighted_df):
        a, b, c = map(tuple, result_df.orderBy(F.col("key")).collect())
        assert a[1:] == pytest.approx(
            (5, 1e9 + 1.6, 1e9 + 1, 1e9 + 2, 0.3**0.5), abs=1e-6, rel=0
        )
        assert b == ("b", 1, 5.0, 5.0, 5.0, None)
        assert c == ("c", 0, None, None, None, None)
