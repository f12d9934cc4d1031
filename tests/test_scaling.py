from math import nan

import numpy as np
import pytest

from emberfit.operators import scaling

SCHEMA = "id int, kind string, varied double, constant double, missing double"
FEATURES = ["varied", "constant", "missing"]
TRAINING = [(1, "a", 1.0, 0.1, None), (2, "a", 2.0, 0.1, nan), (3, "a", 3.0, 0.1, None)]


def test_scaler_uses_population_stddev_of_training_rows(spark):
    train_df = spark.createDataFrame([*TRAINING, (4, "a", nan, None, None)], SCHEMA)
    scaler = scaling.fit_scaler(train_df, FEATURES)
    test_df = spark.createDataFrame(
        [(5, "a", 4.0, 2.1, 1.0), (6, "a", None, 0.1, None)], SCHEMA
    )
    first, second = scaling.apply_scaler(test_df, scaler, FEATURES).collect()
    assert tuple(first) == pytest.approx((5, "a", 2.449490, 2.0, None))
    assert tuple(second) == (6, "a", None, 0.0, None)


def test_array_column_is_scaled_elementwise(spark):
    values = np.random.default_rng(0).integers(0, 255, (20, 5))
    df = spark.createDataFrame(
        [(row,) for row in values.tolist()], "pixels array<smallint>"
    )
    scaler = scaling.fit_scaler(df, "pixels", 5)
    scaled = [
        row[0] for row in df.select(scaling.scaled_array("pixels", scaler)).collect()
    ]
    np.testing.assert_allclose(
        scaled, (values - values.mean(axis=0)) / values.std(axis=0)
    )


def test_scale_by_group_fits_per_group_and_returns_nulls_for_unseen_groups(spark):
    extra_rows = [
        (4, "b", 10.0, 1.0, 5.0),
        (5, "b", 30.0, 1.0, None),
        (6, None, 0.0, 0.0, 0.0),
    ]
    train_df = spark.createDataFrame(TRAINING + extra_rows, SCHEMA)
    test_df = spark.createDataFrame(
        [(i, kind, 4.0, 1.0, 7.0) for i, kind in enumerate(["a", "b", "c", None])],
        SCHEMA,
    )
    a, b, c, null_group = sorted(
        scaling.scale_by_group(test_df, train_df, "kind", FEATURES).collect()
    )
    assert a[2:] == pytest.approx((2.449490, 0.9, None))
    assert b[2:] == pytest.approx((-1.6, 0.0, 2.0))
    assert c[2:] == null_group[2:] == (None, None, None)
