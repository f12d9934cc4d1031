from dataclasses import replace
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pytest
from emberfit.models.layers import Architecture
from emberfit.models.network import (
    Network,
    load_model,
    model_table,
    restore_weights,
    save_model,
)
from emberfit.models.scoring import score_network
from emberfit.operators.scaling import Scaler
from emberfit.plans.networks import DIGIT_CNN, DIGIT_MLP, PIXEL_RESCALER
from tests import brute_force

NETWORK = Network.random(Architecture.dense(3, 8, 6, 2), Scaler.dividing_by(1, 3))
INPUTS = np.random.default_rng(0).normal(size=(1200, 3))
LABELS = (INPUTS[:, 0] * INPUTS[:, 1] > 0).astype(int)
IS_TEST = np.arange(len(INPUTS)) % 4 == 0


def create_examples_df(spark, labels=LABELS):
    columns = {"id": np.arange(len(INPUTS)), "x": list(INPUTS), "y": labels}
    return spark.createDataFrame(
        pa.table(columns | {"split": np.where(IS_TEST, "test", "train")})
    )


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_saved_network_round_trips_losslessly(spark, tmp_path, through_hadoop):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.saved.link./at", tmp_path.as_uri()
    )
    path = "viewfs://saved/at/model" if through_hadoop else f"{tmp_path}/a model"
    rng = np.random.default_rng(0)
    network = Network.random(DIGIT_CNN, Scaler(rng.normal(size=784), rng.random(784)))
    save_model(model_table(spark, path), network, {"note": np.eye(2)})
    restored, extras = load_model(model_table(spark, path))
    assert restored.architecture == DIGIT_CNN
    assert np.array_equal(restored.weights, network.weights)
    assert np.array_equal(restored.scaler.mean, network.scaler.mean)
    assert np.array_equal(restored.scaler.scale, network.scaler.scale)
    assert {name: value.tolist() for name, value in extras.items()} == {
        "note": [[1, 0], [0, 1]]
    }
    with pytest.raises(FileNotFoundError):
        load_model(model_table(spark, str(tmp_path / "elsewhere")))


@pytest.mark.parametrize(
    "shape, kernel, message",
    [([2, 1], [1.0, 2.0], "has the layers"), ([1, 2], [1.0], "fill")],
)
def test_restore_weights_rejects_mismatched_layer_shapes(spark, shape, kernel, message):
    layer = {
        "model_name": "m",
        "layer_no": 1,
        "shape": shape,
        "kernel": kernel,
        "bias": [0.0, 0.0],
    }
    weights_df = spark.createDataFrame(pa.Table.from_pylist([layer]))
    with pytest.raises(ValueError, match=message):
        restore_weights(weights_df, "m", Architecture.dense(1, 2))


def test_invalid_rows_get_null_logits_without_affecting_valid_rows(spark):
    vectors = [
        None,
        [1.0, 2.0, 3.0],
        [1.0],
        [1.0, None, 3.0],
        [-inf, 2.0, 3.0],
        [3.0, 2.0, 1.0],
    ]
    df = spark.createDataFrame(pa.table({"x": vectors})).coalesce(1)
    logits = [row.logits for row in score_network(df, NETWORK, "x").collect()]
    assert [scores is None for scores in logits] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]
    tensors = NETWORK.architecture.tensors(NETWORK.weights)
    np.testing.assert_allclose(
        logits[1::4], brute_force.logits(tensors, np.array(vectors[1::4]))
    )


@pytest.mark.parametrize("architecture", [DIGIT_MLP, DIGIT_CNN])
def test_logits_are_identical_regardless_of_batch_position(
    spark, configure, architecture
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 53)
    duplicates_df = spark.range(0, 107, numPartitions=2).selectExpr(
        "transform(sequence(1, 784), p -> p * 37 % 256) AS pixels"
    )
    scored_df = score_network(
        duplicates_df, Network.random(architecture, PIXEL_RESCALER), "pixels"
    )
    assert len({tuple(row.logits) for row in scored_df.select("logits").collect()}) == 1
