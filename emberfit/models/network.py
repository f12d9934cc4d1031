"""A neural network with its input scaler, and functions to save and load both as tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberfit.models.layers import Architecture, Layer
from emberfit.operators.columns import filter_equals
from emberfit.operators.scaling import Scaler
from emberfit.sources.versioned import VersionedTable

# Networks are collected and broadcast in full, so weights are limited to 128 MB.
MAX_WEIGHTS = 1 << 24

TENSOR_SCHEMA = "name string, shape array<int>, numbers array<double>"


@dataclass(frozen=True)
class Network:
    """All state needed for scoring. Tasks apply ``scaler``, so only raw rows are transferred."""

    architecture: Architecture
    weights: np.ndarray
    scaler: Scaler

    def __post_init__(self):
        if not len(self.weights) == self.architecture.weight_count <= MAX_WEIGHTS:
            raise ValueError(
                f"{len(self.weights)} weights are too many or do not fit the layers"
            )
        if len(self.scaler.mean) != self.architecture.input_width:
            raise ValueError("the scaler does not fit the network's input")

    @classmethod
    def random(
        cls, architecture: Architecture, scaler: Scaler, seed: int = 0
    ) -> Network:
        return cls(architecture, architecture.random_weights(seed), scaler)


def restore_weights(
    layers_df: DataFrame, model_name: str, architecture: Architecture
) -> np.ndarray:
    """Load a model's weights and validate them against its architecture.

    ``layers_df`` has one row per layer, with the columns ``model_name``, ``layer_no`` (1-based),
    ``shape``, ``kernel`` and ``bias``.
    """
    stored_layers = (
        filter_equals(layers_df, "model_name", model_name)
        .select("layer_no", "shape", "kernel", "bias")
        .limit(len(architecture.layers) + 1)
        .toArrow()
        .sort_by("layer_no")
    )
    expected = [
        (layer_no, list(layer.shape))
        for layer_no, layer in enumerate(architecture.layers, 1)
    ]
    actual = list(
        zip(stored_layers["layer_no"].to_pylist(), stored_layers["shape"].to_pylist())
    )
    if actual != expected:
        raise ValueError(f"{model_name} has the layers {actual}, not {expected}")
    weight_arrays = []
    for (layer_no, shape), kernel, bias in zip(
        actual, stored_layers["kernel"], stored_layers["bias"]
    ):
        if (len(kernel), len(bias)) != (math.prod(shape), shape[-1]):
            raise ValueError(
                f"layer {layer_no} of {model_name} does not fill its shape {shape}"
            )
        weight_arrays += [kernel.values.to_numpy(False), bias.values.to_numpy(False)]
    return np.concatenate(weight_arrays, dtype=np.float64)


def model_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a network's table. Each save adds a version, and only complete versions are read."""
    return VersionedTable(spark, path, schema=TENSOR_SCHEMA)


def save_model(
    table: VersionedTable,
    network: Network,
    extra_tensors: Mapping[str, np.ndarray] | None = None,
    version: int | None = None,
) -> None:
    """Save the layers, scaler and any ``extra_tensors``, such as optimizer state, in one write."""
    architecture = network.architecture
    tensors = {
        "input/mean": network.scaler.mean.reshape(architecture.input_shape),
        "input/scale": network.scaler.scale.reshape(architecture.input_shape),
        "layers/pooled": np.array([layer.pooled for layer in architecture.layers]),
        **(extra_tensors or {}),
    }
    for layer_no, (kernel, bias) in enumerate(architecture.tensors(network.weights), 1):
        tensors |= {
            f"layers/{layer_no}/kernel": kernel,
            f"layers/{layer_no}/bias": bias,
        }
    columns = {
        "name": list(tensors),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "numbers": [tensor.astype(np.float64).ravel() for tensor in tensors.values()],
    }
    table.replace_with_local(pa.table(columns), version)


def load_model(
    table: VersionedTable, before_version: int | None = None
) -> tuple[Network, dict[str, np.ndarray]]:
    """Load the latest network (older than ``before_version``, if given) and its extra tensors."""
    if not table.exists(before_version):
        raise FileNotFoundError(f"no saved network in {table.path}")
    tensors = {
        name.as_py(): data.values.to_numpy(False).reshape(shape.as_py())
        for name, shape, data in zip(*table.read(before_version).toArrow().columns)
    }
    mean = tensors.pop("input/mean")
    scale = tensors.pop("input/scale")
    layers, weight_arrays = [], []
    for layer_no, pooled in enumerate(tensors.pop("layers/pooled"), 1):
        kernel = tensors.pop(f"layers/{layer_no}/kernel")
        layers.append(Layer(kernel.shape, bool(pooled)))
        weight_arrays += [kernel.ravel(), tensors.pop(f"layers/{layer_no}/bias")]
    scaler = Scaler(mean.ravel(), scale.ravel())
    return (
        Network(
            Architecture(mean.shape, tuple(layers)),
            np.concatenate(weight_arrays),
            scaler,
        ),
        tensors,
    )


def weights_to_dataframe(
    spark: SparkSession, architecture: Architecture, **vectors: np.ndarray
) -> DataFrame:
    """Return a ``(layer_no, tensor, value_no)`` row per weight, with a column per named vector."""
    layer_nos = range(1, len(architecture.layers) + 1)
    tensors = pa.table(
        {
            "layer_no": pa.array(
                [layer_no for layer_no in layer_nos for _ in range(2)], pa.int32()
            ),
            "tensor": ["kernel", "bias"] * len(layer_nos),
        }
        | {
            name: [
                tensor.ravel()
                for pair in architecture.tensors(vector)
                for tensor in pair
            ]
            for name, vector in vectors.items()
        }
    )
    explode_expr = f"posexplode(arrays_zip({', '.join(vectors)})) AS (value_no, entry)"
    value_exprs = [f"nanvl(entry.{name}, NULL) AS {name}" for name in vectors]
    return (
        spark.createDataFrame(tensors)
        .selectExpr("layer_no", "tensor", explode_expr)
        .selectExpr("layer_no", "tensor", "value_no", *value_exprs)
    )
