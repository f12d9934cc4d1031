"""Batch and streaming inference with a full network or its first layers.

The weights are broadcast and all layers run in one Arrow UDF. Only the feature column is sent to
Python, and there is no shuffle. The output is null for rows whose features are null, of the wrong
length or non-finite.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.models import layers
from emberfit.models.arrays import to_matrix, to_vectors
from emberfit.models.layers import Architecture
from emberfit.models.network import Network

# Approximate limit on the number of values per output batch, regardless of row width.
MAX_OUTPUT_VALUES = 1 << 20


def score_network(df: DataFrame, network: Network, features_col: str) -> DataFrame:
    """Add a ``logits`` column with one value per class."""
    return with_layer_outputs(
        df, network, features_col, "logits", len(network.architecture.layers)
    )


def with_layer_outputs(
    df: DataFrame, network: Network, features_col: str, output_col: str, depth: int
) -> DataFrame:
    """Add the flattened output of the first ``depth`` layers, including pooling, as a column."""
    architecture = network.architecture

    def forward(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return layers.forward(architecture, weights, rows, depth)

    output_width = math.prod(architecture.output_shape(depth))
    return _with_network_output(
        df, network, features_col, output_col, output_width, forward
    )


def with_feature_maps(df: DataFrame, network: Network, features_col: str) -> DataFrame:
    """Add ``maps``, the first layer's full-resolution output after convolution, bias and ReLU."""
    height, width, _ = network.architecture.input_shape
    output_width = height * width * network.architecture.layers[0].shape[-1]
    compute_fn = partial(_first_layer_feature_maps, network.architecture)
    return _with_network_output(
        df, network, features_col, "maps", output_width, compute_fn
    )


def summarize_filter_responses(
    df: DataFrame, network: Network, features_col: str
) -> DataFrame:
    """Return one row per image and first-layer filter, with the filter's mean and max activation.

    Adds ``filter_no``, ``map_mean`` and ``map_max``. Feature maps are many times larger than the
    images, so they are aggregated inside the UDF that computes them.
    """
    architecture = network.architecture
    num_filters = architecture.layers[0].shape[-1]

    def compute_map_stats(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        maps = _first_layer_feature_maps(architecture, weights, rows)
        return np.hstack([maps.mean(axis=(1, 2)), maps.max(axis=(1, 2))])

    means = f"slice(_maps, 1, {num_filters})"
    maxima = f"slice(_maps, {num_filters + 1}, {num_filters})"
    input_cols = [quoted(name) for name in df.columns]
    return (
        _with_network_output(
            df, network, features_col, "_maps", 2 * num_filters, compute_map_stats
        )
        .selectExpr(
            *input_cols,
            f"posexplode(arrays_zip({means}, {maxima})) AS (filter_no, _map)",
        )
        .selectExpr(
            *input_cols, "filter_no", "_map.`0` AS map_mean", "_map.`1` AS map_max"
        )
    )


def _first_layer_feature_maps(
    architecture: Architecture, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    kernel, bias = architecture.tensors(weights)[0]
    maps = layers.convolve(rows.reshape(-1, *architecture.input_shape), kernel)
    maps += bias
    return np.maximum(maps, 0, out=maps)


def _with_network_output(
    df: DataFrame,
    network: Network,
    features_col: str,
    output_col: str,
    output_width: int,
    compute_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    width = network.architecture.input_width
    chunk_rows = network.architecture.chunk_rows
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (network.weights, network.scaler.mean, network.scaler.scale)
    )

    def score_batch(vectors: pa.Array) -> pa.Array:
        weights, mean, scale = broadcast_params.value
        inputs = to_matrix(vectors, width)
        results = np.empty((len(inputs), output_width))
        with np.errstate(invalid="ignore", over="ignore"):
            for start in range(0, len(inputs), chunk_rows):
                # Rounding in matrix multiplication depends on the matrix size. Pad each chunk to
                # a fixed size so a row's result does not depend on the other rows in its batch.
                unpadded = inputs[start : start + chunk_rows]
                chunk = np.zeros((chunk_rows, width))
                chunk[: len(unpadded)] = (unpadded - mean) / scale
                chunk_output = compute_fn(weights, chunk).reshape(
                    chunk_rows, output_width
                )
                results[start : start + chunk_rows] = chunk_output[: len(unpadded)]
        finite_mask = np.isfinite(inputs).all(axis=1) & np.isfinite(results).all(axis=1)
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        valid_mask[np.flatnonzero(valid_mask)] = finite_mask
        return to_vectors(results[finite_mask], valid_mask)

    @F.arrow_udf("array<double>")
    def apply_network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = chunk_rows * max(
            1, MAX_OUTPUT_VALUES // (chunk_rows * max(width, output_width))
        )
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                yield score_batch(vectors.slice(start, batch_size))

    vector = F.expr(
        f"if(size({quoted(features_col)}) = {width}, {quoted(features_col)}, NULL)"
    )
    return df.withColumn(output_col, apply_network(vector))
