"""Architectures, training settings and stored weights for the three classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from emberfit.functions.images import MAX_PIXEL
from emberfit.models.layers import Architecture, Layer
from emberfit.models.network import Network, restore_weights
from emberfit.models.scoring import score_network
from emberfit.models.training import MiniBatchSettings
from emberfit.operators.columns import assemble_features, union_with_source
from emberfit.operators.metrics import accuracy
from emberfit.operators.parallelism import run_concurrently, repartition_small_input
from emberfit.operators.scaling import Scaler, fit_scaler
from emberfit.sources.candidates import read_labeled_candidates
from emberfit.sources.images import (
    NUM_CLASSES,
    HEIGHT,
    PIXEL_COUNT,
    WIDTH,
    read_labeled_images,
)
from emberfit.sources.schemas import (
    CANDIDATE_FEATURES,
    CANDIDATE_LABEL,
    NETWORK_WEIGHTS,
)
from emberfit.sources.tables import read_table

# Architecture, epochs, Adam learning rate and held-out test fraction for each classifier.
PULSAR_MLP = Architecture.dense(len(CANDIDATE_FEATURES), 100, 50, 2)
PULSAR_TRAINING = MiniBatchSettings(epochs=30, learning_rate=0.01)
PULSAR_TEST_FRACTION = 0.3

DIGIT_MLP = Architecture.dense(PIXEL_COUNT, 300, 100, NUM_CLASSES)
DIGIT_MLP_TRAINING = MiniBatchSettings(epochs=40, learning_rate=0.01)
DIGIT_MLP_TEST_FRACTION = 0.2
PIXEL_RESCALER = Scaler.dividing_by(MAX_PIXEL, PIXEL_COUNT)

DIGIT_CNN = Architecture(
    (HEIGHT, WIDTH, 1),
    (
        Layer((3, 3, 1, 64), pooled=True),
        Layer((5, 5, 64, 32), pooled=True),
        Layer((7, 7, 32, 16)),
        Layer((784, 600)),
        Layer((600, 300)),
        Layer((300, NUM_CLASSES)),
    ),
)
DIGIT_CNN_TRAINING = MiniBatchSettings(epochs=5, learning_rate=0.001)
DIGIT_CNN_TEST_FRACTION = 0.25


def evaluate_networks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy and mean loss of each stored network on all labeled rows."""
    candidates = assemble_features(
        read_labeled_candidates(spark, input_dir), CANDIDATE_FEATURES
    )
    images = repartition_small_input(read_labeled_images(spark, input_dir), "image_id")
    images = images.withColumnRenamed("pixels", "features")
    eval_specs = {
        "pulsar_mlp": (
            stored_pulsar_mlp,
            candidates.withColumnRenamed(CANDIDATE_LABEL, "label"),
        ),
        "digit_mlp": (stored_digit_mlp, images),
        "digit_cnn": (stored_digit_cnn, images),
    }

    def evaluate(model_name: str) -> DataFrame:
        load_network, df = eval_specs[model_name]
        return accuracy(score_network(df, load_network(spark, input_dir), "features"))

    return union_with_source(
        "model_name", run_concurrently(spark, evaluate, eval_specs)
    )


def stored_pulsar_mlp(spark: SparkSession, input_dir: str) -> Network:
    """Load the stored pulsar MLP with a standard scaler fitted on all labeled candidates."""
    scaler = fit_scaler(read_labeled_candidates(spark, input_dir), CANDIDATE_FEATURES)
    return Network(
        PULSAR_MLP, _load_weights(spark, input_dir, "pulsar_mlp", PULSAR_MLP), scaler
    )


def stored_digit_mlp(spark: SparkSession, input_dir: str) -> Network:
    """Load the stored digit MLP with a scaler that divides pixels by 255."""
    weights = _load_weights(spark, input_dir, "digit_mlp", DIGIT_MLP)
    return Network(DIGIT_MLP, weights, PIXEL_RESCALER)


def stored_digit_cnn(spark: SparkSession, input_dir: str) -> Network:
    """Load the stored digit CNN with a standard scaler fitted on all labeled images."""
    scaler = pixel_scaler(read_labeled_images(spark, input_dir))
    return Network(
        DIGIT_CNN, _load_weights(spark, input_dir, "digit_cnn", DIGIT_CNN), scaler
    )


def pixel_scaler(images: DataFrame) -> Scaler:
    return fit_scaler(
        repartition_small_input(images, "image_id"), "pixels", PIXEL_COUNT
    )


def _load_weights(
    spark: SparkSession, input_dir: str, model_name: str, architecture: Architecture
) -> np.ndarray:
    return restore_weights(
        read_table(spark, input_dir, NETWORK_WEIGHTS), model_name, architecture
    )
