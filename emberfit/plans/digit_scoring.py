"""Batch inference and evaluation for the stored digit networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberfit.functions.scores import argmax_class, cross_entropy, in_top_k, label_rank
from emberfit.models.network import load_model, model_table
from emberfit.models.scoring import (
    summarize_filter_responses,
    with_layer_outputs,
    score_network,
)
from emberfit.operators import metrics
from emberfit.operators.parallelism import repartition_small_input
from emberfit.operators.sampling import sample_batch
from emberfit.plans.networks import stored_digit_cnn, stored_digit_mlp
from emberfit.sources.images import NUM_CLASSES, read_labeled_images, read_valid_images
from emberfit.sources.versioned import write_output
from emberfit.sources.workspace import output_folder


def classify_new_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every valid unlabeled image and write its logits and predicted class.

    Uses the model a training job saved at ``model_path`` if given, otherwise the stored MLP. The
    result is written to ``predictions``.
    """
    if model_path:
        network, _ = load_model(model_table(spark, model_path))
    else:
        network = stored_digit_mlp(spark, input_dir)
    images = read_valid_images(spark, input_dir).where("label IS NULL")
    predictions = _with_predicted_class(score_network(images, network, "pixels"))
    return write_output(
        predictions, f"{output_folder(spark, output_dir, 'new-images')}/predictions"
    )


def score_images_cnn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored CNN's logits and predicted class for every valid image."""
    images = repartition_small_input(read_valid_images(spark, input_dir), "image_id")
    return _with_predicted_class(
        score_network(images, stored_digit_cnn(spark, input_dir), "pixels")
    )


def convolve_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the responses of the CNN's 64 first-layer filters for every valid image."""
    images = repartition_small_input(read_valid_images(spark, input_dir), "image_id")
    responses = summarize_filter_responses(
        images, stored_digit_cnn(spark, input_dir), "pixels"
    )
    return responses.drop("pixels", "label")


def extract_image_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the 7 x 7 x 16 output of the CNN's convolutional layers for every valid image."""
    network = stored_digit_cnn(spark, input_dir)
    depth = sum(layer.is_convolution for layer in network.architecture.layers)
    images = repartition_small_input(read_valid_images(spark, input_dir), "image_id")
    return with_layer_outputs(images, network, "pixels", "features", depth).drop(
        "pixels", "label"
    )


def image_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the stored MLP's loss and the true label's rank for each labeled image."""
    metric_cols = {
        "loss": cross_entropy("logits", "label"),
        "label_rank": label_rank("logits", "label"),
        "hit": in_top_k("logits", "label"),
    }
    return (
        _score_with_stored_mlp(spark, input_dir)
        .withColumns(metric_cols)
        .drop("pixels", "logits")
    )


def top_k_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the stored MLP's top-k accuracy for every k."""
    return metrics.top_k_curve(_score_with_stored_mlp(spark, input_dir), NUM_CLASSES)


def digit_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the stored CNN's confusion matrix on the labeled images."""
    images = repartition_small_input(read_labeled_images(spark, input_dir), "image_id")
    scored = score_network(images, stored_digit_cnn(spark, input_dir), "pixels")
    return metrics.confusion_matrix(scored, NUM_CLASSES).withColumnRenamed(
        "row_count", "image_count"
    )


def sampled_cnn_accuracy(
    spark: SparkSession, input_dir: str, sample_rows: int = 2_000, seed: int = 0
) -> DataFrame:
    """Estimate the stored CNN's accuracy and loss from a random sample of the labeled images."""
    network = stored_digit_cnn(spark, input_dir)
    images = read_labeled_images(spark, input_dir)
    total_rows = network.scaler.rows
    sample = sample_batch(images, "image_id", sample_rows, seed, rows=total_rows)
    sample = sample.repartition(spark.sparkContext.defaultParallelism, "image_id")
    return metrics.accuracy(score_network(sample, network, "pixels")).selectExpr(
        f"{total_rows}L AS row_count",
        "row_count AS sample_rows",
        "accuracy",
        "mean_loss",
    )


def _score_with_stored_mlp(spark: SparkSession, input_dir: str) -> DataFrame:
    images = repartition_small_input(read_labeled_images(spark, input_dir), "image_id")
    return score_network(images, stored_digit_mlp(spark, input_dir), "pixels")


def _with_predicted_class(scored: DataFrame) -> DataFrame:
    return scored.select(
        "image_id", "logits", argmax_class("logits").alias("predicted_class")
    )
