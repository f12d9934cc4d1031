"""Digit image preprocessing: validation, scaling, reshaping and pooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberfit.functions.images import max_pool, rescale_pixels, reshape_images
from emberfit.operators.parallelism import repartition_small_input
from emberfit.operators.sampling import sample_batch, train_test_split
from emberfit.operators.scaling import scaled_array, scaler_statistics
from emberfit.plans.networks import DIGIT_MLP_TEST_FRACTION, pixel_scaler
from emberfit.sources.images import (
    HEIGHT,
    IMAGE_STATUS,
    WIDTH,
    read_images,
    read_labeled_images,
    read_valid_images,
)
from emberfit.sources.versioned import write_output
from emberfit.sources.workspace import output_folder


def load_labelled_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every image and report its ``status``.

    Writes ``images`` partitioned by status in a single scan. ``status=ok`` holds the images valid
    for training, and every other partition corresponds to one rejection reason.
    """
    validated = read_images(spark, input_dir).selectExpr(
        "*", "array_size(pixels) AS pixel_count", f"{IMAGE_STATUS} AS status"
    )
    folder = output_folder(spark, output_dir, "labelled-images")
    stored = write_output(validated, f"{folder}/images", "status")
    return stored.select("image_id", "label", "pixel_count", "status")


def prepare_images(spark: SparkSession, input_dir: str, seed: int = 0) -> DataFrame:
    """Rescale the labeled images to [0, 1] and assign an 80/20 train/test split."""
    images = read_labeled_images(spark, input_dir)
    split = train_test_split(images, "image_id", DIGIT_MLP_TEST_FRACTION, seed)
    return repartition_small_input(split, "image_id").select(
        "image_id", "split", rescale_pixels("pixels").alias("features"), "label"
    )


def sample_image_batch(
    spark: SparkSession,
    input_dir: str,
    batch_size: int = 50,
    seed: int = 0,
    step: int = 0,
) -> DataFrame:
    """Sample a mini-batch of rescaled labeled images. Each ``step`` is sampled independently."""
    batch = sample_batch(
        read_labeled_images(spark, input_dir), "image_id", batch_size, seed, step
    )
    return batch.select("image_id", rescale_pixels("pixels").alias("features"), "label")


def fit_pixel_scaler(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and scale of each pixel position over all labeled images."""
    stats = scaler_statistics(
        repartition_small_input(read_labeled_images(spark, input_dir), "image_id"),
        "pixels",
    )
    return stats.toDF("pixel_no", "image_count", "pixel_mean", "pixel_scale")


def standardize_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize every valid image and reshape it to the CNN's 28 x 28 x 1 input shape."""
    scaler = pixel_scaler(read_labeled_images(spark, input_dir))
    return (
        repartition_small_input(read_valid_images(spark, input_dir), "image_id")
        .withColumn("scaled", scaled_array("pixels", scaler))
        .select(
            "image_id", "label", reshape_images("scaled", HEIGHT, WIDTH).alias("grid")
        )
    )


def max_pool_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply 2 x 2 max pooling to every valid image, halving its height and width."""
    return repartition_small_input(
        read_valid_images(spark, input_dir), "image_id"
    ).select("image_id", "label", max_pool("pixels", HEIGHT, WIDTH).alias("pooled"))
