"""Read and validate digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberfit.functions.images import MAX_PIXEL
from emberfit.functions.sql import quoted
from emberfit.sources.csv_files import CSV_OPTIONS, number_rows
from emberfit.sources.schemas import IMAGES
from emberfit.sources.tables import csv_path, has_parquet, read_table

HEIGHT = WIDTH = 28
PIXEL_COUNT = HEIGHT * WIDTH
NUM_CLASSES = 10

# array_contains returns null, not false, for an absent value if the array contains a null. This
# detects null pixels without a lambda, which would exclude the filter from whole-stage codegen.
_PIXELS_IN_RANGE = (
    f"array_min(pixels) >= 0 AND array_max(pixels) <= {MAX_PIXEL}"
    " AND NOT array_contains(pixels, -1S)"
)
IS_USABLE = f"(size(pixels) = {PIXEL_COUNT} AND {_PIXELS_IN_RANGE}) IS TRUE"
IS_LABELLED = f"label BETWEEN 0 AND {NUM_CLASSES - 1}"

# An image's first validation error, or 'ok' if it is valid for training.
IMAGE_STATUS = f"""
    CASE WHEN pixels IS NULL THEN 'no_pixels'
         WHEN size(pixels) != {PIXEL_COUNT} THEN 'wrong_size'
         WHEN ({_PIXELS_IN_RANGE}) IS NOT TRUE THEN 'bad_pixel'
         WHEN label IS NULL THEN 'unlabelled'
         WHEN NOT {IS_LABELLED} THEN 'bad_label'
         ELSE 'ok' END"""


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read all images as ``(image_id, pixels, label)``, including invalid ones.

    In a CSV file every column other than ``label`` and ``image_id`` is a pixel.
    """
    if has_parquet(spark, folder, IMAGES):
        return read_table(spark, folder, IMAGES)
    df = spark.read.csv(
        csv_path(spark, folder, IMAGES), enforceSchema=False, **CSV_OPTIONS
    )
    columns = [name.lower() for name in df.columns]
    pixels_sql = ", ".join(
        f"try_cast({quoted(name)} AS smallint)"
        for name in columns
        if name not in ("image_id", "label")
    )
    if "image_id" not in columns:
        df = number_rows(df, "image_id")
    return df.selectExpr(
        "bigint(image_id) AS image_id",
        f"array({pixels_sql}) AS pixels",
        f"bigint({'label' if 'label' in columns else 'NULL'}) AS label",
    )


def read_valid_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the images that have exactly 784 pixels, all non-null and within 0..255."""
    return read_images(spark, folder).where(IS_USABLE)


def read_labeled_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid images that are labeled with a digit."""
    return read_images(spark, folder).where(f"{IS_LABELLED} AND {IS_USABLE}")
