"""Column expressions for images stored as flat arrays in row-major, channels-last order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted

MAX_PIXEL = 255


def rescale_pixels(pixels: str) -> Column:
    """Rescale pixel values from 0..255 to 0..1."""
    return F.expr(f"transform({quoted(pixels)}, _pixel -> _pixel / {MAX_PIXEL}D)")


def _bind_image(pixels: str, expression: str) -> Column:
    """Evaluate ``expression`` with the ``pixels`` column bound to ``_image``.

    Spark may inline a computed column at every reference. Inside a lambda, that would recompute
    the entire image for each element.
    """
    null_safe_expr = f"if(_image IS NULL, NULL, {expression})"
    return F.expr(f"transform(array({quoted(pixels)}), _image -> {null_safe_expr})[0]")


def reshape_images(pixels: str, height: int, width: int, channels: int = 1) -> Column:
    """Reshape a flat image into a nested height x width x channels array of 32-bit floats."""
    pixel = ", ".join(
        f"float(_image[_row + _column + {channel}])" for channel in range(channels)
    )
    column_offsets = f"sequence(0, {(width - 1) * channels}, {channels})"
    row_offsets = f"sequence(0, {(height - 1) * width * channels}, {width * channels})"
    row = f"transform({column_offsets}, _column -> array({pixel}))"
    return _bind_image(pixels, f"transform({row_offsets}, _row -> {row})")


def flatten_maps(feature_maps: str) -> Column:
    """Flatten a height x width x channels array, reversing ``reshape_images``."""
    return F.expr(f"flatten(flatten({quoted(feature_maps)}))")


def max_pool(pixels: str, height: int, width: int, channels: int = 1) -> Column:
    """Apply 2 x 2 max pooling with stride 2 per channel, dropping an odd trailing row or column."""
    row_stride = width * channels
    window_starts = ", ".join(
        str(row * row_stride + column * channels + channel)
        for row in range(0, height - 1, 2)
        for column in range(0, width - 1, 2)
        for channel in range(channels)
    )
    offsets = (0, channels, row_stride, row_stride + channels)
    window = ", ".join(f"_image[_cell + {offset}]" for offset in offsets)
    return _bind_image(
        pixels, f"transform(array({window_starts}), _cell -> greatest({window}))"
    )
