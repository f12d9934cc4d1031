"""Geometric features for point pairs and group centroids. Null inputs produce null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted


def _difference(left: str, right: str) -> str:
    return f"double({quoted(left)}) - double({quoted(right)})"


def centroid_sq_norm(*centroid: str) -> Column:
    """Return the squared Euclidean norm of a centroid, given one column per axis."""
    return F.expr(" + ".join(f"{quoted(axis)} * {quoted(axis)}" for axis in centroid))


def pair_displacement(start: str, end: str) -> Column:
    """Return the displacement from ``start`` to ``end`` along one axis, in double precision."""
    return F.expr(_difference(end, start))


def mean_deviation(value: str, mean: str) -> Column:
    """Return the signed deviation of a coordinate from its group mean."""
    return F.expr(_difference(value, mean))


def group_variance(std: str) -> Column:
    """Compute the variance from a standard deviation column."""
    return F.expr(f"{quoted(std)} * {quoted(std)}")


def centered_vector(value: str, mean: str, sq_norm: str) -> Column:
    """Divide the offset from the centroid by the centroid's squared norm; null if the norm is 0."""
    return F.expr(f"try_divide({_difference(value, mean)}, {quoted(sq_norm)})")
