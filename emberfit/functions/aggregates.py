"""Aggregate functions that ignore missing values (null or NaN).

``weight`` names a column of frequency weights: each row represents that many identical rows. This
lets a job pre-aggregate duplicates and compute statistics on the much smaller table of counts.

Passing ``over`` computes the mean or standard deviation as a window function partitioned by those
keys. Use it only for groups known to be small. Passing ``order`` as well fixes the summation order,
making the result bitwise reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberfit.functions.sql import quote_columns, quoted


def _nan_to_null(column: str) -> str:
    return f"nanvl(double({quoted(column)}), NULL)"


def _valid_value_sql(column: str, weight: str | None) -> str:
    return (
        f"if({quoted(weight)} > 0, {_nan_to_null(column)}, NULL)"
        if weight
        else _nan_to_null(column)
    )


def _weighted_count(column: str, weight: str) -> str:
    return f"sum(if({_nan_to_null(column)} IS NULL, 0, {quoted(weight)}))"


def _over_clause(over: Sequence[str], order: Sequence[str]) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    order_clause = f" ORDER BY {quote_columns(order)} {frame}" if order else ""
    return f" OVER (PARTITION BY {quote_columns(over)}{order_clause})" if over else ""


def group_count(column: str, weight: str | None = None) -> Column:
    """Count the non-missing values."""
    return F.expr(
        _weighted_count(column, weight) if weight else f"count({_nan_to_null(column)})"
    )


def group_mean(
    column: str,
    weight: str | None = None,
    over: Sequence[str] = (),
    order: Sequence[str] = (),
) -> Column:
    """Return the mean, or null if the group has no valid values."""
    window = _over_clause(over, order)
    if weight is None:
        return F.expr(f"avg({_nan_to_null(column)}){window}")
    weighted_sum = f"sum({quoted(weight)} * {_nan_to_null(column)}){window}"
    return F.expr(
        f"try_divide({weighted_sum}, {_weighted_count(column, weight)}{window})"
    )


def group_min(column: str, weight: str | None = None) -> Column:
    """Return the minimum, or null if the group has no valid values."""
    return F.expr(f"min({_valid_value_sql(column, weight)})")


def group_max(column: str, weight: str | None = None) -> Column:
    """Return the maximum, or null if the group has no valid values."""
    return F.expr(f"max({_valid_value_sql(column, weight)})")


def group_std(column: str) -> Column:
    """Return the sample standard deviation, or null for fewer than two valid values."""
    return F.expr(f"stddev_samp({_nan_to_null(column)})")


def weighted_std(
    column: str,
    weight: str,
    mean: str,
    over: Sequence[str] = (),
    order: Sequence[str] = (),
) -> Column:
    """Return the weighted sample standard deviation, given a precomputed group ``mean`` column.

    Squaring deviations from the mean instead of raw values avoids catastrophic cancellation when
    the spread is small relative to the mean.
    """
    deviation = f"({_nan_to_null(column)} - {quoted(mean)})"
    window = _over_clause(over, order)
    sum_sq = f"sum({quoted(weight)} * {deviation} * {deviation}){window}"
    return F.expr(
        f"sqrt(try_divide({sum_sq}, {_weighted_count(column, weight)}{window} - 1))"
    )
