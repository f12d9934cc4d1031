"""Standard scalers: subtract the training mean and divide by the population standard deviation.

Missing values are ignored during fitting and remain missing. Constant features get a scale of 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.sql import double_array, double_literal, quoted
from emberfit.operators.joins import join_summary


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale. Both are NaN for a feature with no training values.

    ``rows`` is the maximum count of non-missing training values across features, or 0 if unknown.
    """

    mean: np.ndarray
    scale: np.ndarray
    rows: int = 0

    @classmethod
    def dividing_by(cls, divisor: float, width: int) -> Scaler:
        """Create a fixed scaler that divides every feature by ``divisor`` and needs no fitting."""
        return cls(np.zeros(width), np.full(width, float(divisor)))


def scaler_statistics(
    df: DataFrame, features: str | Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, position, value_count, mean, scale)`` for a batch or streaming DataFrame.

    ``features`` is the name of an array column or a list of numeric columns. Each task partially
    aggregates values by position, so the shuffle size does not grow with the row count.
    """
    vector = quoted(features) if isinstance(features, str) else double_array(features)
    keys = [*map(quoted, by), "position"]
    return (
        df.selectExpr(*map(quoted, by), f"posexplode({vector}) AS (position, value)")
        .selectExpr(*keys, "nanvl(double(value), NULL) AS value")
        .groupBy(*keys)
        .agg(
            F.expr("count(value) AS value_count"),
            # Compare min and max to detect constant features despite rounding error in the sum.
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr("if(min(value) = max(value), 1D, stddev_pop(value)) AS scale"),
        )
    )


def fit_scaler(
    df: DataFrame, features: str | Sequence[str], width: int | None = None
) -> Scaler:
    """Fit a scaler on all rows of ``df``. ``width`` is required for an array column."""
    if isinstance(features, str) and width is None:
        raise ValueError("give the width of an array column")
    width = width or len(features)
    stats = scaler_statistics(df, features).where(f"position < {width}").toArrow()
    mean, scale = np.full((2, width), np.nan)
    mean[stats["position"].to_numpy()] = stats["mean"].to_numpy()
    scale[stats["position"].to_numpy()] = stats["scale"].to_numpy()
    return Scaler(mean, scale, max(stats["value_count"].to_pylist(), default=0))


def apply_scaler(
    df: DataFrame, scaler: Scaler, feature_cols: Sequence[str]
) -> DataFrame:
    """Replace numeric columns with their standardized values."""
    return _standardize(
        df,
        feature_cols,
        map(double_literal, scaler.mean),
        map(double_literal, scaler.scale),
    )


def scaled_array(column: str, scaler: Scaler) -> Column:
    """Standardize an array column element-wise."""
    mean = f"array({', '.join(map(double_literal, scaler.mean))})"
    scale = f"array({', '.join(map(double_literal, scaler.scale))})"
    return F.expr(
        f"transform({quoted(column)}, (_v, _i) -> (_v - {mean}[_i]) / {scale}[_i])"
    )


def scale_by_group(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Fit one scaler per ``key`` on ``train_df`` and apply it to the matching rows of ``df``.

    Rows whose key is null or absent from the training data are kept, with null features.
    """
    sorted_stats = "array_sort(collect_list(struct(position, mean, scale)))"
    scalers_df = (
        scaler_statistics(train_df, feature_cols, [key])
        .groupBy(quoted(key))
        .agg(
            F.expr(f"{sorted_stats}.mean AS _mean"),
            F.expr(f"{sorted_stats}.scale AS _scale"),
        )
    )
    positions = range(len(feature_cols))
    return _standardize(
        join_summary(df, scalers_df, [key], row_id),
        feature_cols,
        (f"get(_mean, {position})" for position in positions),
        (f"get(_scale, {position})" for position in positions),
    ).drop("_mean", "_scale")


def _standardize(
    df: DataFrame, feature_cols: Sequence[str], means, scales
) -> DataFrame:
    scaled_exprs = {
        name: f"try_divide(double({quoted(name)}) - {mean}, {scale}) AS {quoted(name)}"
        for name, mean, scale in zip(feature_cols, means, scales, strict=True)
    }
    return df.selectExpr(*(scaled_exprs.get(name, quoted(name)) for name in df.columns))
