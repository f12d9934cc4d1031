"""Global running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.operators.joins import join_summary
from emberfit.sources.workspace import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums ordered by ``order_by``. ``totals`` maps output to input column names.

    Tied rows get the same totals, and nulls count as zero. Rows are range-partitioned and summed
    within each partition, so only one row per partition goes through a single task. The range
    boundaries come from sampling, so the partitioned data is materialized before it is read twice.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    def sum_over(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(quoted(column)).over(window), F.lit(0))

    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(quoted(totals[name])).alias(name) for name in totals)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = sums_df.withColumns(
        {name: sum_over(name, preceding_window) for name in totals}
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: F.col(quoted(name)) + sum_over(source, partition_window)
        for name, source in totals.items()
    }
    return (
        join_summary(partitioned_df, offsets_df, ["_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
