"""Helpers that increase parallelism when an input or job is too small to use every core."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emberfit.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# At or above this input size per core, Spark's file splitting already yields enough partitions.
SPLITTABLE_BYTES_PER_CORE = 4 << 20
MAX_CONCURRENT_JOBS = 8


def repartition_small_input(
    df: DataFrame, row_id: str, bytes_per_core: int = SPLITTABLE_BYTES_PER_CORE
) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Large inputs are returned unchanged because their scans already have enough tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = files.is_small_input(df, num_cores, num_cores * bytes_per_core)
    return df.repartition(num_cores, row_id) if is_small else df


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job(item)`` concurrently for independent items, under the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
