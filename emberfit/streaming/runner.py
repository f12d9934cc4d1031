"""Helpers for running a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberfit.sources.buckets import BucketSpec
from emberfit.sources.versioned import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def for_each_batch(
    stream_df: DataFrame,
    base_dir: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` on each micro-batch. The handler must be idempotent."""
    _catch_up(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handler), base_dir
    )


def append_rows(
    stream_df: DataFrame, base_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Append to the Parquet table ``name`` via Spark's exactly-once file sink and read it back."""
    path = f"{base_dir}/{name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    _catch_up(writer.partitionBy(*partition_by), base_dir)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    base_dir: str,
    name: str,
    keys: Sequence[str],
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``name`` and read it back.

    Spark's state store holds the running aggregate, and each batch writes only the groups it
    updated. There is no watermark, so late rows are never dropped.
    """
    path = f"{base_dir}/{name}"
    table = VersionedTable(
        aggregate_df.sparkSession, path, keys, aggregate_df.schema, bucket_spec
    )
    for_each_batch(
        aggregate_df,
        base_dir,
        lambda *args: upsert_changed_groups(table, *args),
        "update",
    )
    return table.read()


def upsert_changed_groups(
    table: VersionedTable, changed_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the groups that a batch changed, and return their stored copy."""
    if table.has_version(batch_id):
        # Already committed before a restart, but the state store only advances if the batch runs.
        changed_df.write.format("noop").mode("append").save()
    return table.upsert(changed_df, batch_id)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    Spark's default store holds all state on the heap, which suits only a bounded number of groups.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def _catch_up(writer: DataStreamWriter, base_dir: str) -> None:
    writer = writer.option("checkpointLocation", f"{base_dir}/stream_checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
