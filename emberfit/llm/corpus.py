"""Corpus table loading and row-level pre- and post-processing shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberfit.functions.sql import quoted
from emberfit.llm.batches import lengths_to_offsets
from emberfit.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from emberfit.sources.workspace import materialize

# Roughly a 20 MB broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 250_000

# monotonically_increasing_id() is partition id * IDS_PER_PARTITION + row index in the partition.
IDS_PER_PARTITION = 1 << 33


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table as is. Each operator selects and casts the columns it needs."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, row_id: str, *sort_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``sort_cols``.

    Nulls sort last. Ids are counted first to avoid shuffling full rows if there are no duplicates.
    """
    key = F.col(quoted(row_id))
    valid_df = df.where(key.isNotNull())
    if valid_df.groupBy(key.alias("id")).count().where("count > 1").isEmpty():
        return valid_df
    window = Window.partitionBy(key).orderBy(
        *(F.asc_nulls_last(quoted(name)) for name in sort_cols)
    )
    ranked_df = valid_df.select(
        F.struct("*").alias("row"), F.row_number().over(window).alias("rank")
    )
    return ranked_df.where("rank = 1").select("row.*")


def select_keyed_texts(df: DataFrame, row_id: str, **text_cols: str) -> DataFrame:
    """Return one row per integer ``id``, with each text column aliased to its keyword name."""
    selected_df = df.select(
        F.col(quoted(row_id)).cast("bigint").alias("id"),
        *(
            F.col(quoted(column)).cast("string").alias(name)
            for name, column in text_cols.items()
        ),
    )
    return deduplicate_by_id(selected_df, "id", *text_cols)


def with_rank(sorted_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize sorted rows and add a 0-based ``rank``, collecting only per-partition counts."""
    indexed_df = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id()), purpose
    )
    partition_id = F.expr(f"rank DIV {IDS_PER_PARTITION}")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [counts.get(i, 0) for i in range(max(counts, default=0))]
    )
    return indexed_df.withColumn(
        "rank", F.lit(offsets)[partition_id] + F.col("rank") % IDS_PER_PARTITION
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with narrow, fixed-width rows.

    Broadcasts ``lookup_df`` if it has at most ``MAX_BROADCAST_ROWS`` rows, and otherwise falls back
    to a shuffle join. Set ``hot`` to salt the shuffle join if ``rows`` may have skewed join keys.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return salted_join(rows, F.broadcast(lookup_df), [key], NO_HOT_KEYS, how)
    return salted_join(
        rows, lookup_df, [key], find_hot_keys(rows, [key]) if hot else NO_HOT_KEYS, how
    )
