"""Connected components of an edge list, each labeled with its smallest node id.

Each task contracts its edges locally, then the large-star and small-star steps of Kiveris et al.
(2014) merge components across partitions. No step needs a node's full adjacency list in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.llm.corpus import join_lookup
from emberfit.sources.workspace import materialize

LABELS_SCHEMA = "id bigint, component bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(id, component)`` for every node except the smallest in each component.

    ``links`` is an edge list with two id columns. It is read twice, so it should be materialized.
    """
    edges_df = links.toDF("id", "component")
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))

    def contract_partition(batches):
        return _contract_edges(batches, links_per_task)

    while True:
        edges_df = materialize(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_partition, LABELS_SCHEMA
            ),
            "components",
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df)).repartitionByRange(
            num_partitions, "component", "id"
        )


def with_component(df: DataFrame, labels: DataFrame, hot: bool = False) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``id`` if it has no label."""
    labeled_df = join_lookup(df, labels, "id", "left", hot)
    return labeled_df.withColumn("component", F.coalesce("component", "id"))


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest linking each non-root node to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def _contract_edges(
    batches: Iterable[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer):
        endpoints = map(np.asarray, pa.concat_batches(buffer).columns)
        return pa.record_batch(list(build_star_forest(*endpoints)), ["id", "component"])

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges > flush_threshold:
            yield contract_buffer(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract_buffer(buffer)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller id appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, true, component, false) AS (node, points)"
    )
    violates_star = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _compute_parents(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("id").agg(F.min("component").alias("parent")), "parents"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    parents_df = _compute_parents(edges_df).withColumnRenamed("id", "component")
    joined_df = join_lookup(edges_df, parents_df, "component", "left", hot=True)
    return materialize(
        joined_df.selectExpr("id", "coalesce(parent, component) AS component"), "stars"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    joined_df = join_lookup(edges_df, _compute_parents(edges_df), "id", hot=True)
    reparented_df = joined_df.selectExpr(
        "if(component = parent, id, component) AS id", "parent AS component"
    )
    return reparented_df.distinct()
