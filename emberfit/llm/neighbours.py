"""Approximate nearest neighbour search by cosine similarity, with calibrated recall.

Each row is assigned to a leaf of a k-means tree. Brute-force search on a sample of queries provides
ground truth, and the number of leaves visited per query is increased until the target recall is
met. Each query is then routed to the shards containing its leaves and scored exactly there.

A shard is a range of adjacent leaves. Shards with many rows are split, and shards with many queries
are replicated into lanes that divide the queries, which bounds both rows and queries per task.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberfit.llm.batches import group_offsets, to_list_array, slice_batches
from emberfit.llm.corpus import join_lookup
from emberfit.llm.tiered_tree import SearchSettings, TieredTree
from emberfit.llm.vectors import (
    as_matrix,
    select_keyed_vectors,
    paired_cosines,
    normalize_rows,
)
from emberfit.operators.columns import union_all
from emberfit.sources.workspace import materialize

LOG = logging.getLogger(__name__)

HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf bigint"

# Lane load is estimated by routing a sample of queries, sized so that a full lane gets this many.
PROBE_QUERIES_PER_LANE = 256

# For multi-tier trees, calibration starts with this visit limit and quadruples it on each retry.
INITIAL_LEAF_VISITS = 64

QUERIES_PER_BATCH = 128
PAIRS_PER_BATCH = 8192


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    smaller id. Candidates are the rows with the query's dimension, excluding the row with its id.
    If there are at most ``k`` candidates, all are returned. Each dimension gets its own tree,
    except that dimensions whose rows would fit in a single leaf are searched together.

    Vectors that are null, zero, or contain a null or non-finite component are skipped. Rows with a
    null id are dropped, and duplicate ids keep the first row ordered by vector. Other columns are
    ignored, and empty input returns an empty result.
    """
    rows, query_rows = (
        select_keyed_vectors(df, vec_id, vector).withColumn(
            "length", F.array_size("vector")
        )
        for df in (embeddings, queries)
    )
    dimensions = (
        rows.groupBy("length")
        .count()
        .join(query_rows.select("length").distinct(), "length")
    )
    counts, hits = dict(dimensions.collect()), []
    rare_dims = [dim for dim, count in counts.items() if count <= settings.leaf_rows]
    for dim in sorted(counts.keys() - rare_dims):
        dim_rows, dim_queries = (
            df.where(f"length = {dim}").drop("length") for df in (rows, query_rows)
        )
        fit_rows = max(min(settings.fit_rows, settings.fit_values // dim), 1)
        index = TreeIndex(dim_rows, counts[dim], replace(settings, fit_rows=fit_rows))
        hits.append(index.search(dim_queries, k, index.calibrate(dim_queries, k)))
    if rare_dims or not hits:
        combined = rows.selectExpr("*", "0L AS leaf").unionByName(
            query_rows, allowMissingColumns=True
        )
        combined = combined.where(F.col("length").isin(rare_dims)).withColumnRenamed(
            "length", "shard"
        )
        loads = combined.selectExpr(
            "shard", "nvl2(leaf, 1, 0) AS rows", "nvl2(leaf, 0, 1) AS queries"
        )
        hits.append(_search_salted_shards(combined, loads, k, settings))
    return union_all(hits)


class TreeIndex:
    """A ``TieredTree`` index over ``id`` and ``vector`` rows that all have the same dimension."""

    def __init__(self, rows: DataFrame, count: int, settings: SearchSettings):
        self._settings, self._contenders = settings, {}
        sample = normalize_rows(
            as_matrix(self._sample(rows, settings.fit_rows)["vector"])
        )
        self.tree = TieredTree(rows, count, sample, settings)

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate rows that a top-``k`` search must score.

        Ties are broken by smaller id, so only the first ``k + 1`` identical vectors can appear in a
        result, allowing for one being the query itself. Dropping the rest from large leaves does
        not change the result and avoids quadratic cost on groups of duplicates.
        """
        if k not in self._contenders:
            rows = self.tree.rows
            large_leaves = (
                rows.groupBy("leaf")
                .count()
                .where(F.col("count") > self._settings.shard_rows)
            )
            if not large_leaves.isEmpty():
                joined = join_lookup(
                    rows,
                    materialize(large_leaves, "large-leaves"),
                    "leaf",
                    "left",
                    hot=True,
                )
                copy_no = F.row_number().over(
                    Window.partitionBy("leaf", "vector").orderBy("id")
                )
                numbered = joined.where("count IS NOT NULL").withColumn(
                    "copy_no", copy_no
                )
                # Spark pushes the row number limit down to each task, before the shuffle.
                first_copies = numbered.where(F.col("copy_no") <= k + 1).select(
                    *rows.columns
                )
                small_leaf_rows = joined.where("count IS NULL").select(*rows.columns)
                rows = small_leaf_rows.union(materialize(first_copies, "first-copies"))
            self._contenders[k] = rows
        return self._contenders[k]

    def calibrate(self, queries: DataFrame, k: int) -> int:
        """Find the fewest leaf visits whose recall, minus two standard errors, meets the target."""
        probes = self._sample(queries, self._settings.calibration_queries)
        if not len(probes):
            return 1

        def search_brute_force(batches):
            for batch in slice_batches(batches):
                yield from _score_top_k(probes, batch, k)

        ground_truth = _select_top_k(
            self.contenders(k).mapInArrow(search_brute_force, HITS_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return 1
        true_leaves = ground_truth.group_by("query_id").aggregate([("leaf", "list")])
        labelled = pa.table(probes).take(
            pc.index_in(true_leaves["query_id"], probes["id"])
        )
        labelled = labelled.append_column("wanted", true_leaves["leaf_list"])
        eval_queries = queries.sparkSession.createDataFrame(labelled)
        visits, max_visits = 1, (
            INITIAL_LEAF_VISITS if self.tree.tiers else self.tree.top.leaves
        )
        while True:
            visits_needed = self._turns_of_wanted(eval_queries, max_visits)
            is_complete = all(needed.max() <= max_visits for needed in visits_needed)
            while visits <= max_visits or is_complete:
                recalls = np.array(
                    [(needed <= visits).mean() for needed in visits_needed]
                )
                recall_lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(
                    len(recalls)
                )
                if recall_lower_bound >= min(self._settings.recall, 1):
                    LOG.info(
                        "recall %.3f with %d leaves",
                        recalls.mean(),
                        min(visits, max_visits),
                    )
                    return min(visits, max_visits)
                visits = math.ceil(visits * 1.1)
            max_visits *= 4

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top ``k`` rows from each query's first ``visits`` leaves.

        Additional leaves are visited if these contain too few rows.
        """
        leaves_per_shard = max(self._settings.shard_rows // self._settings.leaf_rows, 1)

        def route_batches(batches):
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_BATCH):
                    yield _route_queries_to_shards(
                        batch.slice(start, QUERIES_PER_BATCH), leaves_per_shard
                    )

        def route_queries(df: DataFrame) -> DataFrame:
            query_leaves = self.tree.with_visits(df, visits, k + 1)
            query_leaves = query_leaves.selectExpr(
                "id", "vector", "visits.leaf AS leaves"
            )
            return query_leaves.mapInArrow(
                route_batches, f"{query_leaves.schema.toDDL()}, shard bigint"
            )

        candidates = self.contenders(k).selectExpr(
            "*", f"leaf DIV {leaves_per_shard} AS shard"
        )
        probe_every = max(self._settings.lane_queries // PROBE_QUERIES_PER_LANE, 1)
        probes = route_queries(
            queries.where(F.pmod(F.xxhash64("id"), F.lit(probe_every)) == 0)
        )
        loads = candidates.selectExpr("shard", "1 AS rows", "0 AS queries")
        loads = loads.union(probes.selectExpr("shard", "0", str(probe_every)))
        combined = candidates.unionByName(
            route_queries(queries), allowMissingColumns=True
        )
        return _search_salted_shards(combined, loads, k, self._settings)

    def _turns_of_wanted(
        self, eval_queries: DataFrame, visits: int
    ) -> list[np.ndarray]:
        """Return each query's visit count to reach each ``wanted`` leaf, or NaN if not reached."""
        visits_expr = "transform(wanted, leaf -> get(filter(visits, visit -> visit.leaf = leaf), 0).turn)"
        results = (
            self.tree.with_visits(eval_queries, visits, 0)
            .selectExpr(visits_expr)
            .collect()
        )
        return [np.array(visits_needed, float) for (visits_needed,) in results]

    def _sample(self, rows: DataFrame, count: int) -> pa.RecordBatch:
        shuffled_ids = rows.orderBy(
            F.xxhash64(F.lit(self._settings.seed), "id"), "id"
        ).select("id")
        ids = F.broadcast(materialize(shuffled_ids.limit(count), "sampled-ids"))
        sample = rows.join(ids, "id", "left_semi").toArrow().sort_by("id")
        return pa.record_batch(
            [column.combine_chunks() for column in sample], sample.schema
        )


def _route_queries_to_shards(
    queries: pa.RecordBatch, leaves_per_shard: int
) -> pa.RecordBatch:
    """Explode each query into one row per visited shard, with its ``leaves`` in that shard."""
    query_indices = np.asarray(pc.list_parent_indices(queries["leaves"]))
    leaves = np.asarray(queries["leaves"].flatten())
    leaves = leaves[np.lexsort((leaves, query_indices))]
    shards = leaves // leaves_per_shard
    starts = np.flatnonzero(
        np.diff(query_indices, prepend=-1) | np.diff(shards, prepend=-1)
    )
    exploded = queries.drop_columns("leaves").take(query_indices[starts])
    leaf_lists = to_list_array(leaves, np.append(starts, len(leaves)))
    return exploded.append_column("leaves", leaf_lists).append_column(
        "shard", shards[starts]
    )


def _search_salted_shards(
    combined: DataFrame, loads: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Rank each shard's candidate rows for its queries, which are the rows with a null ``leaf``.

    Hot shards are salted into a grid of lanes: a candidate goes to one split of every replica, and
    a query to all splits of one replica. The estimated ``loads`` therefore affect only how the work
    is distributed, not the result.
    """
    grids = loads.groupBy("shard").agg(
        F.expr(f"greatest(sum(rows) DIV {settings.shard_rows}, 1) AS splits"),
        F.expr(f"greatest(ceil(sum(queries) / {settings.lane_queries}), 1) AS copies"),
    )
    hot_shards = materialize(grids.where("splits * copies > 1"), "busy-shards")
    joined = join_lookup(combined, hot_shards, "shard", "left", hot=True).fillna(
        {"splits": 1, "copies": 1}
    )
    lanes = """if(leaf IS NULL,
        sequence(pmod(hash(id), copies), splits * copies - 1, copies),
        sequence(pmod(hash(id), splits) * copies, (pmod(hash(id), splits) + 1) * copies - 1))"""
    salted = joined.selectExpr(
        *combined.columns, "leaf IS NULL AS asks", f"explode({lanes}) AS lane"
    )
    ordered = salted.repartition("shard", "lane").sortWithinPartitions(
        "shard", "lane", "asks"
    )
    hits = ordered.mapInArrow(lambda batches: _search_shards(batches, k), HITS_SCHEMA)
    return _select_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def _search_shards(batches, k: int):
    """Buffer each lane's candidate rows, which sort first, and stream its queries against them."""
    buffered, current_lane = [], None
    for batch in slice_batches(batches):
        for start, end in pairwise(group_offsets(batch, ["shard", "lane", "asks"])):
            group = batch.slice(start, end - start)
            if (
                lane := (group["shard"][0].as_py(), group["lane"][0].as_py())
            ) != current_lane:
                buffered, current_lane = [], lane
            if not group["asks"][0].as_py():
                buffered.append(group)
            elif buffered:
                yield from _score_top_k(group, pa.concat_batches(buffered), k)


def _score_top_k(queries: pa.RecordBatch, rows: pa.RecordBatch, k: int):
    """Yield each query's top ``k`` rows, restricted to its ``leaves`` if that column is present."""
    row_ids = np.asarray(rows["id"])
    row_leaves = np.asarray(rows["leaf"])
    row_matrix = as_matrix(rows["vector"])
    unit_vectors = normalize_rows(row_matrix)
    for start in range(0, len(queries), QUERIES_PER_BATCH):
        batch = queries.slice(start, QUERIES_PER_BATCH)
        query_ids = np.asarray(batch["id"])
        query_matrix = as_matrix(batch["vector"])
        is_candidate = query_ids[:, None] != row_ids
        if "leaves" in batch.schema.names:
            is_candidate &= [
                np.isin(row_leaves, np.asarray(leaves.values))
                for leaves in batch["leaves"]
            ]
        approx_scores = np.where(
            is_candidate, normalize_rows(query_matrix) @ unit_vectors.T, -np.inf
        )
        kth_best = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
            :, -min(k, len(rows)), None
        ]
        # Rounding in the matrix product may reorder ties, so rescore all rows in or near the top k.
        query_idx, row_idx = np.nonzero(
            is_candidate & (approx_scores >= kth_best - 1e-12)
        )
        scores = np.empty(len(query_idx))
        for pair_start in range(0, len(query_idx), PAIRS_PER_BATCH):
            pairs = slice(pair_start, pair_start + PAIRS_PER_BATCH)
            scores[pairs] = paired_cosines(
                query_matrix[query_idx[pairs]], row_matrix[row_idx[pairs]]
            )
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            row_ids[row_idx[top_k]],
            scores[top_k],
            row_leaves[row_idx[top_k]],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)
