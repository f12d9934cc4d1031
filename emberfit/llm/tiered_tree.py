"""A scalable k-means tree whose top tier is broadcast and whose lower tiers are tables.

The top tree is fitted on a bounded sample, so a large table produces oversized leaves. Each one
gets a subtree fitted on an executor, recursively, until all leaves are small or cannot be split.
A query runs a best-bin-first search on the top tree, then on the subtrees of the visited leaves,
keeping only the nearest leaves after each tier (beam search).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberfit.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    with_computed_columns,
)
from emberfit.llm.corpus import join_lookup
from emberfit.llm.kmeans_tree import KMeansTree
from emberfit.llm.vectors import as_matrix, normalize_rows
from emberfit.sources.workspace import materialize

# Minimum number of sampled rows per centroid, so the sample size bounds the tree size.
SAMPLED_ROWS_PER_LEAF = 8

# A leaf gets a subtree if its distinct vector count exceeds this multiple of ``leaf_rows``.
OVERSIZE_FACTOR = 4

# A subtree's leaf ids start at a hash of the parent leaf, with the low bits reserved for them.
FIRST_LEAF = "shiftleft(shiftrightunsigned(xxhash64(leaf), 15), 14) AS first_leaf"

# ``turn`` is the minimum number of visits a query needs to reach the leaf.
VISIT_FIELDS = "leaf bigint, distance double, turn bigint"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    A leaf holds about ``leaf_rows`` rows, and the search is widened to meet the target ``recall``.
    The top tree is fitted on at most ``fit_rows`` rows and ``fit_values`` vector components, and
    the search is calibrated on ``calibration_queries`` queries. A smaller sample leads to more
    tiers, not larger leaves. A task holds at most about twice ``shard_rows`` rows in memory and
    streams at most about ``lane_queries`` queries against them.
    """

    recall: float = 0.95
    branching: int = 64
    leaf_rows: int = 32
    fit_rows: int = 100_000
    fit_values: int = 8_000_000
    calibration_queries: int = 500
    shard_rows: int = 4096
    lane_queries: int = 65_536
    seed: int = 0


class TieredTree:
    """Index over ``count`` ``(id, vector)`` rows, stored in ``rows`` with their ``leaf``."""

    def __init__(
        self, rows: DataFrame, count: int, sample: np.ndarray, settings: SearchSettings
    ):
        self._settings, self.tiers = settings, []
        top = self.top = _fit_tree(sample, count, settings)

        def assign_top_leaves(vectors):
            return (top.assign(normalize_rows(as_matrix(vectors))),)

        rows = materialize(
            with_computed_columns(
                rows, "vector", lambda: assign_top_leaves, "leaf bigint"
            ),
            "index",
        )
        leaf_stats = _leaf_sizes(rows).toArrow()
        self._top_sizes = np.zeros(top.leaves, np.int64)
        self._top_sizes[leaf_stats["leaf"].to_numpy()] = leaf_stats["size"].to_numpy()
        self.rows = rows.limit(0)
        max_vectors = OVERSIZE_FACTOR * settings.leaf_rows
        has_oversized_leaf = leaf_stats["vectors"].to_numpy().max() > max_vectors
        while (
            has_oversized_leaf
            and not (tier_df := self._trees_below(rows, max_vectors)).isEmpty()
        ):
            self.tiers.append(tier_df)
            self.rows = self.rows.union(_exclude_tier_rows(rows, tier_df))
            rows = materialize(
                self._past(tier_df, rows, _assign_leaves, rows.schema), "index"
            )
        self.rows = self.rows.union(rows)

    def with_visits(
        self, queries_df: DataFrame, num_visits: int, min_rows: int
    ) -> DataFrame:
        """Add each query's first ``num_visits`` leaf visits, or more to cover ``min_rows`` rows."""
        top = self.top
        leaf_sizes = self._top_sizes
        beam_width = max(num_visits, min_rows)

        def select_top_leaves(query: np.ndarray) -> list[int]:
            leaf_order = top.best_bins_first(query)
            visited = list(islice(leaf_order, num_visits))
            while leaf_sizes[visited].sum() < min_rows and len(visited) < top.leaves:
                visited.append(next(leaf_order))
            return visited

        def search_top_tree(vectors):
            unit_vectors = normalize_rows(as_matrix(vectors))
            return (
                _plan_leaf_visits(
                    top, unit_vectors, list(map(select_top_leaves, unit_vectors)), 0
                ),
            )

        def search_subtree(
            queries: pa.Table, tree: KMeansTree, first_leaf: int
        ) -> pa.Table:
            unit_vectors = normalize_rows(as_matrix(queries["vector"].combine_chunks()))
            leaves = [
                list(islice(tree.best_bins_first(query), beam_width))
                for query in unit_vectors
            ]
            visits = _plan_leaf_visits(tree, unit_vectors, leaves, first_leaf)
            return queries.select(["id", "above"]).append_column("visits", [visits])

        visits_field = f"visits array<struct<{VISIT_FIELDS}>>"
        routed_df = with_computed_columns(
            queries_df, "vector", lambda: search_top_tree, visits_field
        )
        if not self.tiers:
            return routed_df
        # Rank the leaf holding a query's exact duplicates first, regardless of centroid distance.
        rank_window = Window.partitionBy("id").orderBy(
            F.col("turn") > 1, "distance", "leaf"
        )
        visits_df = routed_df.selectExpr("id", "inline(visits)")
        for tier_df in self.tiers:
            visits_df = materialize(visits_df, "reached-leaves")
            probes_df = visits_df.selectExpr("id", "leaf", "turn AS above").join(
                queries_df, "id"
            )
            children_df = self._past(
                tier_df,
                probes_df,
                search_subtree,
                f"id bigint, above bigint, {visits_field}",
            )
            children_df = children_df.selectExpr("id", "above", "inline(visits)")
            children_df = children_df.selectExpr(
                "id", "leaf", "distance", "greatest(above, turn) AS turn"
            )
            candidates_df = _exclude_tier_rows(visits_df, tier_df).union(children_df)
            ranked_df = candidates_df.withColumn(
                "rank", F.row_number().over(rank_window)
            ).where(f"rank <= {beam_width}")
            visits_df = ranked_df.withColumn("turn", F.greatest("turn", "rank")).drop(
                "rank"
            )
        visits_agg = F.collect_list(F.struct("leaf", "distance", "turn")).alias(
            "visits"
        )
        return queries_df.join(visits_df.groupBy("id").agg(visits_agg), "id")

    def _trees_below(self, rows: DataFrame, max_vectors: int) -> DataFrame:
        """Fit a subtree to a bounded sample of each oversized leaf, skipping unsplittable ones."""
        settings = self._settings

        def fit_subtree(sample: pa.Table) -> pa.Table:
            unit_vectors = normalize_rows(
                as_matrix(sample.sort_by("id")["vector"].combine_chunks())
            )
            tree = _fit_tree(unit_vectors, sample["size"][0].as_py(), settings)
            fitted = pa.table(
                {"leaf": sample["leaf"][:1], "tree": [pickle.dumps(astuple(tree))]}
            )
            return fitted.filter([tree.leaves > 1])

        oversized_df = materialize(
            _leaf_sizes(rows).where(f"vectors > {max_vectors}"), "oversized-leaves"
        )
        sample_hash = F.pmod(F.xxhash64(F.lit(settings.seed), "leaf", "id"), "size")
        sample_df = join_lookup(rows, oversized_df, "leaf", hot=True).where(
            sample_hash < settings.shard_rows
        )
        trees_df = sample_df.groupBy("leaf").applyInArrow(
            fit_subtree, "leaf bigint, tree binary"
        )
        return materialize(trees_df.selectExpr("*", FIRST_LEAF), "lower-trees")

    def _past(
        self, tier_df: DataFrame, rows: DataFrame, func: Callable, schema
    ) -> DataFrame:
        """Apply ``func`` to each tier leaf's rows and subtree, salting to bound group sizes."""

        def process_cogroup(group: pa.Table, subtree_table: pa.Table) -> pa.Table:
            tree = KMeansTree(*pickle.loads(subtree_table["tree"][0].as_py()))
            return func(group, tree, subtree_table["first_leaf"][0].as_py())

        salt_counts = F.ceil(F.count("*") / self._settings.shard_rows).alias("lanes")
        salt_counts = materialize(
            rows.groupBy("leaf").agg(salt_counts).join(tier_df, "leaf", "semi"), "lanes"
        )
        salted_df = join_lookup(rows, salt_counts, "leaf", hot=True).selectExpr(
            "*", "pmod(hash(id), lanes) lane"
        )
        replicated_df = tier_df.join(salt_counts, "leaf").selectExpr(
            "leaf AS parent",
            "explode(sequence(0, lanes - 1)) AS lane",
            "tree",
            "first_leaf",
        )
        cogrouped = salted_df.groupBy("leaf", "lane").cogroup(
            replicated_df.groupBy("parent", "lane")
        )
        return cogrouped.applyInArrow(process_cogroup, schema)


def _fit_tree(sample: np.ndarray, count: int, settings: SearchSettings) -> KMeansTree:
    leaf_rows = max(settings.leaf_rows * len(sample) / count, SAMPLED_ROWS_PER_LEAF)
    return KMeansTree.fit(sample, leaf_rows, settings.branching, settings.seed)


def _leaf_sizes(rows: DataFrame) -> DataFrame:
    distinct_count = F.approx_count_distinct(F.xxhash64("vector"), 0.1).alias("vectors")
    return rows.groupBy("leaf").agg(F.count("*").alias("size"), distinct_count)


def _exclude_tier_rows(rows: DataFrame, tier_df: DataFrame) -> DataFrame:
    return join_lookup(rows, tier_df.select("leaf"), "leaf", "left_anti", hot=True)


def _assign_leaves(rows: pa.Table, tree: KMeansTree, first_leaf: int) -> pa.Table:
    leaves = first_leaf + tree.assign(
        normalize_rows(as_matrix(rows["vector"].combine_chunks()))
    )
    return rows.select(["id", "vector"]).append_column("leaf", [leaves])


def _plan_leaf_visits(
    tree: KMeansTree, unit_vectors: np.ndarray, leaves: list[list], first_leaf: int
) -> pa.Array:
    counts = np.array(list(map(len, leaves)))
    distances = [
        1 - tree.leaf_centres[leaf_ids] @ query
        for query, leaf_ids in zip(unit_vectors, leaves)
    ]
    columns = (
        first_leaf + np.hstack(leaves),
        np.hstack(distances),
        concat_ranges(0 * counts + 1, counts),
    )
    visits = pa.StructArray.from_arrays(columns, ["leaf", "distance", "turn"])
    return to_list_array(visits, lengths_to_offsets(counts))
