"""Lookup joins that add columns to a DataFrame without duplicating or dropping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from emberfit.functions.sql import evaluate_once, quote_columns, quoted
from emberfit.operators.columns import distinct_values, suffix_columns, union_all
from emberfit.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from emberfit.sources.workspace import checkpoint

ENDS = (0, 1)

MAX_BROADCAST_BYTES = 32 << 20

PACKED_POINTS = "_points"
MAX_PACKED_POINTS = 256

# Number of 64-bit words in the match bitmask for each block of consecutive rows in a file.
MASK_WORDS = 16


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row for each key.

    ``copies`` optionally names a column for each key's row count. Without ``order_by``, rows are
    ordered by their non-key columns. Partial aggregation reduces even a heavily skewed key to one
    row per task before the shuffle.
    """
    return _dedup_by_key(df, keys, "min_by", order_by, copies)


def dedup_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire last row for each key."""
    return _dedup_by_key(df, keys, "max_by", order_by, None)


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: str,
    order_by: Sequence[str],
    copies: str | None,
) -> DataFrame:
    # Aggregate each column separately, all from the same row, so unused columns can be pruned and
    # numeric ones can use a hash aggregate. A struct would force a sort around the shuffle.
    payload = [quoted(name) for name in df.columns if name not in keys]
    sort_key = quote_columns(order_by) or ", ".join(payload)
    deduped_df = df.groupBy(*map(quoted, keys)).agg(
        *(F.expr(f"{agg_fn}({name}, ({sort_key})) AS {name}") for name in payload),
        F.expr("count(*) AS _copies"),
    )
    return (
        deduped_df.withColumnRenamed("_copies", copies)
        if copies
        else deduped_df.drop("_copies")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    order_by: Sequence[str] = (),
    unique: bool = False,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, with at most one match per row.

    ``on`` lists the join keys, or maps keys in ``rows`` to keys in ``lookup_df``. The lookup table
    is deduplicated to the first row by ``order_by``, unless ``unique`` declares its keys unique.
    Null keys match only if ``nulls_match`` is set. Pass ``hot`` to skip hot key detection.
    """
    keys = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    if not unique:
        lookup_df = dedup_first(lookup_df, list(keys.values()), order_by).drop(
            *order_by
        )
    _require_disjoint_columns(set(lookup_df.columns) - set(keys.values()), rows.columns)
    key_renames = {right_key: left_key for left_key, right_key in keys.items()}
    lookup_df = lookup_df.toDF(
        *(key_renames.get(name, name) for name in lookup_df.columns)
    )
    hot = hot or find_hot_keys(rows, list(keys))
    return salted_join(rows, lookup_df, list(keys), hot, nulls_match=nulls_match)


def join_endpoints(
    pairs: DataFrame,
    points: DataFrame,
    group: str,
    index: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join both endpoints of each pair to ``points``, which has one row per group and index.

    The endpoints are identified by ``<index>_0`` and ``<index>_1``. Each non-key column of
    ``points`` is added twice, with the suffixes ``_0`` and ``_1``.
    """
    return enrich_pairs(pairs, [], [points], group, index, hot)


def enrich_pairs(
    pairs: DataFrame,
    group_dfs: Sequence[DataFrame],
    point_dfs: Sequence[DataFrame],
    group: str,
    index: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Enrich pairs from lookup tables that have one row per group, or per group and index.

    ``pairs`` is by far the largest table, so the lookup tables are joined to each other first. If
    the groups are small enough, their points are also packed into one row per group, so ``pairs``
    is joined only once. Otherwise each endpoint needs a separate join.
    """
    hot = hot or find_hot_keys(pairs, [group])

    def join_group_tables(dfs: Sequence[DataFrame]) -> DataFrame:
        if not dfs:
            return pairs
        return lookup_join(
            pairs, _full_outer_join_all(dfs, [group]), [group], unique=True, hot=hot
        )

    if not point_dfs:
        return join_group_tables(group_dfs)
    points = _full_outer_join_all(point_dfs, [group, index])
    payload = [name for name in points.columns if name not in (group, index)]
    if can_pack(point_dfs, index):
        packed_df = points.groupBy(quoted(group)).agg(pack_points(index, payload))
        return unpack_endpoints(
            join_group_tables([*group_dfs, packed_df]), index, payload
        )
    enriched_df = join_group_tables(group_dfs)
    for end in ENDS:
        keys = {group: group, f"{index}_{end}": index}
        endpoint_df = suffix_columns(points, payload, f"_{end}")
        enriched_df = lookup_join(enriched_df, endpoint_df, keys, unique=True, hot=hot)
    return enriched_df


def can_pack(point_dfs: Sequence[DataFrame], index: str) -> bool:
    """Return whether every point index is in the range supported by ``pack_points``.

    When all are in range, Parquet statistics answer the query without scanning any rows.
    """
    out_of_range_dfs = (
        df.where(f"NOT {_is_packable_index(index)}").select() for df in point_dfs
    )
    return union_all(out_of_range_dfs).isEmpty()


def pack_points(index: str, payload: Sequence[str]) -> Column:
    """Aggregate a group's points into a map of at most 256 entries for ``unpack_endpoints``."""
    entry = f"struct(bigint({quoted(index)}), struct({quote_columns(payload)}))"
    entries = f"collect_list(if({_is_packable_index(index)}, {entry}, NULL))"
    return F.expr(f"map_from_entries({entries}) AS {PACKED_POINTS}")


def unpack_endpoints(pairs: DataFrame, index: str, payload: Sequence[str]) -> DataFrame:
    """Replace the joined ``pack_points`` map with the payload columns of both endpoints."""
    pair_cols = [name for name in pairs.columns if name != PACKED_POINTS]
    new_cols = {
        f"{name}_{end}": f"_end_{end}.{quoted(name)}"
        for end in ENDS
        for name in payload
    }
    _require_disjoint_columns(new_cols, pair_cols)
    endpoints = {
        f"_end_{end}": f"{PACKED_POINTS}[{quoted(f'{index}_{end}')}]" for end in ENDS
    }
    return pairs.selectExpr("*", evaluate_once(**endpoints)).selectExpr(
        *map(quoted, pair_cols),
        *(f"{expr} AS {quoted(name)}" for name, expr in new_cols.items()),
    )


def has_packable_endpoints(index: str) -> str:
    """Build a SQL predicate that checks both indexes are in range for ``unpack_endpoints``."""
    return f"({' AND '.join(_is_packable_index(f'{index}_{end}') for end in ENDS)}) IS TRUE"


def _is_packable_index(index: str) -> str:
    return f"({quoted(index)} >= 0 AND {quoted(index)} < {MAX_PACKED_POINTS})"


def _full_outer_join_all(dfs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, keys, "full"), dfs)


def _require_disjoint_columns(
    new_cols: Iterable[str], existing_cols: Iterable[str]
) -> None:
    if collisions := set(map(str.lower, new_cols)) & set(map(str.lower, existing_cols)):
        raise ValueError(f"both sides have the columns {sorted(collisions)}")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``summary``, an aggregate grouped by ``keys``.

    Spark cannot predict an aggregate's size and starts shuffling ``rows`` before it is known. The
    summary is therefore checkpointed and measured first, to choose a broadcast join if it is small
    and a salted join otherwise.
    """
    summary = checkpoint(summary)
    if _fits_broadcast(summary):
        return salted_join(rows, F.broadcast(summary), keys, NO_HOT_KEYS, how)
    return salted_join(rows, summary, keys, find_hot_keys(rows, keys, row_id), how)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold.

    Nested columns are measured only if the fixed-width, string and binary data already fits.
    """

    def get_columns_of_type(*types: type) -> list[str]:
        return [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, types)
        ]

    def sum_bytes(*size_exprs: str) -> int:
        return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]

    length_exprs = (
        f"coalesce(octet_length({name}), 0L)"
        for name in get_columns_of_type(StringType, BinaryType)
    )
    size = sum_bytes(f"{8 * len(df.columns)}L", *length_exprs)
    if (
        nested_cols := get_columns_of_type(ArrayType, MapType, StructType)
    ) and 0 < size <= MAX_BROADCAST_BYTES:
        size += sum_bytes(f"octet_length(to_json(struct({', '.join(nested_cols)})))")
    return size <= MAX_BROADCAST_BYTES


def filter_matching_rows(
    rows: DataFrame, keys_df: DataFrame, name: str, row_id: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose value in column ``name`` occurs in ``keys_df`` (a left semi join)."""
    return join_summary(
        rows, distinct_values(keys_df, name), [name], row_id, "left_semi"
    )


def unmatched_rows(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], file: str, position: str
) -> DataFrame:
    """Anti-join wide, file-backed rows, each identified by its ``file`` and row ``position``.

    Only join keys and positions are shuffled. Matches are joined back as bitmasks with one bit per
    stored row, which are small enough to broadcast for up to about 200 million rows.
    """
    file, position = quoted(file), quoted(position)
    indexed_df = rows.selectExpr(
        "*", f"{file} AS _source", f"{position} DIV {64 * MASK_WORDS} AS _run"
    )
    word_index = f"int({position} DIV 64 % {MASK_WORDS})"
    bit = f"shiftleft(1L, int({position} % 64))"
    block_keys = ["_source", "_run"]
    word_cols = [f"_word_{i}" for i in range(MASK_WORDS)]
    mask_exprs = (
        f"bit_or(if({word_index} = {i}, {bit}, 0L)) AS {name}"
        for i, name in enumerate(word_cols)
    )
    # Repartition before aggregating: the join spreads each block across partitions, so partial
    # bitmasks built before the shuffle would be larger than the rows they encode.
    matched_df = indexed_df.join(other_df, list(keys), "left_semi").repartition(
        *block_keys
    )
    masked_df = join_summary(
        indexed_df,
        matched_df.groupBy(*block_keys).agg(*map(F.expr, mask_exprs)),
        block_keys,
    )
    unmatched_df = masked_df.where(
        f"coalesce(array({quote_columns(word_cols)})[{word_index}] & {bit}, 0) = 0"
    )
    return unmatched_df.drop(*block_keys, *word_cols)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Add per-group aggregates to every row. Rows with a null key get nulls.

    Aggregates and joins back because a window function would send an entire group to one task.
    """
    summary = df.groupBy(*map(quoted, keys)).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return join_summary(df, summary, keys, row_id)
