import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberfit.functions import aggregates
from emberfit.operators import joins, skew
from tests.helpers import collect_sorted_tuples, assert_same_rows, get_executed_plan

GROUPS = st.sampled_from(["a", "A", "b", None])
INDEXES = st.integers(-1, 2)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 skewed rows: a third share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(90_000).selectExpr("id", key_expr)


def test_dedup_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, "late", 1.0), ("a", 1, None, None), ("b", 3, "only", 2.0)]
    df = spark.createDataFrame(rows, "key string, no int, text string, x double")
    assert collect_sorted_tuples(
        joins.dedup_first(df, ["key"], ["no"], copies="n")
    ) == [
        ("a", 1, None, None, 2),
        ("b", 3, "only", 2.0, 1),
    ]
    assert collect_sorted_tuples(joins.dedup_last(df, ["key"], ["no"])) == [
        rows[0],
        rows[2],
    ]


def test_dedup_first_keeps_smallest_row_without_order_columns(spark):
    df = spark.createDataFrame(
        [("a", 2, 1), ("a", 1, 9), ("a", 1, 3)], "key string, x int, y int"
    )
    assert collect_sorted_tuples(joins.dedup_first(df, ["key"])) == [("a", 1, 3)]
    assert collect_sorted_tuples(joins.dedup_first(df.select("key"), ["key"])) == [
        ("a",)
    ]


def test_lookup_join_does_not_drop_or_duplicate_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "c"), (4, None)], "id int, mine string"
    )
    lookup_df = spark.createDataFrame(
        [("a", 2, "second"), ("a", 1, "first"), (None, 3, "null")],
        "theirs string, no int, v string",
    )
    assert collect_sorted_tuples(
        joins.lookup_join(df, lookup_df, {"mine": "theirs"}, order_by=["no"])
    ) == [
        (1, "a", "first"),
        (2, "a", "first"),
        (3, "c", None),
        (4, None, None),
    ]
    null_safe_df = joins.lookup_join(
        df, lookup_df, {"mine": "theirs"}, ["no"], nulls_match=True
    )
    assert collect_sorted_tuples(null_safe_df)[-1] == (4, None, "null")


def test_lookup_join_rejects_columns_that_differ_only_in_case(spark):
    df = spark.sql("SELECT 1 AS key, 2 AS x")
    lookup_df = spark.sql("SELECT 1 AS key, 3 AS X")
    with pytest.raises(ValueError, match="both sides"):
        joins.lookup_join(df, lookup_df, ["key"])


@pytest.mark.parametrize(
    "stray_point", [{}, {("a", -1): 7}], ids=["packed", "joined per end"]
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    pairs=st.lists(st.tuples(GROUPS, INDEXES, INDEXES), min_size=8, max_size=30),
    points=st.dictionaries(
        st.tuples(GROUPS, st.integers(0, 2)), st.none() | st.integers(0, 9), min_size=4
    ),
    groups=st.dictionaries(GROUPS, st.integers(0, 9)),
)
def test_enrich_pairs_matches_dictionary_lookups(
    spark, stray_point, pairs, points, groups
):
    points = points | stray_point
    enriched_df = joins.enrich_pairs(
        spark.createDataFrame(pairs, "g string, i_0 smallint, i_1 smallint"),
        [spark.createDataFrame(list(groups.items()), "g string, energy int")],
        [
            spark.createDataFrame(
                [(*key, x) for key, x in points.items()], "g string, i int, x int"
            )
        ],
        "g",
        "i",
    )
    expected = [
        (
            (g, i, j, groups.get(g), points.get((g, i)), points.get((g, j)))
            if g is not None
            else (g, i, j, None, None, None)
        )
        for g, i, j in pairs
    ]
    assert enriched_df.columns == ["g", "i_0", "i_1", "energy", "x_0", "x_1"]
    assert collect_sorted_tuples(enriched_df) == sorted(expected, key=repr)


def test_only_small_groups_are_packed(spark):
    assert joins.can_pack([spark.range(256)], "id")
    assert not joins.can_pack([spark.range(256), spark.range(257)], "id")
    assert not joins.can_pack([spark.range(-1, 1)], "id")


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not skew.find_hot_keys(
        spark.range(50_000).selectExpr("id % 100 AS key"), ["key"]
    ).salts


def test_salted_join_balances_partitions_and_matches_unsalted_join(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    right_df = (
        skewed.select("key")
        .distinct()
        .where("key != '7'")
        .selectExpr("key", "key AS copy")
    )
    hot_keys = skew.find_hot_keys(skewed, ["key"], ["id"])
    assert len(hot_keys.salts) == 2

    for how in ("left", "left_semi", "left_anti"):
        salted_df = skew.salted_join(skewed, right_df, ["key"], hot_keys, how)
        unsalted_df = skewed.join(right_df, "key", how).select(*salted_df.columns)
        assert_same_rows(salted_df, unsalted_df)

    partition_ids_df = skew.salted_join(skewed, right_df, ["key"], hot_keys).selectExpr(
        "spark_partition_id() task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_filter_matching_rows_returns_same_rows_with_or_without_broadcast(
    spark, skewed, configure, monkeypatch, limit, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = skewed.union(spark.createDataFrame([(-1, "m${x}")], "id bigint, key string"))
    keys_df = spark.createDataFrame(
        [("7",), ("7",), ("it's",), ("m${x}",), (None,)], "key string"
    )
    matched_df = joins.filter_matching_rows(df, keys_df, "key")
    assert join in get_executed_plan(matched_df)
    assert sorted(row.id for row in matched_df.collect()) == [
        -1,
        *range(7, 90_000, 3000),
    ]
    assert joins.filter_matching_rows(df, keys_df.where("key IS NULL"), "key").isEmpty()


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="unmatched copies"):
        skew.salted_join(skewed, skewed, ["key"], skew.NO_HOT_KEYS, "full")


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_group_statistics_are_broadcast_only_when_small(
    skewed, configure, monkeypatch, limit, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    agg_exprs = {"n": aggregates.group_count("id"), "top": aggregates.group_max("id")}
    result_df = joins.with_group_stats(skewed, ["key"], agg_exprs, ["id"]).where(
        "id < 3"
    )
    assert join in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df) == [
        (0, "hot", 30_000, 89_997.0),
        (1, "1", 30, 87_001.0),
        (2, None, None, None),
    ]
