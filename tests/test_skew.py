"""Check that skew-aware operators match standard Spark results and spread the load of hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, first, last

from kithgraph import settings
from kithgraph.operators.graph import ListGraph
from kithgraph.operators.intersect import shared_counts
from kithgraph.operators.mutual import graph_mutual_counts
from kithgraph.operators.ordering import OrderedGroups, top_per_group
from kithgraph.operators.skew import SALT, HotKeys, lookup
from tests.networks import make_df
from tests.support import to_multiset, configured, physical_plan, to_tuples


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 97 END AS key"
    with configured(spark, {settings.HOT_KEY_ROWS: "100"}):
        yield spark.range(3000).selectExpr(
            key_expr, "id", "if(id % 700 < 9, id, NULL) AS rare"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 97, 2).selectExpr("id AS key", "-id AS value")
    assert to_multiset(lookup(rows, lookup_df, "key", how)) == to_multiset(
        rows.join(lookup_df, "key", how)
    )


def test_salting_caps_rows_per_key_near_threshold(rows):
    hot_keys = HotKeys.find(rows, "key")
    assert len(hot_keys) == 2
    for df in (rows, rows.selectExpr("key", "struct(id, map(1, 2)) AS record")):
        assert (
            max(to_multiset(hot_keys.salted(df, "key").select("key", SALT)).values())
            < 120
        )


def test_sliced_scans_match_window_functions(rows):
    rows = rows.where("key IS NOT NULL")
    groups = OrderedGroups.of(rows, "key", "id")
    assert max(to_multiset(groups.sliced.select("_slice")).values()) < 200

    window = Window.partitionBy("key").orderBy("id")
    expected = rows.select(
        "*",
        F.sum("id").over(window).alias("total"),
        last("rare", True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        first("rare", True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    scanned = groups.running_sum("total", col("id")).previous("before", col("rare"))
    assert to_multiset(scanned.following("after", col("rare")).rows) == to_multiset(
        expected
    )


def test_top_per_group_applies_limit_before_shuffle(rows, capsys):
    plan = physical_plan(top_per_group(rows, "key", ["id"], 3), capsys)
    assert "row_number(), 3, Partial" in plan


HUB_FOLLOWERS = 100_000


@pytest.fixture
def two_hubs(spark):
    """Return links for two hubs adjacent to every other user; their neighbors form five billion pairs."""
    return (
        spark.range(1, HUB_FOLLOWERS + 2)
        .selectExpr("stack(4, id, 0L, 0L, id, id, 1L, 1L, id) AS (user_id, friend_id)")
        .where("user_id <> friend_id")
    )


def test_mutual_counts_do_not_collect_hub_neighbors_into_arrays(two_hubs):
    graph = ListGraph(two_hubs)
    assert to_multiset(graph_mutual_counts(graph).select("mutual_count")) == {
        (1,): 2 * HUB_FOLLOWERS,
        (HUB_FOLLOWERS,): 1,
    }
    assert graph.lists.heads.agg(F.max(array_size("friends"))).first()[0] == 2


def test_shared_counts_for_few_pairs_do_not_shuffle_adjacency_lists(
    spark, two_hubs, capsys
):
    pairs = make_df(spark, "user_a BIGINT, user_b BIGINT", [(0, 5), (5, 6), (-1, 0)])
    counts_df = shared_counts(pairs, ListGraph(two_hubs).lists)
    assert sorted(to_tuples(counts_df.select("user_a", "user_b", "shared"))) == [
        (-1, 0, 0),
        (0, 5, 1),
        (5, 6, 2),
    ]
    assert "SortMergeJoin" not in physical_plan(counts_df, capsys)
