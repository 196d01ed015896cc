from collections import defaultdict

from pyspark.sql.functions import expr, hll_sketch_agg

from kithgraph.operators import reach
from kithgraph.operators.graph import FriendGraph
from kithgraph.workspace import materialize
from tests import brute_force
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, index_by_first_column


def test_redundant_sketches_are_pruned_without_changing_estimates(spark, monkeypatch):
    # A hub with 150 neighbors, a path leading away from it, and a disconnected pair.
    edges = (
        [(0, user) for user in range(1, 151)]
        + [(user, user + 1) for user in range(148, 156)]
        + [(900, 901)]
    )
    friends = defaultdict(set)
    for user_a, user_b in edges:
        friends[user_a].add(user_b)
        friends[user_b].add(user_a)
    sketch_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "ball" in materialized_df.columns:
            sketch_counts.append(materialized_df.where("ball IS NOT NULL").count())
        return materialized_df

    monkeypatch.setattr(reach, "materialize", materialize_spy)
    actual = index_by_first_column(
        reach.estimate_reach(
            FriendGraph.from_links(
                make_df(spark, LINK_SCHEMA, bidirectional_links(edges))
            ),
            3,
        )
    )
    assert 0 < max(sketch_counts) < 20

    distance_rows = [
        (user, *entry)
        for user in friends
        for entry in brute_force.distances(friends, user).items()
    ]
    distances_by_user = spark.createDataFrame(
        distance_rows, f"{LINK_SCHEMA}, hops INT"
    ).groupBy("user_id")
    sketches = (
        hll_sketch_agg(expr(f"if(hops <= {hops}, friend_id, NULL)"), 10)
        for hops in (2, 3)
    )
    for user, sizes in index_by_first_column(
        distances_by_user.agg(*map(reach.sketch_size, sketches))
    ).items():
        counts = [len(friends[user]), *(min(size, len(friends)) - 1 for size in sizes)]
        assert actual[user] == tuple(max(counts[:hops]) for hops in (1, 2, 3))


def test_sketches_are_not_sorted_and_shuffled_individually(spark, stored_plans):
    graph = FriendGraph.from_links(
        make_df(
            spark,
            LINK_SCHEMA,
            bidirectional_links([(user, user + 1) for user in range(8)]),
        )
    )
    expected = {
        user: tuple(min(user, hops) + min(8 - user, hops) for hops in (1, 2, 3))
        for user in range(9)
    }
    assert index_by_first_column(reach.estimate_reach(graph, 3)) == expected
    assert not any("hll_union_agg" in plan for plan in stored_plans)
