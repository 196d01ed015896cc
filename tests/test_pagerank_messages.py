import pytest

from kithgraph.operators.graph import ListGraph
from kithgraph.operators.ranking import pagerank
from tests.networks import make_df
from tests.support import LINK_SCHEMA, index_by_first_column


def test_scores_are_shuffled_per_block_not_per_edge(spark, as_if_large, stored_plans):
    follows = {user: {0, user + 1} for user in range(1, 30)} | {
        0: set(range(1, 20)),
        30: set(),
    }
    links = make_df(
        spark,
        LINK_SCHEMA,
        [(user, friend) for user, friends in follows.items() for friend in friends],
    )
    scores = dict.fromkeys(follows, 1 / 31)
    for _ in range(7):
        contribs = {
            user: sum(scores[u] / len(ids) for u, ids in follows.items() if user in ids)
            for user in follows
        }
        scores = {
            user: 0.15 / 31 + 0.85 * (contribs[user] + scores[30] / 31)
            for user in follows
        }
    assert index_by_first_column(
        pagerank(ListGraph(links), iterations=7)
    ) == pytest.approx(scores, rel=1e-8)
    assert not any("hashpartitioning(friend_id" in plan for plan in stored_plans)
