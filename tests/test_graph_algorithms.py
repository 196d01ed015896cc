"""Compare iterative graph queries with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from kithgraph.analytics.groups import detect_overlapping_communities
from kithgraph.analytics.spread import select_seed_users
from kithgraph.operators.components import connected_components
from kithgraph.operators.graph import FriendGraph
from kithgraph.plans import network
from kithgraph.plans.inputs import links
from tests import brute_force
from tests.networks import bidirectional_links, make_df
from tests.support import (
    LINK_SCHEMA,
    to_multiset,
    index_by_first_column,
    stored_rows,
    to_tuples,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def friends(data_dir):
    return brute_force.read_friends(data_dir)


@pytest.fixture
def follows(data_dir):
    """Return directed adjacency sets without self-loops, with a key for both endpoints of each link."""
    graph = defaultdict(set)
    for user, ids in brute_force.read_lists(data_dir).items():
        for friend in ids - {user}:
            graph[user].add(friend)
            graph.setdefault(friend, set())
    return dict(graph)


def test_long_sorted_chain_is_one_component(spark):
    edges = make_df(spark, "user_a BIGINT, user_b BIGINT", list(pairwise(range(3000))))
    components = connected_components(spark.range(3001).toDF("user_id"), edges)
    assert to_multiset(components.drop("user_id")) == {(0, 3000): 3000, (3000, 1): 1}


def test_hops_from_highest_degree_user(spark, data_dir, friends):
    distances = brute_force.distances(
        friends, min(friends, key=lambda user: (-len(friends[user]), user))
    )
    expected = dict.fromkeys(friends, (None, None)) | {
        user: (
            hops,
            min((v for v in friends[user] if distances[v] < hops), default=None),
        )
        for user, hops in distances.items()
    }
    assert (
        index_by_first_column(network.hops_from_best_connected(spark, data_dir))
        == expected
    )


def test_pair_separation(spark, data_dir, friends):
    expected = {
        request_id: (
            None
            if source is None
            else brute_force.distances(friends, source).get(target)
        )
        for request_id, source, target in stored_rows(data_dir, "pair_requests")
    }
    assert index_by_first_column(network.pair_separation(spark, data_dir)) == expected


def test_pagerank(spark, data_dir, follows):
    scores = dict.fromkeys(follows, 1 / len(follows))
    for _ in range(20):
        dangling_mass = sum(scores[user] for user, ids in follows.items() if not ids)
        next_scores = dict.fromkeys(
            follows, (0.15 + 0.85 * dangling_mass) / len(follows)
        )
        for user, ids in follows.items():
            for friend in ids:
                next_scores[friend] += 0.85 * scores[user] / len(ids)
        scores = next_scores
    assert index_by_first_column(
        network.user_pagerank(spark, data_dir)
    ) == pytest.approx(scores, rel=1e-8)


def test_trust_scores(spark, data_dir, friends):
    reviews = stored_rows(data_dir, "account_reviews")
    trusted_seeds = {
        user for user, is_fake in reviews if is_fake is False and user in friends
    }
    trust = initial_trust = {
        user: (user in trusted_seeds) / len(trusted_seeds) for user in friends
    }
    for _ in range(10):
        trust = {
            user: 0.15 * initial_trust[user]
            + 0.85 * sum(trust[v] / len(friends[v]) for v in ids)
            for user, ids in friends.items()
        }
    expected = {
        u: pytest.approx((t, t / len(friends[u])), rel=1e-8) for u, t in trust.items()
    }
    assert index_by_first_column(network.trust_scores(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("folder", "count", "shortlist"), [("sample_dir", 20, 512), ("odd_dir", 99, 12)]
)
def test_seed_users_match_greedy_max_coverage(spark, request, folder, count, shortlist):
    data_dir = request.getfixturevalue(folder)
    audiences = defaultdict(set)
    for user, friend_ids in brute_force.read_lists(data_dir).items():
        for friend in friend_ids - {user}:
            audiences[friend] |= {friend, user}
            audiences[user].add(user)
    expected, covered = [], set()
    while len(expected) < count and len(covered) < len(audiences):
        seed_user = min(
            audiences, key=lambda user: (-len(audiences[user] - covered), user)
        )
        marginal_gain, covered = (
            len(audiences[seed_user] - covered),
            covered | audiences[seed_user],
        )
        coverage = pytest.approx(len(covered) / len(audiences))
        expected.append(
            (
                len(expected) + 1,
                seed_user,
                len(audiences[seed_user]),
                marginal_gain,
                len(covered),
                coverage,
            )
        )
    assert (
        to_tuples(select_seed_users(links(spark, data_dir), count, shortlist))
        == expected
    )


def test_user_in_two_cliques_belongs_to_both_communities(spark):
    cliques = [{1, 2, 3, 4, 5}, {5, 6, 7, 8}, {1, 9, 10}]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (8, 20),
        (20, 21),
    ]
    graph = FriendGraph.from_links(
        make_df(spark, LINK_SCHEMA, bidirectional_links(edges))
    )
    assert set(to_tuples(detect_overlapping_communities(graph))) == {
        (label, user, len(clique), len(clique) - 1)
        for label, clique in enumerate(cliques, 1)
        for user in clique
    }
