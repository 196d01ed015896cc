import random
from collections import Counter
from itertools import combinations

from kithgraph.operators.communities import community_hierarchy
from tests.support import index_by_first_column


def test_sweep_shuffles_votes_once_and_skew_handling_preserves_labels(
    spark, stored_plans, request
):
    pairs = [
        *combinations(range(1, 11), 2),
        *combinations(range(11, 21), 2),
        *((0, user) for user in range(1, 21)),
    ]
    edges = spark.createDataFrame(pairs, "user_a BIGINT, user_b BIGINT")
    baseline = index_by_first_column(community_hierarchy(edges, levels=1, sweeps=2))
    plan_above_cache_scan = stored_plans[-1].partition("InMemoryTableScan")[0]
    assert plan_above_cache_scan.count("Exchange hashpartitioning(friend_id") == 1

    request.getfixturevalue("as_if_large")
    assert (
        index_by_first_column(community_hierarchy(edges, levels=1, sweeps=2))
        == baseline
    )


def test_sweeps_avoid_joins_and_match_reference_labels(
    spark, as_if_large, stored_plans
):
    rng = random.Random(3)
    users = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    pairs = {tuple(sorted(rng.sample(users, 2))) for _ in range(70)}
    pairs |= {
        tuple(sorted((hub, user)))
        for hub in users[:2]
        for user in users[:25]
        if user != hub
    }
    edges = spark.createDataFrame(sorted(pairs), "user_a BIGINT, user_b BIGINT")
    actual = index_by_first_column(community_hierarchy(edges, levels=1, sweeps=2))
    assert not any("Join" in plan for plan in stored_plans)

    friends = {
        user: [sum(pair) - user for pair in pairs if user in pair]
        for user in set().union(*pairs)
    }
    ids = spark.createDataFrame([(user,) for user in friends], "id BIGINT")
    can_move = index_by_first_column(
        ids.selectExpr(
            "id", *(f"pmod(xxhash64({seed}, id), 100) < 65" for seed in range(2))
        )
    )

    def choose_label(user, labels, seed):
        votes = Counter(
            labels[friend] for friend in friends[user] if can_move[user][seed]
        )
        degree_sums = Counter(
            labels[other] for other in friends if other != user for _ in friends[other]
        )
        candidates = sorted({labels[user], *votes})
        return max(
            candidates,
            key=lambda label: votes[label]
            - len(friends[user]) * (degree_sums[label] / (2 * len(pairs))),
        )

    labels = {user: user for user in friends}
    for seed in range(2):
        labels = {user: choose_label(user, labels, seed) for user in friends}
    assert actual == {user: (label,) for user, label in labels.items()}
