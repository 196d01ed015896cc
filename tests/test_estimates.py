"""Compare approximate query results with exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pytest

from kithgraph.analytics.estimates import estimate_combined_audience
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.paths import estimate_betweenness
from kithgraph.operators.similarity import most_similar_lists
from kithgraph.operators.triangles import estimate_triangles
from kithgraph.plans import estimates
from kithgraph.plans.inputs import friend_graph
from tests import brute_force
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, index_by_first_column, stored_rows, to_tuples


def triangle_count(friends):
    return sum(len(ids & friends[v]) for ids in friends.values() for v in ids) // 6


def test_triangle_count_is_exact_with_few_wedges(spark, odd_dir):
    friends = brute_force.read_friends(odd_dir)
    num_edges = sum(map(len, friends.values())) // 2
    num_triangles = triangle_count(friends)
    assert to_tuples(estimates.approx_triangle_count(spark, odd_dir)) == [
        (num_edges, num_triangles, pytest.approx(3 * num_triangles / num_edges))
    ]


def test_sampled_triangle_count_is_within_tolerance(spark, medium_dir):
    exact = triangle_count(brute_force.read_friends(medium_dir))
    estimate = estimate_triangles(friend_graph(spark, medium_dir), relative_error=0.04)
    assert estimate != exact
    assert estimate == pytest.approx(exact, rel=0.1)


def test_sample_size_grows_until_rare_triangles_are_found(spark):
    edges = [(a, b) for a in range(30) for b in range(30, 60)] + [
        (100, 101),
        (101, 102),
        (100, 102),
    ]
    graph = FriendGraph.from_links(
        make_df(spark, LINK_SCHEMA, bidirectional_links(edges))
    )
    assert estimate_triangles(graph, relative_error=0.2) == 1


def test_reach_is_accurate_monotonic_and_plan_independent(spark, sample_dir, request):
    friends = brute_force.read_friends(sample_dir)
    actual = index_by_first_column(estimates.approx_three_hop_reach(spark, sample_dir))
    assert actual.keys() == friends.keys()
    for user, reach in actual.items():
        distances = brute_force.distances(friends, user).values()
        exact = [
            sum(0 < hops <= max_hops for hops in distances) for max_hops in (1, 2, 3)
        ]
        assert exact[0] == reach[0] <= reach[1] <= reach[2]
        assert list(reach) == pytest.approx(exact, rel=0.15, abs=2)

    request.getfixturevalue("as_if_large")
    assert (
        index_by_first_column(estimates.approx_three_hop_reach(spark, sample_dir))
        == actual
    )


def test_separation_curve_is_within_tolerance(spark, sample_dir):
    friends = brute_force.read_friends(sample_dir)
    distance_counts = Counter(
        hops
        for user in friends
        for hops in brute_force.distances(friends, user).values()
    )
    actual = index_by_first_column(estimates.approx_separation_curve(spark, sample_dir))
    assert sorted(actual) == list(range(1, 9))
    for hops, (num_users, num_pairs, pair_fraction) in actual.items():
        exact = sum(distance_counts[distance] for distance in range(1, hops + 1)) / 2
        assert num_users == len(friends)
        assert num_pairs == pytest.approx(exact, rel=0.1 if hops > 1 else 0)
        assert (
            1
            >= pair_fraction
            == pytest.approx(num_pairs / (num_users * (num_users - 1) / 2))
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_similar_lists_have_high_recall_and_no_false_positives(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    exact = brute_force.similar_pairs(brute_force.read_lists(data_dir), 0.5)
    rows = to_tuples(estimates.approx_similar_lists(spark, data_dir))
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(rows) == len(actual) >= 0.9 * len(exact)
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})
    assert all(pair in actual for pair, similarity in exact.items() if similarity == 1)


def test_lsh_handles_any_list_length_and_matches_hot_buckets_exactly(spark):
    # Pairs of lists right at the 0.5 similarity threshold, plus many lists that share only high-frequency IDs.
    lists = {
        user: {1000 * (user // 2) + 30 * (user % 2) + n for n in range(90)}
        for user in range(400)
    }
    lists |= {
        user: {1000 * (user // 2) + 2 * (user % 2) + n for n in range(6)}
        for user in range(500, 700)
    }
    lists |= {user: {*range(-70, 0), 10**6 + user} for user in range(400, 480)}
    links = make_df(
        spark,
        LINK_SCHEMA,
        [(user, friend) for user, ids in lists.items() for friend in ids],
    )

    exact = brute_force.similar_pairs(lists, 0.5)
    actual = {row[:2] for row in to_tuples(most_similar_lists(links, Fraction(1, 2)))}
    false_negatives = exact.keys() - actual
    assert actual <= exact.keys()
    assert len(false_negatives) <= 10 and all(
        exact[pair] == 0.5 for pair in false_negatives
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_reciprocation_delay_percentiles_are_within_rank_error(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    timestamped_links = sorted(
        (row for row in stored_rows(data_dir, "friend_links") if None not in row),
        reverse=True,
    )
    first_added_at = {
        (user, friend): added_at for user, friend, added_at in timestamped_links
    }
    delays = defaultdict(list)
    for (a, b), added_at in first_added_at.items():
        if a < b and (b, a) in first_added_at:
            initiated_at, reciprocated_at = sorted((added_at, first_added_at[b, a]))
            delays[initiated_at.date().replace(day=1)].append(
                (reciprocated_at - initiated_at).total_seconds()
            )

    rows = estimates.approx_return_delay_percentiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        month: len(month_delays) for month, month_delays in delays.items()
    }
    for month, count, *values in rows:
        month_delays = sorted(delays[month])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in month_delays
            assert bisect_left(month_delays, value) / count - 0.005 <= quantile
            assert bisect_right(month_delays, value) / count + 0.005 >= quantile


def test_audience_sizes_are_estimated_from_saved_sketches(spark, medium_dir, tmp_path):
    lists = brute_force.read_lists(medium_dir)
    sketch_path = str(tmp_path / "sketches")
    audiences = defaultdict(set)
    for user, _, _, _, _, state, *_ in stored_rows(medium_dir, "user_profiles"):
        if state is not None and user in lists:
            audiences[state] |= lists[user]

    rows = to_tuples(estimates.approx_state_audience(spark, medium_dir, sketch_path))
    state_pairs = combinations_with_replacement(sorted(audiences), 2)
    exact = {(a, b): len(audiences[a] | audiences[b]) for a, b in state_pairs}
    assert {(a, b): size for a, b, size in rows} == pytest.approx(
        exact, rel=0.05, abs=2
    )

    total_audience = (
        estimate_combined_audience(spark.read.parquet(sketch_path), list(audiences))
        .first()
        .audience
    )
    assert total_audience == pytest.approx(
        len(set().union(*audiences.values())), rel=0.05
    )


@pytest.mark.usefixtures("as_if_large")
def test_betweenness_is_exact_with_every_user_as_a_source(spark, odd_dir):
    exact = brute_force.betweenness(brute_force.read_friends(odd_dir))
    actual = estimate_betweenness(friend_graph(spark, odd_dir), relative_error=0)
    assert index_by_first_column(
        actual.select("user_id", "betweenness")
    ) == pytest.approx(exact)


def test_sampled_betweenness_identifies_most_central_users(spark, medium_dir):
    exact = brute_force.betweenness(brute_force.read_friends(medium_dir))
    actual = index_by_first_column(
        estimates.approx_betweenness(spark, medium_dir).drop("friend_count")
    )
    exact_ranking, ranking = (
        sorted(scores, key=scores.get, reverse=True) for scores in (exact, actual)
    )
    assert (
        len({*ranking[:10]} & {*exact_ranking[:10]}) >= 8
        and len({*ranking[:50]} & {*exact_ranking[:50]}) >= 40
    )
    assert (
        0
        < np.median(
            [abs(actual[user][0] / exact[user] - 1) for user in exact_ranking[:50]]
        )
        <= 0.1
    )
    assert (
        np.mean(
            [
                abs(actual[user][0] - exact[user]) <= 2 * actual[user][1]
                for user in exact_ranking[:50]
            ]
        )
        >= 0.8
    )
