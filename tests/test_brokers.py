import random
from collections import defaultdict

import pytest

from kithgraph import workspace
from kithgraph.operators import paths
from kithgraph.operators.graph import FriendGraph
from tests import brute_force
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, index_by_first_column


def test_multi_source_betweenness_is_exact_with_bounded_row_counts(spark, monkeypatch):
    rng, users = random.Random(5), range(1, 140)
    edges = (
        [(0, user) for user in users]
        + [tuple(rng.sample(users, 2)) for _ in range(400)]
        + [(1, 140), (2, 140)]
    )
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    row_counts = []
    original_measure = workspace.measure

    def measure_spy(*args):
        df, metrics = original_measure(*args)
        row_counts.append(workspace.row_count(df))
        return df, metrics

    monkeypatch.setattr(workspace, "measure", measure_spy)
    monkeypatch.setattr(paths, "_SOURCES_PER_SEARCH", 100, raising=False)
    result_df = paths.estimate_betweenness(
        FriendGraph.from_links(make_df(spark, LINK_SCHEMA, bidirectional_links(edges))),
        0,
    )
    assert index_by_first_column(
        result_df.select("user_id", "betweenness")
    ) == pytest.approx(brute_force.betweenness(adjacency))
    assert max(row_counts) <= len(edges)
