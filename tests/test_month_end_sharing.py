from kithgraph.operators import graph
from kithgraph.plans.upkeep import month_end_reports
from tests.networks import write_tables


def test_pair_reports_share_one_graph(spark, tmp_path, monkeypatch):
    calls = []
    original_friend_pairs = graph.friend_pairs

    def friend_pairs_spy(links):
        calls.append(links)
        return original_friend_pairs(links)

    monkeypatch.setattr(graph, "friend_pairs", friend_pairs_spy)
    links = [
        (user, friend, None)
        for user in range(3)
        for friend in range(3)
        if user != friend
    ]
    report_lines = month_end_reports(
        spark, write_tables(tmp_path, {"friend_links": links})
    )
    assert dict(report_lines.groupBy("report").count().collect()) == {
        "mutual_friends_job": 3,
        "top_mutual_pairs_job": 3,
    }
    assert len(calls) == 1
