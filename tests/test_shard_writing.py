from kithgraph.jobs import sharding
from kithgraph.operators.graph import FriendGraph
from kithgraph.sources.results import write_table
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, physical_plan, to_tuples


def test_edges_are_assigned_to_shards_without_a_join(
    spark, as_if_large, tmp_path, monkeypatch, capsys
):
    links = bidirectional_links(
        [(hub, user) for hub in (0, 99) for user in range(1, 20)] + [(0, 99), (1, 2)]
    )
    shards = spark.range(100).selectExpr("id AS user_id", "int(id % 3) AS shard")
    plans = []

    def write_table_spy(df, *args):
        plans.append(physical_plan(df, capsys))
        return write_table(df, *args)

    monkeypatch.setattr(sharding, "assign_shards", lambda *_: shards)
    monkeypatch.setattr(sharding, "write_table", write_table_spy)
    sharding.write_shards(
        FriendGraph.from_links(make_df(spark, LINK_SCHEMA, links)),
        str(tmp_path / "shards"),
        3,
    )
    output_rows = to_tuples(spark.read.parquet(str(tmp_path / "shards")))
    assert sorted(output_rows) == sorted(
        (user, friend, friend % 3, user % 3) for user, friend in links
    )
    assert "Join" not in plans[0]
