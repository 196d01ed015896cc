import re

from kithgraph.learning.embeddings import embed_users
from kithgraph.operators.graph import FriendGraph
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, index_by_first_column


def test_vectors_are_shuffled_without_partial_aggregation(
    spark, stored_plans, tmp_path
):
    graph = FriendGraph.from_links(
        make_df(spark, LINK_SCHEMA, bidirectional_links([(1, 2), (3, 4), (4, 5)]))
    )
    embeddings = index_by_first_column(
        embed_users(graph, str(tmp_path), dimensions=4, iterations=2).rows
    )
    assert embeddings[1] == embeddings[2] != embeddings[3]
    shuffles = re.findall(
        r"Exchange hashpartitioning\(friend_id#\w+, \d+\), (\w+)", "".join(stored_plans)
    )
    assert shuffles == ["REPARTITION_BY_COL"] * 2
