import pytest

from kithgraph.operators.graph import relay
from kithgraph.operators.skew import HotKeys
from kithgraph.workspace import materialize


@pytest.mark.parametrize("salted", [False, True])
def test_first_iteration_shuffles_only_vertex_state(spark, as_if_large, salted):
    edges = materialize(
        spark.range(90).selectExpr(
            "if(id < 30, 0, id % 20) AS user_id", "id AS friend_id"
        )
    )
    hot_keys = HotKeys.find(edges, "user_id") if salted else HotKeys()
    assert bool(hot_keys) == salted
    with relay(edges, hot_keys, 10**6) as send_messages:
        messages = send_messages(
            spark.range(20).selectExpr("id AS user_id", "id * 2 AS value")
        )
        plan = messages._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert sorted(messages.collect()) == sorted(
            (*edge, 2 * edge.user_id) for edge in edges.collect()
        )
