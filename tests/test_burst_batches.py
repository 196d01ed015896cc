from kithgraph import settings
from kithgraph.streaming.activity import AddBurstStream
from tests.support import configured, to_tuples


def test_batch_with_many_users_is_not_broadcast(spark, stored_plans, tmp_path):
    add_events = spark.range(60).selectExpr(
        "0L AS slot",
        "if(id < 20, 0, id) AS user_id",
        "id AS event_id",
        "id + 100 AS friend_id",
        "timestamp_seconds(1000 + id) AS event_at",
    )
    job = AddBurstStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    with configured(spark, {settings.HOT_KEY_ROWS: "30"}):
        job.apply(add_events, "first")
    assert stored_plans and not any("Broadcast" in plan for plan in stored_plans)
    assert to_tuples(job.result().select("user_id", "adds", "targets")) == [(0, 20, 20)]
