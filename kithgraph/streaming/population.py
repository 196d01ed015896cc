"""Streaming job that maintains per-state user counts from profile changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithgraph.operators.changes import CHANGE_ORDER, latest_changes, valid_changes
from kithgraph.operators.ordering import union_all
from kithgraph.sources.merge_table import DELETED
from kithgraph.streaming.job import StreamJob
from kithgraph.workspace import materialize

_FLOW_COLUMNS = ["joined", "departed", "moved_in", "moved_out"]


class StatePopulationStream(StreamJob):
    """Track each state's initial and current user counts, and how many joined, departed, moved in or moved out.

    Only a user's latest change counts. Each batch retracts the previous contributions of the affected
    users and adds their new ones, which avoids recounting all other users.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str, profiles: DataFrame):
        super().__init__(spark, inbox, root)
        self._starters = self._kept(
            "starters", "user_id BIGINT, start_state STRING", "user_id"
        )
        self._starters.open(
            lambda: profiles.selectExpr("user_id", "state AS start_state")
        )
        changes_schema = "user_id BIGINT, kind STRING, state STRING, changed_at TIMESTAMP, change_id BIGINT"
        self._last_changes = self._kept(
            "last_changes", changes_schema, "user_id", CHANGE_ORDER
        )
        counts_schema = ", ".join(
            f"{name} BIGINT" for name in ["start_users", *_FLOW_COLUMNS, "end_users"]
        )
        initial_counts = profiles.selectExpr(
            "state", "1 AS start_users", *(f"0 AS {flow}" for flow in _FLOW_COLUMNS)
        )
        self._table = self._kept(
            "population", f"state STRING, {counts_schema}", "state"
        )
        self._table.open(lambda: _aggregate_by_state(initial_counts))

    def updates(self) -> DataFrame:
        return valid_changes(self._log("profile_changes")).select(
            *self._last_changes.columns
        )

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        latest_updates = materialize(latest_changes(updates, "state"))
        self._last_changes.merge(latest_updates, batch_id)
        affected_users = materialize(latest_updates.select("user_id"))
        signed_changes = union_all(
            [
                self._last_changes.read(affected_users, before=batch_id).withColumn(
                    "sign", lit(-1)
                ),
                self._last_changes.read(affected_users).withColumn("sign", lit(1)),
            ]
        ).join(
            self._starters.read(affected_users).withColumn("started", lit(True)),
            "user_id",
            "left",
        )
        totals = _aggregate_by_state(
            union_all(
                [self._table.read(before=batch_id), _population_flows(signed_changes)]
            )
        )
        self._table.merge(
            totals.withColumn(DELETED, expr("start_users + end_users = 0")), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _population_flows(signed_changes: DataFrame) -> DataFrame:
    """Convert signed profile changes into count deltas for each user's initial and new state."""
    has_moved = "started AND kind = 'upsert' AND NOT state <=> start_state"
    outflow = f"CASE WHEN started AND kind = 'delete' THEN 'departed' WHEN {has_moved} THEN 'moved_out' END"
    inflow = f"CASE WHEN started IS NULL AND kind = 'upsert' THEN 'joined' WHEN {has_moved} THEN 'moved_in' END"
    return (
        signed_changes.selectExpr(
            "sign",
            f"stack(2, start_state, {outflow}, state, {inflow}) AS (state, flow)",
        )
        .where("flow IS NOT NULL")
        .selectExpr(
            "state",
            "0 AS start_users",
            *(f"if(flow = '{flow}', sign, 0) AS {flow}" for flow in _FLOW_COLUMNS),
        )
    )


def _aggregate_by_state(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ["start_users", *_FLOW_COLUMNS])
    end_users = expr("start_users + joined - departed + moved_in - moved_out")
    return df.groupBy("state").agg(*sums).withColumn("end_users", end_users)
