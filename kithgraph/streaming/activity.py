"""Event-time streaming jobs over friend events: hourly activity, trends, reciprocation and bursts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    unix_micros,
    when,
    window,
)

from kithgraph.functions.dates import to_micros, utc_floor
from kithgraph.operators.changes import (
    EVENT_ORDER,
    event_rejection_reason,
    faulty,
    valid_adds,
)
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, with_pair
from kithgraph.operators.ordering import (
    OrderedGroups,
    as_of_join,
    top_per_group,
    union_all,
)
from kithgraph.operators.skew import with_join_hint
from kithgraph.sources.merge_table import DELETED
from kithgraph.sources.tables import SCHEMAS
from kithgraph.streaming.job import StreamJob
from kithgraph.workspace import materialize, row_count


class HourlyActivityStream(StreamJob):
    """Aggregate ``hour_start, adds, removes, active_users`` by event time, regardless of arrival order.

    Malformed events, and those whose event and arrival times differ by more than ``tolerance``, are
    quarantined in the ``set_aside`` table. Each valid event records two deduplication keys for its hour:
    the event id and the user id. Counting only new keys both drops duplicates and counts distinct users.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        root: str,
        tolerance: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, input_dir, root)
        self._tolerance = tolerance
        dedup_schema = "hour_start TIMESTAMP, mark STRING, id BIGINT"
        self._marks = self._kept("marks", dedup_schema, ["hour_start", "mark", "id"])
        schema = (
            "hour_start TIMESTAMP, adds BIGINT, removes BIGINT, active_users BIGINT"
        )
        self._table = self._kept("hourly_activity", schema, "hour_start")
        self.set_aside = self._kept(
            "set_aside", f"{SCHEMAS['friend_events']}, fault STRING", "event_id"
        )

    def _fault(self) -> Column:
        time_diff_micros = F.abs(unix_micros("arrived_at") - unix_micros("event_at"))
        return coalesce(
            event_rejection_reason(),
            when(time_diff_micros > to_micros(self._tolerance), "out_of_time"),
        )

    def updates(self) -> DataFrame:
        return self._log("friend_events")

    def apply(self, updates: DataFrame, batch: str) -> None:
        self.set_aside.merge(faulty(updates, self._fault()).distinct(), batch)
        dedup_keys = updates.where(self._fault().isNull()).select(
            utc_floor("event_at", timedelta(hours=1)).alias("hour_start"),
            expr("stack(2, kind, event_id, 'user', user_id) AS (mark, id)"),
        )
        new_keys = self._marks.unseen(dedup_keys, batch)
        self._marks.merge(new_keys, batch)
        increments = new_keys.selectExpr(
            "hour_start",
            *(f"bigint(mark = '{key_type}')" for key_type in ("add", "remove", "user")),
        ).toDF(*self._table.columns)
        previous_totals = self._table.read(
            new_keys.select("hour_start").distinct(), before=batch
        )
        totals = increments.unionByName(previous_totals).groupBy("hour_start").sum()
        self._table.merge(totals.toDF(*self._table.columns), batch)

    def result(self) -> DataFrame:
        return self._table.read()


class TrendingStream(StreamJob):
    """Track the top ``k`` users per sliding window, ranked by how many distinct users added them.

    A late add can affect any window, so adds are stored by window and never expire. Each batch
    recomputes counts only for the (window, added user) pairs it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        root: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        k: int = 10,
    ):
        super().__init__(spark, input_dir, root)
        self._length = window_duration
        self._slide = slide_duration
        self._k = k
        adds_schema = "window_start TIMESTAMP, friend_id BIGINT, user_id BIGINT"
        self._adds = self._kept(
            "adds", adds_schema, ["window_start", "friend_id", "user_id"]
        )
        schema = "window_start TIMESTAMP, place INT, friend_id BIGINT, adders BIGINT"
        self._table = self._kept("trending", schema, ["window_start", "place"])

    def updates(self) -> DataFrame:
        return (
            valid_adds(self._log("friend_events"))
            .where("user_id <> friend_id")
            .select(window("event_at", self._length, self._slide), *LINK_COLUMNS)
            .selectExpr("window.start AS window_start", *LINK_COLUMNS)
        )

    def apply(self, updates: DataFrame, batch: str) -> None:
        self._adds.merge(updates.distinct(), batch)
        group_columns = ["window_start", "friend_id"]
        affected_keys = materialize(updates.select(*group_columns).distinct())
        new_counts = (
            self._adds.read(affected_keys)
            .groupBy(*group_columns)
            .agg(count("*").alias("adders"))
        )

        # Counts never decrease, so the new top k comes from the previous top k and this batch's added users.
        previous_top_k = self._table.read(
            affected_keys.select("window_start").distinct(), before=batch
        ).drop("place")
        candidates = (
            new_counts.unionByName(previous_top_k)
            .groupBy(*group_columns)
            .agg(F.max("adders").alias("adders"))
        )
        order_by = [desc("adders"), "friend_id"]
        self._table.merge(
            top_per_group(candidates, "window_start", order_by, self._k), batch
        )

    def result(self) -> DataFrame:
        return self._table.read()


class ReciprocatedAddStream(StreamJob):
    """Match each add to the first reciprocal add within ``max_wait``, or to nulls if there is none.

    A stream-stream join would need a watermark and drop late events. Instead, adds are stored by pair and
    ``slot``, a time bucket of length ``max_wait``, and a batch is matched within its own and adjacent slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        root: str,
        max_wait: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, input_dir, root)
        self._patience = to_micros(max_wait)
        schema = (
            "user_a BIGINT, user_b BIGINT, slot BIGINT, event_id BIGINT, user_id BIGINT, "
            "friend_id BIGINT, at BIGINT, reply_id BIGINT, wait_micros BIGINT"
        )
        self._table = self._kept(
            "returned_adds", schema, ["slot", *PAIR_COLUMNS, "event_id"]
        )

    def updates(self) -> DataFrame:
        adds = valid_adds(self._log("friend_events")).where("user_id <> friend_id")
        timestamped_adds = adds.selectExpr(
            "event_id", *LINK_COLUMNS, "unix_micros(event_at) AS at"
        )
        return with_pair(timestamped_adds).withColumn(
            "slot", expr(f"at DIV {self._patience}")
        )

    def apply(self, updates: DataFrame, batch: str) -> None:
        slots = updates.selectExpr(
            *PAIR_COLUMNS, "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        existing_adds = self._table.read(slots, before=batch)
        adds = materialize(
            union_all([updates.withColumn("is_new", lit(True)), existing_adds])
            .groupBy(*updates.columns)
            .agg(expr("count(is_new) > 0 AS is_new"))
        )
        reversed_adds = adds.selectExpr(
            "friend_id AS user_id", "user_id AS friend_id", "at", "event_id", "is_new"
        )
        is_reciprocated = f"fact.at - at <= {self._patience}"
        matched_adds = (
            as_of_join(
                adds, reversed_adds, LINK_COLUMNS, "at", "event_id", forward=True
            )
            .where(f"is_new OR (fact.is_new AND {is_reciprocated})")
            .selectExpr(
                *updates.columns,
                f"if({is_reciprocated}, fact.event_id, NULL) AS reply_id",
                f"if({is_reciprocated}, fact.at - at, NULL) AS wait_micros",
            )
        )
        self._table.merge(matched_adds, batch)

    def result(self) -> DataFrame:
        return self._table.read().select(
            "event_id", *LINK_COLUMNS, "reply_id", "wait_micros"
        )


def sessionize_adds(adds: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group deduplicated adds into per-user sessions, splitting on gaps longer than ``max_gap``.

    Returns one ``user_id, started_at, ended_at, adds, targets`` row per session.
    """
    gap = unix_micros("event_at") - unix_micros("before")
    return (
        OrderedGroups.of(adds, "user_id", EVENT_ORDER)
        .previous("before", col("event_at"))
        .running_sum("session", when(gap <= to_micros(max_gap), 0).otherwise(1))
        .rows.groupBy("user_id", "session")
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            count("*").alias("adds"),
            count_distinct("friend_id").alias("targets"),
        )
        .drop("session")
    )


class AddBurstStream(StreamJob):
    """Emit an alert for each session in which a user adds at least ``min_targets`` distinct users.

    A late add can extend or merge sessions of any age, so all adds are stored by ``slot``, a time bucket
    of one day or ``max_gap``, whichever is longer. Each batch recomputes the sessions around its adds and
    retracts alerts that no longer apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        root: str,
        max_gap: timedelta = timedelta(seconds=300),
        min_targets: int = 20,
    ):
        super().__init__(spark, input_dir, root)
        self._max_gap = max_gap
        self._min_targets = min_targets
        self._slot_micros = to_micros(max(max_gap, timedelta(days=1)))
        adds_schema = "slot BIGINT, user_id BIGINT, event_id BIGINT, friend_id BIGINT, event_at TIMESTAMP"
        self._adds = self._kept(
            "adds", adds_schema, ["slot", "user_id", "event_id"], shuffle_many_keys=True
        )
        alerts_schema = (
            "slot BIGINT, user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
            "adds BIGINT, targets BIGINT"
        )
        self._alerts = self._kept(
            "alerts",
            alerts_schema,
            ["slot", "user_id", "started_at"],
            shuffle_many_keys=True,
        )

    def _slot(self, time_column: str, offset: timedelta = timedelta(0)) -> Column:
        return expr(
            f"(unix_micros({time_column}) + {to_micros(offset)}) DIV {self._slot_micros}"
        )

    def updates(self) -> DataFrame:
        adds = valid_adds(self._log("friend_events"))
        return adds.withColumn("slot", self._slot("event_at")).select(
            *self._adds.columns
        )

    def apply(self, updates: DataFrame, batch: str) -> None:
        self._adds.merge(updates.distinct(), batch)
        slots, adds = self._whole_sessions(updates)
        sessions = sessionize_adds(adds, self._max_gap).withColumn(
            "slot", self._slot("started_at")
        )
        existing_alerts = self._alerts.read(slots, before=batch).selectExpr(
            *self._alerts.keys, "adds AS had"
        )
        changed_alerts = (
            sessions.where(f"targets >= {self._min_targets}")
            .join(existing_alerts, self._alerts.keys, "full")
            .where("NOT adds <=> had")
        )
        self._alerts.merge(changed_alerts.withColumn(DELETED, isnull("adds")), batch)

    def _whole_sessions(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Expand the user slots around ``updates`` to cover whole sessions; return the slots and their adds."""
        slot_range = sequence(
            self._slot("event_at", -self._max_gap),
            self._slot("event_at", self._max_gap),
        )
        slot_columns = [explode(slot_range).alias("slot"), "user_id"]
        slots = materialize(updates.select(*slot_columns).distinct())
        radius = 1
        while True:
            adds = materialize(self._adds.read(slots))
            required_slots = adds.select(*slot_columns).distinct()
            missing_slots = materialize(
                required_slots.join(with_join_hint(slots), slots.columns, "left_anti")
            )
            if not row_count(missing_slots):
                return slots, adds
            expanded_slots = missing_slots.withColumn(
                "slot", expr(f"explode(sequence(slot - {radius}, slot + {radius}))")
            )
            slots = materialize(slots.unionByName(expanded_slots).distinct())
            radius = 2 * radius

    def result(self) -> DataFrame:
        return self._alerts.read().drop("slot")
