"""Streaming jobs that process friend list updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from kithgraph.jobs.refresh import PairCounts
from kithgraph.jobs.stores import LinkStore
from kithgraph.operators.changes import valid_adds, valid_events
from kithgraph.operators.intersect import ListIndex, shared_counts
from kithgraph.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    both_directions,
    distinct_links,
    friend_pairs,
    with_pair,
)
from kithgraph.operators.mutual import top_pairs
from kithgraph.operators.ordering import union_all
from kithgraph.operators.profiles import attach_friend_ages, profile_ages
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.sources.exports import OnBadId, parse_links
from kithgraph.sources.merge_table import DELETED
from kithgraph.streaming.job import StreamJob
from kithgraph.workspace import materialize

_LINK_SCHEMA = "user_id BIGINT, friend_id BIGINT"
_PAIR_SCHEMA = "user_a BIGINT, user_b BIGINT, a_lists BOOLEAN, b_lists BOOLEAN"


class MutualCountStream(StreamJob):
    """Maintain per-pair mutual friend counts and ``top_pairs`` from a stream of adjacency list text."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        k: int = 10,
        on_bad_id: OnBadId = "fail",
    ):
        super().__init__(spark, inbox, root)
        self._k, self._on_bad_id = k, on_bad_id
        self._links = self._kept("links", _LINK_SCHEMA, LINK_COLUMNS)
        self._counts = PairCounts(spark, root)
        ranking_schema = "place INT, user_a BIGINT, user_b BIGINT, mutual_count BIGINT"
        self.top_pairs = self._kept("top_pairs", ranking_schema, "place")

    def updates(self) -> DataFrame:
        return self._reader().text(self.inbox).toDF("line")

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        new_links = self._links.unseen(
            distinct_links(parse_links(updates, self._on_bad_id)), batch_id
        )
        self._links.merge(new_links, batch_id)
        updated_counts = self._counts.refresh(self._links, new_links, batch_id)

        # Links are append-only, so counts never decrease: only updated pairs and the previous top k can rank.
        candidates = (
            top_pairs(
                updated_counts.withColumnRenamed("new_count", "mutual_count"), self._k
            )
            .unionByName(self.top_pairs.read(before=batch_id))
            .groupBy(*PAIR_COLUMNS)
            .agg(F.max("mutual_count").alias("mutual_count"))
        )
        self.top_pairs.merge(top_pairs(candidates, self._k), batch_id)

    def result(self) -> DataFrame:
        return self._counts.table.read()


def _find_youngest_friends(links: DataFrame, ages: DataFrame) -> DataFrame:
    youngest = expr("min(struct(friend_age AS min_friend_age, friend_id)) AS youngest")
    return (
        attach_friend_ages(links, ages)
        .groupBy("user_id")
        .agg(youngest)
        .select("user_id", "youngest.*")
    )


class YoungestFriendStream(StreamJob):
    """Maintain each user's youngest friend (``user_id, min_friend_age, friend_id``) from friend events.

    An added friend is compared only with the user's current youngest friend. The full friend list is
    rescanned only when the youngest friend is removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        links: DataFrame,
        profiles: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, inbox, root)
        ages = profile_ages(profiles, as_of)
        self._ages = self._kept("ages", "user_id BIGINT, age INT", "user_id").open(
            lambda: ages
        )
        self._store = LinkStore(spark, root)
        self._store.open(links)
        schema = "user_id BIGINT, min_friend_age INT, friend_id BIGINT"
        self._table = self._kept("youngest_friends", schema, "user_id").open(
            lambda: _find_youngest_friends(links, ages)
        )

    def updates(self) -> DataFrame:
        return self._log("friend_events")

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        self._store.merge(updates, batch_id)
        edits = materialize(
            valid_events(updates)
            .groupBy(*LINK_COLUMNS)
            .agg(expr("bool_or(kind = 'remove') AS removal"))
        )
        affected_users = materialize(edits.select("user_id").distinct())
        previous_youngest = materialize(
            affected_users.join(
                self._table.read(affected_users, before=batch_id), "user_id", "left"
            )
            .join(edits, LINK_COLUMNS, "left")
            .selectExpr(*LINK_COLUMNS, "coalesce(removal, false) AS in_doubt")
        )
        candidate_sources = (
            previous_youngest.where("NOT in_doubt"),
            self._store.table.read_merged(edits.select(*LINK_COLUMNS)),
            self._store.read(previous_youngest.where("in_doubt").select("user_id")),
        )
        candidates = materialize(
            union_all(links.select(*LINK_COLUMNS) for links in candidate_sources)
        )
        ages = self._ages.read(candidates.selectExpr("friend_id AS user_id").distinct())
        changed = (
            previous_youngest.selectExpr("user_id", "friend_id AS holder_id")
            .join(_find_youngest_friends(candidates, ages), "user_id", "left")
            .where("NOT friend_id <=> holder_id")
        )
        self._table.merge(changed.withColumn(DELETED, isnull("friend_id")), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class EnrichedAddStream(StreamJob):
    """Deduplicate add events, including late ones, and attach the sender's name, state and mutual friend count.

    The static ``links`` and ``profiles`` are saved to keyed tables on the first run and not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        links: DataFrame,
        profiles: DataFrame,
    ):
        super().__init__(spark, inbox, root)
        self._pairs = self._kept(
            "pairs", _PAIR_SCHEMA, PAIR_COLUMNS, bucket_by=PAIR_COLUMNS
        ).open(lambda: friend_pairs(links))
        self._friends = self._kept("friends", _LINK_SCHEMA, LINK_COLUMNS)
        self._friends.open(
            lambda: both_directions(self._pairs.read().where("a_lists AND b_lists"))
        )
        self._senders = self._kept(
            "senders", "user_id BIGINT, first_name STRING, state STRING", "user_id"
        )
        self._senders.open(lambda: profiles)
        schema = (
            "event_id BIGINT, user_id BIGINT, friend_id BIGINT, common_friends BIGINT, "
            "listed_back BOOLEAN, first_name STRING, state STRING"
        )
        # Event IDs are assigned on arrival, so deduplicating a batch scans only a few buckets.
        self._table = self._kept(
            "enriched_adds", schema, "event_id", bucket_by="event_id DIV 1000000"
        )

    def updates(self) -> DataFrame:
        add_events = valid_adds(self._log("friend_events")).where(
            "user_id <> friend_id"
        )
        return with_pair(add_events.select("event_id", *LINK_COLUMNS))

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        new_events = self._table.unseen(updates, batch_id)
        pairs = materialize(new_events.select(*PAIR_COLUMNS).distinct())
        users = materialize(both_directions(pairs).select("user_id").distinct())
        friend_index = ListIndex(materialize(self._friends.read(users)))
        pair_counts = shared_counts(pairs, friend_index).join(
            self._pairs.read(pairs), PAIR_COLUMNS, "left"
        )
        with_sender = lookup(new_events, self._senders.read(users), "user_id", "left")
        enriched = HotKeys.find(new_events, PAIR_COLUMNS).lookup(
            with_sender, pair_counts, PAIR_COLUMNS
        )
        reciprocated_sql = (
            "coalesce(if(friend_id = user_a, a_lists, b_lists), false) AS listed_back"
        )
        self._table.merge(
            enriched.selectExpr("*", "shared AS common_friends", reciprocated_sql),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _relation_sql(a_lists: str, b_lists: str) -> str:
    return f"""
        CASE WHEN {a_lists} AND {b_lists} THEN 'both'
             WHEN {a_lists} THEN 'a_only'
             WHEN {b_lists} THEN 'b_only'
             ELSE 'none' END
    """


class FriendshipStatusStream(StreamJob):
    """Track the initial and current friendship status of every edited pair.

    Late events are never dropped, so all events are stored by pair and each batch recomputes the pairs it
    affects. The initial ``links`` are saved by pair on the first run and not read again.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str, links: DataFrame):
        super().__init__(spark, inbox, root)
        self._starting_pairs = self._kept(
            "starting_pairs", _PAIR_SCHEMA, PAIR_COLUMNS, bucket_by=PAIR_COLUMNS
        )
        self._starting_pairs.open(lambda: friend_pairs(links))
        edits_schema = "user_a BIGINT, user_b BIGINT, event_id BIGINT, user_id BIGINT, kind STRING, event_at TIMESTAMP"
        self._edits = self._kept(
            "edits", edits_schema, [*PAIR_COLUMNS, "event_id"], bucket_by=PAIR_COLUMNS
        )
        schema = (
            "user_a BIGINT, user_b BIGINT, old_relation STRING, new_relation STRING, "
            "edits BIGINT, last_event_at TIMESTAMP"
        )
        self._table = self._kept(
            "friendship_status", schema, PAIR_COLUMNS, bucket_by=PAIR_COLUMNS
        )

    def updates(self) -> DataFrame:
        edits = valid_events(self._log("friend_events")).where("user_id <> friend_id")
        return with_pair(edits).select(*self._edits.columns)

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        self._edits.merge(updates.distinct(), batch_id)
        affected_pairs = materialize(updates.select(*PAIR_COLUMNS).distinct())
        last_is_add = "max_by(kind = 'add', struct(event_at, event_id))"
        status = (
            self._edits.read(affected_pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(
                expr(f"{last_is_add} FILTER (WHERE user_id = user_a) AS a_added"),
                expr(f"{last_is_add} FILTER (WHERE user_id = user_b) AS b_added"),
                expr("count(1) AS edits"),
                expr("max(event_at) AS last_event_at"),
            )
            .join(self._starting_pairs.read(affected_pairs), PAIR_COLUMNS, "left")
            .selectExpr(
                "*",
                _relation_sql("a_lists", "b_lists") + "AS old_relation",
                _relation_sql(
                    "coalesce(a_added, a_lists)", "coalesce(b_added, b_lists)"
                )
                + "AS new_relation",
            )
        )
        self._table.merge(status, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
