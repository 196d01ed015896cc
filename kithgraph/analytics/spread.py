"""Network diffusion: seed selection over friend lists and temporal reachability over add events."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from kithgraph.operators.changes import valid_adds
from kithgraph.operators.links import LINK_COLUMNS, distinct_links, linked_users
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.workspace import materialize, measure, release, row_count

_SEED_SCHEMA = "place INT, user_id BIGINT, audience BIGINT, gained BIGINT, reached BIGINT, reached_share DOUBLE"


def select_seed_users(
    links: DataFrame, k: int = 20, shortlist_size: int = 512
) -> DataFrame:
    """Select up to ``k`` seed users by greedy maximum coverage of their audiences.

    An audience is the user plus everyone who lists them; lower ids win ties. Selection stops early once all
    users are covered. Marginal gains never increase, so seeds come from a shortlist while they beat the best
    gain outside it, after which the shortlist is rebuilt. ``shortlist_size`` does not affect the result.
    """
    links = materialize(distinct_links(links, keep_self=False))
    users = materialize(linked_users(links))
    uncovered = links.unionByName(users.selectExpr("user_id", "user_id AS friend_id"))
    seeds: list[Row] = []
    while len(seeds) < k:
        top_gains = _get_top_marginal_gains(
            uncovered.withColumn("people", lit(1)), shortlist_size + 1
        )
        if not top_gains:
            break
        seeds += _select_from_shortlist(
            top_gains[:shortlist_size],
            top_gains[shortlist_size:],
            uncovered,
            k - len(seeds),
        )
        if len(seeds) < k:
            covered = uncovered.where(
                col("friend_id").isin([seed.friend_id for seed in seeds])
            )
            uncovered = materialize(
                lookup(
                    uncovered,
                    covered.select("user_id").distinct(),
                    "user_id",
                    "left_anti",
                )
            )

    seed_links = links.where(col("friend_id").isin([seed.friend_id for seed in seeds]))
    in_degrees = dict(seed_links.groupBy("friend_id").count().collect())
    rows = []
    coverage = 0
    for rank, (user_id, gain) in enumerate(seeds, 1):
        coverage += gain
        rows.append(
            (
                rank,
                user_id,
                in_degrees.get(user_id, 0) + 1,
                gain,
                coverage,
                coverage / row_count(users),
            )
        )
    return links.sparkSession.createDataFrame(rows, _SEED_SCHEMA)


def _get_top_marginal_gains(audiences: DataFrame, k: int) -> list[Row]:
    gains = audiences.groupBy("friend_id").agg(F.sum("people").alias("gained"))
    return gains.orderBy(desc("gained"), "friend_id").take(k)


def _select_from_shortlist(
    shortlist: list[Row], runners_up: list[Row], uncovered: DataFrame, k: int
) -> list[Row]:
    """Return the next seeds guaranteed to be in ``shortlist``. Users covered by the same candidates share a row."""
    coverage_groups = materialize(
        uncovered.where(
            col("friend_id").isin([candidate.friend_id for candidate in shortlist])
        )
        .groupBy("user_id")
        .agg(sort_array(collect_list("friend_id")).alias("heard"))
        .groupBy("heard")
        .agg(count("*").alias("people"))
    )
    seeds = shortlist[:1]
    while len(seeds) < k:
        uncovered_groups = coverage_groups.where(
            ~arrays_overlap("heard", lit([seed.friend_id for seed in seeds]))
        )
        best = _get_top_marginal_gains(
            uncovered_groups.withColumn("friend_id", explode("heard")), 1
        )
        if (
            not best
            or min(best + runners_up, key=lambda row: (-row.gained, row.friend_id))
            != best[0]
        ):
            break
        seeds += best
    release(coverage_groups)
    return seeds


def trace_exposure(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``user_id, exposed_at, via_id``: the earliest arrival along time-respecting paths of add events.

    Paths start at the distinct ``sources``, which are excluded from the output, and may take several hops at
    one timestamp. ``via_id`` is the lowest sender id among the adds that reach the user at that time. Each
    iteration expands only the users whose arrival time just improved, until convergence.
    """
    sources = materialize(sources.select("user_id"))
    adds = (
        valid_adds(events)
        .where("user_id <> friend_id")
        .selectExpr(*LINK_COLUMNS, "unix_micros(event_at) AS at")
    )
    adds_to_non_sources = lookup(
        adds, sources.toDF("friend_id"), "friend_id", "left_anti", row_count(sources)
    )
    adds = materialize(adds_to_non_sources.distinct())
    hot_keys = HotKeys.find(adds, "user_id")

    def propagate_from(senders: DataFrame) -> DataFrame:
        return hot_keys.lookup(
            adds, senders.select("user_id", "since"), "user_id"
        ).where("at >= since")

    exposed = sources.selectExpr("user_id", f"{-(2**63)}L AS since", "true AS improved")
    frontier_size = row_count(sources)
    while frontier_size:
        arrivals = propagate_from(exposed.where("improved")).selectExpr(
            "friend_id AS user_id", "at"
        )
        merged = (
            union_all([exposed, arrivals])
            .groupBy("user_id")
            .agg(
                expr("least(min(since), min(at)) AS since"),
                expr("NOT min(since) <=> least(min(since), min(at)) AS improved"),
            )
        )
        merged, metrics = measure(merged, improved="count_if(improved)")
        release(exposed)
        exposed = merged
        frontier_size = metrics["improved"]
    first_exposures = (
        propagate_from(exposed)
        .groupBy("friend_id")
        .agg(F.min(struct("at", "user_id")).alias("first"))
    )
    return first_exposures.selectExpr(
        "friend_id AS user_id",
        "timestamp_micros(first.at) AS exposed_at",
        "first.user_id AS via_id",
    )
