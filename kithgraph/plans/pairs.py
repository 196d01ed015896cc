"""Queries on user pairs and their mutual friends."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import mutuals, ties
from kithgraph.operators.links import pair_relations
from kithgraph.operators.similarity import similar_lists
from kithgraph.operators.two_step import second_degree_counts, suggest_friends
from kithgraph.plans.inputs import friend_graph, links, list_graph, profiles
from kithgraph.sources.results import write_table
from kithgraph.sources.tables import read_table
from kithgraph.workspace import frees_scratch, new_path


@frees_scratch
def friend_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate links into pairs, marking unreciprocated ones, then write and return the table."""
    return write_table(
        pair_relations(links(spark, data_dir)), output or new_path(spark, "pairs")
    )


@frees_scratch
def all_pairs_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and states of the mutual friends of each pair of friends."""
    return mutuals.get_named_mutual_friends(
        list_graph(spark, data_dir), profiles(spark, data_dir)
    )


@frees_scratch
def pair_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's relation and the names and states of its mutual friends."""
    requests = read_table(spark, data_dir, "pair_requests")
    return mutuals.lookup_mutual_friends(
        requests, list_graph(spark, data_dir), profiles(spark, data_dir)
    )


@frees_scratch
def top_mutual_pairs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the most mutual friends within each state."""
    return mutuals.get_top_pairs_by_state(
        list_graph(spark, data_dir), profiles(spark, data_dir)
    )


@frees_scratch
def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, suggest the ten unlinked users with the most mutual friends."""
    return suggest_friends(list_graph(spark, data_dir))


@frees_scratch
def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact number of friends of friends."""
    return second_degree_counts(friend_graph(spark, data_dir))


@frees_scratch
def pair_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four neighbourhood-based link prediction scores for each requested pair, friends or not."""
    requests = read_table(spark, data_dir, "pair_requests")
    return ties.score_requests(requests, friend_graph(spark, data_dir))


@frees_scratch
def tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each friendship by neighbourhood overlap and flag local bridges."""
    return ties.compute_tie_strength(friend_graph(spark, data_dir))


@frees_scratch
def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by mutual-friend count, with names and states."""
    return ties.rank_friends(friend_graph(spark, data_dir), profiles(spark, data_dir))


@frees_scratch
def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's unreciprocated incoming links by mutual-friend count."""
    return ties.rank_unreciprocated_links(list_graph(spark, data_dir))


@frees_scratch
def best_introducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested pair of non-friends, select the mutual friend with the strongest ties to both."""
    requests = read_table(spark, data_dir, "pair_requests")
    return ties.select_introducers(requests, friend_graph(spark, data_dir))


@frees_scratch
def unfriending_by_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of friendships that ended, grouped by mutual-friend count."""
    return ties.compute_unfriend_rates(
        friend_graph(spark, data_dir), read_table(spark, data_dir, "friend_events")
    )


@frees_scratch
def similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs with friend-list similarity of at least 0.8, which is typical of cloned accounts."""
    return similar_lists(links(spark, data_dir), Fraction(4, 5))
