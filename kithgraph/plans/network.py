"""Queries on network structure: triangles, degrees, growth, distances and influence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import distances, overview, spread, ties, triads
from kithgraph.operators.ranking import pagerank, trustrank
from kithgraph.plans import REPORT_DATE
from kithgraph.plans.inputs import friend_graph, links, list_graph, profiles
from kithgraph.sources.tables import read_table, read_tables
from kithgraph.workspace import frees_scratch


@frees_scratch
def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship triangle with its closure time."""
    return ties.compute_triangle_closure_times(links(spark, data_dir))


@frees_scratch
def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient."""
    return ties.clustering(friend_graph(spark, data_dir))


@frees_scratch
def triadic_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by year, how many mutual friends pairs already had when they became friends."""
    return ties.count_prior_common_friends(links(spark, data_dir))


@frees_scratch
def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics: size, reciprocity, triangle count and transitivity."""
    return overview.summarize_network(list_graph(spark, data_dir))


@frees_scratch
def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree, in-degree and its rank, friend count and neighbour degree."""
    return overview.degrees(list_graph(spark, data_dir), profiles(spark, data_dir))


@frees_scratch
def degree_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and tail shares for out-degree, in-degree and mutual-friend count."""
    return overview.compute_distributions(list_graph(spark, data_dir))


@frees_scratch
def monthly_friendship_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new friendships and newly connected users by month, with running totals."""
    return overview.compute_monthly_growth(links(spark, data_dir))


@frees_scratch
def network_assortativity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the network's assortativity by degree, age and state."""
    return overview.compute_assortativity(
        friend_graph(spark, data_dir), profiles(spark, data_dir), as_of
    )


@frees_scratch
def hops_from_best_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from the highest-degree user to all other users."""
    return distances.compute_hops_from_top_hub(friend_graph(spark, data_dir))


@frees_scratch
def pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance for each requested pair."""
    requests = read_table(spark, data_dir, "pair_requests")
    return distances.compute_request_distances(requests, friend_graph(spark, data_dir))


@frees_scratch
def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank with twenty iterations over the directed link graph."""
    return pagerank(list_graph(spark, data_dir))


@frees_scratch
def trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank over the friendship graph, seeded with the accounts reviewed as genuine."""
    genuine_accounts = read_table(spark, data_dir, "account_reviews").where(
        "NOT is_fake"
    )
    return trustrank(friend_graph(spark, data_dir), genuine_accounts)


@frees_scratch
def link_triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each of the thirteen connected triad types in the directed link graph."""
    return triads.compute_triad_census(list_graph(spark, data_dir))


@frees_scratch
def campaign_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select twenty seed users for a campaign by marginal audience coverage."""
    return spread.select_seed_users(links(spark, data_dir))


@frees_scratch
def exposure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users reachable through add events from accounts reviewed as fake, with earliest exposure times."""
    events, reviews = read_tables(spark, data_dir, "friend_events", "account_reviews")
    return spread.trace_exposure(events, reviews.where("is_fake"))
