"""Approximate queries that trade a small, known error for a much lower compute cost."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import estimates
from kithgraph.operators.links import PAIR_COLUMNS
from kithgraph.operators.paths import estimate_betweenness
from kithgraph.operators.similarity import most_similar_lists
from kithgraph.plans.inputs import friend_graph, links, profiles
from kithgraph.sources.results import write_table
from kithgraph.workspace import frees_scratch, new_path


@frees_scratch
def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count and mean mutual friends per friendship using wedge sampling."""
    return estimates.estimate_triangle_count(friend_graph(spark, data_dir))


@frees_scratch
def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two and three hops of each user."""
    return estimates.estimate_neighbourhood_sizes(friend_graph(spark, data_dir))


@frees_scratch
def approx_separation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within each distance from one to eight hops."""
    return estimates.estimate_distance_distribution(friend_graph(spark, data_dir))


@frees_scratch
def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with friend-list similarity of at least 0.5. Scores are exact, but a few pairs may be missed."""
    return most_similar_lists(links(spark, data_dir), Fraction(1, 2)).select(
        *PAIR_COLUMNS, "similarity"
    )


@frees_scratch
def approx_return_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of link reciprocation delay by month."""
    return estimates.estimate_reciprocation_delays(links(spark, data_dir))


@frees_scratch
def approx_state_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct users linked from each state or pair of states, using one saved sketch per state."""
    sketches = estimates.audience_sketches(
        links(spark, data_dir), profiles(spark, data_dir)
    )
    saved_sketches = write_table(
        sketches, output or new_path(spark, "audience-sketches")
    )
    return estimates.estimate_pairwise_audiences(saved_sketches)


@frees_scratch
def approx_betweenness(
    spark: SparkSession, data_dir: str, relative_error: float = 0.1
) -> DataFrame:
    """Estimate each user's betweenness centrality to identify brokers."""
    return estimate_betweenness(friend_graph(spark, data_dir), relative_error)
