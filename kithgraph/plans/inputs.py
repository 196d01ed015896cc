"""Loaders for the input tables and graphs shared by most named queries."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph import FriendGraph, ListGraph
from kithgraph.sources.tables import read_table


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_links")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def friend_graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    return FriendGraph.from_links(links(spark, data_dir))


def list_graph(spark: SparkSession, data_dir: str) -> ListGraph:
    return ListGraph(links(spark, data_dir))
