"""User groupings: connected components, clusters, ego-network components, communities and shards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, max_by, min_by

from kithgraph.operators.communities import community_hierarchy
from kithgraph.operators.components import connected_components
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import PAIR_COLUMNS, friendships, linked_users
from kithgraph.operators.neighbours import attach_endpoint_labels
from kithgraph.operators.ordering import numbered, union_all
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.operators.small_graphs import small_components
from kithgraph.operators.triangles import triangles
from kithgraph.workspace import materialize, row_count


def find_friendship_components(links: DataFrame) -> DataFrame:
    """Return the connected component of every user in ``links``. Only reciprocal links count as edges."""
    return connected_components(linked_users(links), friendships(links))


def find_scan_clusters(
    graph: FriendGraph, min_similarity: float = 0.5, min_neighbours: int = 3
) -> DataFrame:
    """Cluster users whose neighbourhoods overlap strongly (SCAN; Xu et al., 2007).

    Two friends are similar if the cosine similarity of their closed neighbourhoods is at least ``min_similarity``.
    A ``core`` has at least ``min_neighbours`` similar friends, and similar cores form a cluster. A non-core user
    similar to a core is a ``border`` of the lowest-id such cluster; any other user is an ``outsider``.
    """
    similarity_graph = FriendGraph(
        graph.ties.where(
            f"pow(common_friends + 2, 2) >= {min_similarity**2!r}D * (friends_a + 1) * (friends_b + 1)"
        ).select(*PAIR_COLUMNS)
    )
    cores = similarity_graph.degrees.where(f"friend_count >= {min_neighbours}").select(
        "user_id"
    )
    clusters = connected_components(
        cores, similarity_graph.hubs.at_both_ends(similarity_graph.edges, cores)
    )
    arcs_with_self_loops = similarity_graph.arcs.unionByName(
        cores.withColumn("friend_id", col("user_id"))
    )
    candidate_clusters = similarity_graph.hubs.lookup(
        arcs_with_self_loops, clusters, "user_id"
    ).selectExpr("friend_id AS user_id", "component_id")
    role_expr = f"""
        CASE WHEN close_friends >= {min_neighbours} THEN 'core'
             WHEN cluster_id IS NOT NULL THEN 'border'
             ELSE 'outsider' END AS standing
    """
    return (
        union_all(
            [
                graph.degrees.select("user_id"),
                similarity_graph.degrees,
                candidate_clusters,
            ]
        )
        .groupBy("user_id")
        .agg(
            expr("min(component_id) AS cluster_id"),
            expr("coalesce(max(friend_count), 0) AS close_friends"),
        )
        .selectExpr("user_id", role_expr, "cluster_id", "close_friends")
    )


def find_ego_components(graph: FriendGraph) -> DataFrame:
    """Return ``user_id, friend_id, circle_id, circle_size``: the connected components among each user's friends.

    A triangle contributes one edge to the ego network of each of its vertices. Each small ego network is
    processed within a single task, and the large ones together in one distributed search.
    """
    triangle_rows = materialize(triangles(graph))
    index = graph.lists
    ego_edges = triangle_rows.selectExpr(
        "stack(3, low, mid, high, mid, low, high, high, low, mid) AS (owner_id, user_a, user_b)"
    )
    high_degree_egos = index.long_sizes.selectExpr("user_id AS owner_id")

    def filter_ego_networks(how: str) -> list[DataFrame]:
        tables = graph.arcs.toDF("owner_id", "user_id"), ego_edges
        return [
            lookup(df, high_degree_egos, "owner_id", how, index.long_list_count)
            for df in tables
        ]

    components = small_components(
        *filter_ego_networks("left_anti"),
        graph.arc_count + 3 * row_count(triangle_rows),
    )
    if index.long_list_count:
        components = components.unionByName(
            connected_components(*filter_ego_networks("left_semi"), ["owner_id"])
        )
    return components.select(
        "owner_id", "user_id", "component_id", "component_size"
    ).toDF("user_id", "friend_id", "circle_id", "circle_size")


def detect_communities(graph: FriendGraph) -> DataFrame:
    """Return a high-modularity partition as ``user_id, friend_count, community_id, community_size``.

    Node moves can leave a community disconnected; each component becomes its own community, which can
    only increase modularity. Each small community is split within a single task, and the large ones
    together in one distributed search.
    """
    hierarchy = community_hierarchy(graph.edges, degrees=graph.degrees)
    labels = materialize(hierarchy.selectExpr("user_id", "labels[0] AS label"))
    edges = attach_endpoint_labels(
        graph.edges.select(*PAIR_COLUMNS), labels, graph.hubs
    )
    intra_edges = materialize(
        edges.where("label_a = label_b").selectExpr(*PAIR_COLUMNS, "label_a AS label")
    )
    hot_keys = HotKeys.find(labels, "label") | HotKeys.find(intra_edges, "label")

    small = (
        df.where(~hot_keys.holds("label")).withColumnRenamed("label", "owner_id")
        for df in (labels, intra_edges)
    )
    components = small_components(
        *small, row_count(labels) + row_count(intra_edges)
    ).drop("owner_id")
    if hot_keys:
        large = (
            df.where(hot_keys.holds("label")).drop("label")
            for df in (labels, intra_edges)
        )
        components = components.unionByName(connected_components(*large))
    return graph.degrees.join(components, "user_id").withColumnsRenamed(
        {"component_id": "community_id", "component_size": "community_size"}
    )


def detect_overlapping_communities(graph: FriendGraph, min_size: int = 3) -> DataFrame:
    """Return ``community_id, user_id, community_size, friends_inside``; a user may be in several communities.

    Uses ego-splitting: each user gets one persona per ego-network component, and the persona graph is
    partitioned (Epasto, Lattanzi and Paes Leme, 2017). Friendships that are not part of any triangle
    are ignored. Communities are numbered from 1 in descending order of size.
    """
    personas = (
        find_ego_components(graph)
        .where("circle_size > 1")
        .selectExpr("user_id", "friend_id", "xxhash64(user_id, circle_id) AS persona")
    )
    persona_edges = materialize(
        personas.groupBy(
            least("user_id", "friend_id"), greatest("user_id", "friend_id")
        )
        .agg(min_by("persona", "user_id"), max_by("persona", "user_id"))
        .toDF("owner_a", "owner_b", *PAIR_COLUMNS)
    )
    labels = materialize(
        community_hierarchy(persona_edges).selectExpr("user_id", "labels[0] AS label")
    )
    members = materialize(
        HotKeys.find(persona_edges, *PAIR_COLUMNS)
        .at_both_ends(persona_edges, labels)
        .where("label_a = label_b")
        .selectExpr("label_a AS label", "stack(2, owner_a, owner_b) AS user_id")
        .groupBy("label", "user_id")
        .agg(count("*").alias("friends_inside"))
    )
    sizes = (
        members.groupBy("label")
        .agg(count("*").alias("community_size"), expr("-count(1) AS largest_first"))
        .where(f"community_size >= {min_size}")
    )
    communities = numbered(sizes, ["largest_first", "label"], "community_id")
    memberships = lookup(members, communities, "label")
    return memberships.select(
        "community_id", "user_id", "community_size", "friends_inside"
    )


def assign_shards(graph: FriendGraph, shard_count: int = 16) -> DataFrame:
    """Return ``user_id, shard``, co-locating communities in shards whose sizes differ by at most one user.

    Users are sorted by their community hierarchy and split into equal ranges, so each shard boundary
    splits at most one community per level.
    """
    ranked = numbered(
        community_hierarchy(graph.edges, degrees=graph.degrees),
        ["labels", "user_id"],
        "position",
    )
    shard_expr = (
        f"int((position - 1) * {shard_count} DIV {max(graph.user_count, 1)}) AS shard"
    )
    return ranked.selectExpr("user_id", shard_expr)
