"""Low-dimensional node embeddings that give similar vectors to users who are close in the graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.learning import models
from kithgraph.learning.models import Learned
from kithgraph.operators.graph import FriendGraph, relay
from kithgraph.operators.links import PAIR_COLUMNS, both_directions, with_pair
from kithgraph.sources.results import write_table
from kithgraph.workspace import materialize, release

_HOLDOUT_PREDICATE = "(pmod(user_a, 10) + pmod(user_b, 10)) % 10 = 0"


def embed_users(
    graph: FriendGraph, output: str, dimensions: int = 32, iterations: int = 4
) -> Learned:
    """Compute a unit vector per user and write ``user_id, embedding`` to ``embeddings`` under ``output``.

    Each vector is initialised from a hash of the user id and repeatedly averaged with its neighbours,
    downweighting high-degree ones. This power iteration is a random projection of the graph's short
    random walks (Chen et al., 2019), and does not need a vocabulary on any single machine.

    A tenth of the edges is held out to report link prediction AUC against random non-edges.
    """
    self_loops = graph.degrees.selectExpr("user_id", "user_id AS friend_id")
    train_edges = both_directions(
        graph.edges.where(f"NOT {_HOLDOUT_PREDICATE}")
    ).unionByName(self_loops)
    initial_coords = [
        f"float(xxhash64('x{dim}', user_id) / pow(2, 63))" for dim in range(dimensions)
    ]
    message_coords = [f"embedding[{dim}]" for dim in range(dimensions)]

    vectors = graph.degrees.selectExpr(
        "user_id", f"array({', '.join(initial_coords)}) AS embedding"
    )
    weighted_edges = graph.hubs.lookup(
        train_edges, train_edges.groupBy("user_id").count(), "user_id"
    ).selectExpr("user_id", "friend_id", "1 / sqrt(count) AS weight")
    with relay(weighted_edges, graph.hubs, graph.arc_count) as send_messages:
        for iteration in range(iterations):
            # Recompute the initial vectors from the sender's id to avoid shuffling them.
            aggregate = partial(
                _aggregate_and_normalize,
                coordinates=message_coords if iteration else initial_coords,
            )
            next_vectors = materialize(
                graph.hubs.reduced(send_messages(vectors), "friend_id", aggregate)
            )
            release(vectors)
            vectors = next_vectors

    embeddings = write_table(vectors, f"{output}/embeddings")
    return models.report(
        embeddings, output, held_out_auc=_compute_holdout_auc(graph, embeddings)
    )


def _aggregate_and_normalize(messages: DataFrame, coordinates: list[str]) -> DataFrame:
    """Return ``user_id, embedding``, the L2-normalised weighted sum of the messages per ``friend_id``."""
    dim_cols = [f"x{dim}" for dim in range(len(coordinates))]
    norm_expr = f"greatest(sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}), 1e-30) AS length"
    embedding_expr = (
        f"array({', '.join(f'float({dim} / length)' for dim in dim_cols)}) AS embedding"
    )
    return (
        messages.groupBy("friend_id")
        .agg(
            *(
                expr(f"sum({value} * weight) AS {dim}")
                for dim, value in zip(dim_cols, coordinates)
            )
        )
        .selectExpr("*", norm_expr)
        .selectExpr("friend_id AS user_id", embedding_expr)
    )


def _compute_holdout_auc(graph: FriendGraph, embeddings: DataFrame) -> float | None:
    # Sample random pairs by hashing users into buckets and picking two per bucket with a second hash.
    buckets = graph.degrees.groupBy(
        expr(f"pmod(hash(user_id), {graph.user_count // 3 + 1})")
    ).agg(
        expr("min_by(user_id, xxhash64(user_id)) AS one"),
        expr("max_by(user_id, xxhash64(user_id)) AS other"),
    )
    negative_pairs = with_pair(buckets.where("one <> other"), "one", "other").join(
        graph.edges, PAIR_COLUMNS, "left_anti"
    )
    pairs = graph.edges.where(_HOLDOUT_PREDICATE).selectExpr(
        *PAIR_COLUMNS, "true AS friends"
    )
    pairs = pairs.unionByName(
        negative_pairs.selectExpr(*PAIR_COLUMNS, "false AS friends")
    )
    dot_product = "aggregate(zip_with(embedding_a, embedding_b, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    return models.area_under_roc(
        graph.hubs.at_both_ends(pairs, embeddings), dot_product, "friends"
    )
