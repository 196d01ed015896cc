"""Connected and strongly connected components.

Both algorithms use hashes as component labels. ``xxhash64`` of a single ``bigint`` is a bijection, so
labels never collide, and taking their ``min`` selects a pseudorandom node.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from kithgraph.operators.graph import ListGraph
from kithgraph.operators.links import PAIR_COLUMNS, both_directions
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.workspace import materialize, measure, release, row_count


def connected_components(
    users: DataFrame, edges: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``component_id`` (the minimum reachable ``user_id``) and ``component_size`` to ``users``.

    ``edges`` has ``user_a, user_b``, both of which must be in ``users``. If given, ``scope_columns`` must
    exist in both DataFrames, and each combination of their values is treated as a separate graph.
    """
    return _labels_to_components(
        _component_labels(users, edges, scope_columns), scope_columns
    )


def _labels_to_components(
    labelled: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace ``label`` with the minimum ``user_id`` and the size of its component."""
    labelled = materialize(labelled)
    group_keys = [*scope_columns, "label"]
    components = labelled.groupBy(*group_keys).agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(labelled, components, group_keys).drop("label")


def _component_labels(
    users: DataFrame, edges: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a component ``label`` to each user using graph contraction (Lacki et al., 2018).

    Each node points to the minimum hash in its neighbourhood and takes that node's pointer as its
    label. The graph is then contracted to the edges between different labels. It shrinks by a constant
    factor even on a path graph, so the number of iterations is logarithmic.
    """
    node_keys = [*scope_columns, "user_id"]
    edges = materialize(
        edges.selectExpr(
            *scope_columns,
            *(f"xxhash64({endpoint}) AS {endpoint}" for endpoint in PAIR_COLUMNS),
        )
    )
    label_mappings = []
    while row_count(edges):
        min_label = expr("least(user_id, min(friend_id)) AS label")
        pointers = materialize(
            both_directions(edges, *scope_columns).groupBy(*node_keys).agg(min_label)
        )
        label_mappings.append(materialize(_relabel(pointers, pointers, scope_columns)))
        labelled_edges = HotKeys.find(
            edges, *([*scope_columns, endpoint] for endpoint in PAIR_COLUMNS)
        ).at_both_ends(edges, label_mappings[-1], scope=scope_columns)
        cross_edges = labelled_edges.where("label_a <> label_b").selectExpr(
            *scope_columns,
            "least(label_a, label_b) AS user_a",
            "greatest(label_a, label_b) AS user_b",
        )
        contracted_edges = materialize(cross_edges.distinct())
        release(edges, pointers)
        edges = contracted_edges

    hashed_users = users.withColumn("label", xxhash64("user_id"))
    if not label_mappings:
        return hashed_users
    # Compose the mappings in reverse, smallest first, so the large tables are joined only once.
    labels = reduce(
        lambda acc, mapping: _relabel(mapping, acc, scope_columns),
        reversed(label_mappings),
    )
    return _relabel(hashed_users, labels, scope_columns, HotKeys())


def _relabel(
    df: DataFrame,
    labels: DataFrame,
    scope_columns: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace each row's ``label`` with that node's label in ``labels``, leaving unmatched rows unchanged."""
    join_keys = [*scope_columns, "label"]
    hot_keys = HotKeys.find(df, join_keys) if hot_keys is None else hot_keys
    label_mapping = labels.selectExpr(
        *scope_columns, "user_id AS label", "label AS onward"
    )
    joined = hot_keys.lookup(df, label_mapping, join_keys, "left")
    return joined.withColumn("label", coalesce("onward", "label")).select(*df.columns)


def strong_components(graph: ListGraph) -> DataFrame:
    """Return the strongly connected components as ``user_id, component_id, component_size``.

    Friends are mutually reachable by definition, so friendship components are contracted first. Only
    the one-way links between them are searched for cycles.
    """
    non_self_pairs = graph.pairs.where("user_a <> user_b")
    users = both_directions(non_self_pairs).select("user_id").distinct()
    friend_components = materialize(_component_labels(users, graph.friends.edges))
    one_way_links = non_self_pairs.where("NOT reciprocal").selectExpr(
        "if(a_lists, user_a, user_b) AS user_a", "if(a_lists, user_b, user_a) AS user_b"
    )
    labelled_links = HotKeys.find(graph.pairs, *PAIR_COLUMNS).at_both_ends(
        one_way_links, friend_components
    )
    arcs = (
        labelled_links.where("label_a <> label_b")
        .select("label_a", "label_b")
        .toDF(*PAIR_COLUMNS)
        .distinct()
    )
    return _labels_to_components(_relabel(friend_components, _cycle_labels(arcs)))


def _cycle_labels(arcs: DataFrame) -> DataFrame:
    """Return ``user_id, label`` for the nodes on a cycle of the arcs ``user_a -> user_b``.

    The label is the minimum node id in the strongly connected component. Each node is coloured with its
    minimum upstream and downstream hashes. Nodes where the two match form a complete component, and no
    other component spans different colours, so the graph decomposes quickly.
    """
    results = [arcs.selectExpr("user_a AS user_id", "user_a AS label").limit(0)]
    for seed in count():
        arcs = _trim_sources_and_sinks(materialize(arcs))
        if not row_count(arcs):
            return union_all(results)
        colours = materialize(
            _propagate_min_labels(arcs, seed)
            .groupBy("user_id")
            .agg(
                expr("min(label) FILTER (WHERE along) AS upstream"),
                expr("min(label) FILTER (WHERE NOT along) AS downstream"),
            )
        )
        resolved_nodes = colours.where("upstream = downstream").selectExpr(
            "user_id", "upstream AS label"
        )
        results.append(
            _labels_to_components(resolved_nodes).selectExpr(
                "user_id", "component_id AS label"
            )
        )
        arcs = (
            HotKeys.find(arcs, *PAIR_COLUMNS)
            .at_both_ends(arcs, colours.where("upstream <> downstream"))
            .where("upstream_a = upstream_b AND downstream_a = downstream_b")
            .select(*PAIR_COLUMNS)
        )


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop the arcs of nodes that have only incoming or only outgoing arcs."""
    internal_nodes = (
        arcs.selectExpr("stack(2, user_a, true, user_b, false) AS (user_id, leaves)")
        .groupBy("user_id")
        .agg(expr("min(leaves) <> max(leaves) AS passable"))
        .where("passable")
        .select("user_id")
    )
    return materialize(
        HotKeys.find(arcs, *PAIR_COLUMNS).at_both_ends(arcs, internal_nodes)
    )


def _propagate_min_labels(arcs: DataFrame, seed: int) -> DataFrame:
    """Propagate the minimum hash forwards and backwards along the arcs and return ``along, user_id, label``.

    Each node receives labels from its neighbours and from the ``origin`` of its current label. This
    pointer jumping speeds up convergence on long paths.
    """
    node_keys = ["along", "user_id"]
    message_routes = arcs.selectExpr(
        "stack(2, true, user_b, user_a, false, user_a, user_b) AS (along, listener, user_id)"
    )
    labels = materialize(
        both_directions(arcs)
        .select("user_id")
        .distinct()
        .selectExpr(
            "explode(array(true, false)) AS along",
            "user_id",
            "user_id AS origin",
            f"xxhash64({seed}, user_id) AS label",
        )
    )
    hot_keys = HotKeys.find(message_routes, node_keys)
    while True:
        shortcuts = labels.selectExpr(
            "along", "user_id AS listener", "explode(array(user_id, origin)) AS user_id"
        )
        messages = (hot_keys | HotKeys.find(labels, ["along", "origin"])).lookup(
            message_routes.unionByName(shortcuts), labels, node_keys
        )
        updated, metrics = measure(
            messages.groupBy("along", "listener")
            .agg(
                expr("min_by(origin, label) AS origin"),
                expr("min(label) AS lowest"),
                expr("min(label) FILTER (WHERE user_id = listener) AS before"),
            )
            .toDF(*node_keys, "origin", "label", "before"),
            changed="count_if(label < before)",
        )
        release(labels)
        labels = updated
        if not metrics["changed"]:
            return labels
