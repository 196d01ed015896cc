"""Single-machine reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.support import stored_rows

Graph = dict[int, set[int]]


def read_lists(data_dir: str) -> Graph:
    adjacency = defaultdict(set)
    for user, friend, _ in stored_rows(data_dir, "friend_links"):
        if user is not None and friend is not None:
            adjacency[user].add(friend)
    return dict(adjacency)


def read_friends(data_dir: str) -> Graph:
    adjacency = read_lists(data_dir)
    friends = {
        u: {v for v in ids if v != u and u in adjacency.get(v, ())}
        for u, ids in adjacency.items()
    }
    return {user: ids for user, ids in friends.items() if ids}


def within(graph: Graph, users: set[int]) -> Graph:
    return {user: graph[user] & users for user in users}


def distances(graph: Graph, source: int) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph.get(user, ()):
            if friend not in hops:
                hops[friend] = hops[user] + 1
                queue.append(friend)
    return hops


def components(graph: Graph) -> dict[int, tuple[int, int]]:
    """Map each user to the minimum ID and size of their connected component."""
    component_by_user = {}
    for user in graph:
        if user not in component_by_user:
            members = distances(graph, user)
            component_by_user.update(
                dict.fromkeys(members, (min(members), len(members)))
            )
    return component_by_user


def core_numbers(graph: Graph) -> dict[int, int]:
    core_by_user, remaining, k = {}, set(graph), 0
    while remaining:
        degree, user = min((len(graph[user] & remaining), user) for user in remaining)
        core_by_user[user] = k = max(k, degree)
        remaining.remove(user)
    return core_by_user


def truss(graph: Graph) -> set[tuple[int, int, int]]:
    while True:
        pruned = {
            u: {v for v in ids if len(ids & graph[v]) >= 2} for u, ids in graph.items()
        }
        if pruned == graph:
            return {
                (u, v, len(ids & graph[v]))
                for u, ids in graph.items()
                for v in ids
                if u < v
            }
        graph = pruned


def maximal_cliques(graph: Graph) -> list[tuple[int, ...]]:
    cliques = []
    queue = [((user,), ids) for user, ids in graph.items()]
    for members, common_neighbors in queue:
        if not common_neighbors:
            cliques.append(members)
        queue += [
            ((*members, v), common_neighbors & graph[v])
            for v in common_neighbors
            if v > members[-1]
        ]
    return cliques


def betweenness(graph: Graph) -> dict[int, float]:
    """Compute betweenness with Brandes's algorithm, vectorized with a row per user and a column per source."""
    row_by_user = {user: row for row, user in enumerate(graph)}
    neighbor_rows = [[row_by_user[friend] for friend in ids] for ids in graph.values()]

    def sum_over_neighbors(values: np.ndarray) -> np.ndarray:
        return np.stack([values[indices].sum(0) for indices in neighbor_rows])

    path_counts = np.eye(len(graph))
    levels = [path_counts > 0]
    while levels[-1].any():
        new_path_counts = sum_over_neighbors(path_counts * levels[-1]) * (
            path_counts == 0
        )
        levels.append(new_path_counts > 0)
        path_counts += new_path_counts
    dependency = np.zeros_like(path_counts)
    for level, next_level in zip(levels[-3:0:-1], levels[-2:0:-1]):
        dependency += (
            level
            * path_counts
            * sum_over_neighbors(
                next_level * (1 + dependency) / np.maximum(path_counts, 1)
            )
        )
    return dict(zip(graph, dependency.sum(1) / 2))


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    volumes = Counter(community[u] for u, ids in graph.items() for _ in ids)
    internal_degree = sum(
        community[u] == community[v] for u, ids in graph.items() for v in ids
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def similar_pairs(adjacency: Graph, threshold: float) -> dict[tuple[int, int], float]:
    eligible_users = sorted(user for user, ids in adjacency.items() if len(ids) >= 5)
    similarities = (
        ((a, b), len(adjacency[a] & adjacency[b]) / len(adjacency[a] | adjacency[b]))
        for a, b in combinations(eligible_users, 2)
    )
    return {pair: jaccard for pair, jaccard in similarities if jaccard >= threshold}
