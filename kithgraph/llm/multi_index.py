"""The inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells from two small codebooks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
ROWS_PER_BATCH = 2048


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    epsilon = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(1, keepdims=True, initial=0), epsilon)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), epsilon)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's constant squared-norm term."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    batches = np.array_split(points, -(-len(points) // ROWS_PER_BATCH))
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [_squared_distances(batch, centroids).argmin(1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two halves of a vector. Cell ``i * side + j`` pairs their centroids ``i`` and ``j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> MultiIndex:
        return cls(
            tuple(
                _fit_kmeans(half, codebook_size, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Compute centroid distances per half, rounded so that cell assignment is independent of batch and machine."""
        halves = np.array_split(vectors, 2, axis=1)
        return [
            np.rint(_squared_distances(half, codebook) * 2**24)
            for half, codebook in zip(halves, self.codebooks)
        ]

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells, closest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. Each step
        picks the nearest of the rows' next unvisited cells, which avoids scoring the full grid.
        """
        distances = self._half_distances(vectors)
        vector_indices = np.arange(len(vectors))
        centroid_orders = [
            np.argsort(half, 1, kind="stable")[:, :num_cells] for half in distances
        ]
        row_distances, column_distances = (
            np.take_along_axis(half, order, 1)
            for half, order in zip(distances, centroid_orders)
        )
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        visit_counts = np.zeros(row_distances.shape, np.int64)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), min(num_cells, self.side**2)), np.int64)
        for step in range(cells.shape[1]):
            row = frontier[:, : step + 1].argmin(1)
            column = visit_counts[vector_indices, row]
            cells[:, step] = (
                centroid_orders[0][vector_indices, row] * self.side
                + centroid_orders[1][vector_indices, column]
            )
            visit_counts[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )
        return cells

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of cells probed from ``vector`` to reach each of ``cells``."""
        row_distances, column_distances = (
            half[0] for half in self._half_distances(vector[None, :])
        )
        targets, inverse = np.unique(cells, return_inverse=True)
        target_distances = (
            row_distances[targets // self.side] + column_distances[targets % self.side]
        )
        sorted_columns = np.sort(column_distances)
        return np.array(
            [
                np.searchsorted(sorted_columns, distance - row_distances, "right").sum()
                for distance in target_distances
            ]
        )[inverse]
