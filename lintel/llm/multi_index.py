"""Inverted multi-index quantizer (Babenko and Lempitsky, 2012) for unit vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 15


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _centroid_distances(chunk, centroids).argmin(axis=1)
                for chunk in np.array_split(points, 16)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. A cell is a pair of centroids, so k centroids per half give k^2 cells."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> MultiIndex:
        """Run k-means separately on each half of the vectors in a shuffled sample."""
        return cls(
            *(_fit_kmeans(half, k) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each vector half to the centroids of its codebook."""
        first_half, second_half = np.array_split(vectors, 2, axis=-1)
        return _centroid_distances(first_half, self.first), _centroid_distances(
            second_half, self.second
        )

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first_distances, second_distances = self.half_distances(vectors)
        return first_distances.argmin(axis=1) * len(
            self.second
        ) + second_distances.argmin(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of their summed half distances from `query`.

        With both centroid lists sorted, the next cell is always adjacent to one already yielded, so keeping that
        frontier in a heap avoids sorting all cells.
        """
        distances = self.half_distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )

    def probe(self, query: np.ndarray, cell_sizes: list[int], budget: int) -> list[int]:
        """Return the nearest non-empty cells, stopping once they hold at least `budget` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                budget -= cell_sizes[cell]
                if budget <= 0:
                    break
        return cells

    def entries_before(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: list[int]
    ) -> list[int]:
        """Count the entries that a traversal from `query` visits before reaching each of `cells`."""
        first_distances, second_distances = self.half_distances(query)
        cell_distances = (first_distances[:, None] + second_distances).ravel()
        return [
            int(cell_sizes[cell_distances < cell_distances[cell]].sum())
            for cell in cells
        ]
