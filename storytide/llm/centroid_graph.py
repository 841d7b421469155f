"""The in-memory part of the vector index: balanced centroids and their proximity graph."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from storytide.llm.texts import expand_run_indices

# Each centroid links to DEGREE neighbours, selected from its CANDIDATES nearest centroids.
DEGREE = 16
CANDIDATES = 48

# Beam width: a search expands at least this many of the nearest centroids it has visited.
BEAM = 8

_KMEANS_SPLIT_ITERATIONS = 8

# Vector pairs per batch, sized to fit in a CPU core's cache.
_PAIR_BATCH_SIZE = 256


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the centroids of equal-sized clusters using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    num_left_clusters = num_clusters // 2
    direction = rng.normal(size=points.shape[1])
    for _ in range(_KMEANS_SPLIT_ITERATIONS):
        sorted_points = points[np.argsort(points @ direction, kind="stable")]
        left, right = np.split(
            sorted_points, [len(points) * num_left_clusters // num_clusters]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = ((left, num_left_clusters), (right, num_clusters - num_left_clusters))
    return np.vstack([fit_balanced_centroids(subset, k, rng) for subset, k in splits])


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.sqrt(np.einsum("...d,...d->...", diffs, diffs))


def _update_beams(
    beams: np.ndarray, rows: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Merge `distances` into each beam, keeping the smallest in order. `rows` must be ascending."""
    counts = np.bincount(rows, minlength=len(beams))
    beam_width = beams.shape[1]
    new_distances = np.full((len(beams), counts.max(initial=0)), np.inf)
    new_distances[expand_run_indices(counts)] = distances
    return np.sort(np.hstack([beams, new_distances]), axis=1)[:, :beam_width]


def _relative_neighbour_mask(
    centroids: np.ndarray, nearest: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate centroids that pass the relative neighbourhood rule.

    Each row's candidates are ordered nearest first. A candidate is pruned if it is closer to an
    already selected centroid than to the row's query point.
    """
    candidates = centroids[nearest]
    selected = np.ones(nearest.shape, bool)
    for rank in range(1, nearest.shape[1]):
        is_closer = (
            _euclidean_distances(candidates[:, :rank], candidates[:, rank, None])
            < distances[:, rank, None]
        )
        selected[:, rank] = ~(is_closer & selected[:, :rank]).any(axis=1)
    return selected


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph: one centroid per row, with its adjacency list in `links`."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a graph with links to diverse neighbours and long-range links at growing strides.

        The centroids are in clustering tree order, so the long-range links keep the graph connected
        and let a search escape a local cluster.
        """
        num_centroids = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        local_links = []
        for block in np.array_split(centroids, -(-num_centroids // 256)):
            nearest = np.argsort(squared_norms - 2 * block @ centroids.T, axis=1)[
                :, 1 : CANDIDATES + 1
            ]
            selected = _relative_neighbour_mask(
                centroids,
                nearest,
                _euclidean_distances(block[:, None], centroids[nearest]),
            )
            link_ranks = np.argsort(~selected, axis=1, kind="stable")[:, :DEGREE]
            local_links.append(np.take_along_axis(nearest, link_ranks, axis=1))
        long_range_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(0, num_centroids.bit_length(), 2)
        ) % num_centroids
        return cls(centroids, np.hstack([np.vstack(local_links), long_range_links]))

    def search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return point-to-centroid distances from a beam search, with infinity where unvisited.

        All searches advance together from a few evenly spaced entry points. Each expands the
        centroids in its beam and, once those are exhausted, all within `ratio` times the nearest
        distance. A step touches only visited centroids, regardless of the graph's size.
        """
        num_centroids = len(self.centroids)
        distances = np.full((len(points), num_centroids), np.inf)
        beams = distances[:, :BEAM].copy()
        # Each (point, centroid) pair is identified by its flat index into `distances`.
        entry_nodes = np.arange(0, num_centroids, math.isqrt(num_centroids))
        new_pairs = np.add.outer(
            np.arange(len(points)) * num_centroids, entry_nodes
        ).ravel()
        frontier = new_pairs[:0]
        while True:
            rows, nodes = np.divmod(new_pairs, num_centroids)
            distances[rows, nodes] = new_distances = self._measure(points, rows, nodes)
            beams = _update_beams(beams, rows, new_distances)
            frontier = np.concatenate([frontier, new_pairs])

            (rows, nodes), frontier_distances = np.divmod(
                frontier, num_centroids
            ), distances.take(frontier)
            in_beam = frontier_distances <= beams[rows, -1]
            in_radius = frontier_distances <= ratio * beams[rows, 0]
            should_expand = np.where(np.isin(rows, rows[in_beam]), in_beam, in_radius)
            if not should_expand.any():
                return distances
            neighbour_pairs = (
                rows[should_expand, None] * num_centroids
                + self.links[nodes[should_expand]]
            )
            new_pairs = np.unique(
                neighbour_pairs[np.isinf(distances.take(neighbour_pairs))]
            )
            frontier = frontier[~should_expand]

    def _measure(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the distance for each (point, centroid) pair."""
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            vectors = points.take(rows[batch], axis=0), self.centroids.take(
                nodes[batch], axis=0
            )
            distances[batch] = _euclidean_distances(*vectors)
        return distances

    def within_ratio(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return a mask of the centroids within `ratio` times each point's nearest distance."""
        distances = self.search(points, ratio)
        return distances <= ratio * distances.min(axis=1, keepdims=True)

    def assign(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroids in order, and a mask of those it is assigned to.

        A point is always assigned to its nearest centroid. A boundary point is also replicated to
        centroids within `ratio` times that distance that pass the relative neighbourhood rule.
        """
        all_distances = self.search(points, 1.0)
        nearest = np.argsort(all_distances, axis=1, kind="stable")[:, :BEAM]
        distances = np.take_along_axis(all_distances, nearest, axis=1)
        in_radius = distances <= ratio * distances[:, :1]
        selected = in_radius & _relative_neighbour_mask(
            self.centroids, nearest, distances
        )
        return nearest, selected & (np.cumsum(selected, axis=1) <= max_replicas)
