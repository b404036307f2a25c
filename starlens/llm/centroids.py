"""Balanced spherical clustering and an in-memory graph for approximate nearest-centroid search."""

import numpy as np

from starlens.llm.vectors import rank_within_groups, unit_rows

_SPLIT_ITERATIONS = 6
_NUM_NEIGHBOURS = 24
_NUM_ENTRY_POINTS = 32
_ROW_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 16_384
# Added to all distances so that ratios stay finite when a point coincides with a centroid.
_MIN_DISTANCE = 0.01


def fit_balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids by bisecting k-means, splitting at the quantile that balances cluster sizes."""
    if count == 1:
        return unit_rows(points.sum(axis=0, keepdims=True))
    k_left = count // 2
    split_index = len(points) * k_left // count
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, k_left),
            fit_balanced_centroids(right, count - k_left),
        ]
    )


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with a few long-range edges to keep it connected."""

    def __init__(self, centroids: np.ndarray, names: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        self.names = names
        count = len(centroids)
        k = min(_NUM_NEIGHBOURS, count - 1)
        knn_edges = [
            np.argpartition(-batch @ self.centroids.T, k, axis=1)[:, : k + 1].copy()
            for batch in np.split(
                self.centroids, range(_ROW_BATCH_SIZE, count, _ROW_BATCH_SIZE)
            )
        ]
        long_edges = (
            np.arange(count)[:, None] + (1 << np.arange(0, count.bit_length(), 2))
        ) % count
        self._links = np.hstack([np.vstack(knn_edges), long_edges])
        self._entries = np.unique(
            np.linspace(0, count - 1, _NUM_ENTRY_POINTS).astype(np.int64)
        )

    def search(
        self, points: np.ndarray, beam_width: int, ratio: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each point's `beam_width` nearest centroids by beam search.

        Centroids within `ratio` times the smallest distance are included too. All points are
        searched together. Each iteration expands the newly selected centroids, until none are
        added. Returns point row indices, centroid names and distances, nearest first per point.
        """
        points = points.astype(np.float32)
        count = len(self.centroids)
        visited = np.zeros(len(points) * count, bool)
        cutoff = np.full(len(points), np.inf)
        selected = np.zeros(0, np.int64)
        distances = np.zeros(0)
        frontier = (np.arange(len(points))[:, None] * count + self._entries).ravel()
        while len(frontier):
            visited[frontier] = True
            frontier_distances = self._distances(points, *np.divmod(frontier, count))
            in_range = frontier_distances <= cutoff[frontier // count]
            num_previous = len(selected)
            selected = np.append(selected, frontier[in_range])
            distances = np.append(distances, frontier_distances[in_range])
            order = np.lexsort((distances, selected // count))
            selected = selected[order]
            distances = distances[order]
            rows = selected // count
            rank = rank_within_groups(rows)
            radius = ratio * distances[rank == 0]
            is_kth = rank == beam_width - 1
            cutoff[rows[is_kth]] = np.maximum(distances[is_kth], radius[rows[is_kth]])
            keep_mask = (rank < beam_width) | (distances <= radius[rows])
            rows, new_nodes = np.divmod(
                selected[keep_mask & (order >= num_previous)], count
            )
            selected = selected[keep_mask]
            distances = distances[keep_mask]
            frontier = (rows[:, None] * count + self._links[new_nodes]).ravel()
            frontier = np.unique(frontier[~visited[frontier]])
        return selected // count, self.names[selected % count], distances

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        batches = (
            slice(i, i + _PAIR_BATCH_SIZE)
            for i in range(0, len(rows), _PAIR_BATCH_SIZE)
        )
        diffs = (
            points[rows[batch]] - self.centroids[nodes[batch]] for batch in batches
        )
        squared_distances = np.concatenate(
            [np.einsum("ij,ij->i", diff, diff) for diff in diffs]
        )
        return np.sqrt(squared_distances) + _MIN_DISTANCE
