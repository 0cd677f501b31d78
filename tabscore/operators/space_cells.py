"""K-d tree partitioning by median splits, used across tasks for the neighbour join and again within each task."""

from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 1024
_ROUNDING_ALLOWANCE = 1 + 1e-9


class SpaceCells(NamedTuple):
    """A k-d tree rooted at node 0. Each node splits on its ``axis`` at ``cut``, or is a leaf cell if its axis is -1."""

    axis: np.ndarray
    cut: np.ndarray
    lower_half: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, most: int, fewest: int) -> "SpaceCells":
        """Build a tree whose leaves each hold at least ``fewest`` and, where possible, at most ``most`` points."""
        nodes = [points]
        axes = []
        thresholds = []
        left_children = []
        while len(axes) < len(nodes):
            node_points, nodes[len(axes)] = nodes[len(axes)], None
            axis, threshold = (
                _find_median_split(node_points, fewest)
                if len(node_points) > most
                else (-1, 0.0)
            )
            axes.append(axis)
            thresholds.append(threshold)
            left_children.append(len(nodes))
            if axis >= 0:
                nodes += [
                    node_points[node_points[:, axis] <= threshold],
                    node_points[node_points[:, axis] > threshold],
                ]
        return cls(np.array(axes), np.array(thresholds), np.array(left_children))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.axis[nodes] >= 0)):
            parents = nodes[rows]
            nodes[rows] = self.lower_half[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and leaf IDs for every pair where the leaf intersects the point's search radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        offsets = np.zeros_like(points)
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while len(rows):
            is_leaf = self.axis[nodes] < 0
            matched_rows.append(rows[is_leaf])
            matched_leaves.append(nodes[is_leaf])
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            offsets = offsets[~is_leaf]
            split_offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[nodes]] = split_offset
            crosses_split = (
                np.linalg.norm(far_offsets, axis=1)
                <= radius[rows] * _ROUNDING_ALLOWANCE
            )
            near = self.lower_half[nodes] + (split_offset > 0)
            far = self.lower_half[nodes] + (split_offset <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near, far[crosses_split]])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)


def nearest_in_memory(
    queries: np.ndarray,
    max_distance: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest neighbours within each query's ``max_distance``.

    Returns query indices, point indices and distances.
    """
    id_order = np.argsort(ids)
    distances = np.full((len(queries), k), np.inf)
    neighbours = np.full((len(queries), k), len(points))
    if len(queries) and len(points):
        points = points[id_order]
        tree = SpaceCells.around(points, max(_LEAF_POINTS, 4 * k), k)
        members = dict(_group_by_key(tree.home(points), np.arange(len(points))))

        def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
            for leaf, query_rows in _group_by_key(leaves, rows):
                for batch in np.array_split(
                    query_rows, -(-len(query_rows) // _QUERY_BATCH_SIZE)
                ):
                    dists = np.hstack(
                        [
                            distances[batch],
                            _pairwise_distances(queries[batch], points[members[leaf]]),
                        ]
                    )
                    candidates = np.hstack(
                        [neighbours[batch], np.tile(members[leaf], (len(batch), 1))]
                    )
                    distances[batch], neighbours[batch] = _select_k_smallest(
                        dists, candidates, k
                    )

        query_leaves = tree.home(queries)
        search_leaves(np.arange(len(queries)), query_leaves)
        rows, nearby_leaves = tree.within(
            queries, np.minimum(max_distance, distances[:, -1] / (1 + epsilon))
        )
        search_leaves(
            rows[nearby_leaves != query_leaves[rows]],
            nearby_leaves[nearby_leaves != query_leaves[rows]],
        )
    rows, ranks = np.nonzero(
        (neighbours < len(points)) & (distances <= max_distance[:, None])
    )
    return rows, id_order[neighbours[rows, ranks]], distances[rows, ranks]


def _find_median_split(points: np.ndarray, fewest: int) -> tuple[int, float]:
    """Find the most balanced split on the highest-variance axis that leaves at least ``fewest`` points per side.

    Returns axis -1 if there is no such split.
    """
    for axis in np.argsort(-points.std(axis=0)):
        coords = np.sort(points[:, axis])
        left_sizes = np.flatnonzero(coords[:-1] < coords[1:]) + 1
        left_sizes = left_sizes[
            (left_sizes >= fewest) & (left_sizes <= len(coords) - fewest)
        ]
        if len(left_sizes):
            return int(axis), float(
                coords[left_sizes[np.argmin(np.abs(2 * left_sizes - len(coords)))] - 1]
            )
    return -1, 0.0


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(q, p) ** 2 for q, p in zip(queries.T, points.T))
    )


def _select_k_smallest(
    distances: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` smallest entries of each row by (distance, index), sorting only the top-k candidates."""
    rows, columns = np.nonzero(
        distances <= np.partition(distances, k - 1, axis=1)[:, [k - 1]]
    )
    distances = distances[rows, columns]
    indices = indices[rows, columns]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    top_k = np.lexsort((indices, distances, rows))[starts[:, None] + np.arange(k)]
    return distances[top_k], indices[top_k]


def _group_by_key(keys: np.ndarray, values: np.ndarray):
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))
