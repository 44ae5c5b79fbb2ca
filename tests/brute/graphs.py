"""Reference implementations of DBSCAN clustering and shortest paths."""

import heapq

import numpy as np

from tests.brute.geometry import components
from tests.brute.tables import group_by_key


def density_clusters(positions, radius, min_points):
    """Run DBSCAN on a mapping from id to position and return ``(id, role, cluster)`` tuples."""
    ids = np.array(list(positions))
    points = np.array(list(positions.values()))
    neighbours = {
        key: ids[np.hypot(*(points - point).T) <= radius + 1e-12].tolist()
        for key, point in positions.items()
    }
    core_ids = {key for key in neighbours if len(neighbours[key]) >= min_points}
    core_labels = {
        key: min(component)
        for key, component in components(
            (a, b) for a in core_ids for b in neighbours[a] if b in core_ids
        ).items()
    }
    labels = {
        key: min(
            (core_labels[other] for other in neighbours[key] if other in core_ids),
            default=None,
        )
        for key in neighbours
    }
    return [
        (
            key,
            "core" if key in core_ids else "noise" if label is None else "border",
            label,
        )
        for key, label in labels.items()
    ]


def shortest_distances(edges, sources):
    """Run Dijkstra on undirected ``(a, b, length)`` edges and return ``(x, y, distance or None)`` for each node."""
    adjacency = group_by_key(
        pair for a, b, length in edges for pair in ((a, (b, length)), (b, (a, length)))
    )
    distances = {}
    queue = sorted((0.0, node) for node in sources)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, neighbour))
    return [(*node, distances.get(node)) for node in adjacency]
