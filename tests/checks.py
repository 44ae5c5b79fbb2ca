"""Invariant checks for results with no single correct value: buffers, simplified rings, tiles and cluster centres."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.brute.formats import read_wkt
from tests.brute.geometry import Shape, is_valid
from tests.brute.tables import group_by_key


def check_buffer(shape, buffer_wkt, distance):
    """Assert that the buffer is valid and that its boundary and coverage match the distance to within 1%."""
    buffered = Shape(read_wkt(buffer_wkt))
    assert is_valid(buffered.geometry)
    boundary_points = np.concatenate([buffered.ends[:, 0], buffered.ends.mean(axis=1)])
    assert np.allclose(shape.distances(boundary_points), distance, rtol=0.01)
    rng = np.random.default_rng(0)
    samples = rng.choice(shape.ends[:, 0], 20) + rng.uniform(
        -2 * distance, 2 * distance, (20, 2)
    )
    for sample, sample_distance in zip(samples.tolist(), shape.distances(samples)):
        if not math.isclose(sample_distance, distance, rel_tol=0.01):
            assert (buffered.locate(sample) != "exterior") == (
                sample_distance < distance or shape.locate(sample) != "exterior"
            )
    return buffered


def douglas_peucker(path, tolerance):
    distances = Shape(("LineString", [path[0], path[-1]])).distances(path)
    farthest = int(distances.argmax())
    if distances[farthest] <= tolerance:
        return [path[0], path[-1]]
    return douglas_peucker(path[: farthest + 1], tolerance)[:-1] + douglas_peucker(
        path[farthest:], tolerance
    )


def check_simplified_ring(ring, simplified, tolerance):
    """Assert that the simplified ring is a subsequence with both endpoints and drops only vertices within tolerance."""
    assert len(simplified) >= 4 and (simplified[0], simplified[-1]) == (
        ring[0],
        ring[-1],
    )
    start = 0
    for vertex_no, position in enumerate(simplified[1:], 2):
        end = (
            len(ring) - 1
            if vertex_no == len(simplified)
            else ring.index(position, start + 1)
        )
        assert Shape(("LineString", [ring[start], position])).distances(
            ring[start : end + 1]
        ).max() <= tolerance * (1 + 1e-9)
        start = end


def check_tiles(tiles, positions):
    """Assert that at most 64 balanced tiles partition the points.

    A tile may hold at most 1/32 of the points plus the largest number of points sharing one position.
    """
    points = np.array(positions)
    capacity = math.ceil(len(points) / 32) + max(Counter(positions).values())
    assert (
        sorted(tile[0] for tile in tiles) == list(range(len(tiles)))
        and len(tiles) <= 64
    )
    assert sum(tile[-1] for tile in tiles) == len(points)
    for _, *bounds, count in tiles:
        assert (
            count
            == ((points >= bounds[:2]) & (points < bounds[2:])).all(axis=1).sum()
            <= capacity
        )
    for a, b in combinations(tiles, 2):
        assert (
            a.xmax <= b.xmin or b.xmax <= a.xmin or a.ymax <= b.ymin or b.ymax <= a.ymin
        )


def check_centres(rows, positions):
    """Assert that each point is assigned to the nearest of up to 16 converged cluster centres.

    The within-cluster sum of squares (inertia) must be at most 25% above that of a 4x4 grid.
    """

    def compute_inertia(labels):
        return sum(
            ((group - np.mean(group, axis=0)) ** 2).sum()
            for group in group_by_key(zip(labels, points)).values()
        )

    assert sorted(row[0] for row in rows) == sorted(positions)
    points = np.array([positions[row[0]] for row in rows])
    assigned_centres = np.array([(row.centre_x, row.centre_y) for row in rows])
    centres = np.unique(assigned_centres, axis=0)
    cost = ((points - assigned_centres) ** 2).sum(axis=1)
    assert {row.cluster for row in rows} == set(range(len(centres))) and len(
        centres
    ) == min(16, len(set(positions.values())))
    assert np.allclose(cost, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1))
    assert compute_inertia(row.cluster for row in rows) >= 0.99 * cost.sum()
    cells = np.minimum(
        4 * (points - points.min(axis=0)) // np.maximum(np.ptp(points, axis=0), 1e-300),
        3,
    )
    assert cost.sum() <= 1.25 * compute_inertia(map(tuple, cells))
