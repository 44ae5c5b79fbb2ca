"""Build the valid polygons covered by closed curves that may cross and overlap."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from featurequery.kernels import cutting, exact
from featurequery.kernels.arrays import run_start_mask
from featurequery.kernels.segments import Segments, is_clockwise

# Rounding an intersection to doubles can create a new one. After the exact passes, positions are snapped to
# increasingly coarse grids, with a total displacement of at most about 1e-12 times the largest coordinate.
_EXACT_PASSES, _MOST_PASSES = 4, 16
_MAX_SNAP_ULPS = 2**10

FillRule = Callable[[np.ndarray, int], np.ndarray]


class Polygons(NamedTuple):
    """Edges in ring order, with their ring index as ``path``. ``shell`` maps each ring to the index of its shell."""

    edges: Segments
    source_path: np.ndarray
    shell: np.ndarray


def trace_outline(curves: Segments, fill_rule: FillRule = np.greater) -> Segments:
    """Return the boundary of the area where ``fill_rule(winding number, 0)`` holds, with the interior on its left."""
    finished = []
    for pass_number in range(1, _MOST_PASSES + 1):
        curves = curves.take(curves.start != curves.end)
        pieces = split_at_intersections(curves)
        curves, rounded = border(curves, pieces, fill_rule)
        unconverged = np.isin(curves.group, curves.group[rounded])
        finished.append(curves.take(~unconverged))
        if not unconverged.any():
            return Segments.join(*finished)
        curves = curves.take(unconverged)
        fill_rule = np.greater
        if pass_number >= _EXACT_PASSES:
            curves = _snap_to_grid(curves, min(2**pass_number, _MAX_SNAP_ULPS))
    x, y = curves.start[0].real, curves.start[0].imag
    raise ArithmeticError(
        f"The outline through ({x}, {y}) has crossings too close together for doubles to tell apart."
    )


def split_at_intersections(curves: Segments) -> cutting.Pieces:
    """Split curves at all mutual intersections. Among coincident pieces, only the first has ``along == 0``."""
    i, j = cutting.find_intersecting_segments(curves, curves)
    distinct = i != j
    return cutting.split(curves, curves, (i[distinct], j[distinct]), (j < i)[distinct])


def border(
    curves: Segments, pieces: cutting.Pieces, fill_rule: FillRule = np.greater
) -> tuple[Segments, np.ndarray]:
    """Return the pieces that are filled on exactly one side, and a mask of those with a rounded endpoint."""
    is_boundary = (fill_rule(pieces.left, 0) != fill_rule(pieces.right, 0)) & (
        pieces.along == 0
    )
    edges, rounded = pieces_to_segments(curves, pieces, is_boundary)
    return edges.reverse(fill_rule(pieces.right[is_boundary], 0)), rounded


def pieces_to_segments(
    curves: Segments, pieces: cutting.Pieces, kept: np.ndarray
) -> tuple[Segments, np.ndarray]:
    """Return the pieces selected by ``kept`` as segments, and a mask of those with a rounded endpoint."""
    parents = curves.take(pieces.segment)
    start = pieces.cut[0].copy()
    rounded = (pieces.cut[0] != pieces.cut[1]) & (kept | np.roll(kept, 1))
    start[rounded] = exact.crossing_point(
        parents.start[rounded], parents.end[rounded], *pieces.cut[:, rounded]
    )
    edges = parents._replace(
        start=start, end=np.where(pieces.is_last, parents.end, np.roll(start, -1))
    )
    return edges.take(kept), (rounded | np.roll(rounded, -1))[kept]


def assemble_polygons(edges: Segments) -> Polygons:
    """Link boundary edges into simple rings, and assign each hole to the smallest enclosing shell."""
    rings = list(_iter_simple_rings(*_link(edges)))
    edges = edges.take(np.fromiter(chain.from_iterable(rings), np.int64))
    source_path = edges.path
    sizes = np.fromiter(map(len, rings), np.int64)
    edges = edges._replace(path=np.repeat(np.arange(len(rings)), sizes))
    is_first = run_start_mask(edges.path)
    is_hole = is_clockwise(edges.start, np.flatnonzero(is_first), sizes)[edges.path]
    holes = edges.take(is_first & is_hole)
    shells = edges.take(~is_hole)

    i, j, contributions = cutting.cast_rays(holes, shells)
    pair_keys, pair_index = np.unique(
        holes.path[i] * len(rings) + shells.path[j], return_inverse=True
    )
    hole, enclosing_shell = np.divmod(
        pair_keys[np.bincount(pair_index, contributions[0]) > 0], len(rings)
    )
    start, end = (_scale_to_ulps(edges, points) for points in (edges.start, edges.end))
    area = np.bincount(
        edges.path, (np.conj(start - start[is_first][edges.path]) * (end - start)).imag
    )
    area_order = np.lexsort((area[enclosing_shell], hole))
    innermost = area_order[run_start_mask(hole[area_order])]
    shell = np.arange(len(rings))
    shell[hole[innermost]] = enclosing_shell[innermost]
    return Polygons(edges, source_path, shell)


def _link(edges: Segments) -> tuple[list[int], list[int]]:
    """Return each edge's origin node and the next edge around the same face."""
    num_edges = len(edges.start)
    half_edges = edges.join(edges.reverse(True))
    order = np.lexsort((half_edges.start, half_edges.group))
    is_first = run_start_mask(half_edges.group[order], half_edges.start[order])
    node = np.cumsum(is_first)
    junction = np.bincount(node)[node] > 2
    angle_rank = np.zeros(len(order), np.int64)
    angle_rank[junction] = exact.rank_by_angle(
        half_edges.start[order[junction]], half_edges.end[order[junction]]
    )
    order = order[np.lexsort((angle_rank, node))]

    clockwise_neighbour = np.roll(order, 1)
    clockwise_neighbour[is_first] = order[np.roll(is_first, -1)]
    inverse_order = np.argsort(order)
    return (
        node[inverse_order[:num_edges]].tolist(),
        clockwise_neighbour[inverse_order[num_edges:]].tolist(),
    )


def _iter_simple_rings(node: list[int], next_edge: list[int]) -> Iterator[list[int]]:
    """Traverse each face and yield a simple ring whenever a node is revisited."""
    visited = bytearray(len(node))
    for edge in range(len(node)):
        stack, index_by_node = [], {}
        while not visited[edge]:
            visited[edge] = True
            index_by_node[node[edge]] = len(stack)
            stack.append(edge)
            edge = next_edge[edge]
            if node[edge] in index_by_node:
                ring = stack[index_by_node[node[edge]] :]
                for _ in ring:
                    del index_by_node[node[stack.pop()]]
                yield ring


def _snap_to_grid(curves: Segments, ulps: float) -> Segments:
    """Round each group's positions to multiples of ``ulps`` units in the last place of its largest coordinate."""
    start, end = (
        np.round(_scale_to_ulps(curves, points) / ulps) * ulps
        for points in (curves.start, curves.end)
    )
    return curves._replace(
        start=start * _group_ulp(curves), end=end * _group_ulp(curves)
    )


def _scale_to_ulps(curves: Segments, positions: np.ndarray) -> np.ndarray:
    """Divide positions by their group's ULP so that their products neither overflow nor underflow."""
    ulp = _group_ulp(curves)
    return positions.real / ulp + 1j * (positions.imag / ulp)


def _group_ulp(curves: Segments) -> np.ndarray:
    max_magnitude = np.zeros(curves.group.max(initial=0) + 1)
    np.maximum.at(
        max_magnitude,
        curves.group,
        np.maximum(np.abs(curves.start.real), np.abs(curves.start.imag)),
    )
    return np.spacing(max_magnitude)[curves.group]
