"""Union, clipping, buffering, distance, validation, repair and simplification for batches of geometries."""

from itertools import cycle

import numpy as np
import pyarrow as pa

from featurequery.kernels import cutting, exact, outline
from featurequery.kernels.arrays import (
    run_start_mask,
    expand_counts,
    lists,
    slice_by_weight,
)
from featurequery.kernels.segments import Paths, Segments, to_nested_lists

_PAIR_BATCH_SIZE = 1 << 18
# Tracing an offset curve uses kilobytes per input segment, so process roughly this many segments per batch.
_WALK_BATCH_SIZE = 1 << 12
_ARC_STEP = np.pi / 16
# Turns up to this angle use a miter join, which overshoots the buffer distance by at most 0.03%.
_SHALLOW_ANGLE_THRESHOLD = 0.05
# Concavities narrower than this fraction of the buffer distance are removed, overshooting it by at most 0.8%.
_CONCAVITY_WIDTH_THRESHOLD = 0.25


def union(paths: Paths, num_rows: int) -> pa.Array:
    """Return the union of the polygons in each row."""
    segments = paths.segments(paths.row)
    return _to_parts(outline.trace_outline(segments.take(segments.dim == 2)), num_rows)


def buffer(paths: Paths, distance: np.ndarray) -> pa.Array:
    """Buffer each row's geometry by its distance, using the winding numbers of the raw offset curve.

    See Chen and McMains, "Polygon offsetting by computing winding numbers", 2005.
    """
    segments = paths.segments(paths.row)
    walk = _build_closed_walks(
        segments.take((segments.dim == 2) | (distance[segments.group] > 0))
    )
    walk = _remove_narrow_concavities(walk, distance)
    buffers = []
    for rows in slice_by_weight(
        np.bincount(walk.group, minlength=len(distance)), _WALK_BATCH_SIZE
    ):
        batch = walk.take(slice(*np.searchsorted(walk.group, [rows.start, rows.stop])))
        curve = _offset_curve(
            batch._replace(group=batch.group - rows.start), distance[rows]
        )
        buffers.append(_to_parts(outline.trace_outline(curve), rows.stop - rows.start))
    return pa.concat_arrays(buffers)


def is_valid(paths: Paths, num_rows: int) -> np.ndarray:
    """Check OGC validity. Polygons are valid iff tracing their area yields the same rings in the same polygons."""
    segments = paths.segments(paths.member)
    invalid_paths = [segments.path[segments.dim < paths.dim[segments.path]]]

    rings = segments.take(segments.dim == 2)
    pieces = outline.split_at_intersections(rings)
    invalid_segments = pieces.segment[
        (pieces.left != 1) | (pieces.right != 0) | (pieces.along != 0)
    ]
    invalid_paths.append(rings.path[invalid_segments])

    edges, _ = outline.border(rings, pieces)
    traced = outline.assemble_polygons(
        edges.take(~np.isin(edges.group, rings.group[invalid_segments]))
    )
    ring = traced.edges.path
    source = traced.source_path
    for before, after in ((source, ring), (paths.part[source], traced.shell[ring])):
        invalid_paths += [
            source[
                _differs_from_group_first(after, within=before)
                | _differs_from_group_first(before, within=after)
            ]
        ]
    return ~np.isin(np.arange(num_rows), paths.row[np.concatenate(invalid_paths)])


def repair(paths: Paths) -> pa.Array:
    """Build valid ``polygons`` for each member: fill each ring, subtract holes from shells and union the results.

    ``flat`` flags the member's parts that have zero area.
    """
    segments = paths.segments(np.arange(len(paths.size)))
    rings = outline.trace_outline(segments.take(segments.dim == 2), np.not_equal)
    polygons = outline.trace_outline(
        rings.reverse(paths.is_hole[rings.path])._replace(group=paths.part[rings.path])
    )
    merged = outline.trace_outline(polygons._replace(group=paths.member[polygons.path]))
    is_flat = ~np.isin(np.arange(len(paths.nesting[2])), polygons.group)
    fields = [
        _to_parts(merged, len(paths.nesting[1])),
        lists(is_flat, paths.nesting[1]),
    ]
    return lists(
        pa.StructArray.from_arrays(fields, ["polygons", "flat"]), paths.nesting[0]
    )


def clip(paths: Paths, window: Paths, num_rows: int) -> pa.Array:
    """Clip each row's lines or polygons to its window polygons, including the window boundary."""
    segments = paths.segments(paths.row)
    window_segments = window.segments(window.row)
    lines = segments.take(segments.dim == 1)
    rings = segments.take(segments.dim == 2)
    combined = rings.join(
        window_segments.take(np.isin(window_segments.group, rings.group))
    )
    clipped_polygons = _to_parts(
        outline.trace_outline(combined, lambda winding, _: winding > 1), num_rows
    )

    intersecting = cutting.find_intersecting_segments(lines, window_segments)
    pieces = cutting.split(
        lines, window_segments, intersecting, np.ones(len(intersecting[0]), bool)
    )
    edges, _ = outline.pieces_to_segments(
        lines, pieces, (pieces.left > 0) | (pieces.right > 0)
    )
    edges = edges.take(edges.start != edges.end)
    starts = np.flatnonzero(
        run_start_mask(edges.path) | (edges.start != np.roll(edges.end, 1))
    )
    counts = np.bincount(edges.group[starts], minlength=num_rows)
    sizes = np.diff(starts, append=len(edges.end)) + 1
    clipped_lines = to_nested_lists(
        np.insert(edges.end, starts, edges.start[starts]),
        sizes,
        [counts > 0, counts[counts > 0]],
    )
    return pa.concat_arrays([clipped_polygons, clipped_lines]).take(
        np.arange(num_rows) + num_rows * (counts > 0)
    )


def gaps(a: Paths, b: Paths, row_mask: np.ndarray) -> np.ndarray:
    """Return the minimum vertex-to-path distance between each pair of geometries, or infinity for unselected rows."""
    a, b = (
        segments.take(row_mask[segments.group])
        for segments in (a.segments(a.row), b.segments(b.row))
    )
    min_distance = np.full(len(row_mask), np.inf)
    counts = np.bincount(b.group, minlength=len(row_mask))
    for batch_slice in slice_by_weight(counts[a.group], _PAIR_BATCH_SIZE):
        i, offset = expand_counts(counts[a.group[batch_slice]])
        left = a.take(batch_slice.start + i)
        right = b.take((np.cumsum(counts) - counts)[left.group] + offset)
        for source, target in ((left, right), (right, left)):
            for endpoint in (source.start, source.end):
                np.minimum.at(
                    min_distance,
                    left.group,
                    _distance_to_chord(endpoint, target.start, target.end),
                )
    return min_distance


def simplify(paths: Paths, tolerance: np.ndarray) -> pa.Array:
    """Simplify each member's parts with Douglas-Peucker. Rings keep at least four positions."""
    (path, _), points = expand_counts(paths.size), paths.positions
    is_start = run_start_mask(path)
    keep_mask = is_start | np.roll(is_start, -1) | (paths.dim[path] == 0)
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        interval = np.searchsorted(anchors, candidates)
        path_idx = path[candidates]
        distance = _distance_to_chord(
            points[candidates], points[anchors[interval - 1]], points[anchors[interval]]
        )
        farthest = _argmax_per_group(distance, interval)
        selected = farthest[
            distance[farthest] > tolerance[paths.row[path_idx[farthest]]]
        ]
        below_min_size = (paths.dim[path_idx] == 2) & (
            np.bincount(path[anchors])[path_idx] < 4
        )
        farthest_in_path = _argmax_per_group(distance, path_idx)
        keep_mask[
            candidates[
                np.append(selected, farthest_in_path[below_min_size[farthest_in_path]])
            ]
        ] = True
        candidates = candidates[
            (np.isin(interval, interval[selected]) | below_min_size)
            & ~keep_mask[candidates]
        ]
    return to_nested_lists(
        points[keep_mask], np.bincount(path[keep_mask]), paths.nesting
    )


def _distance_to_chord(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, chord = points - start, end - start
    fraction = np.where(chord == 0, 0, np.clip((offset / chord).real, 0, 1))
    return np.nan_to_num(np.abs(offset - fraction * chord), nan=np.inf)


def _build_closed_walks(segments: Segments) -> Segments:
    """Build one closed walk per ring, line or point, numbered in ``path``. Lines are traversed in both directions."""
    reversed_lines = segments.take(np.flatnonzero(segments.dim == 1)[::-1]).reverse(
        True
    )
    walk = segments.join(reversed_lines)
    walk = walk.take(np.argsort(walk.path, kind="stable"))
    return walk._replace(path=np.cumsum(run_start_mask(walk.path) | (walk.dim == 0)))


def _remove_narrow_concavities(walk: Segments, distance: np.ndarray) -> Segments:
    """Remove concavities too narrow for the buffer, which would only add self-intersections to the offset curve."""
    for parity in cycle((0, 1)):
        next_idx = _next_in_ring(walk.path)
        radius = distance[walk.group]
        next_end = walk.end[next_idx]
        removable = np.abs(
            next_end - walk.start
        ) <= _CONCAVITY_WIDTH_THRESHOLD * np.abs(radius)
        removable[removable] = (
            exact.determinant(
                walk.start[removable], walk.end[removable], next_end[removable]
            )
            * radius[removable]
            < 0
        )
        if not removable.any():
            return walk
        # Adjacent vertices must not be removed in the same pass.
        removable[parity::2] = False
        removable &= ~removable[next_idx]
        remaining = np.delete(np.arange(len(removable)), next_idx[removable])
        walk = walk._replace(end=np.where(removable, next_end, walk.end)).take(
            remaining
        )


def _offset_curve(walk: Segments, distance: np.ndarray) -> Segments:
    """Offset the walk to its right, adding arcs at convex vertices and passing through concave ones."""
    next_end = walk.end[_next_in_ring(walk.path)]
    radius = distance[walk.group]
    incoming = walk.end - walk.start
    outgoing = next_end - walk.end
    heading = np.where(walk.dim == 0, 1j, exact.unit_direction(walk.start, walk.end))
    abs_angle = np.abs(np.angle(exact.unit_direction(walk.end, next_end) / heading))
    # Adding zero normalizes -0.0 to 0.0, so the end of a line always turns left.
    angle = np.copysign(
        abs_angle, exact.determinant(walk.start, walk.end, next_end) + 0.0
    )
    angle[walk.dim == 0] = 2 * np.pi

    # Use a single miter point for shallow turns and for concave vertices whose offset edges are long enough to meet.
    is_convex = angle * radius > 0
    setback = np.abs(radius) * np.maximum(
        np.abs(np.tan(angle / 2)), np.abs(np.sin(angle))
    )
    is_miter = np.where(
        is_convex,
        np.abs(angle) < _SHALLOW_ANGLE_THRESHOLD,
        2 * setback < np.minimum(np.abs(incoming), np.abs(outgoing)),
    )
    steps = np.where(
        is_miter, 0, np.where(is_convex, np.ceil(np.abs(angle) / _ARC_STEP), 2)
    ).astype(np.int64)

    vertex, step = expand_counts(steps + 1)
    rotation = np.exp(
        1j * angle[vertex] * np.where(is_miter[vertex], 0.5, step / steps[vertex])
    )
    offset = np.where(is_miter, radius / np.cos(angle / 2), radius)[vertex] * (
        is_convex[vertex] | (step != 1)
    )
    points = np.nan_to_num(walk.end[vertex] - 1j * heading[vertex] * rotation * offset)

    is_distinct = (walk.dim[vertex] > 0) | (step > 0)
    curve = walk.take(vertex[is_distinct])
    points = points[is_distinct]
    return curve._replace(
        dim=np.full_like(curve.dim, 2),
        start=points,
        end=points[_next_in_ring(curve.path)],
    )


def _to_parts(edges: Segments, num_groups: int, *outer_nesting: np.ndarray) -> pa.Array:
    """Convert outline edges to each group's ``parts``, as closed rings with the shell first."""
    edges, _, shell = outline.assemble_polygons(edges)
    starts = np.flatnonzero(run_start_mask(edges.path))
    sizes = np.bincount(edges.path)
    order = np.lexsort((shell != np.arange(len(shell)), shell, edges.group[starts]))
    ring, offset = expand_counts(sizes[order] + 1)
    positions = edges.start[starts[order][ring] + offset % sizes[order][ring]]
    shells = order[run_start_mask(shell[order])]
    nesting = [
        np.bincount(edges.group[starts[shells]], minlength=num_groups),
        np.bincount(shell)[shells],
    ]
    return to_nested_lists(positions, sizes[order] + 1, [*outer_nesting, *nesting])


def _next_in_ring(path: np.ndarray) -> np.ndarray:
    is_start = run_start_mask(path)
    next_idx = np.arange(1, len(path) + 1)
    next_idx[np.roll(is_start, -1)] = np.flatnonzero(is_start)
    return next_idx


def _differs_from_group_first(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose value differs from the first value in their group."""
    _, first_idx, group = np.unique(within, return_index=True, return_inverse=True)
    return values != values[first_idx][group]


def _argmax_per_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each contiguous group."""
    is_start = run_start_mask(group)
    max_idx = np.flatnonzero(
        values
        == np.maximum.reduceat(values, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
    )
    return max_idx[run_start_mask(group[max_idx])]
