"""Row-wise spatial relationships between two geometry columns."""

from typing import NamedTuple

import numpy as np

from featurequery.kernels import cutting, exact
from featurequery.kernels.arrays import run_start_mask
from featurequery.kernels.segments import Paths, Segments

# Weight of a geometry's own rings, so that one integer encodes the winding numbers of both geometries.
_OWN_RING_WEIGHT = 1 << 24


class Relation(NamedTuple):
    """The inputs to the named spatial predicates for a geometry pair, and the size of its intersection.

    ``interior`` is the dimension of the intersection of the interiors, or -1 if it is empty. ``a_beyond`` is true if
    ``a`` has a point outside ``b``. ``length`` is the length of the lines and rings of ``a`` covered by ``b``.
    """

    meet: np.ndarray
    interior: np.ndarray
    a_beyond: np.ndarray
    b_beyond: np.ndarray
    length: np.ndarray
    area: np.ndarray


def intersects(a: Paths, b: Paths, num_rows: int) -> np.ndarray:
    """Return whether each pair intersects: either their segments do, or a path of one starts inside the other."""
    a_extent = a.extents(num_rows)
    b_extent = b.extents(num_rows)
    a = a.segments(a.row, b_extent)
    b = b.segments(b.row, a_extent)
    result = np.zeros(num_rows, bool)
    a_candidates = a.take(_intersects_extent(a, b_extent))
    b_candidates = b.take(_intersects_extent(b, a_extent))
    result[
        a_candidates.group[
            cutting.find_intersecting_segments(a_candidates, b_candidates)[0]
        ]
    ] = True
    for own, other in ((a_candidates, b), (b_candidates, a)):
        probes = own.take(
            (run_start_mask(own.path) | (own.dim == 0)) & ~result[own.group]
        )
        result[probes.group[cutting.compute_winding_numbers(probes, other)[0] != 0]] = (
            True
        )
    return result


def relate(a: Paths, b: Paths, num_rows: int) -> Relation:
    """Compute the relation of each pair by locating the pieces of each geometry relative to the other."""
    a_extent = a.extents(num_rows)
    b_extent = b.extents(num_rows)
    a_segments = a.segments(a.row, b_extent)
    b_segments = b.segments(b.row, a_extent)
    relation = Relation(
        meet=np.zeros(num_rows, bool),
        interior=np.full(num_rows, -1, np.int32),
        a_beyond=_exceeds_extent(a_extent, b_extent),
        b_beyond=_exceeds_extent(b_extent, a_extent),
        length=np.zeros(num_rows),
        area=np.zeros(num_rows),
    )
    swapped = relation._replace(
        a_beyond=relation.b_beyond,
        b_beyond=relation.a_beyond,
        length=np.zeros(num_rows),
    )
    # Sum areas relative to a corner of the common extent to preserve precision for small areas.
    origin = np.maximum(a_extent[0], b_extent[0]) + 1j * np.maximum(
        a_extent[1], b_extent[1]
    )
    sides = (a, a_segments, b_segments, b_extent, relation), (
        b,
        b_segments,
        a_segments,
        a_extent,
        swapped,
    )
    for paths, own, other, other_extent, result in sides:
        in_extent = _intersects_extent(own, other_extent)
        if (own.dim == 0).any():
            _relate_points(own.take(in_extent & (own.dim == 0)), other, result)
        own_rings = own.take((own.dim == 2) & (paths.nesting[0][own.group] > 1))
        _relate_paths(
            own.take(in_extent & (own.dim > 0)),
            other,
            own_rings,
            origin,
            result,
            owns_shared=result is relation,
        )
    if (a_segments.dim < 2).any() and (b_segments.dim < 2).any():
        _record_point_intersections(a_segments, b_segments, relation)
    return relation._replace(
        meet=relation.meet | (relation.interior >= 0), area=np.maximum(relation.area, 0)
    )


def _relate_paths(
    own: Segments,
    other: Segments,
    own_rings: Segments,
    origin: np.ndarray,
    relation: Relation,
    owns_shared: bool,
) -> None:
    """Update ``relation`` for the lines and rings of ``own``, which may be adjacent to ``own_rings`` in a collection."""
    splitters = other.join(own_rings)
    weight = np.repeat([1, _OWN_RING_WEIGHT], [len(other.start), len(own_rings.start)])
    i, j = cutting.find_intersecting_segments(own, splitters)
    relation.meet[own.group[i[weight[j] == 1]]] = True
    pieces = cutting.split(
        own, splitters, (i, j), (weight[j] == 1) & (splitters.dim[j] == 1), weight
    )
    row, _, dim, start, end = own.take(pieces.segment)
    left = pieces.left % _OWN_RING_WEIGHT > 0
    right = pieces.right % _OWN_RING_WEIGHT > 0
    own_left = pieces.left >= _OWN_RING_WEIGHT
    own_right = pieces.right >= _OWN_RING_WEIGHT
    is_ring = dim == 2
    covered = left | right | (pieces.along > 0)

    # A line is interior unless it lies on a ring. A ring has its own interior on the left and its exterior on
    # the right, unless another member of the collection lies there.
    np.maximum.at(
        relation.interior,
        row[~is_ring & covered & (left == right) & (own_left == own_right)],
        1,
    )
    relation.interior[row[is_ring & left]] = 2
    relation.a_beyond[row[np.where(is_ring, ~left, ~covered)]] = True
    relation.b_beyond[row[right & ~own_right]] = True

    np.add.at(relation.length, row, covered * pieces.share * np.abs(end - start))
    # Apply the shoelace formula to the intersection's boundary. Shared edges count for the first geometry only.
    bounds_overlap = is_ring & left & (right | owns_shared)
    signed_area = (np.conj(start - origin[row]) * (end - start)).imag / 2
    np.add.at(relation.area, row, bounds_overlap * pieces.share * signed_area)


def _relate_points(points: Segments, other: Segments, relation: Relation) -> None:
    """Update ``relation`` for points. A point on a ring is still interior if members of a collection surround it."""
    i, j = cutting.find_intersecting_segments(points, other)
    relation.meet[points.group[i]] = True
    inside = cutting.compute_winding_numbers(points, other)[0] > 0
    outside = ~inside
    outside[i] = False
    on_ring = other.dim[j] == 2
    i, j = i[on_ring], j[on_ring]
    inside[i] = True
    for end in (other.start[j], other.end[j]):
        probes = points.take(i)._replace(end=end)
        inside[
            i[
                (probes.start != end)
                & (cutting.compute_winding_numbers(probes, other).min(axis=0) <= 0)
            ]
        ] = False
    np.maximum.at(relation.interior, points.group[inside], 0)
    relation.a_beyond[points.group[outside]] = True


def _record_point_intersections(a: Segments, b: Segments, relation: Relation) -> None:
    """Record intersections of lines and points as interior, unless they lie on a line's boundary or on a ring."""
    (a, a_rings), (b, b_rings) = (
        (side.take(side.dim < 2), side.take(side.dim == 2)) for side in (a, b)
    )
    i, j = cutting.find_intersecting_segments(a, b)
    a_hits, b_hits = a.take(i), b.take(j)
    boxes = np.array([a_hits.box(), b_hits.box()])
    overlap_boxes = np.vstack([boxes[:, :2].max(axis=0), boxes[:, 2:].min(axis=0)])
    endpoints = _find_line_boundary_points(a).join(_find_line_boundary_points(b))
    end_hits, endpoint = cutting.find_intersecting_boxes(
        a_hits.group, overlap_boxes, endpoints.group, endpoints.box()
    )
    for segments in (a_hits, b_hits):
        collinear = (
            exact.determinant(
                segments.start[end_hits],
                segments.end[end_hits],
                endpoints.start[endpoint],
            )
            == 0
        )
        end_hits = end_hits[collinear]
        endpoint = endpoint[collinear]
    rings = a_rings.join(b_rings)
    ring_hits, ring = cutting.find_intersecting_boxes(
        a_hits.group, overlap_boxes, rings.group, rings.box()
    )
    triple = a_hits.take(ring_hits), b_hits.take(ring_hits), rings.take(ring)
    on_ring = exact.intersect_on_segment(
        *(point for segments in triple for point in (segments.start, segments.end))
    )
    np.maximum.at(
        relation.interior,
        np.delete(a_hits.group, np.append(end_hits, ring_hits[on_ring])),
        0,
    )


def _find_line_boundary_points(segments: Segments) -> Segments:
    """Return the points where an odd number of a geometry's lines end (the mod-2 boundary rule)."""
    lines = segments.take(segments.dim == 1)
    is_first = run_start_mask(lines.path)
    endpoints = lines.take(is_first).join(
        lines.take(np.roll(is_first, -1)).reverse(True)
    )
    endpoints = endpoints.take(np.lexsort((endpoints.start, endpoints.group)))
    run_starts = np.flatnonzero(run_start_mask(endpoints.group, endpoints.start))
    boundary = endpoints.take(
        run_starts[np.diff(run_starts, append=len(endpoints.start)) % 2 == 1]
    )
    return boundary._replace(end=boundary.start)


def _exceeds_extent(extent: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (extent[:2] < other[:2]).any(axis=0) | (extent[2:] > other[2:]).any(axis=0)


def _intersects_extent(segments: Segments, extent: np.ndarray) -> np.ndarray:
    """Return a mask of the segments whose bounding box intersects the extent for their row."""
    box = segments.box()
    row_extent = extent.take(segments.group, axis=1)
    return (box[2:] >= row_extent[:2]).all(axis=0) & (box[:2] <= row_extent[2:]).all(
        axis=0
    )
