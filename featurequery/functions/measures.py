"""Planar and spherical measurements, computed using only built-in functions.

Rings are measured relative to their first vertex to preserve precision for tiny geometries far from the
origin. Ring orientation does not matter.
"""

import math

from featurequery.functions import geometry
from featurequery.functions.sqltext import all_of, double, let

# Expressions for a segment ``s`` from (x1, y1) to (x2, y2) of a path that starts at (x0, y0).
_X1, _Y1, _X2, _Y2, _X0, _Y0 = (f"s.`{n}`" for n in range(6))
_CROSS_PRODUCT = (
    f"(({_X1} - {_X0}) * ({_Y2} - {_Y0}) - ({_X2} - {_X0}) * ({_Y1} - {_Y0}))"
)
_SEGMENT_LENGTH = f"hypot({_X2} - {_X1}, {_Y2} - {_Y1})"

# The mean radius of the Earth, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def signed_area(ring: str) -> str:
    """Compute the signed area of a ring, which is positive for anticlockwise orientation."""
    return f"(aggregate({_segments(ring)}, 0D, (total, s) -> total + {_CROSS_PRODUCT}) / 2)"


def path_length(path: str) -> str:
    return f"aggregate({_segments(path)}, 0D, (total, s) -> total + {_SEGMENT_LENGTH})"


def area(shape: str) -> str:
    """Compute the total area of all members, excluding holes; 0 for points, lines and empty geometries."""
    per_ring = (
        f"transform(rings, (xy, n) -> IF(n = 0, 1, -1) * abs({signed_area('xy')}))"
    )
    areas = f"flatten(transform({geometry.get_parts(shape, 2)}, rings -> {per_ring}))"
    return f"aggregate({areas}, 0D, (total, ring) -> total + ring)"


def length(shape: str) -> str:
    """Compute the total length of all lines and rings, including holes."""
    return f"aggregate(flatten({geometry.get_parts(shape, 1)}), 0D, (total, xy) -> total + {path_length('xy')})"


def area_on_sphere(shape: str) -> str:
    """Compute :func:`area` in square kilometres, with great-circle edges. A ring encloses the smaller region.

    Each ring is fan-triangulated around a point near its start (Van Oosterom and Strackee, "The solid angle of a
    plane triangle", 1983), so the poles and antimeridian need no special handling and tiny rings keep their precision.
    """
    # The arbitrary offset keeps the apex from being exactly antipodal to any vertex of a real-world ring.
    endpoints = (
        _to_east_north_up(f"({_X0} + 3.82e-8D)", f"({_Y0} - 6.18e-8D)", x, y)
        for x, y in ((_X1, _Y1), (_X2, _Y2))
    )
    solid_angle = "2 * atan2(v[0] * v[4] - v[1] * v[3], (1 + v[2]) * (1 + v[5]) + v[0] * v[3] + v[1] * v[4])"
    vertices = f"transform({_segments('xy')}, s -> concat({', '.join(endpoints)}))"
    total_angle = f"aggregate({vertices}, 0D, (total, v) -> total + {solid_angle})"
    enclosed_angle = let(
        "angle", total_angle, "abs(angle - 4 * pi() * rint(angle / (4 * pi())))"
    )
    per_ring = f"transform(rings, (xy, n) -> IF(n = 0, 1, -1) * {enclosed_angle})"
    angles = f"flatten(transform({geometry.get_parts(shape, 2)}, rings -> {per_ring}))"
    return f"({double(EARTH_RADIUS_KM**2)} * aggregate({angles}, 0D, (total, ring) -> total + ring))"


def length_on_sphere(shape: str) -> str:
    """Compute :func:`length` in kilometres along great-circle arcs."""
    endpoints = (
        f"transform({_segments('xy')}, s -> {_to_east_north_up(_X1, _Y1, _X2, _Y2)})"
    )
    arcs = f"flatten(transform(flatten({geometry.get_parts(shape, 1)}), xy -> {endpoints}))"
    return f"({double(EARTH_RADIUS_KM)} * aggregate({arcs}, 0D, (total, v) -> total + atan2(hypot(v[0], v[1]), v[2])))"


def centroid(shape: str) -> str:
    """Return the centroid as ``[x, y]``, or null for an empty geometry.

    The centroid is area-weighted, falling back to length-weighted if the area is zero, then to the mean of the vertices.
    """
    ring = _weighted_centroid(
        _segments("xy"),
        _CROSS_PRODUCT,
        f"({_X0} + {_X1} + {_X2}) / 3",
        f"({_Y0} + {_Y1} + {_Y2}) / 3",
    )
    negate_holes = (
        "IF(m IS NULL, NULL, array(IF(n = 0, 1, -1) * abs(m[0]), m[1], m[2]))"
    )
    signed_rings = (
        f"transform(transform(rings, xy -> {ring}), (m, n) -> {negate_holes})"
    )
    rings = (
        f"flatten(transform({geometry.get_parts(shape, 2)}, rings -> {signed_rings}))"
    )
    line = _weighted_centroid(
        _segments("xy"), _SEGMENT_LENGTH, f"({_X1} + {_X2}) / 2", f"({_Y1} + {_Y2}) / 2"
    )
    lines = f"transform(flatten({geometry.get_parts(shape, 1)}), xy -> {line})"
    axes = geometry.axes(f"flatten(flatten({geometry.get_parts(shape, 0)}))")
    vertices = let(
        "axes", axes, "zip_with(axes[0], axes[1], (x, y) -> array(1D, x, y))"
    )
    candidates = (
        _weighted_centroid(f"array_compact({items})", "s[0]", "s[1]", "s[2]")
        for items in (rings, lines, vertices)
    )
    return f"slice(coalesce({', '.join(candidates)}), 2, 2)"


def segment_distance(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the minimum distance from a point to a segment, which may have zero length."""
    dx = f"({x2} - {x1})"
    dy = f"({y2} - {y1})"
    px = f"({x} - {x1})"
    py = f"({y} - {y1})"
    return f"""CASE WHEN {px} * {dx} + {py} * {dy} <= 0 THEN sqrt({squared_distance(x, y, x1, y1)})
                    WHEN ({x} - {x2}) * {dx} + ({y} - {y2}) * {dy} >= 0 THEN sqrt({squared_distance(x, y, x2, y2)})
                    ELSE abs({px} * {dy} - {py} * {dx}) / hypot({dx}, {dy}) END"""


def edge_distance(a: str, b: str) -> str:
    """Compute the minimum distance between two possibly zero-length edges ``(x1, y1, x2, y2)``; 0 if they intersect.

    Accurate up to rounding error from about 1e-150 to 1e150. Branching is kept to a minimum so that Spark can
    eliminate common subexpressions and the generated code stays small enough to compile.
    """
    squared_distances = []
    intersection_conditions = []
    for edge, other in ((a, b), (b, a)):
        dx = f"({edge}.x2 - {edge}.x1)"
        dy = f"({edge}.y2 - {edge}.y1)"
        orientations = []
        for endpoint in "12":
            px = f"({other}.x{endpoint} - {edge}.x1)"
            py = f"({other}.y{endpoint} - {edge}.y1)"
            projection = f"({px} * {dx} + {py} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300D)"
            clamped = f"least(greatest({projection}, 0), 1)"
            squared_distances.append(
                squared_distance(px, py, f"{clamped} * {dx}", f"{clamped} * {dy}")
            )
            orientations.append(f"sign({px} * {dy} - {py} * {dx})")
        intersection_conditions.append(f"{' * '.join(orientations)} <= 0")
        # Orientation tests cannot detect disjoint collinear edges, so also require their extents to overlap.
        intersection_conditions += [
            f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
            for axis in "xy"
        ]
    return f"(sqrt(least({', '.join(squared_distances)})) * IF({all_of(*intersection_conditions)}, 0, 1))"


def squared_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


def buffer_point(x: str, y: str, radius: str, quadrant_segments: int = 8) -> str:
    """Buffer a point, returning a regular polygon with a vertex on each axis."""
    num_vertices = 4 * quadrant_segments
    angles = [math.tau * i / num_vertices for i in [*range(num_vertices), 0]]
    unit_circle = ", ".join(
        double(round(trig_fn(angle), 15))
        for angle in angles
        for trig_fn in (math.cos, math.sin)
    )
    ring = f"transform(array({unit_circle}), (step, i) -> IF((i & 1) = 0, {x}, {y}) + {radius} * step)"
    member = geometry.member("'Polygon'", "0", f"array(array({ring}))")
    xs, ys = (f"array({centre} - {radius}, {centre} + {radius})" for centre in (x, y))
    return geometry.with_extent("'Polygon'", f"array({member})", xs, ys)


def _segments(path: str) -> str:
    """Split a path into segment structs that include its first vertex, with fields matching ``_X1`` to ``_Y0``."""
    shifted = ", ".join(
        f"slice({path}, {start}, size({path}) - 3)" for start in (1, 2, 3, 4)
    )
    origin = ", ".join(
        f"array_repeat({path}[{axis}], size({path}) - 3)" for axis in (0, 1)
    )
    return f"filter(arrays_zip({shifted}, {origin}), (s, i) -> (i & 1) = 0)"


def _to_east_north_up(x0: str, y0: str, x: str, y: str) -> str:
    """Convert a position to ``[east, north, up]`` on the unit sphere, using its offsets from ``(x0, y0)``."""
    dlon = f"radians({x} - {x0} - 360 * rint(({x} - {x0}) / 360))"
    dlat = f"radians({y} - {y0})"
    lon_term = f"2 * cos(radians({y})) * pow(sin({dlon} / 2), 2)"
    return f"""array(cos(radians({y})) * sin({dlon}),
                     sin({dlat}) + sin(radians({y0})) * {lon_term}, cos({dlat}) - cos(radians({y0})) * {lon_term})"""


def _weighted_centroid(items: str, weight: str, x: str, y: str) -> str:
    """Return ``[total weight, x, y]`` given the weight and centre of each item ``s``; null if the total weight is 0."""
    moments = f"array(m[0] + {weight}, m[1] + {weight} * {x}, m[2] + {weight} * {y})"
    centre = "IF(m[0] = 0, NULL, array(m[0], m[1] / m[0], m[2] / m[0]))"
    return f"aggregate({items}, array(0D, 0D, 0D), (m, s) -> {moments}, m -> {centre})"
