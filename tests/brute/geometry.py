"""Brute-force planar geometry using exhaustive sampling and rational arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np

EPSILON = Fraction(1, 2**150)


def to_rational(point):
    return Fraction(point[0]), Fraction(point[1])


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def orientation(a, b, c):
    """Return the sign of ``cross``, using integer arithmetic to avoid reducing fractions."""
    (ax, aw), (ay, ah), (bx, bw), (by, bh), (cx, cw), (cy, ch) = (
        value.as_integer_ratio() for value in (*a, *b, *c)
    )
    left = (bx * aw - ax * bw) * (cy * ah - ay * ch) * bh * cw
    right = (by * ah - ay * bh) * (cx * aw - ax * cw) * bw * ch
    return (left > right) - (left < right)


def on_segment(point, a, b):
    return orientation(a, b, point) == 0 and (a <= point <= b or b <= point <= a)


def segment_intersection(a, b, c, d):
    """Return a set with the intersection point of two segments, or the endpoints of their overlap."""
    endpoints = {p for p in (a, b) if on_segment(p, c, d)} | {
        p for p in (c, d) if on_segment(p, a, b)
    }
    if (
        endpoints
        or orientation(c, d, a) * orientation(c, d, b) >= 0
        or orientation(a, b, c) * orientation(a, b, d) >= 0
    ):
        return endpoints
    cross_a, cross_b = cross(c, d, a), cross(c, d, b)
    fraction = cross_a / (cross_a - cross_b)
    return {(a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))}


def ring_area(ring):
    return sum(cross(ring[0], a, b) for a, b in pairwise(ring)) / 2


def members(geometry):
    geom_type, content = geometry
    if geom_type == "GeometryCollection":
        return [leaf for member in content for leaf in members(member)]
    return [geometry] if content else []


class Shape:
    """A geometry decomposed into points, lines and polygons. ``edges`` holds ``(a, b, polygon index or None)``."""

    def __init__(self, geometry):
        self.geometry = geometry
        self.points = []
        self.lines = []
        self.polygons = []
        for geom_type, content in members(geometry):
            for part in content if geom_type.startswith("Multi") else [content]:
                if geom_type.endswith("Point"):
                    self.points.append(to_rational(part))
                elif geom_type.endswith("String"):
                    self.lines.append([to_rational(p) for p in part])
                else:
                    self.polygons.append(
                        [[to_rational(p) for p in ring] for ring in part]
                    )
        self.rings = [ring for rings in self.polygons for ring in rings]
        self.positions = self.points + [
            p for path in self.lines + self.rings for p in path
        ]
        self.dim = 2 if self.polygons else 1 if self.lines else 0
        self.edges = [(p, p, None) for p in self.points] + [
            (*ab, None) for line in self.lines for ab in pairwise(line)
        ]
        self.edges += [
            (*ab, i)
            for i, rings in enumerate(self.polygons)
            for ring in rings
            for ab in pairwise(ring)
        ]
        self.ends = np.array([(a, b) for a, b, _ in self.edges], float).reshape(
            -1, 2, 2
        )
        self.low, self.high = self.ends.min(axis=1), self.ends.max(axis=1)
        self.extent = (
            (*self.low.min(axis=0).tolist(), *self.high.max(axis=0).tolist())
            if self.edges
            else None
        )

    @cached_property
    def area(self):
        return float(
            sum(
                abs(ring_area(r)) * (-1 if i else 1)
                for rings in self.polygons
                for i, r in enumerate(rings)
            )
        )

    @cached_property
    def length(self):
        return sum(math.dist(a, b) for a, b, _ in self.edges)

    @cached_property
    def centroid(self):
        weighted_points = [
            (
                cross(ring[0], a, b) * sign,
                [(ring[0][k] + a[k] + b[k]) / 3 for k in (0, 1)],
            )
            for rings in self.polygons
            for i, ring in enumerate(rings)
            for sign in [int(np.sign(ring_area(ring))) * (-1 if i else 1)]
            for a, b in pairwise(ring)
        ]
        if not self.area:
            weighted_points = [
                (math.dist(a, b), [(a[k] + b[k]) / 2 for k in (0, 1)])
                for a, b, _ in self.edges
            ]
        if not self.area and not self.length:
            weighted_points = [(1, p) for p in self.positions]
        return tuple(
            float(
                sum(w * p[k] for w, p in weighted_points)
                / sum(w for w, _ in weighted_points)
            )
            for k in (0, 1)
        )

    def edges_in(self, xmin, ymin, xmax, ymax):
        (west, south), (east, north) = self.low.T, self.high.T
        bbox_mask = (
            (west <= float(xmax))
            & (south <= float(ymax))
            & (east >= float(xmin))
            & (north >= float(ymin))
        )
        return [self.edges[i] for i in bbox_mask.nonzero()[0]]

    def edges_near(self, a, b):
        return self.edges_in(
            min(a[0], b[0]), min(a[1], b[1]), max(a[0], b[0]), max(a[1], b[1])
        )

    def encloses(self, point):
        """Test whether a point is inside any polygon by ray casting. The point must not lie on a ring."""
        crossings = Counter(
            polygon_index
            for a, b, polygon_index in self.edges_in(
                point[0], point[1], math.inf, point[1]
            )
            if polygon_index is not None
            and (a[1] > point[1]) != (b[1] > point[1])
            and (orientation(a, b, point) > 0) == (b[1] > a[1])
        )
        return any(count % 2 for count in crossings.values())

    def locate(self, point):
        """Classify a point as ``interior``, ``boundary`` or ``exterior``."""
        point = to_rational(point)
        incident_edges = [
            edge
            for edge in self.edges_near(point, point)
            if on_segment(point, *edge[:2])
        ]
        ring_neighbours = [
            p
            for a, b, polygon_index in incident_edges
            if polygon_index is not None
            for p in (a, b)
            if p != point
        ]
        if ring_neighbours:
            samples = [
                sample
                for p in ring_neighbours
                for sample in offset_points(point, p, EPSILON)
            ]
            return "interior" if all(map(self.encloses, samples)) else "boundary"
        if self.encloses(point):
            return "interior"
        is_line_boundary = (
            sum((line[0] == point) + (line[-1] == point) for line in self.lines) % 2
        )
        return (
            "boundary"
            if is_line_boundary
            else "interior" if incident_edges else "exterior"
        )

    def distances(self, points):
        """Return the distance from each point to the shape's nearest point, line or ring."""
        points = np.array(points, float) @ (1, 1j)
        start, end = (self.ends @ (1, 1j)).T
        offset = points[:, None] - start
        direction = end - start
        fraction = (offset * direction.conj()).real / np.where(
            direction == 0, 1, abs(direction) ** 2
        )
        return abs(offset - fraction.clip(0, 1) * direction).min(axis=1)


def offset_points(a, b, fraction):
    """Return points just left and right of the segment, at the given fraction of its length."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    return [
        (a[0] + fraction * dx - offset * dy, a[1] + fraction * dy + offset * dx)
        for offset in (EPSILON**2, -(EPSILON**2))
    ]


def extents_intersect(a, b):
    return (
        bool(a and b)
        and a[0] <= b[2]
        and b[0] <= a[2]
        and a[1] <= b[3]
        and b[1] <= a[3]
    )


class ShapePair:
    """The spatial relationship of two shapes, computed by sampling each node, edge and face of their overlay."""

    def __init__(self, a, b):
        self.a = a
        self.b = b
        self.cells = defaultdict(lambda: -1)
        self.length = 0.0
        self.area = Fraction(0)
        seen = set()
        for shape, other in ((a, b), (b, a)):
            candidate_edges = shape.edges_in(*other.extent)
            if len(candidate_edges) < len(shape.edges):
                self.cells[("interior", "exterior")[:: 1 if shape is a else -1]] = 0
            for p, q, _ in candidate_edges:
                nodes = {p, q}.union(
                    *(
                        segment_intersection(p, q, u, v)
                        for s in (a, b)
                        for u, v, _ in s.edges_near(p, q)
                    )
                )
                for node in nodes - seen:
                    self.note(node, 0)
                for segment in pairwise(sorted(nodes)):
                    (x1, y1), (x2, y2) = segment
                    if (
                        "exterior" not in self.note(((x1 + x2) / 2, (y1 + y2) / 2), 1)
                        and shape is a
                    ):
                        self.length += math.hypot(x2 - x1, y2 - y1)
                    for sign, sample in zip(
                        (1, -1),
                        (
                            offset_points(*segment, Fraction(1, 2))
                            if segment not in seen
                            else ()
                        ),
                    ):
                        if self.note(sample, 2) == ("interior", "interior"):
                            self.area += sign * (x1 * y2 - x2 * y1) / 2
                    seen.add(segment)
                seen |= nodes

    def note(self, point, dim):
        locations = self.a.locate(point), self.b.locate(point)
        self.cells[locations] = max(self.cells[locations], dim)
        return locations

    def holds(self, predicate):
        nonempty_cells = {cell for cell, dim in self.cells.items() if dim >= 0} - {
            ("exterior", "exterior")
        }
        has_intersection = any("exterior" not in cell for cell in nonempty_cells)
        interior_dim = self.cells["interior", "interior"]
        a_extends_outside, b_extends_outside = (
            any(cell[k] == "exterior" for cell in nonempty_cells) for k in (1, 0)
        )
        if self.a.dim == self.b.dim:
            crosses = self.a.dim == 1 and interior_dim == 0
        else:
            crosses = interior_dim >= 0 and (
                a_extends_outside if self.a.dim < self.b.dim else b_extends_outside
            )
        return {
            "intersects": has_intersection,
            "contains": interior_dim >= 0 and not b_extends_outside,
            "within": interior_dim >= 0 and not a_extends_outside,
            "touches": has_intersection and interior_dim < 0,
            "overlaps": self.a.dim == self.b.dim == interior_dim
            and a_extends_outside
            and b_extends_outside,
            "crosses": crosses,
        }[predicate]


def intersects(a, b):
    if a is None or b is None or not extents_intersect(a.extent, b.extent):
        return False
    small, large = sorted((a, b), key=lambda shape: len(shape.edges))
    candidate_edges = small.edges_in(*large.extent)
    return (
        any(large.locate(p) != "exterior" for p, _, _ in candidate_edges)
        or any(
            small.locate(p) != "exterior" for p, _, _ in large.edges_in(*small.extent)
        )
        or any(
            segment_intersection(p, q, u, v)
            for p, q, _ in candidate_edges
            for u, v, _ in large.edges_near(p, q)
        )
    )


def holds(predicate, a, b):
    return intersects(a, b) and (
        predicate == "intersects" or ShapePair(a, b).holds(predicate)
    )


def is_valid(geometry):
    """Check a geometry against each OGC validity rule."""
    shapes = [Shape(member) for member in members(geometry)]
    return all(len(set(line)) > 1 for shape in shapes for line in shape.lines) and all(
        all(map(_is_valid_polygon, shape.polygons))
        and _touch_only_at_points(shape.polygons)
        for shape in shapes
    )


def _is_simple(ring):
    ring = [ring[0]] + [b for a, b in pairwise(ring) if a != b]
    boundary = Shape(("LineString", ring))
    return len(ring) - 1 == len(set(ring)) >= 3 and all(
        segment_intersection(a, b, c, d) <= {a, b} & {c, d}
        for a, b in pairwise(ring)
        for c, d, _ in boundary.edges_near(a, b)
    )


def _touch_only_at_points(polygons):
    shapes = [Shape(("Polygon", rings)) for rings in polygons]
    pairs = (
        ShapePair(a, b)
        for a, b in combinations(shapes, 2)
        if extents_intersect(a.extent, b.extent)
    )
    return not any(
        pair.area or pair.cells["boundary", "boundary"] == 1 for pair in pairs
    )


def _is_valid_polygon(rings):
    if not all(map(_is_simple, rings)) or not _touch_only_at_points(
        [hole] for hole in rings[1:]
    ):
        return False
    ring_polygons = [Shape(("Polygon", [ring])) for ring in rings]
    shell_hole_pairs = (ShapePair(ring_polygons[0], hole) for hole in ring_polygons[1:])
    if not all(
        pair.holds("contains") and pair.cells["boundary", "boundary"] < 1
        for pair in shell_hole_pairs
    ):
        return False
    touches = {
        (ring_index, point)
        for (i, left), (j, right) in combinations(enumerate(ring_polygons), 2)
        for a, b, _ in right.edges
        for c, d, _ in left.edges_near(a, b)
        for point in segment_intersection(a, b, c, d)
        for ring_index in (i, j)
    }
    component_by_node = components(touches)
    return len(touches) == len(component_by_node) - len(
        {id(component) for component in component_by_node.values()}
    )


def components(edges):
    """Map each node to the list of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        small, large = sorted(
            (
                component_by_node.setdefault(a, [a]),
                component_by_node.setdefault(b, [b]),
            ),
            key=len,
        )
        if small is not large:
            large += small
            component_by_node.update(dict.fromkeys(small, large))
    return component_by_node


def distance(a, b):
    return (
        0.0
        if intersects(a, b)
        else float(min(a.distances(b.positions).min(), b.distances(a.positions).min()))
    )
