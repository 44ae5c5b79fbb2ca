"""Spatial predicates and constructive operations with OGC Simple Features semantics.

These expressions call the Arrow kernels, so :func:`featurequery.kernels.register` must have been
called for the session. Null inputs return null, and an empty geometry satisfies no predicate.
"""

from itertools import permutations

from featurequery.functions import geometry
from featurequery.functions.geometry import COLLECTION, EMPTY_PARTS
from featurequery.functions.sqltext import all_of, let

# Predicates expressed in terms of the ``relation`` fields and the dimensions of the two geometries.
_PREDICATE_TEMPLATES = {
    "intersects": "{r}.meet",
    "contains": "{r}.interior >= 0 AND NOT {r}.b_beyond",
    "within": "{r}.interior >= 0 AND NOT {r}.a_beyond",
    "touches": "{r}.meet AND {r}.interior < 0",
    "overlaps": "{r}.interior = {a} AND {r}.interior = {b} AND {r}.a_beyond AND {r}.b_beyond",
    "crosses": """{r}.interior >= 0 AND CASE WHEN {a} < {b} THEN {r}.a_beyond WHEN {a} > {b} THEN {r}.b_beyond
                                            ELSE {a} * {b} = 1 AND {r}.interior = 0 END""",
}
PREDICATES = tuple(_PREDICATE_TEMPLATES)
# Predicates that are true when the first geometry is entirely in the interior of the second, and vice versa.
HOLD_FOR_INNER = ("intersects", "within")
HOLD_FOR_OUTER = ("intersects", "contains")


def predicate(name: str, a: str, b: str, prefilter: bool = True) -> str:
    """Build an exact spatial predicate, by default with an extent prefilter that Spark can push down to Parquet.

    The prefilter also resolves cases where one geometry is strictly inside an axis-aligned box.
    """
    extent_filter = extent_condition(name, a, b)
    if not prefilter:
        return exact_predicate(name, a, b)
    fast_path = f"""CASE WHEN NOT {extent_condition(name, "pair.a", "pair.b")} THEN false
                       WHEN {geometry.box_contains_properly("pair.b", "pair.a")} THEN {name in HOLD_FOR_INNER}
                       WHEN {geometry.box_contains_properly("pair.a", "pair.b")} THEN {name in HOLD_FOR_OUTER} END"""
    return f"({extent_filter} AND {with_exact_fallback(name, a, b, let('pair', f'struct({a} AS a, {b} AS b)', fast_path))})"


def with_exact_fallback(name: str, a: str, b: str, prefilter_result: str) -> str:
    """Return ``prefilter_result``, falling back to the exact predicate where it is null."""
    # Spark calls the kernel for every row, so pass null geometries for rows that are already resolved.
    masked_shapes = (
        f"IF({prefilter_result} IS NULL, {shape}, NULL)" for shape in (a, b)
    )
    return f"coalesce({prefilter_result}, {exact_predicate(name, *masked_shapes)})"


def exact_predicate(name: str, a: str, b: str) -> str:
    if name == "intersects":
        return f"fq_intersects({a}, {b})"
    return let("related", relation(a, b), holds(name, "related", a, b))


def distance(a: str, b: str) -> str:
    """Compute the minimum distance between two geometries; null if either is empty."""
    return f"fq_distance({a}, {b})"


def within_distance(a: str, b: str, max_distance: str, prefilter: bool = True) -> str:
    """Check whether :func:`distance` is at most ``max_distance``, with an extent prefilter as in :func:`predicate`."""
    if not prefilter:
        return f"IF({a} IS NULL OR {b} IS NULL OR {max_distance} IS NULL, NULL, ({distance(a, b)} <= {max_distance}) IS TRUE)"
    # Express each bound for both operands, so that it is pushed down regardless of which one is the constant.
    bounds = []
    for axis in "xy":
        for left, right in permutations((f"{a}.{axis}", f"{b}.{axis}")):
            margin = f"({max_distance} + 1e-12D * greatest({max_distance}, -{right}min, {right}max))"
            bounds += [
                f"{left}min <= {right}max + {margin}",
                f"{left}max >= {right}min - {margin}",
            ]
    extent_filter = f"({all_of(*bounds)})"
    masked_shapes = (f"IF({extent_filter} IS FALSE, NULL, {shape})" for shape in (a, b))
    non_empty_checks = (
        f"({shape} IS NULL OR {geometry.is_non_empty(shape)})" for shape in (a, b)
    )
    return f"({extent_filter} AND {all_of(*non_empty_checks)} AND {distance(*masked_shapes)} <= {max_distance})"


def extent_condition(name: str, a: str, b: str) -> str:
    """Build the condition that the extents must satisfy for the predicate to be true."""
    if name not in PREDICATES:
        raise ValueError(
            f"Unknown predicate {name!r}; choose from {', '.join(PREDICATES)}."
        )
    if name in ("contains", "within"):
        return (
            geometry.extent_covers(a, b)
            if name == "contains"
            else geometry.extent_covers(b, a)
        )
    return geometry.extents_intersect(a, b)


def relation(a: str, b: str) -> str:
    """Return a struct with all predicate inputs, the ``length`` of ``a`` within ``b`` and their intersection ``area``."""
    return f"fq_relate({a}, {b})"


def holds(name: str, relation_expr: str, a: str, b: str) -> str:
    """Evaluate a predicate from the precomputed :func:`relation` of two geometries."""
    return (
        "("
        + _PREDICATE_TEMPLATES[name].format(
            r=relation_expr, a=geometry.dimension(a), b=geometry.dimension(b)
        )
        + ")"
    )


def is_valid(shape: str) -> str:
    return f"fq_is_valid({shape})"


def buffer(shape: str, distance: str) -> str:
    """Buffer a geometry, accurate to 1% of the distance. A negative distance shrinks a Polygon or MultiPolygon."""
    return geometry.from_polygons(f"fq_buffer({shape}, double({distance}))")


def union(shapes: str) -> str:
    """Compute the union of the polygons in an array of geometries."""
    return geometry.from_polygons(
        f"fq_union(named_struct('members', flatten({shapes}.members)))"
    )


def clip(shape: str, window: str) -> str:
    """Clip a linear or polygonal geometry to a polygonal window, boundary included, keeping same-dimension parts."""
    geometry_type = """IF(cut.dim = 2, IF(size(cut.parts) > 1, 'MultiPolygon', 'Polygon'),
                 IF(size(flatten(cut.parts)) > 1, 'MultiLineString', 'LineString'))"""
    clipped = (
        f"struct({shape}.members[0].dim AS dim, fq_clip({shape}, {window}) AS parts)"
    )
    return geometry.from_members(
        let(
            "cut", clipped, f"array({geometry.member(geometry_type, '0', 'cut.parts')})"
        )
    )


def simplify(shape: str, tolerance: str) -> str:
    """Remove vertices within ``tolerance`` of the simplified geometry, preserving all members and rings."""
    simplified_member = geometry.member("entry.type", "entry.depth", "parts")
    return geometry.from_members(
        f"zip_with({shape}.members, fq_simplify({shape}, double({tolerance})), (entry, parts) -> {simplified_member})"
    )


def make_valid(shape: str) -> str:
    """Repair a geometry, returning a valid one that covers the region outlined by the input.

    Self-intersecting rings are split, holes are subtracted from their shells, and overlapping polygons are merged.
    Collapsed parts are preserved as lines or points, so a member with both intact and collapsed parts
    becomes a collection.
    """
    collapsed_paths = "flatten(zip_with(entry.parts, mended.flat, (part, flat) -> IF(flat, part, array())))"
    has_length = "slice(xy, 1, size(xy) - 2) != slice(xy, 3, size(xy))"
    components = f"""struct(entry AS entry, mended.polygons AS polygons, filter({collapsed_paths}, xy -> {has_length}) AS lines,
        array_distinct(transform(filter({collapsed_paths}, xy -> NOT {has_length}), xy -> slice(xy, 1, 2))) AS points)"""
    has_mixed_dims = "sign(size(kept.polygons)) + sign(size(kept.lines)) + sign(size(kept.points)) > 1"

    def build_member(base_type: str, items: str, parts: str) -> str:
        name = f"IF(size({items}) > 1, 'Multi{base_type}', '{base_type}')"
        depth = f"kept.entry.depth + int({has_mixed_dims})"
        return f"IF(size({items}) > 0, {geometry.member(name, depth, parts)}, NULL)"

    members = f"""array_compact(array(
        IF({has_mixed_dims}, {geometry.member(f"'{COLLECTION}'", "kept.entry.depth", EMPTY_PARTS)}, NULL),
        {build_member("Polygon", "kept.polygons", "kept.polygons")},
        {build_member("LineString", "kept.lines", "array(kept.lines)")},
        {build_member("Point", "kept.points", "array(array(flatten(kept.points)))")}))"""
    repaired = f"IF(entry.dim < 1 OR entry.parts = {EMPTY_PARTS}, array(entry), {let('kept', components, members)})"
    repaired_members = (
        f"zip_with({shape}.members, fq_repair({shape}), (entry, mended) -> {repaired})"
    )
    return geometry.from_members(f"flatten({repaired_members})")
