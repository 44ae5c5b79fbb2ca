"""The geometry schema: a plain struct that Parquet can store and filter without extensions.

``type``
    The GeoJSON name of the top-level type.
``xmin``, ``ymin``, ``xmax``, ``ymax``
    The extent (bounding box), null for an empty geometry. Filters on it can use Parquet row-group statistics.
``members``
    A single entry for a non-collection geometry. A collection lists itself and then its descendants in
    pre-order, each with its nesting ``depth``.
``members.dim``
    0 for points, 1 for lines, 2 for polygons, -1 for a collection's own entry.
``members.parts``
    Each part is an array of paths, and a path is ``[x0, y0, x1, y1, ...]``. Each polygon is one part,
    exterior ring first. All lines of a member share one part, and all of its points share one path.
"""

from collections.abc import Collection

from featurequery.functions.sqltext import double, let, lookup

PARTS_DDL = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
MEMBERS_DDL = f"ARRAY<STRUCT<type: STRING, depth: INT, dim: INT, parts: {PARTS_DDL}>>"
GEOMETRY_DDL = f"STRUCT<type: STRING, xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE, members: {MEMBERS_DDL}>"
EDGE_DDL = "STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>"
EMPTY_PARTS = f"CAST(array() AS {PARTS_DDL})"
EXTENT_FIELDS = ("xmin", "ymin", "xmax", "ymax")

COLLECTION = "GeometryCollection"
DIMENSIONS = {
    "Point": 0,
    "MultiPoint": 0,
    "LineString": 1,
    "MultiLineString": 1,
    "Polygon": 2,
    "MultiPolygon": 2,
    COLLECTION: -1,
}
ALL_TYPES = tuple(DIMENSIONS)
POINT = ("Point",)
LINEAR_TYPES = ("LineString", "MultiLineString")
POLYGONAL_TYPES = ("Polygon", "MultiPolygon")

# Matches only numbers that are finite and valid in both GeoJSON and WKT.
PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,15}+)(?:\.\d++)?"


def member(type_name: str, depth: str, parts: str) -> str:
    """Build one entry of the ``members`` array."""
    dim = lookup(type_name, DIMENSIONS)
    return f"named_struct('type', {type_name}, 'depth', {depth}, 'dim', {dim}, 'parts', {parts})"


def with_extent(type_name: str, members: str, xs: str, ys: str) -> str:
    """Build a geometry from its members, computing the extent from the arrays of all x and y coordinates."""
    return f"""named_struct(
        'type', {type_name},
        'xmin', array_min({xs}), 'ymin', array_min({ys}), 'xmax', array_max({xs}), 'ymax', array_max({ys}),
        'members', {members})"""


def from_members(members: str, types: Collection[str] = ALL_TYPES) -> str:
    """Build a geometry from parsed members; null if they fail the validation shared by GeoJSON and WKT.

    The top-level type must be in ``types``, coordinates must be finite, lines need at least two positions,
    and rings must be closed and have at least four.
    """
    allowed_types = ", ".join(f"'{name}'" for name in types)
    is_valid = f"""entries[0].type IN ({allowed_types}) AND forall(entries, entry ->
        forall(entry.parts, part -> size(part) > 0) AND CASE entry.dim
            WHEN 2 THEN forall(flatten(entry.parts), xy -> size(xy) >= 8 AND slice(xy, 1, 2) = slice(xy, -2, 2))
            WHEN 1 THEN forall(flatten(entry.parts), xy -> size(xy) >= 4)
            WHEN 0 THEN forall(flatten(entry.parts), xy -> size(xy) >= 2)
            WHEN -1 THEN true END)"""
    coords = "flatten(flatten(flatten(entries.parts)))"
    geom = _with_computed_extent(
        let(
            "entries",
            members,
            f"IF({is_valid}, struct(entries, {axes(coords)} AS axes), NULL)",
        )
    )
    is_finite = (
        "greatest(-shape.xmin, -shape.ymin, shape.xmax, shape.ymax, 0) < double('inf')"
    )
    return let(
        "shape", geom, f"IF(shape.type IS NOT NULL AND {is_finite}, shape, NULL)"
    )


def from_path(type_name: str, coords_csv: str) -> str:
    """Build a single-path geometry from comma-separated coordinates that have already been validated."""
    path = f"struct({type_name} AS type, CAST(split({coords_csv}, ',') AS ARRAY<DOUBLE>) AS xy)"
    members = f"array({member('path.type', '0', 'array(array(path.xy))')})"
    return _with_computed_extent(
        let("path", path, f"struct({members} AS entries, {axes('path.xy')} AS axes)")
    )


def from_xy(x: str, y: str) -> str:
    """Build a Point; null if either coordinate is null."""
    members = "array(" + member("'Point'", "0", f"array(array(array({x}, {y})))") + ")"
    point = f"named_struct('type', 'Point', 'xmin', {x}, 'ymin', {y}, 'xmax', {x}, 'ymax', {y}, 'members', {members})"
    return f"IF({x} IS NULL OR {y} IS NULL, NULL, {point})"


def from_polygons(parts: str) -> str:
    """Build a Polygon, or a MultiPolygon if there are multiple parts; null if ``parts`` is null."""
    polygon_member = member(
        "IF(size(polygons) > 1, 'MultiPolygon', 'Polygon')", "0", "polygons"
    )
    return from_members(let("polygons", parts, f"array({polygon_member})"))


def envelope(geom: str, margin: str = "0") -> str:
    """Return the extent as a Polygon, expanded by ``margin`` on all sides; null for an empty geometry."""
    xmin, ymin, xmax, ymax = (
        f"{geom}.{field} {'-' if 'min' in field else '+'} {margin}"
        for field in EXTENT_FIELDS
    )
    ring = ", ".join([xmin, ymin, xmax, ymin, xmax, ymax, xmin, ymax, xmin, ymin])
    members = "array(" + member("'Polygon'", "0", f"array(array(array({ring})))") + ")"
    bbox = with_extent(
        "'Polygon'", members, f"array({xmin}, {xmax})", f"array({ymin}, {ymax})"
    )
    return f"IF({xmin} IS NULL, NULL, {bbox})"


def edges(geom: str) -> str:
    """Return an array with the endpoints ``(x1, y1, x2, y2)`` of each line and ring segment."""
    shifted = ", ".join(f"slice(xy, {start}, size(xy) - 3)" for start in (1, 2, 3, 4))
    path_edges = f"filter(arrays_zip({shifted}), (s, i) -> (i & 1) = 0)"
    return f"CAST(flatten(transform(flatten({get_parts(geom, 1)}), xy -> {path_edges})) AS ARRAY<{EDGE_DDL}>)"


def segments(geom: str) -> str:
    """Return an array with a LineString for each line and ring segment."""
    members = (
        "array("
        + member("'LineString'", "0", "array(array(array(s.x1, s.y1, s.x2, s.y2)))")
        + ")"
    )
    line = with_extent(
        "'LineString'", members, "array(s.x1, s.x2)", "array(s.y1, s.y2)"
    )
    return f"transform({edges(geom)}, s -> {line})"


def ends(line: str) -> str:
    """Return a LineString's start and end points as an edge; null if it is empty or not a LineString."""
    coords = (
        f"element_at({line}.members[0].parts[0][0], {index})"
        for index in (1, 2, -2, -1)
    )
    return f"IF({line}.type = 'LineString' AND {is_non_empty(line)}, CAST(({', '.join(coords)}) AS {EDGE_DDL}), NULL)"


def is_non_empty(geom: str) -> str:
    """Check whether a geometry has at least one position; false for empty and null geometries."""
    return f"({geom}.xmin IS NOT NULL)"


def parse_status(text: str, geom: str, success_status: str = "'ok'") -> str:
    """Return the parse status of ``text``: ``null``, ``unreadable``, ``empty`` or the ``success_status`` expression."""
    return f"""CASE WHEN {text} IS NULL THEN 'null' WHEN {geom} IS NULL THEN 'unreadable'
                    WHEN {is_non_empty(geom)} THEN {success_status} ELSE 'empty' END"""


def get_parts(geom: str, min_dim: int) -> str:
    """Return the parts of all members with dimension at least ``min_dim``; 2 selects only polygons."""
    return f"flatten(filter({geom}.members, entry -> entry.dim >= {min_dim}).parts)"


def axes(coordinates: str) -> str:
    """Split interleaved coordinates into an array of x values and an array of y values."""
    return f"array(filter({coordinates}, (v, i) -> (i & 1) = 0), filter({coordinates}, (v, i) -> (i & 1) = 1))"


def dimension(geom: str) -> str:
    """Return the highest dimension among the non-empty members."""
    return f"array_max(transform({geom}.members, entry -> IF(size(entry.parts) > 0, entry.dim, -1)))"


def position_count(geom: str) -> str:
    """Count the positions, including the closing position of each ring."""
    return f"shiftright(array_size(flatten(flatten(flatten({geom}.members.parts)))), 1)"


def hole_count(geom: str) -> str:
    return let(
        "polygons",
        get_parts(geom, 2),
        "array_size(flatten(polygons)) - array_size(polygons)",
    )


def extent_literal(*bounds: float | None) -> str:
    """Build a struct literal that can replace a geometry wherever only the extent is used."""
    literals = ("double(NULL)" if bound is None else double(bound) for bound in bounds)
    return f"struct({', '.join(f'{literal} AS {field}' for literal, field in zip(literals, EXTENT_FIELDS))})"


def extents_intersect(a: str, b: str) -> str:
    """Check whether two extents intersect, including at their boundaries."""
    return f"({a}.xmin <= {b}.xmax AND {a}.xmax >= {b}.xmin AND {a}.ymin <= {b}.ymax AND {a}.ymax >= {b}.ymin)"


def extent_covers(a: str, b: str) -> str:
    """Check whether the extent of ``a``, including its boundary, covers the extent of ``b``."""
    return f"({a}.xmin <= {b}.xmin AND {a}.xmax >= {b}.xmax AND {a}.ymin <= {b}.ymin AND {a}.ymax >= {b}.ymax)"


def box_contains_properly(a: str, b: str) -> str:
    """Check whether ``a`` is an axis-aligned rectangle with the extent of ``b`` strictly inside it."""
    strictly_inside = f"{a}.xmin < {b}.xmin AND {a}.xmax > {b}.xmax AND {a}.ymin < {b}.ymin AND {a}.ymax > {b}.ymax"
    rings = f"{a}.members[0].parts[0]"
    is_axis_aligned = let(
        "xy",
        f"{rings}[0]",
        """size(xy) = 10 AND (xy[0] = xy[2] AND xy[3] = xy[5] AND xy[4] = xy[6] AND xy[7] = xy[1]
                           OR xy[1] = xy[3] AND xy[2] = xy[4] AND xy[5] = xy[7] AND xy[6] = xy[0])""",
    )
    return f"(({strictly_inside}) IS TRUE AND {a}.type = 'Polygon' AND size({rings}) = 1 AND {is_axis_aligned})"


def z_order(x: str, y: str) -> str:
    """Compute a Z-order key to cluster nearby positions. Resolution is about 1e-7 degrees; accepts any finite value."""
    cells = (
        f"bigint(1073741823 * (1 + {value} / (abs({value}) + 180)))" for value in (x, y)
    )
    # Parsing the binary digits as base 4 inserts a zero bit next to each one, ready for interleaving.
    x_bits, y_bits = (f"bigint(conv(bin({cell}), 4, 10))" for cell in cells)
    return f"({x_bits} + 2 * {y_bits})"


def format_coordinates(parts: str, position_template: str, strip_levels: str) -> str:
    """Format parts as JSON arrays, using a ``$1``/``$2`` template for each position and stripping outer brackets."""
    formatted = rf"regexp_replace(to_json({parts}), r'([-.\dE]++),([-.\dE]++)', '{position_template}')"
    strip_args = f"struct({formatted} AS text, {strip_levels} AS cut)"
    return let(
        "lists",
        strip_args,
        "substr(lists.text, lists.cut + 1, length(lists.text) - 2 * lists.cut)",
    )


def format_nested(
    geom: str, *, opening: str, closing: str, separator: str, plain: str
) -> str:
    """Serialize a geometry, restoring its nesting. ``plain`` is the expression that formats a leaf ``entry``."""
    entry_text = f"""IF(next_depth > entry.depth, '{opening}', concat(
        {plain},
        repeat('{closing}', entry.depth - coalesce(next_depth, 0)),
        IF(next_depth IS NULL, '', '{separator}')))"""
    fragments = f"zip_with(entries, slice(entries.depth, 2, size(entries)), (entry, next_depth) -> {entry_text})"
    return let("entries", f"{geom}.members", f"array_join({fragments}, '')")


def _with_computed_extent(entries_and_axes: str) -> str:
    return let(
        "read",
        entries_and_axes,
        with_extent(
            "read.entries[0].type", "read.entries", "read.axes[0]", "read.axes[1]"
        ),
    )
