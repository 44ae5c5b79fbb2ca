"""Exact point-in-geometry tests using only built-in functions, so that point data never leaves the JVM.

A geometry is represented as a list of upward-oriented edges. Each edge has a ``weight``, its contribution
to the winding number of points to its left: 1 or -1 for a ring, 0 for a line or a single point. The winding
number is 0 outside the geometry and null exactly on an edge.
"""

from featurequery.functions import measures
from featurequery.functions.sqltext import let

# Veltkamp splitting constant, used to split a double into two 26-bit halves.
_SPLITTER = 2**27 + 1


def ring_direction(path: str) -> str:
    """Return 1 if the polygon's interior is left of the ring, -1 if it is on the right, and 0 for other paths."""
    return f"IF({path}.dim = 2, IF(({measures.signed_area(f'{path}.xy')} < 0) = {path}.hole, 1, -1), 0)"


def upward_edge(x1: str, y1: str, x2: str, y2: str, path_direction: str) -> list[str]:
    """Return a segment's ``x1``, ``y1``, ``x2``, ``y2`` and ``weight`` columns, oriented so that ``y1 <= y2``."""
    column_exprs = {
        "x1": (x1, x2),
        "y1": (y1, y2),
        "x2": (x2, x1),
        "y2": (y2, y1),
        "weight": (path_direction, f"-{path_direction}"),
    }
    return [
        f"IF({y1} <= {y2}, {up}, {down}) AS {name}"
        for name, (up, down) in column_exprs.items()
    ]


def winding_number(edges: str, x: str, y: str) -> str:
    """Compute the winding number of a point from all edges of a geometry."""
    return f"""aggregate({edges}, 0, (total, edge) ->
        IF({y} < edge.y1 OR {y} > edge.y2, total, total + {_winding_contribution(x, y)}))"""


def winding_number_in_cell(
    edges: str, x: str, y: str, base_winding: str, cell_xmax: str
) -> str:
    """Compute the winding number of a point using only the edges that intersect its grid cell.

    ``base_winding`` is the winding number on the cell's eastern boundary, below all of these edges. An edge
    that crosses that boundary adds its ``step`` to the winding number for everything above it.
    """
    contribution = f"{_winding_contribution(x, y)} + IF({y} = edge.y2, edge.step, IF(edge.x1 >= {cell_xmax}, -edge.weight, 0))"
    return f"""aggregate({edges}, {base_winding}, (total, edge) ->
        IF({y} < edge.y1, total, total + IF({y} > edge.y2, edge.step, {contribution})))"""


def step(cell_xmax: str) -> str:
    """Compute an edge's ``step`` from the columns returned by :func:`upward_edge`."""
    return f"weight * (int(x2 >= {cell_xmax}) - int(x1 >= {cell_xmax}))"


def orientation(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return 1 if the point is left of the line, 0 if it is on the line, and -1 if it is to the right.

    Uses doubles, falling back to exact arithmetic when the result is within the rounding error bound. See
    Shewchuk, "Adaptive precision floating-point arithmetic and fast robust geometric predicates", 1997.
    """
    left = f"({x2} - {x1}) * ({y} - {y1})"
    right = f"({y2} - {y1}) * ({x} - {x1})"
    products = [
        (x1, y2),
        (f"-{x1}", y),
        (f"-{x2}", y1),
        (x2, y),
        (x, y1),
        (f"-{x}", y2),
    ]
    return f"""CASE WHEN abs({left} - {right}) >= 4e-16D * (abs({left}) + abs({right})) THEN int(sign({left} - {right}))
                    WHEN {x} = {x2} AND {y} = {y2} THEN 0
                    ELSE {_exact_sign(products)} END"""


def _winding_contribution(x: str, y: str) -> str:
    """Return the contribution of ``edge`` for a point in its y range. The upper endpoint belongs to the next edge."""
    is_left = f"""IF({x} < edge.x1 AND {x} < edge.x2, 1, IF({x} > edge.x1 AND {x} > edge.x2, 0,
                  array(0, NULL, 1)[1 + {orientation("edge.x1", "edge.y1", "edge.x2", "edge.y2", x, y)}]))"""
    return f"{is_left} * IF({y} < edge.y2, edge.weight, 0)"


def _exact_sign(products: list[tuple[str, str]]) -> str:
    """Compute the exact sign of a sum of products.

    Factors are split into halves that multiply exactly. The terms are then accumulated into a floating-point
    expansion, largest component first, which preserves the rounding error of every addition.
    """
    high = f"({_SPLITTER} * v - ({_SPLITTER} * v - v))"
    left_halves, right_halves = (
        f"transform(array({', '.join(factors)}), v -> array({high}, v - {high}))"
        for factors in zip(*products)
    )
    partial_products = "array(p[0] * q[0], p[0] * q[1], p[1] * q[0], p[1] * q[1])"
    terms = f"flatten(zip_with({left_halves}, {right_halves}, (p, q) -> {partial_products}))"
    error = (
        "(carry[0] - (rounded - (rounded - carry[0]))) + (part - (rounded - carry[0]))"
    )
    add_component = let(
        "rounded",
        "carry[0] + part",
        f"concat(array(rounded, {error}), slice(carry, 2, size(carry)))",
    )
    add_term = f"filter(aggregate(reverse(parts), array(term), (carry, part) -> {add_component}), part -> part != 0)"
    return f"int(sign(coalesce(get(aggregate({terms}, array(0D), (parts, term) -> {add_term}), 0), 0)))"
