"""Raster prefilter that resolves most pairs of a complex geometry and a small one without an exact boundary test.

A geometry's raster is a grid of ``size`` by ``size`` cells, which starts one cell before ``(x0, y0)`` and has
``xs`` and ``ys`` cells per unit. ``sums`` is a summed-area table: for the south-west corner of each cell, it stores
twice the number of cells south and west of it that a path intersects, plus 1 if the cell is inside the geometry.
Four lookups determine whether any path is near an extent, in constant time regardless of the geometry.
"""

from featurequery.functions import geometry

RASTER_DDL = "STRUCT<x0: DOUBLE, y0: DOUBLE, xs: DOUBLE, ys: DOUBLE, size: INT, sums: ARRAY<INT>>"

# Below this vertex count, the exact test costs little more than a raster lookup.
DETAIL_THRESHOLD = 64


def rasterize(shape: str) -> str:
    """Rasterize a geometry; null below ``DETAIL_THRESHOLD`` vertices. Requires :func:`featurequery.kernels.register`."""
    return f"fq_raster(IF({geometry.position_count(shape)} >= {DETAIL_THRESHOLD}, {shape}, NULL))"


def encloses(raster: str, extent: str) -> str:
    """Return true if the extent is entirely in the geometry's interior, false if disjoint, and null if inconclusive."""

    def get_cell_index(axis: str, bound: str) -> str:
        grid_coord = (
            f"({extent}.{axis}{bound} - {raster}.{axis}0) * {raster}.{axis}s + 1"
        )
        return f"int(least(greatest({grid_coord}, 0), {raster}.size - 1))"

    def get_entry(row: str, column: str) -> str:
        return f"{raster}.sums[({row}) * ({raster}.size + 1) + {column}]"

    west = get_cell_index("x", "min")
    south = get_cell_index("y", "min")
    east = f"{get_cell_index('x', 'max')} + 1"
    north = f"{get_cell_index('y', 'max')} + 1"
    sw, se, nw, ne = (
        f"shiftright({get_entry(row, column)}, 1)"
        for row in (south, north)
        for column in (west, east)
    )
    return f"IF({ne} + {sw} = {nw} + {se}, {get_entry(south, west)} % 2 = 1, NULL)"
