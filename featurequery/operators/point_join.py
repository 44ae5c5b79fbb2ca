"""Exact point-in-geometry join that runs entirely in the JVM and supports streaming points.

Each shape is split into chips, one per grid cell it intersects. A chip holds only the edges in its
cell, or none if the cell is fully inside the shape. The cost per point is therefore nearly independent
of boundary complexity, and the points are not shuffled as long as the chips can be broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.functions import geometry, location
from featurequery.operators import grid, segments
from featurequery.plans.columns import with_columns_once

_MAX_CELLS_ACROSS = 128
_CELL_EAST_EDGE = "(_column + 1) * _size"
_WINDING = location.winding_number_in_cell("_edges", "x", "y", "_base", _CELL_EAST_EDGE)
_INTERSECTS_CONDITION = f"_base IS NOT NULL AND NOT ({_WINDING} <=> 0)"


def join_points(
    points: DataFrame,
    shapes: DataFrame,
    interior_only: bool = False,
    where: str = "true",
) -> DataFrame:
    """Return one row per intersecting point and shape, with the columns of both except ``geometry``.

    The other columns of ``shapes`` must form a unique key and should be few. With ``interior_only``
    the point must lie inside a polygon and on none of the shape's edges. ``where`` is an additional SQL
    join condition, evaluated before the spatial predicate.
    """
    candidates = grid.join_point_cells(points, _build_chip_index(shapes))
    spatial_condition = (
        f"({_WINDING} != 0) IS TRUE" if interior_only else _INTERSECTS_CONDITION
    )
    return candidates.filter(f"({where}) IS TRUE AND {spatial_condition}").drop(
        *grid.CELL, "_edges", "_base"
    )


def locate_points(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the rows of :func:`join_points`, with ``on_border`` flagging points exactly on an edge."""
    candidates = grid.join_point_cells(points, _build_chip_index(shapes))
    matches = with_columns_once(candidates, _winding=_WINDING).filter(
        "NOT _winding <=> 0"
    )
    return matches.withColumn("on_border", F.isnull("_winding")).drop(
        *grid.CELL, "_edges", "_base", "_winding"
    )


def aggregate_per_point(
    points: DataFrame, shapes: DataFrame, **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates over the shapes intersecting each distinct row of ``points``, keeping null coordinates."""
    candidates = grid.join_point_cells(
        points, _build_chip_index(shapes), "left"
    ).withColumn("_meets", F.expr(_INTERSECTS_CONDITION))
    return candidates.groupBy(*points.columns).agg(
        *(
            F.expr(f"{sql} FILTER (WHERE _meets)").alias(name)
            for name, sql in aggregates.items()
        )
    )


def _build_chip_index(shapes: DataFrame) -> grid.GridIndex:
    """Group edges by cell, then scan each grid column upward to fill in the shape's interior cells."""
    size = grid.cell_size(
        "geometry",
        f"least(sqrt({geometry.position_count('geometry')}) + 1, {_MAX_CELLS_ACROSS})",
    )
    edges = segments.edges(
        shapes.filter(geometry.is_non_empty("geometry")).withColumn(
            "_size", F.expr(size)
        )
    )
    extent = "struct(least(x1, x2) AS xmin, y1 AS ymin, greatest(x1, x2) AS xmax, y2 AS ymax)"
    cell_edges = grid.explode_to_cells(edges, extent).withColumn(
        "step", F.expr(location.step(_CELL_EAST_EDGE))
    )

    shape_keys = [name for name in shapes.columns if name != "geometry"]
    grid_column_keys = [*shape_keys, "_size", "_column"]
    # A shape has one _size. Also partitioning by that double would make Spark shuffle again for the window.
    boundary_cells = (
        cell_edges.repartition(*shape_keys, "_column")
        .groupBy(*grid_column_keys, "_row")
        .agg(
            F.collect_list(
                F.struct(*segments.ENDPOINT_COLUMNS, "weight", "step")
            ).alias("_edges"),
            F.expr(f"sum(IF(_row = {grid.cell('y2')}, step, 0)) AS _step"),
        )
    )
    window = Window.partitionBy(*grid_column_keys).orderBy("_row")
    scanned = boundary_cells.withColumns(
        {"_above": F.sum("_step").over(window), "_next": F.lead("_row").over(window)}
    )
    filled = scanned.selectExpr(
        "*", "explode(sequence(_row, IF(_above = 0, _row, _next - 1))) AS _filled"
    )
    return grid.GridIndex(
        filled.selectExpr(
            *grid_column_keys,
            "_filled AS _row",
            "IF(_filled = _row, _edges, array()) AS _edges",
            "int(IF(_filled = _row, _above - _step, _above)) AS _base",
        )
    )
