"""Exact density-based clustering (DBSCAN) that avoids all-pairs comparisons in dense regions.

Coincident points are deduplicated into one weighted site. Grid cells are small enough that all sites in a cell
are neighbours, so a dense cell collapses into a single core node whose sites need no pairwise comparison.
Every other site is its own node, and each site is compared with a bounded number of those nodes.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.functions import measures
from featurequery.functions.sqltext import double
from featurequery.operators.distance_join import DISTANCE_TOLERANCE
from featurequery.operators.graph import connected_components
from featurequery.plans.columns import extent_of_points, union_all
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage

_CELL = ["cell_x", "cell_y"]


def find_density_clusters(
    points: DataFrame, id_column: str, reach: float, min_points: int, crowd: int = 32
) -> DataFrame:
    """Run DBSCAN with radius ``reach`` and return ``(id_column, role, cluster_id)``.

    The role is core, border or noise, and ``cluster_id`` is the lowest id among the cluster's core points.
    A cell is dense if its site count exceeds both ``crowd`` and ``min_points``. ``crowd`` does not affect the result.
    """
    reach += DISTANCE_TOLERANCE
    points = checkpoint(points.dropna(subset=["x", "y"]).select(id_column, "x", "y"))
    sites = points.groupBy("x", "y").agg(
        F.min(id_column).alias("node"), F.count("*").alias("weight")
    )
    sites = checkpoint(
        sites.selectExpr(
            "*", f"{_cell('x', reach)} AS cell_x", f"{_cell('y', reach)} AS cell_y"
        )
    )
    cells = sites.groupBy(*_CELL).agg(
        F.min("node").alias("crowd"), F.count("*").alias("n_sites")
    )
    dense_cells = stage(
        cells.filter(F.col("n_sites") > max(crowd, min_points)).drop("n_sites")
    )
    sites = lookup_join(sites, dense_cells, _CELL, "left").withColumn(
        "node", F.coalesce("crowd", "node")
    )

    neighbours = _find_neighbours(sites, reach, min_points)
    if dense_cells.count:
        neighbours = neighbours.unionByName(
            _find_dense_cell_neighbours(
                dense_cells.rows, sites.filter("crowd IS NOT NULL"), reach
            )
        )
    site_labels = lookup_join(
        sites, stage(_assign_roles(checkpoint(neighbours))), ["node"]
    )
    labelled = lookup_join(
        points,
        stage(site_labels.select("x", "y", "role", "cluster_id")),
        ["x", "y"],
        "left",
    )
    return labelled.selectExpr(
        id_column, "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _find_neighbours(sites: DataFrame, reach: float, min_points: int) -> DataFrame:
    """Pair each ``node`` outside the dense cells with every ``other`` node within ``reach``, including itself.

    ``core`` marks whether ``node`` is core. ``settled`` means that ``other`` is guaranteed to be core if ``node`` is.
    """
    query_sites = sites.filter("crowd IS NULL").select("node", "x", "y")
    margin = double(1.000001 * reach)
    for axis in "xy":
        first = _cell(f"({axis} - {margin})", reach)
        last = _cell(f"({axis} + {margin})", reach)
        query_sites = query_sites.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    other_sites = sites.selectExpr(
        *_CELL, "node AS other", "x AS other_x", "y AS other_y", "weight", "crowd"
    )
    pairs = lookup_join(other_sites, stage(query_sites), _CELL).filter(
        _within_distance_sql("x", "y", "other_x", "other_y", reach)
    )
    node_pairs = pairs.groupBy("node", "x", "y", "other", "crowd").agg(
        F.sum("weight").alias("weight")
    )
    is_core = F.sum("weight").over(Window.partitionBy("node")) >= min_points
    implies_core = F.expr("crowd IS NOT NULL OR other = node")
    return node_pairs.select(
        "node", "x", "y", "other", is_core.alias("core"), implies_core.alias("settled")
    )


def _assign_roles(neighbours: DataFrame) -> DataFrame:
    """Return the ``role`` and ``cluster_id`` of each non-noise node."""
    # Two sites are both core if each lists the other in a core row.
    edges = (
        neighbours.filter("core")
        .groupBy(
            F.least("node", "other").alias("source"),
            F.greatest("node", "other").alias("target"),
        )
        .agg(
            F.min("x").alias("x"),
            F.min("y").alias("y"),
            F.expr("count(*) = 2 OR any(settled) AS both_core"),
        )
    )
    clusters = connected_components(edges.filter("both_core")).toDF(
        "other", "cluster_id"
    )
    return (
        neighbours.join(clusters, "other")
        .groupBy("node")
        .agg(
            F.expr("IF(any(core), 'core', 'border') AS role"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )


def _find_dense_cell_neighbours(
    dense_cells: DataFrame, sites: DataFrame, reach: float
) -> DataFrame:
    """Return pairs of dense cells with sites within ``reach`` of each other, in the schema of :func:`_find_neighbours`.

    One representative site per cell can confirm a pair, and the cells' extents can rule it out. Unresolved pairs
    are recursively subdivided into quadrants, terminating at single sites in the worst case.
    """
    pairs = (
        dense_cells.selectExpr(
            "*", "explode(sequence(-2, 2)) AS dx", "explode(sequence(-2, 2)) AS dy"
        )
        .selectExpr(
            "array(cell_x, cell_y) AS a_cell",
            "array(cell_x + dx, cell_y + dy) AS b_cell",
        )
        .filter("a_cell <= b_cell")
    )
    gaps = (
        f"greatest(a.{axis}min - b.{axis}max, b.{axis}min - a.{axis}max, 0)"
        for axis in "xy"
    )
    is_candidate = _within_distance_sql(*gaps, "0", "0", reach)
    is_match = _within_distance_sql("a.xmin", "a.y", "b.xmin", "b.y", reach)
    edges = []
    for depth in count():
        subcells = _subdivide_cells(sites, reach, depth)
        for side in "ab":
            pairs = pairs.join(
                subcells.selectExpr(f"parent AS {side}_cell", f"struct(*) AS {side}"),
                f"{side}_cell",
            )
        candidates = checkpoint(
            pairs.filter(is_candidate).selectExpr("a.node", "b.node AS other", "a", "b")
        )
        position_aggs = F.min("a.xmin").alias("x"), F.min("a.y").alias("y")
        matched = stage(
            candidates.filter(is_match).groupBy("node", "other").agg(*position_aggs)
        )
        edges.append(matched.rows)
        unresolved = stage(
            lookup_join(candidates, matched, ["node", "other"], "left_anti")
        )
        if not unresolved.count:
            return union_all(edges).selectExpr("*", "true AS core", "true AS settled")
        pairs = unresolved.rows.selectExpr("a.cell AS a_cell", "b.cell AS b_cell")


def _subdivide_cells(sites: DataFrame, reach: float, depth: int) -> DataFrame:
    """Return the subcells at quadtree ``depth``, each with its sites' extent and the ``y`` of its westernmost site."""
    parent, child = (
        F.expr(f"array({_cell('x', reach, level)}, {_cell('y', reach, level)})")
        for level in (max(depth - 1, 0), depth)
    )
    by_subcell = sites.groupBy("node", parent.alias("parent"), child.alias("cell"))
    return by_subcell.agg(*extent_of_points(), F.min_by("y", "x").alias("y"))


def _cell(coordinate: str, reach: float, depth: int = 0) -> str:
    """Build SQL for a coordinate's cell index. The cell diagonal is just under ``reach``, halved ``depth`` times."""
    return f"floor({coordinate} / {double(0.999 * reach / math.sqrt(2))} * {double(2**depth)})"


def _within_distance_sql(x1: str, y1: str, x2: str, y2: str, reach: float) -> str:
    return f"sqrt({measures.squared_distance(x1, y1, x2, y2)}) <= {double(reach)}"
