"""Spatial partitioning into uniform grids or into rectangular tiles with balanced point counts."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurequery.functions.sqltext import double, doubles
from featurequery.plans.staging import stage

# Splits are based on approximate quantiles, so target slightly less than full capacity.
_FILL_FACTOR = 0.9


class Tile(NamedTuple):
    """A half-open bounding box: ``xmin <= x < xmax`` and ``ymin <= y < ymax``."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


def build_density_grids(
    points: DataFrame, source_column: str, cells_per_degree: Sequence[int]
) -> DataFrame:
    """Return ``(cells_per_degree, cell_x, cell_y, n_points, n_sources)`` for each non-empty grid cell.

    Resolutions must be powers of two. Points are counted once on the finest grid, then rolled up to coarser grids.
    """
    if any(cells < 1 or cells.bit_count() != 1 for cells in cells_per_degree):
        raise ValueError("cells_per_degree must be powers of two.")
    max_resolution = max(cells_per_degree)
    cell_columns = (F.floor(F.col(axis) * max_resolution).alias(axis) for axis in "xy")
    counts = (
        points.dropna(subset=["x", "y"]).groupBy(*cell_columns, source_column).count()
    )
    shifts = {
        cells: (max_resolution // cells).bit_length() - 1 for cells in cells_per_degree
    }
    grids = ", ".join(
        f"{cells}, shiftright(x, {shift}), shiftright(y, {shift})"
        for cells, shift in shifts.items()
    )
    return (
        counts.selectExpr(
            "*", f"stack({len(shifts)}, {grids}) AS (cells_per_degree, cell_x, cell_y)"
        )
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.sum("count").alias("n_points"),
            F.count_distinct(source_column).alias("n_sources"),
        )
    )


def assign_balanced_tiles(points: DataFrame, max_tiles: int) -> DataFrame:
    """Add the ``tile_id`` and tile bounds to each point. Tile IDs are consecutive from 0.

    Tile capacity is twice the point count divided by ``max_tiles``, plus the largest number of coincident
    points, since those cannot be split. Raises ``ValueError`` if more than ``max_tiles`` tiles would be needed.
    """
    return _assign_tiles(*_plan_tiles(points, max_tiles))


def count_points_per_tile(points: DataFrame, max_tiles: int) -> DataFrame:
    """Return the ``tile_id``, bounds and ``n_points`` of each tile from :func:`assign_balanced_tiles`.

    Returns a single empty tile if there are no points.
    """
    valid_points, tiles = _plan_tiles(points.select("x", "y"), max_tiles)
    corners = points.sparkSession.createDataFrame(
        [(*tile[:2], 0) for tile in tiles], "x DOUBLE, y DOUBLE, n INT"
    )
    tiled = _assign_tiles(valid_points.withColumn("n", F.lit(1)).union(corners), tiles)
    return tiled.groupBy("tile_id", *Tile._fields).agg(F.sum("n").alias("n_points"))


def _plan_tiles(points: DataFrame, max_tiles: int) -> tuple[DataFrame, list[Tile]]:
    """Return the staged points and their tiles.

    Each iteration computes exact counts per tile and splits over-capacity tiles at quantiles.
    """
    staged = stage(
        points.dropna(subset=["x", "y"]), extent="array(min(x), min(y), max(x), max(y))"
    )
    tiles, pending = [], []
    if staged.count:
        [[max_coincident]] = (
            staged.rows.groupBy("x", "y").count().agg(F.max("count")).collect()
        )
        capacity = math.ceil(2 * staged.count / max_tiles) + max_coincident
        xmin, ymin, xmax, ymax = staged.metrics["extent"]
        pending = [
            Tile(
                xmin,
                ymin,
                math.nextafter(xmax, math.inf),
                math.nextafter(ymax, math.inf),
            )
        ]
    while pending:
        tile_budget = max_tiles - len(tiles) - len(pending)
        summaries = _summarize_tiles(staged.rows, pending, 4 * max_tiles)
        pending = []
        for summary in summaries:
            tile = Tile(*(summary[side] for side in Tile._fields))
            subtiles = (
                _split_tile(tile, summary, capacity) if summary.n > capacity else [tile]
            )
            tile_budget -= len(subtiles) - 1
            if tile_budget < 0 or (summary.n > capacity and len(subtiles) == 1):
                raise ValueError(
                    f"Found no way to share out the points evenly among {max_tiles} tiles."
                )
            (tiles if len(subtiles) == 1 else pending).extend(subtiles)
    return staged.rows, sorted(tiles) or [Tile(0.0, 0.0, 1.0, 1.0)]


def _assign_tiles(points: DataFrame, tiles: list[Tile]) -> DataFrame:
    when_template = "WHEN x >= {} AND y >= {} AND x < {} AND y < {} THEN {}"
    when_clauses = " ".join(
        when_template.format(*map(double, tile), tile_id)
        for tile_id, tile in enumerate(tiles)
    )
    bounds = (
        f"{doubles(values)}[tile_id] AS {side}"
        for side, values in zip(Tile._fields, zip(*tiles))
    )
    return points.selectExpr("*", f"CASE {when_clauses} END AS tile_id").selectExpr(
        "*", *bounds
    )


def _summarize_tiles(
    points: DataFrame, tiles: list[Tile], n_quantiles: int
) -> list[Row]:
    """Return the point count ``n`` and the ``x`` and ``y`` quantiles of each non-empty tile, by descending count."""
    fractions = ", ".join(double((i + 0.5) / n_quantiles) for i in range(n_quantiles))
    sketches = (
        F.expr(
            f"percentile_approx({axis}, array({fractions}), {8 * n_quantiles}) AS {axis}"
        )
        for axis in "xy"
    )
    summaries = (
        _assign_tiles(points, tiles)
        .groupBy(*Tile._fields)
        .agg(F.count("tile_id").alias("n"), *sketches)
    )
    return sorted(summaries.filter("n > 0").collect(), key=lambda summary: -summary.n)


def _split_tile(tile: Tile, summary: Row, capacity: int) -> list[Tile]:
    """Split a tile along the axis that needs fewer tiles, breaking ties by the wider spread of points."""
    n_tiles = math.ceil(summary.n / (_FILL_FACTOR * capacity))
    # Split a tile far over capacity coarsely first, so the final tiles do not end up as thin strips.
    target_size = summary.n / (n_tiles if n_tiles <= 8 else math.isqrt(n_tiles))
    splits = {
        axis: _compute_even_splits(summary[axis], summary.n, target_size)
        for axis in "xy"
    }

    def get_split_cost(axis: str) -> tuple[bool, int, float]:
        positions, sizes = splits[axis]
        decile_index = len(summary[axis]) // 10
        spread = summary[axis][-1 - decile_index] - summary[axis][decile_index]
        return not positions, sum(math.ceil(size / capacity) for size in sizes), -spread

    axis = min("xy", key=get_split_cost)
    boundaries = [
        getattr(tile, f"{axis}min"),
        *splits[axis][0],
        getattr(tile, f"{axis}max"),
    ]
    return [
        tile._replace(**{f"{axis}min": low, f"{axis}max": high})
        for low, high in pairwise(boundaries)
    ]


def _compute_even_splits(
    quantiles: list[float], n_points: int, target_size: float
) -> tuple[list[float], list[float]]:
    """Return split positions that give each part about ``target_size`` points, and each part's estimated size."""
    points_per_quantile = n_points / len(quantiles)
    positions = []
    sizes = [0.0]
    for value, frequency in Counter(quantiles).items():
        if (
            sizes[-1]
            and sizes[-1] + (frequency - 1) * points_per_quantile >= target_size
        ):
            positions.append(value)
            sizes.append(0.0)
        sizes[-1] += frequency * points_per_quantile
    return positions, sizes
