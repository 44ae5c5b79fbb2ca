"""Hierarchical square grids that turn spatial joins into equi-joins.

Cell sizes are powers of four. Each geometry is indexed at the grid level that matches its size, so large
and small geometries both cover only a few cells, and dense areas of small geometries get fine cells
automatically. The other side of a join looks up its cell at each level in use.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.functions import geometry
from featurequery.functions.sqltext import doubles
from featurequery.plans.columns import union_all
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, checkpoint, row_bytes, stage

CELL = ("_size", "_column", "_row")
CELL_DDL = "STRUCT<x: BIGINT, y: BIGINT>"


def cell_size(extent: str, cells_across: str = "2") -> str:
    """Return SQL for the smallest cell size at which the extent is at most ``cells_across`` cells wide and high."""
    span = f"greatest({extent}.xmax - {extent}.xmin, {extent}.ymax - {extent}.ymin)"
    # The lower bound keeps cell indices far from overflow, even when the extent is a single point.
    min_size = f"1e-12D * greatest(abs({extent}.xmin), abs({extent}.ymin), 1)"
    return f"pow(4, least(ceil(log2(greatest({span} / ({cells_across}), {min_size})) / 2), 511))"


def cell(coordinate: str) -> str:
    """Return SQL for a coordinate's grid column or row index. Dividing by a power of four is exact."""
    return f"floor({coordinate} / _size)"


def explode_to_cells(df: DataFrame, extent: str) -> DataFrame:
    """Return one row for each cell of size ``_size`` that the extent intersects."""
    for name, axis in (("_row", "y"), ("_column", "x")):
        first, last = (cell(f"{extent}.{axis}{bound}") for bound in ("min", "max"))
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    return df


def covering_cells(extent: str, size: str) -> str:
    """Return SQL for the array of cells of the given size that cover the extent; null for an empty geometry."""
    west, south, east, north = (
        f"floor({extent}.{bound} / {size})" for bound in geometry.EXTENT_FIELDS
    )
    row_cells = f"transform(sequence({west}, {east}), x -> struct(x AS x, y AS y))"
    return f"flatten(transform(sequence({south}, {north}), y -> {row_cells}))"


def reference_cell(a: str, b: str, size: str) -> str:
    """Return SQL for the one shared cell used to deduplicate a pair; null if the extents are disjoint."""
    x, y = (f"floor(greatest({a}.{axis}min, {b}.{axis}min) / {size})" for axis in "xy")
    return f"IF({geometry.extents_intersect(a, b)}, struct({x} AS x, {y} AS y), NULL)"


def explode_grid_sizes(df: DataFrame, sizes: Sequence[float]) -> DataFrame:
    return df.selectExpr("*", f"explode({doubles(sizes)}) AS _size")


class GridIndex:
    """Staged rows, each indexed at the grid level given by its ``_size``."""

    def __init__(self, rows: DataFrame):
        self.staged = stage(rows, sizes="collect_set(_size)")
        self.sizes: list[float] = sorted(self.staged.metrics["sizes"])

    def only(self, sizes: Sequence[float]) -> Staged:
        """Return the rows at the given grid levels, with upper bounds on their row count and byte size."""
        rows = self.staged.rows.filter(F.col("_size").isin(*sizes))
        if self.staged.fits_broadcast:
            return Staged(rows, self.staged.count, self.staged.n_bytes)
        level_stats = [self._per_grid[size] for size in sizes]
        return Staged(
            rows,
            sum(stats.n_rows for stats in level_stats),
            sum(stats.n_bytes for stats in level_stats),
        )

    def tiers(self) -> list[list[float]]:
        """Split the grid levels into at most two groups: those that can be broadcast together, and the rest.

        Most levels hold few rows, so the other side of a large join is shuffled only for the one or two largest.
        """
        if self.staged.fits_broadcast or not self.sizes:
            return [self.sizes]
        limit = settings.get_broadcast_bytes(self.staged.rows.sparkSession)
        levels = sorted(self.sizes, key=lambda size: self._per_grid[size].n_bytes)
        n_broadcast = sum(
            total <= limit
            for total in accumulate(self._per_grid[size].n_bytes for size in levels)
        )
        return [tier for tier in (levels[:n_broadcast], levels[n_broadcast:]) if tier]

    @cached_property
    def _per_grid(self) -> dict[float, Row]:
        rows = self.staged.rows
        stats_df = rows.groupBy("_size").agg(
            F.count("*").alias("n_rows"), F.expr(f"sum({row_bytes(rows)}) AS n_bytes")
        )
        return {stats["_size"]: stats for stats in stats_df.collect()}


def join_point_cells(
    points: DataFrame, index: GridIndex, how: str = "inner"
) -> DataFrame:
    """Join each point to the indexed rows in its cell at every grid level."""
    if not (index.staged.fits_broadcast or points.isStreaming):
        # A shuffle join reads the points several times, and parsing their coordinates from text is expensive.
        points = checkpoint(points)
    cell_exprs = f"{cell('x')} AS _column", f"{cell('y')} AS _row"
    return union_all(
        lookup_join(
            explode_grid_sizes(points, sizes).selectExpr("*", *cell_exprs),
            index.only(sizes),
            CELL,
            how,
        )
        for sizes in index.tiers()
    )
