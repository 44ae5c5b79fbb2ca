"""Find candidate pairs of shapes with intersecting extents, using equi-joins on grid cells.

Each pair is joined at the coarser of its two grid levels: the finer (probe) shape is mapped onto the grid
of the coarser (target) shape. A pair is kept only in the cell containing its reference point, the south-west
corner of the extents' intersection, so it needs no deduplication (Dittrich and Seeger, "Data redundancy and
duplicate detection in spatial join processing", 2000). In a self-join, the same point determines the spatial
partition in which a pair is joined.

A candidate has the struct columns ``a`` and ``b``. The raster of a complex shape is used to prune clearly
disjoint pairs, and to set ``a_inside`` or ``b_inside`` when the other shape lies in its interior.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery import kernels
from featurequery.functions import geometry, raster
from featurequery.functions.sqltext import all_of, quote_identifier
from featurequery.operators import grid
from featurequery.operators.sheets import (
    PARTITION_COLUMN,
    SHEET_BYTES,
    SpatialPartitioner,
)
from featurequery.plans.columns import union_all
from featurequery.plans.joins import get_max_fanout, lookup_join, many_to_many_join
from featurequery.plans.staging import Staged, checkpoint, row_bytes, stage

# A shape spans at most 3x3 cells per grid level. Each cell takes one row with the cell, the extent and some keys.
_CELL_BYTES_PER_SHAPE = 9 * 104
# A task holds its partition's shapes in memory, so partitions larger than this are not joined in a single task.
_MOST_SHEET_BYTES = 4 * SHEET_BYTES
_INTERSECTION_CORNER = (
    "greatest(_a_extent.xmin, _b_extent.xmin)",
    "greatest(_a_extent.ymin, _b_extent.ymin)",
)
_BOUNDS = ", ".join(f"item.geometry.{bound}" for bound in geometry.EXTENT_FIELDS)


class _JoinSide(NamedTuple):
    """One side of the join: its shapes and the output column they populate.

    On a probe side, ``visiting`` lists the target cell sizes, and ``rule`` is the comparison that a shape's own
    cell size must satisfy against each of them.
    """

    column: str
    shapes: Staged
    visiting: list[float] | None = None
    rule: str = "<="

    @property
    def place(self) -> list[str]:
        """The partition column as a list, empty if there is none."""
        return [self.shapes.dealt_by] if self.shapes.dealt_by else []


class _PairConstraints(NamedTuple):
    """Constraints applied before fetching geometries: equality on ``same`` and a predicate on ids and sizes."""

    same: str | None = None
    condition: str = "true"

    @property
    def keys(self) -> list[str]:
        return [*grid.CELL, "_same"] if self.same else [*grid.CELL]

    @property
    def kept(self) -> str:
        """SQL predicate that keeps a qualifying pair with intersecting extents only in its reference point's cell."""
        column, row = map(grid.cell, _INTERSECTION_CORNER)
        intersects = geometry.extents_intersect("_a_extent", "_b_extent")
        return all_of(
            intersects, f"_column = {column}", f"_row = {row}", self.condition
        )


def find_between_layers(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the candidate pairs between two layers."""
    a_index = _index_shapes(a)
    b_index = _index_shapes(b)
    pairs = [
        *_join_across_grid_levels("a", a_index, "b", b_index, also_peers=True),
        *_join_across_grid_levels("b", b_index, "a", a_index, also_peers=False),
    ]
    return prefilter_pairs(union_all(pairs))


def find_within_layer(
    shapes: DataFrame, same: str | None = None, row_id_column: str | None = None
) -> DataFrame:
    """Self-join a layer, returning each candidate pair of distinct rows once, in either order.

    ``same`` names an additional equi-join column. To avoid restaging rows that were already staged with a unique
    numeric id, pass that column as ``row_id_column``. It is excluded from the output.

    A geometry is shuffled once per spatial partition it overlaps, regardless of its number of matches there. Only
    partitions too large for one task have their pairs distributed across tasks, with geometries fetched per pair.
    """
    if not row_id_column:
        return find_within_layer(
            checkpoint(shapes.withColumn("_serial", F.monotonically_increasing_id())),
            same,
            "_serial",
        )
    items = _build_items(
        shapes,
        ", ".join(
            quote_identifier(name) for name in shapes.columns if name != row_id_column
        ),
        row_id_column,
    )
    constraints = _PairConstraints(same, "_a_size < _b_size OR _a_id < _b_id")
    extents = _stage_extents(items, same)
    partitioner = SpatialPartitioner(
        extents.rows, "item.geometry", extents.metrics["weight"]
    )
    skewed_partitions = _overloaded(partitioner, extents, constraints)
    pairs = []
    if len(skewed_partitions) < partitioner.count:
        pairs.append(
            _join_within_partitions(
                items, extents, partitioner, skewed_partitions, constraints
            )
        )
    if skewed_partitions:
        ids_sql = ", ".join(map(str, skewed_partitions))
        index = grid.GridIndex(
            items.filter(
                f"arrays_overlap({partitioner.reached('item.geometry')}, array({ids_sql}))"
            )
        )
        skew_constraints = (
            _PairConstraints(
                same,
                all_of(
                    constraints.condition,
                    f"{partitioner.at(*_INTERSECTION_CORNER)} IN ({ids_sql})",
                ),
            )
            if pairs
            else constraints
        )
        pairs += _join_across_grid_levels(
            "a", index, "b", index, also_peers=True, wanted=skew_constraints
        )
    return prefilter_pairs(union_all(pairs))


def prefilter_pairs(pairs: DataFrame) -> DataFrame:
    """Prune pairs by raster. ``a`` and ``b`` must each hold an ``item`` with a geometry, and its ``raster``."""
    a_inside, b_inside = (
        raster.encloses(f"{outer}.raster", f"{inner}.item.geometry")
        for inner, outer in ("ab", "ba")
    )
    candidates = pairs.filter(f"{a_inside} IS NOT FALSE AND {b_inside} IS NOT FALSE")
    inside_flags = (
        f"{a_inside} IS TRUE AS a_inside",
        f"{b_inside} IS TRUE AS b_inside",
    )
    return candidates.selectExpr("a.item AS a", "b.item AS b", *inside_flags)


def _index_shapes(shapes: DataFrame) -> grid.GridIndex:
    """Index the non-empty shapes with their cell size, raster and a generated id, which staging keeps stable."""
    return grid.GridIndex(_build_items(shapes, "*", "monotonically_increasing_id()"))


def _build_items(shapes: DataFrame, columns: str, id_expr: str) -> DataFrame:
    kernels.register(shapes.sparkSession)
    non_empty = shapes.filter(geometry.is_non_empty("geometry"))
    derived_columns = (
        f"{grid.cell_size('geometry')} AS _size",
        f"{raster.rasterize('geometry')} AS raster",
    )
    return non_empty.selectExpr(
        f"struct({columns}) AS item", *derived_columns, f"{id_expr} AS id"
    )


def _stage_extents(items: DataFrame, same: str | None) -> Staged:
    """Stage only the columns needed to find pairs, plus each full item's size in bytes as ``weight``."""
    key_field = f", item.{same} AS {same}" if same else ""
    extent_columns = (
        f"struct(struct({_BOUNDS}) AS geometry{key_field}) AS item",
        "_size",
        "NULL AS raster",
        "id",
    )
    extents = items.selectExpr(
        *extent_columns, f"{row_bytes(items.select('item'))} AS weight"
    )
    return stage(extents, sizes="collect_set(_size)", weight="coalesce(sum(weight), 0)")


def _overloaded(
    sheets: SpatialPartitioner, extents: Staged, wanted: _PairConstraints
) -> list[int]:
    """Return the ids of partitions that are too large for one task or have a cell exceeding the fan-out limit."""
    max_fanout = get_max_fanout(extents.rows.sparkSession)
    if extents.count <= max_fanout and extents.metrics["weight"] <= _MOST_SHEET_BYTES:
        return []
    partitioned = Staged(
        sheets.deal(extents.rows, "item.geometry"),
        extents.count,
        extents.n_bytes,
        dealt_by=PARTITION_COLUMN,
    )
    hot_cells = (
        _explode_to_cells(_JoinSide("b", partitioned), wanted.same)
        .groupBy(PARTITION_COLUMN, *wanted.keys)
        .count()
        .filter(F.col("count") > max_fanout)
    )
    oversized = (
        partitioned.rows.groupBy(PARTITION_COLUMN)
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > _MOST_SHEET_BYTES)
    )
    skewed_partitions = (
        hot_cells.select(PARTITION_COLUMN)
        .distinct()
        .union(oversized.select(PARTITION_COLUMN))
    )
    return sorted({partition_id for (partition_id,) in skewed_partitions.collect()})


def _join_within_partitions(
    items: DataFrame,
    extents: Staged,
    sheets: SpatialPartitioner,
    excluded_ids: list[int],
    wanted: _PairConstraints,
) -> DataFrame:
    """Join like :func:`_join_on_cells`, but with one task per spatial partition to avoid shuffling pairs."""
    partitioned_extents, partitioned_items = (
        Staged(
            sheets.deal(df, "item.geometry", excluded_ids),
            extents.count,
            n_bytes,
            dealt_by=PARTITION_COLUMN,
        )
        for df, n_bytes in (
            (extents.rows, extents.n_bytes),
            (items, extents.metrics["weight"]),
        )
    )
    probe_cells = _explode_to_cells(
        _JoinSide("a", partitioned_extents, sorted(extents.metrics["sizes"])),
        wanted.same,
    ).drop("a")
    target_cells = _explode_to_cells(
        _JoinSide("b", partitioned_extents), wanted.same
    ).drop("b")
    joined = probe_cells.join(
        target_cells.hint("shuffle_hash"), [PARTITION_COLUMN, *wanted.keys]
    )
    pairs = joined.filter(
        all_of(wanted.kept, sheets.begins_before(*_INTERSECTION_CORNER))
    ).select(PARTITION_COLUMN, "_a_id", "_b_id")
    return _fetch_shapes(
        _fetch_shapes(pairs, _JoinSide("a", partitioned_items)),
        _JoinSide("b", partitioned_items),
    ).select("a", "b")


def _join_across_grid_levels(
    probe_column: str,
    probe_index: grid.GridIndex,
    target_column: str,
    target_index: grid.GridIndex,
    also_peers: bool,
    wanted: _PairConstraints = _PairConstraints(),
) -> Iterator[DataFrame]:
    """Join probe shapes to targets at coarser grid levels and, with ``also_peers``, at the same level."""
    for target_sizes in target_index.tiers():
        coarsest = max(target_sizes, default=0)
        probe_sizes = [
            size
            for size in probe_index.sizes
            if size < coarsest or (also_peers and size == coarsest)
        ]
        if probe_sizes or also_peers:
            probe = _JoinSide(
                probe_column,
                probe_index.only(probe_sizes),
                target_sizes,
                "<=" if also_peers else "<",
            )
            target = _JoinSide(target_column, target_index.only(target_sizes))
            # A cell has few target shapes but may have any number of probe shapes, so salt the probe side.
            broadcast_probe = (
                probe.shapes.fits_broadcast and not target.shapes.fits_broadcast
            )
            yield (
                _join_on_cells(target, probe, wanted)
                if broadcast_probe
                else _join_on_cells(probe, target, wanted)
            )


def _join_on_cells(
    large: _JoinSide, other: _JoinSide, wanted: _PairConstraints
) -> DataFrame:
    """Join on cells using only the extents, then fetch the geometries for the remaining pairs.

    If the extents of ``other`` are broadcast, ``large`` is not shuffled and carries its geometry through the join.
    """
    extents = _explode_to_cells(other, wanted.same).drop(other.column)
    n_entries = other.shapes.count * (len(other.visiting) if other.visiting else 1)
    upper_bound = Staged(extents, 9 * n_entries, _CELL_BYTES_PER_SHAPE * n_entries)
    other_cells = upper_bound if upper_bound.fits_broadcast else stage(extents)
    cells = _explode_to_cells(large, wanted.same)
    cells = cells if other_cells.fits_broadcast else cells.drop(large.column)
    joined = many_to_many_join(
        cells, other_cells, wanted.keys, large.shapes.count * other.shapes.count
    ).filter(wanted.kept)
    if other_cells.fits_broadcast:
        partial_pairs = joined.select(large.column, f"_{other.column}_id")
    else:
        partial_pairs = _fetch_shapes(
            checkpoint(joined.select("_a_id", "_b_id")), large
        )
    return _fetch_shapes(partial_pairs, other).select("a", "b")


def _fetch_shapes(pairs: DataFrame, side: _JoinSide) -> DataFrame:
    """Replace one side's id in each pair with the corresponding shape."""
    key = f"_{side.column}_id"
    return lookup_join(
        pairs,
        replace(side.shapes, rows=_select_side_columns(side), unique_by=key),
        [*side.place, key],
    ).drop(key)


def _explode_to_cells(side: _JoinSide, same: str | None) -> DataFrame:
    """Return one row per shape and cell, including the shape's id, native cell size and extent."""
    size_column = f"_{side.column}_size"
    extent_column = f"_{side.column}_extent"
    key_exprs = [f"item.{same} AS _same"] if same else []
    df = _select_side_columns(
        side,
        "_size",
        f"_size AS {size_column}",
        f"struct({_BOUNDS}) AS {extent_column}",
        *key_exprs,
    )
    if side.visiting is not None:
        df = grid.explode_grid_sizes(df.drop("_size"), side.visiting).filter(
            f"{size_column} {side.rule} _size"
        )
    return grid.explode_to_cells(df, extent_column)


def _select_side_columns(side: _JoinSide, *extra_exprs: str) -> DataFrame:
    shape_expr = f"struct(item, id, _size AS size, raster) AS {side.column}"
    return side.shapes.rows.selectExpr(
        *side.place, f"id AS _{side.column}_id", shape_expr, *extra_exprs
    )
