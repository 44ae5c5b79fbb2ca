"""Arrow UDF wrappers for the geometry kernels, called by name from SQL expressions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurequery.kernels import raster, relation, shapes, wkb
from featurequery.kernels.arrays import slice_by_weight
from featurequery.kernels.segments import read_paths

# Process batches in slices of roughly this many positions to bound memory and improve CPU cache locality.
_POSITION_BATCH_SIZE = 1 << 16


def intersects(a: pa.Array, b: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda a, b: pa.array(
            relation.intersects(read_paths(a), read_paths(b), len(a))
        ),
        a,
        b,
    )


def relate(a: pa.Array, b: pa.Array) -> pa.Array:
    def kernel(a: pa.Array, b: pa.Array) -> pa.Array:
        result = relation.relate(read_paths(a), read_paths(b), len(a))
        return pa.StructArray.from_arrays(result, result._fields)

    return _apply_kernel(kernel, a, b)


def is_valid(geometry: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda geom: pa.array(shapes.is_valid(read_paths(geom), len(geom))), geometry
    )


def union(geometry: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda geom: shapes.union(read_paths(geom), len(geom)), geometry
    )


def repair(geometry: pa.Array) -> pa.Array:
    return _apply_kernel(lambda geom: shapes.repair(read_paths(geom)), geometry)


def buffer(geometry: pa.Array, distance: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda geom, dist: shapes.buffer(read_paths(geom), dist.to_numpy()),
        geometry,
        distance,
    )


def simplify(geometry: pa.Array, tolerance: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda geom, tol: shapes.simplify(read_paths(geom), tol.to_numpy()),
        geometry,
        tolerance,
    )


def clip(geometry: pa.Array, window: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda a, b: shapes.clip(read_paths(a), read_paths(b), len(a)), geometry, window
    )


def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    def kernel(a: pa.Array, b: pa.Array) -> pa.Array:
        pair = read_paths(a), read_paths(b)
        intersecting = relation.intersects(*pair, len(a))
        is_empty = ~np.isin(np.arange(len(a)), np.intersect1d(pair[0].row, pair[1].row))
        return pa.array(
            np.where(intersecting, 0, shapes.gaps(*pair, ~intersecting)), mask=is_empty
        )

    return _apply_kernel(kernel, a, b)


def draw_raster(geometry: pa.Array) -> pa.Array:
    return _apply_kernel(
        lambda geom: raster.rasterize(read_paths(geom), len(geom)), geometry
    )


def write_wkb(geometry: pa.Array) -> pa.Array:
    return _apply_kernel(wkb.write, geometry)


def read_wkb(data: pa.Array) -> pa.Array:
    return _apply_kernel(wkb.read, data)


def _apply_kernel(kernel: Callable[..., pa.Array], *arguments: pa.Array) -> pa.Array:
    """Apply a kernel to the rows whose arguments are all non-null. Return null for the other rows."""
    non_null = np.logical_and.reduce(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in arguments]
    )
    if not non_null.all():
        arguments = [column.filter(non_null) for column in arguments]
    weights = np.ones(non_null.sum(), np.int64)
    for paths in (
        read_paths(column) for column in arguments if pa.types.is_struct(column.type)
    ):
        np.add.at(weights, paths.row, paths.size)
    with np.errstate(all="ignore"):
        results = [
            kernel(*(column[rows] for column in arguments))
            for rows in slice_by_weight(weights, _POSITION_BATCH_SIZE)
        ]
    results = pa.concat_arrays(results)
    if not non_null.all():
        results = pc.take(results, pa.array(np.cumsum(non_null) - 1, mask=~non_null))
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return results
