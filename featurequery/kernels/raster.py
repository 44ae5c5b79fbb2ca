"""Rasterize a detailed geometry onto a coarse grid, marking boundary cells and interior cells.

The mapping from coordinates to cells is non-decreasing along each axis, and everything else is integer arithmetic.
The raster is therefore always correct, provided that lookups use the same mapping.
"""

import numpy as np
import pyarrow as pa

from featurequery.kernels.arrays import lists
from featurequery.kernels.segments import Paths, Segments

_MAX_GRID_SIZE = 512


def rasterize(paths: Paths, num_rows: int) -> pa.Array:
    """Return one raster struct per row, with the fields described in :mod:`featurequery.functions.raster`."""
    segments = paths.segments(paths.row)
    extents = paths.extents(num_rows)
    offsets = np.searchsorted(segments.group, np.arange(num_rows + 1))
    resolution = np.minimum(2 * np.sqrt(np.diff(offsets)), _MAX_GRID_SIZE).astype(
        np.int32
    )
    scales = np.clip(resolution / (extents[2:] - extents[:2]), 1e-300, 1e300)
    # Pad the grid on all sides with cells that represent everything outside the extent.
    sizes = resolution + 3
    tables = [
        _build_summed_area_table(
            segments.take(slice(*offsets[row : row + 2])),
            extents[:2, row],
            scales[:, row],
            sizes[row],
        )
        for row in range(num_rows)
    ]
    sums = lists(
        np.concatenate([np.zeros(0, np.int32), *tables], dtype=np.int32),
        (sizes + 1) ** 2,
    )
    return pa.StructArray.from_arrays(
        [*extents[:2], *scales, sizes, sums], ["x0", "y0", "xs", "ys", "size", "sums"]
    )


def _build_summed_area_table(
    segments: Segments, origin: np.ndarray, scale: np.ndarray, size: int
) -> np.ndarray:
    grid_boxes = (segments.box() - np.tile(origin, 2)[:, None]) * np.tile(scale, 2)[
        :, None
    ] + 1
    xmin, ymin, xmax, ymax = np.clip(grid_boxes, 0, size - 1).astype(np.int64)

    def accumulate_boxes(weight: np.ndarray | int, *bounds: np.ndarray) -> np.ndarray:
        bottom, top, left, right = bounds
        deltas = np.zeros((size + 1, size + 1), np.int64)
        for row, column, sign in (
            (bottom, left, 1),
            (bottom, right, -1),
            (top, left, -1),
            (top, right, 1),
        ):
            np.add.at(deltas, (row, column), sign * weight)
        return deltas.cumsum(axis=0).cumsum(axis=1)

    is_boundary = accumulate_boxes(1, ymin, ymax + 1, xmin, xmax + 1) > 0
    # A ring segment that crosses the top of a grid row changes the winding number of that row's cells to its right.
    winding_delta = np.where(segments.end.imag > segments.start.imag, 1, -1) * (
        segments.dim == 2
    )
    is_inside = (
        accumulate_boxes(winding_delta, ymin, ymax, xmax + 1, np.full_like(xmax, size))
        != 0
    )
    return (
        2 * np.pad(is_boundary[:-1, :-1].cumsum(axis=0).cumsum(axis=1), (1, 0))
        + is_inside
    ).ravel()
