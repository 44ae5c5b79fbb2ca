"""Flat segment arrays for a batch of geometries, with conversions to and from Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featurequery.kernels import exact
from featurequery.kernels.arrays import (
    run_start_mask,
    expand_counts,
    lists,
    repeat_indices,
)


class Segments(NamedTuple):
    """Directed segments. A point is a zero-length segment, and only segments in the same group interact."""

    group: np.ndarray
    path: np.ndarray
    dim: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> "Segments":
        return Segments(*(column[selection] for column in self))

    def join(self, *others: "Segments") -> "Segments":
        return Segments(*map(np.concatenate, zip(self, *others)))

    def reverse(self, mask: np.ndarray) -> "Segments":
        return self._replace(
            start=np.where(mask, self.end, self.start),
            end=np.where(mask, self.start, self.end),
        )

    def box(self) -> np.ndarray:
        """Return the bounding boxes as the rows xmin, ymin, xmax and ymax."""
        x = (self.start.real, self.end.real)
        y = (self.start.imag, self.end.imag)
        return np.array(
            [np.minimum(*x), np.minimum(*y), np.maximum(*x), np.maximum(*y)]
        )


class Paths(NamedTuple):
    """The paths of a geometry column, each with its row, member and part index within the batch."""

    row: np.ndarray
    member: np.ndarray
    part: np.ndarray
    dim: np.ndarray
    size: np.ndarray
    positions: np.ndarray
    nesting: list[np.ndarray]

    @property
    def is_hole(self) -> np.ndarray:
        return (self.dim == 2) & ~run_start_mask(self.part)

    def extents(self, num_rows: int) -> np.ndarray:
        """Return the extents as the rows xmin, ymin, xmax and ymax. An empty geometry's extent intersects nothing."""
        is_first = run_start_mask(self.row)
        offsets = (np.cumsum(self.size) - self.size)[is_first]
        row = self.row[is_first]
        extents = np.repeat(
            [[np.inf], [np.inf], [-np.inf], [-np.inf]], num_rows, axis=1
        )
        for axis, values in enumerate((self.positions.real, self.positions.imag)):
            extents[axis, row] = np.minimum.reduceat(values, offsets)
            extents[axis + 2, row] = np.maximum.reduceat(values, offsets)
        return extents

    def segments(
        self, group: np.ndarray, query_extents: np.ndarray | None = None
    ) -> Segments:
        """Return the segments in path order, skipping repeated positions. Rings have their interior on the left.

        Given ``query_extents``, one per row, a polygon outside a collection keeps only the segments that a +x ray
        from within that extent can hit. This avoids most of the work when comparing a large polygon to a small shape.
        """
        offsets = np.cumsum(self.size) - self.size
        positions = self.positions
        distinct = run_start_mask(positions)
        distinct[offsets] = True
        if not distinct.all():
            offsets = np.cumsum(distinct)[offsets] - 1
            positions = positions[distinct]
        size = np.diff(offsets, append=len(positions))
        dim = np.where(size == 1, 0, self.dim)
        needs_reversal = (dim == 2) & (
            is_clockwise(positions, offsets, np.maximum(size - 1, 1)) != self.is_hole
        )

        keep_mask = np.ones(len(positions), bool)
        keep_mask[(offsets + size - 1)[dim > 0]] = False
        if query_extents is not None:
            prunable = (dim == 2) & (self.nesting[0][self.row] == 1)
            xmin, ymin, ymax = np.repeat(
                np.where(prunable, query_extents[[0, 1, 3]][:, self.row], np.nan),
                size,
                axis=1,
            )
            for outside in (
                positions.real < xmin,
                positions.imag < ymin,
                positions.imag > ymax,
            ):
                keep_mask[:-1] &= ~(outside[:-1] & outside[1:])
        indices = np.flatnonzero(keep_mask)
        counts = np.diff(np.searchsorted(indices, offsets), append=len(indices))
        path, index_in_path = expand_counts(counts)
        flipped = needs_reversal[path]
        indices = indices[
            np.arange(len(indices)) + flipped * (counts[path] - 1 - 2 * index_in_path)
        ]
        return Segments(
            group[path],
            path,
            dim[path],
            positions[indices + flipped],
            positions[indices + (dim[path] > 0) - flipped],
        )


def read_paths(geometries: pa.StructArray) -> Paths:
    """Flatten a geometry column. ``nesting`` counts the members per row, parts per member and paths per part."""
    members_per_row, members = _unnest(_get_field(geometries, "members"))
    parts_per_member, parts = _unnest(_get_field(members, "parts"))
    paths_per_part, paths = _unnest(parts)
    coords_per_path, coords = _unnest(paths)
    part = repeat_indices(paths_per_part)
    member = repeat_indices(parts_per_member)[part]
    return Paths(
        row=repeat_indices(members_per_row)[member],
        member=member,
        part=part,
        dim=_get_field(members, "dim").to_numpy().astype(np.int8)[member],
        size=coords_per_path // 2,
        positions=np.nan_to_num(coords.to_numpy()).view(complex),
        nesting=[members_per_row, parts_per_member, paths_per_part],
    )


def to_nested_lists(
    positions: np.ndarray, sizes: np.ndarray, nesting: list[np.ndarray]
) -> pa.Array:
    """Convert paths of the given sizes to nested Arrow lists. ``nesting`` holds the list lengths, outermost first."""
    values = pa.array(positions.view(float))
    for lengths in [2 * sizes, *reversed(nesting)]:
        values = lists(values, lengths)
    return values


def is_clockwise(
    positions: np.ndarray, offsets: np.ndarray, vertex_counts: np.ndarray
) -> np.ndarray:
    """Return whether each ring starting at ``offsets`` is clockwise, using the orientation at its leftmost vertex."""
    x = positions.real
    candidates = np.flatnonzero(
        x == np.repeat(np.minimum.reduceat(x, offsets), np.diff(offsets, append=len(x)))
    )
    ring = np.searchsorted(offsets, candidates, "right")
    leftmost = (
        candidates[np.lexsort((positions.imag[candidates], ring))][run_start_mask(ring)]
        - offsets
    )
    return (
        exact.determinant(
            *(
                positions[offsets + (leftmost + shift) % vertex_counts]
                for shift in (-1, 0, 1)
            )
        )
        < 0
    )


def _get_field(structs: pa.StructArray, name: str) -> pa.Array:
    return structs.flatten()[structs.type.get_field_index(name)]


def _unnest(nested: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return (
        nested.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        nested.flatten(),
    )
