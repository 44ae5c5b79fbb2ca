"""Split segments at their intersections and compute the winding numbers on both sides of each piece.

Predicates, clipped lengths and areas, unions, buffers and validity checks are all derived from these pieces.
Throughout, ``pq`` is the current segment and ``uv`` is the segment that intersects it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from featurequery.kernels import exact
from featurequery.kernels.arrays import run_start_mask, expand_counts, slice_by_weight
from featurequery.kernels.segments import Segments

_PAIR_BATCH_SIZE = 1 << 18
# Cuts closer together than this fraction of their segment are sorted with exact arithmetic.
_CUT_TOLERANCE = 1e-8


class Pieces(NamedTuple):
    """Subsegments between consecutive cuts, ordered along each segment.

    ``at`` is the start offset of the piece as a fraction of its segment. The piece starts at ``cut[0]`` if that equals
    ``cut[1]``, otherwise where the line through both points crosses the segment. ``left`` and ``right`` are the
    winding numbers on each side, and ``along`` counts the collinear splitters that overlap the piece.
    """

    segment: np.ndarray
    at: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    along: np.ndarray

    @property
    def is_last(self) -> np.ndarray:
        return np.roll(run_start_mask(self.segment), -1)

    @property
    def share(self) -> np.ndarray:
        return np.where(self.is_last, 1, np.roll(self.at, -1)) - self.at


def find_intersecting_segments(
    a: Segments, b: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of segments that share at least one point."""
    pairs = []
    for i, j in _iter_box_pair_batches(a.group, a.box(), b.group, b.box()):
        straddles = _straddles(a.start[i], a.end[i], b.start[j], b.end[j])
        i, j = i[straddles], j[straddles]
        straddles = _straddles(b.start[j], b.end[j], a.start[i], a.end[i])
        pairs.append([i[straddles], j[straddles]])
    return tuple(np.concatenate(pairs, axis=1))


def find_intersecting_boxes(
    a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of intersecting boxes within each group, using a sweep along the y-axis."""
    return tuple(
        np.concatenate(list(_iter_box_pair_batches(a_group, a, b_group, b)), axis=1)
    )


def cast_rays(
    probes: Segments, rings: Segments
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cast rays in the +x direction from just left and just right of each probe's start point.

    Returns the probe indices, the ring segment indices and the winding number contributions for both rays.
    """
    i, j = find_intersecting_boxes(
        probes.group, _ray_boxes(probes), rings.group, rings.box()
    )
    return i, j, _winding_contributions(probes, rings, i, j)


def compute_winding_numbers(
    probes: Segments, rings: Segments, weight: np.ndarray | None = None
) -> np.ndarray:
    """Return the winding numbers left and right of each probe's start. Ray hits are summed per batch, not stored."""
    totals = np.zeros((2, len(probes.start)), np.int64)
    for i, j in _iter_box_pair_batches(
        probes.group, _ray_boxes(probes), rings.group, rings.box()
    ):
        for total, contributions in zip(
            totals, _winding_contributions(probes, rings, i, j)
        ):
            np.add.at(
                total, i, contributions if weight is None else contributions * weight[j]
            )
    return totals


def split(
    segments: Segments,
    splitters: Segments,
    intersecting_pairs: tuple[np.ndarray, np.ndarray],
    counts_as_overlap: np.ndarray,
    weight: np.ndarray | None = None,
) -> Pieces:
    """Split segments of nonzero length at their intersections with the splitters, given by ``intersecting_pairs``.

    ``counts_as_overlap`` marks the pairs that count towards ``along``, and ``weight`` is each splitter's
    contribution to the winding numbers.
    """
    i, j = intersecting_pairs
    p = segments.start[i]
    q = segments.end[i]
    u = splitters.start[j]
    v = splitters.end[j]
    u_side = exact.determinant(p, q, u)
    v_side = exact.determinant(p, q, v)
    p_side = exact.determinant(u, v, p)
    q_side = exact.determinant(u, v, q)
    ring_weight = (splitters.dim[j] == 2) * (1 if weight is None else weight[j])
    low = np.minimum(u, v)
    high = np.maximum(u, v)
    zero = np.zeros(len(i), np.int64)

    # A non-collinear splitter changes the winding number on each side of the segment that it extends into.
    vertex = np.where(u_side == 0, u, v)
    crossing = Pieces(
        segment=i,
        at=exact.crossing_fraction(p, q, u, v, np.array([p_side, q_side])),
        cut=np.where((u_side == 0) | (v_side == 0), vertex, [low, high]),
        left=ring_weight * ((u_side > 0).astype(int) - (v_side > 0)),
        right=ring_weight * ((v_side < 0).astype(int) - (u_side < 0)),
        along=zero,
    )
    events = [_take(crossing, np.sign(p_side) * np.sign(q_side) < 0)]

    # A collinear splitter increments the overlap count at its near endpoint and decrements it at the far one.
    forward = p < q
    collinear = (u_side == 0) & (v_side == 0) & (u != v)
    for end, delta in (
        (np.where(forward, low, high), 1),
        (np.where(forward, high, low), -1),
    ):
        overlap = Pieces(
            i,
            exact.vertex_fraction(p, q, end),
            np.array([end, end]),
            zero,
            zero,
            delta * counts_as_overlap,
        )
        events.append(
            _take(
                overlap, collinear & (np.minimum(p, q) < end) & (end < np.maximum(p, q))
            )
        )

    count = len(segments.start)
    overlaps_start = (
        collinear
        & counts_as_overlap
        & np.where(forward, (low <= p) & (p < high), (low < p) & (p <= high))
    )
    left, right = compute_winding_numbers(segments, splitters, weight)
    overlap_counts = np.bincount(i[overlaps_start], minlength=count)
    initial = Pieces(
        np.arange(count),
        np.zeros(count),
        np.array([segments.start] * 2),
        left,
        right,
        overlap_counts,
    )
    return _accumulate([initial, *events], segments)


def _ray_boxes(probes: Segments) -> np.ndarray:
    x, y = probes.start.real, probes.start.imag
    return np.array([x, y, np.full_like(x, np.inf), y])


def _winding_contributions(
    probes: Segments, rings: Segments, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the contributions of ring segments ``j`` to the winding numbers left and right of probes ``i``."""
    p = probes.start[i]
    q = probes.end[i]
    u = rings.start[j]
    v = rings.end[j]
    # Break ties by symbolic perturbation: shift the ray origin p infinitesimally towards q, then far less sideways.
    side = np.sign(exact.determinant(u, v, p))
    on_line = side == 0
    side[on_line] = np.sign(exact.determinant(u[on_line], v[on_line], q[on_line]))
    contributions = []
    for ray_side in (1, -1):
        shifted_up = (q.imag > p.imag) | (
            (q.imag == p.imag) & (ray_side * q.real >= ray_side * p.real)
        )
        u_below, v_below = (
            (end.imag < p.imag) | (shifted_up & (end.imag == p.imag)) for end in (u, v)
        )
        direction = u_below.astype(int) - v_below
        perturbed_side = np.where(
            side == 0, np.where((u < v) == (p < q), ray_side, -ray_side), side
        )
        contributions.append(
            direction * (direction == perturbed_side) * (rings.dim[j] == 2)
        )
    return np.array(contributions)


def _accumulate(batches: list[Pieces], segments: Segments) -> Pieces:
    """Sort events along their segments, merge coincident ones, and convert their deltas to running totals."""
    events = Pieces(*(np.concatenate(column, axis=-1) for column in zip(*batches)))
    events = _take(events, np.lexsort((events.at, events.segment)))
    starts_cluster = run_start_mask(events.segment) | (
        np.diff(events.at, prepend=0) > _CUT_TOLERANCE
    )
    cluster = np.cumsum(starts_cluster)
    rank = np.zeros(len(starts_cluster), np.int64)
    ambiguous = np.isin(cluster, cluster[~starts_cluster & run_start_mask(*events.cut)])
    if ambiguous.any():
        parent_segments = segments.take(events.segment[ambiguous])
        rank[ambiguous] = exact.rank_along(
            parent_segments.start, parent_segments.end, *events.cut[:, ambiguous]
        )
        order = np.lexsort((rank, cluster))
        events, rank = _take(events, order), rank[order]
    deltas = np.array([events.left, events.right, events.along])
    totals = np.cumsum(deltas, axis=1)
    totals -= (totals - deltas)[:, run_start_mask(events.segment)][:, events.segment]
    return _take(
        Pieces(events.segment, events.at, events.cut, *totals),
        np.roll(run_start_mask(cluster, rank), -1),
    )


def _take(pieces: Pieces, selection: np.ndarray) -> Pieces:
    return Pieces(*(column[..., selection] for column in pieces))


def _straddles(
    p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray
) -> np.ndarray:
    """Return whether ``uv`` touches or crosses the line through ``p`` and ``q``."""
    return (
        np.sign(exact.determinant(p, q, u)) * np.sign(exact.determinant(p, q, v)) <= 0
    )


def _iter_box_pair_batches(
    a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of :func:`find_intersecting_boxes` in batches of bounded size."""
    yield from _iter_pairs_starting_within(a_group, a, b_group, b, "left")
    yield from (
        (i, j) for j, i in _iter_pairs_starting_within(b_group, b, a_group, a, "right")
    )


def _iter_pairs_starting_within(
    a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray, side: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the intersecting box pairs where the ymin of ``b`` lies within the y-range of ``a``."""
    ymin_keys = _sweep_key(b_group, b[1])
    order = np.argsort(ymin_keys)
    starts = np.searchsorted(ymin_keys[order], _sweep_key(a_group, a[1]), side)
    counts = (
        np.searchsorted(ymin_keys[order], _sweep_key(a_group, a[3]), "right") - starts
    )
    for batch_slice in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        i, offset = expand_counts(counts[batch_slice])
        i += batch_slice.start
        j = order[starts[i] + offset]
        overlaps = (a[0][i] <= b[2][j]) & (b[0][j] <= a[2][i])
        i, j = i[overlaps], j[overlaps]
        overlaps = (a[1][i] <= b[3][j]) & (b[1][j] <= a[3][i])
        yield i[overlaps], j[overlaps]


def _sweep_key(group: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return an integer key that sorts by group and then by the leading 40 bits of y."""
    magnitude = np.abs(y).view(np.int64) >> 24
    return (group << 40) + np.where(y < 0, -magnitude, magnitude)
