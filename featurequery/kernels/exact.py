"""Robust arithmetic on arrays of positions, with exact signs and ordering.

A position is the complex number ``x + yj``, which numpy compares by x and then by y. Computations use doubles
where that is safe and fall back to Python's arbitrary-precision integers otherwise.
"""

from fractions import Fraction

import numpy as np

# Products outside this magnitude range may have overflowed or underflowed.
_SMALLEST, _LARGEST = 2.0**-960, 2.0**960


def determinant(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return twice the signed area of the triangles ``abc``, positive if anticlockwise.

    The sign is exact for any finite positions. The magnitude is accurate to nine digits, but is clamped to avoid
    overflow and underflow.
    """
    ab, ac = b - a, c - a
    left, right = ab.real * ac.imag, ab.imag * ac.real
    det = left - right
    magnitude = np.abs(left) + np.abs(right)
    out_of_range = ~((_SMALLEST < magnitude) & (magnitude < _LARGEST))
    near_zero = np.flatnonzero(
        (np.abs(det) < 1e-6 * magnitude) & (b != c) & ~out_of_range
    )
    if len(near_zero):
        (p, q, r), scale = _to_scaled_integers(a[near_zero], b[near_zero], c[near_zero])
        det[near_zero] = _cross(q - p, r - p) / scale**2
    exactly_zero = (
        (magnitude == 0)
        & ((ab.real == 0) | (ac.imag == 0))
        & ((ab.imag == 0) | (ac.real == 0))
    )
    if len(out_of_range := np.flatnonzero(out_of_range & ~exactly_zero)):
        (p, q, r), scale = _to_scaled_integers(
            a[out_of_range], b[out_of_range], c[out_of_range]
        )
        exact_det = _to_fractions(_cross(q - p, r - p), scale**2)
        det[out_of_range] = np.sign(exact_det) * np.clip(
            abs(exact_det), _SMALLEST, _LARGEST
        )
    return det


def crossing_fraction(
    p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray, dets: np.ndarray
) -> np.ndarray:
    """Return the fraction along ``pq`` at which it crosses ``uv``, accurate to nine digits.

    ``dets`` holds the determinants of ``uvp`` and ``uvq``.
    """
    fraction = dets[0] / (dets[0] - dets[1])
    clamped = np.isin(np.abs(dets), (_SMALLEST, _LARGEST)).any(axis=0) & (
        np.sign(dets).prod(axis=0) < 0
    )
    if clamped.any():
        (p, q, u, v), _ = _to_scaled_integers(
            p[clamped], q[clamped], u[clamped], v[clamped]
        )
        fraction[clamped] = _cross(v - u, p - u) / _cross(v - u, p - q)
    return fraction


def vertex_fraction(p: np.ndarray, q: np.ndarray, vertex: np.ndarray) -> np.ndarray:
    """Return the fractional position of a vertex that lies on ``pq``."""

    def manhattan_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.abs(b.real - a.real) + np.abs(b.imag - a.imag)

    scale = np.where(np.isfinite(manhattan_distance(p, q)), 1, 0.25)
    return manhattan_distance(p * scale, vertex * scale) / manhattan_distance(
        p * scale, q * scale
    )


def unit_direction(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the unit vector from ``p`` towards ``q``, avoiding overflow and underflow."""
    direction = np.where(np.isfinite(q - p), q - p, q / 2 - p / 2)
    max_component = np.maximum(np.abs(direction.real), np.abs(direction.imag))
    direction = direction.real / max_component + 1j * (direction.imag / max_component)
    return direction / np.abs(direction)


def crossing_point(
    p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray
) -> np.ndarray:
    """Return the intersection point of ``pq`` and ``uv``.

    The result is correctly rounded, so all segments through the same point yield identical coordinates.
    """
    (p, q, u, v), scale = _to_scaled_integers(p, q, u, v)
    p_side = _cross(v - u, p - u)
    q_side = _cross(v - u, q - u)
    x, y = ((q * p_side - p * q_side) / ((p_side - q_side) * scale)).astype(float)
    return x + 1j * y


def intersect_on_segment(
    p: np.ndarray,
    q: np.ndarray,
    u: np.ndarray,
    v: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Return whether the first intersection point of ``pq`` and ``uv`` lies on the segment ``ab``."""
    overlap_start = np.maximum(np.minimum(p, q), np.minimum(u, v))
    (p, q, u, v, a, b, overlap_start), _ = _to_scaled_integers(
        p, q, u, v, a, b, overlap_start
    )
    p_side = _cross(v - u, p - u)
    q_side = _cross(v - u, q - u)
    scale = np.where(p_side == q_side, 1, p_side - q_side)
    point = np.where(p_side == q_side, overlap_start, q * p_side - p * q_side)
    to_a, to_b = a * scale - point, b * scale - point
    return (_cross(to_a, to_b) == 0) & ((to_a * to_b).sum(axis=0) <= 0)


def rank_along(
    p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray
) -> np.ndarray:
    """Rank cuts by position along ``pq``. A cut is the intersection with ``uv``, or ``u`` if it equals ``v``."""
    at_vertex = u == v
    (p, q, u, v), _ = _to_scaled_integers(p, q, u, v)
    numerators = np.where(at_vertex, abs(u - p).sum(axis=0), _cross(v - u, p - u))
    denominators = np.where(at_vertex, abs(q - p).sum(axis=0), _cross(v - u, p - q))
    return _dense_rank(_to_fractions(numerators, denominators))


def rank_by_angle(centre: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Rank the directions from ``centre`` to ``target`` in anticlockwise order."""
    (centre, target), _ = _to_scaled_integers(centre, target)
    dx, dy = target - centre
    pseudo_angle = _to_fractions(dy, abs(dx) + abs(dy))
    return _dense_rank(np.where(dx >= 0, pseudo_angle, 2 - pseudo_angle))


def _to_scaled_integers(*positions: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the coordinates as scaled integers, indexed by argument, axis and row, along with the scale factor."""
    mantissa, exponent = np.frexp(
        np.array([[position.real, position.imag] for position in positions])
    )
    min_exponent = int(exponent.min(initial=0))
    int_mantissa = (mantissa * 2.0**53).astype(np.int64).astype(object)
    return int_mantissa << (exponent - min_exponent).astype(object), 1 << (
        53 - min_exponent
    )


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[0] * b[1] - a[1] * b[0]


def _to_fractions(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.frompyfunc(Fraction, 2, 1)(numerators, denominators)


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
