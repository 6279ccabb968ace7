"""Planar geometry used within simplification tasks. Points are complex numbers: x + iy."""

from __future__ import annotations

import numpy as np

# Points within this many metres of a hull's edge count as lying on it.
_EDGE_TOLERANCE_M = 1e-6


def chord_distances(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the line segment between ``start`` and ``end``."""
    chord, offset = end - start, points - start
    length_sq = chord.real**2 + chord.imag**2
    fraction = (offset.real * chord.real + offset.imag * chord.imag) / np.where(
        length_sq, length_sq, 1
    )
    return np.abs(offset - np.clip(fraction, 0, 1) * chord)


def douglas_peucker(
    points: np.ndarray, line_ids: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the points to keep in each polyline, vectorized per recursion level."""
    first = np.flatnonzero(np.diff(line_ids, prepend=-1))
    last = np.append(first[1:], len(points)) - 1
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        stretch_ids = np.repeat(np.arange(len(first)), sizes)
        interior_idx = np.arange(len(stretch_ids)) + (first + 1 - offsets)[stretch_ids]
        distances = chord_distances(
            points[interior_idx], points[first][stretch_ids], points[last][stretch_ids]
        )
        max_distances = np.maximum.reduceat(distances, offsets)
        candidates = np.where(
            distances == max_distances[stretch_ids], interior_idx, len(points)
        )
        needs_split = max_distances > tolerance_m
        split_idx = np.minimum.reduceat(candidates, offsets)[needs_split]
        keep_mask[split_idx] = True
        first = np.append(first[needs_split], split_idx)
        last = np.append(split_idx, last[needs_split])
    return keep_mask


def convex_hull_mask(points: np.ndarray) -> np.ndarray:
    """Return a mask of hull boundary points using quickhull, skipping consecutive duplicates."""
    deduped_idx = np.flatnonzero(np.append(True, points[1:] != points[:-1]))
    on_hull = np.zeros(len(points), dtype=bool)
    edges = [
        (points.min(), points.max(), deduped_idx),
        (points.max(), points.min(), deduped_idx),
    ]
    while edges:
        start, end, candidates = edges.pop()
        signed_distances = (
            (points[candidates] - start) * np.conj(np.sign(end - start))
        ).imag
        on_or_outside = candidates[signed_distances >= -_EDGE_TOLERANCE_M]
        if signed_distances.max() <= _EDGE_TOLERANCE_M:
            on_hull[on_or_outside] = True
        else:
            vertex = points[candidates[signed_distances.argmax()]]
            edges += [(start, vertex, on_or_outside), (vertex, end, on_or_outside)]
    return on_hull
