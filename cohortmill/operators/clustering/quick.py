"""Cluster statistics for many sets of centres over one block, using single-precision nearest-centre search."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from cohortmill.operators.clustering.arithmetic import (
    INERTIA,
    OFFSETS,
    SIZE,
    STRIP_POINTS,
    empty_aligned,
    squared_norms,
)

# Strips are processed in chunks of up to this many distances, to amortise NumPy call overhead and fit the CPU cache.
DISTANCES_PER_CHUNK = 150_000


class ApproxTally:
    """Approximates `tally` with distances accurate to about five digits. `n_distances` counts the distances computed.

    The point layout is built once and reused. Each distance stores its centre's label in its low
    bits, so one vectorised minimum finds both the nearest distance and the label for every point.
    Sums are accumulated in double precision, so the approximation affects them only through the labels.
    If the points are sorted by distance from the origin, distant centres are pruned for points near the origin.
    """

    def __init__(self, points: np.ndarray, weights: np.ndarray, origin: np.ndarray):
        self._origin = origin
        self._weights = weights
        self._shifted = points - origin
        self._factor = point_factor(self._shifted)
        self._rooms: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.n_distances = 0

    def __call__(self, centres: np.ndarray) -> np.ndarray:
        return self._around(
            centres,
            packed_sums_by_label(
                self._labels(centres), self._paired_moments, len(centres)
            ),
        )

    @cached_property
    def _all_strips(self) -> np.ndarray:
        return self._strips(np.arange(len(self._factor)))

    @cached_property
    def _paired_moments(self) -> np.ndarray:
        return pack_complex_pairs(self._moments_of(np.arange(len(self._factor))))

    def _moments_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the weighted moments about the origin, one row per selected point."""
        shifted = self._shifted.take(indices, axis=0)
        weights = self._weights.take(indices)
        moments = np.empty((len(indices), OFFSETS + shifted.shape[1]))
        moments[:, SIZE], moments[:, INERTIA], moments[:, OFFSETS:] = (
            1,
            squared_norms(shifted),
            shifted,
        )
        return (
            moments
            if (weights == 1).all()
            else np.multiply(moments, weights[:, None], out=moments)
        )

    def _around(self, centres: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Convert each cluster's moments about the origin to moments about its centre."""
        shifted = centres - self._origin
        offsets = moments[:, OFFSETS:] - moments[:, [SIZE]] * shifted
        inertia = moments[:, INERTIA] - np.einsum(
            "ij,ij->i", shifted, moments[:, OFFSETS:] + offsets
        )
        return np.column_stack([moments[:, SIZE], np.maximum(inertia, 0), offsets])

    def _labels(
        self, centres: np.ndarray, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the nearest-centre labels of the points at `indices`, or of all points by default."""
        strips, n = (
            (self._all_strips, len(self._factor))
            if indices is None
            else (self._strips(indices), len(indices))
        )
        radii = _pruning_radii(centres - self._origin)
        order = np.argsort(radii)
        # Keep at least two centres, since a single-row matrix product would be rounded differently.
        counts = (
            radii[order]
            .searchsorted(np.sqrt(strips[:, -1].max(axis=1)), "right")
            .clip(2, len(centres))
        )
        min_distances = np.empty((len(strips), STRIP_POINTS), np.int32)
        for chunk, distances in self._distances(
            strips, centres, order, counts.tolist()
        ):
            np.minimum.reduce(distances, axis=1, out=min_distances[chunk])
            counts[chunk] = distances.shape[1]
        self.n_distances += int(
            counts @ np.minimum(np.arange(n, 0, -STRIP_POINTS), STRIP_POINTS)
        )
        return min_distances.ravel()[:n] & label_mask(len(centres))

    def _strips(self, indices: np.ndarray) -> np.ndarray:
        """Return the selected points' factors with shape (strip, feature, point).

        Strips are padded to the same shape, so a point is rounded identically in any strip.
        """
        padded = np.concatenate(
            [indices, indices[-1:].repeat(-len(indices) % STRIP_POINTS)]
        ).reshape(-1, STRIP_POINTS)
        strips = empty_aligned((len(padded), self._factor.shape[1], STRIP_POINTS))
        strips[:] = self._factor.take(padded, axis=0).transpose(0, 2, 1)
        return strips

    def _distances(
        self,
        strips: np.ndarray,
        centres: np.ndarray,
        order: np.ndarray,
        counts: list[int],
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's slice and its label-packed distances, with shape (strip, centre, point).

        Strip `i` is compared with at least the first `counts[i]` centres in `order`.
        """
        k = len(centres)
        centre_factors = centre_factor(centres - self._origin)[order]
        chunk_size = max(DISTANCES_PER_CHUNK // (k * STRIP_POINTS), 1)
        if k not in self._rooms:
            self._rooms[k] = empty_aligned((k, STRIP_POINTS), np.int32), empty_aligned(
                (chunk_size * k, STRIP_POINTS)
            )
        labels, buffer = self._rooms[k]
        labels[:] = order.astype(np.int32)[:, None]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(strips), chunk_size)
        ):
            chunk_strips = strips[chunk]
            count = max(counts[chunk])
            distances = buffer[: len(chunk_strips) * count].reshape(
                -1, count, STRIP_POINTS
            )
            yield chunk, numbered(
                np.matmul(centre_factors[:count], chunk_strips, out=distances),
                labels[:count],
                k,
            )


def _pruning_radii(centres: np.ndarray) -> np.ndarray:
    """Return, for each centre, a radius around the origin within which it can be pruned.

    Inside that radius, the centre with the smallest norm is nearer by more than the rounding error.
    """
    with np.errstate(all="ignore"):
        norms = squared_norms(centres)
        innermost = norms.argmin()
        # Within the radius, a point's squared distance to either centre plus its squared norm is at most 5 * `norms`.
        margin = (
            (1 - 10 * rounding_error_bound(centres)) * norms
            - norms[innermost]
            - float(np.finfo(np.float32).tiny)
        )
        return np.where(
            margin > 0,
            margin / (2 * np.sqrt(squared_norms(centres - centres[innermost]))),
            0,
        )


def point_factor(points: np.ndarray) -> np.ndarray:
    """Augment the points so that a row's dot product with a `centre_factor` row is their squared distance."""
    factor = np.empty((len(points), points.shape[1] + 2), np.float32)
    factor[:, :-2], factor[:, -2], factor[:, -1] = points, 1, squared_norms(points)
    return factor


def centre_factor(centres: np.ndarray) -> np.ndarray:
    factor = np.empty((len(centres), centres.shape[1] + 2), np.float32)
    factor[:, :-2], factor[:, -2], factor[:, -1] = (
        -2 * centres,
        squared_norms(centres),
        1,
    )
    return factor


def label_mask(k: int) -> int:
    return (1 << (k - 1).bit_length()) - 1


def numbered(distances: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Reinterpret distances as order-preserving integers and pack the centre labels into the low bits, in place."""
    bits = distances.view(np.int32)
    bits &= 0x7FFFFFFF - label_mask(k)
    bits |= labels
    return bits


def rounding_error_bound(centres: np.ndarray) -> float:
    """Bound the error of label-packed distances, relative to the squared distance plus the point's squared norm."""
    return float(np.finfo(np.float32).eps) * (
        32 * (centres.shape[1] + 4) + 4 * label_mask(len(centres))
    )


def sums_by_label(labels: np.ndarray, moments: np.ndarray, k: int) -> np.ndarray:
    labels = labels.astype(np.intp, copy=False)
    return np.array([np.bincount(labels, row, k) for row in moments], float).T


def pack_complex_pairs(moments: np.ndarray) -> list[np.ndarray]:
    """Pack pairs of columns into complex arrays, so that summing two columns is as fast as summing one."""
    n_paired_cols = moments.shape[1] // 2 * 2
    return [
        *moments[:, :n_paired_cols].view(complex).T.copy(),
        *moments[:, n_paired_cols:].T.copy(),
    ]


def packed_sums_by_label(
    labels: np.ndarray, pairs: list[np.ndarray], k: int
) -> np.ndarray:
    """Compute `sums_by_label` for columns packed by `pack_complex_pairs`."""
    labels = labels.astype(np.intp, copy=False)
    sums = [np.zeros(k, pair.dtype) for pair in pairs]
    for acc, pair in zip(sums, pairs):
        np.add.at(acc, labels, pair)
    return np.concatenate([acc.view(float).reshape(k, -1) for acc in sums], axis=1)
