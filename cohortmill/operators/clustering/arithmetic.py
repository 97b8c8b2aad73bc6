"""NumPy kernels that a task applies to one block of points."""

import math
from collections.abc import Iterator

import numpy as np

# Point-by-centre scores are computed in chunks of this size to fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 16
CACHE_LINE_BYTES = 64
# Points per strip for distance computation, and points per chunk for exact aggregation.
STRIP_POINTS, TALLY_POINTS = 512, 8192

# Tally column indices. Columns from OFFSETS onward hold the summed offsets of a cluster's points from its centre.
SIZE, INERTIA, OFFSETS = 0, 1, 2

# With integer features, many points are equidistant from two centres. Distances within this
# relative tolerance count as tied, so that rounding error in a scaler cannot break the tie.
TIE_TOLERANCE = 1e-12


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", vectors, vectors)


def empty_aligned(shape: tuple[int, ...], dtype: type = np.float32) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array. Wide SIMD instructions take twice as long across two lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def iter_row_chunks(n_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized to fit in the CPU cache, given `width` scores per row."""
    return _iter_slices(n_rows, max(SCORES_PER_CHUNK // max(width, 1), 64))


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, skip: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre (the lowest on ties) and the point's offset from it.

    A single-precision matrix product resolves nearly every point. If the two best
    scores are within its rounding error, exact distances are used instead, so the
    result never depends on how the points are batched. `skip` excludes one centre per point.
    """
    labels = _nearest_labels(points, centres, skip)
    with np.errstate(all="ignore"):
        return labels, points - centres.take(labels, axis=0)


def tally(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the sufficient statistics for a k-means step, one row per centre. Tallies are additive across blocks."""
    sums = np.zeros((len(centres), OFFSETS + points.shape[1]))
    for chunk in _iter_slices(len(points), TALLY_POINTS):
        columns = np.array(points[chunk].T, float, order="C")
        chunk_weights = weights[chunk]
        candidates = find_candidate_centres(
            columns.min(axis=1),
            columns.max(axis=1),
            centres,
            slack=1000 * TIE_TOLERANCE,
        )
        labels = _nearest_labels(columns.T, centres[candidates])
        columns -= centres[candidates].take(labels, axis=0).T
        terms = [
            chunk_weights,
            chunk_weights * squared_norms(columns.T),
            *np.multiply(columns, chunk_weights, out=columns),
        ]
        sums[candidates] += np.array(
            [np.bincount(labels, term, len(candidates)) for term in terms]
        ).T
    return sums


def find_candidate_centres(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray, slack: float
) -> np.ndarray:
    """Return the indices of the centres that may be nearest to a point in the bounding box from `low` to `high`.

    Each centre is compared, at its most favourable corner, with the centre nearest the box's midpoint. It is
    pruned only if it is further away there by more than the rounding error, `slack` times the squared magnitudes.
    """
    with np.errstate(all="ignore"):
        distances = squared_norms(centres - (low + high) / 2)
        nearest = distances.argmin()
        margins = (
            (1 - slack) * distances
            - distances[nearest]
            - np.abs(centres - centres[nearest]) @ (high - low)
        )
        return np.flatnonzero(
            ~(margins > 4 * slack * squared_norms(np.maximum(-low, high)))
        )


def cluster_means(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute each cluster's mean from its tally. Empty clusters keep their current centre."""
    return centres + sums[:, OFFSETS:] / np.maximum(sums[:, [SIZE]], 1)


def draw(
    points: np.ndarray,
    weights: np.ndarray,
    salt: int,
    count: int,
    away_from: np.ndarray | None,
) -> np.ndarray:
    """Sample distinct points in proportion to their weight, times their squared distance from `away_from` if given.

    Each point gets an exponentially distributed sort key, and the smallest keys are selected
    (Efraimidis and Spirakis, 2006). Output rows are (key, *point), so samples
    from two blocks can be merged with `select_smallest_draws`.
    """
    rates = (
        weights
        if away_from is None
        else weights * squared_norms(find_nearest_centres(points, away_from)[1])
    )
    points = points[rates > 0]
    rates = rates[rates > 0]
    return select_smallest_draws(
        np.column_stack([-np.log(_hash_to_uniform(points, salt)) / rates, points]),
        count,
    )


def select_smallest_draws(draws: np.ndarray, count: int) -> np.ndarray:
    """Deduplicate draws by point and return the `count` with the smallest sort keys."""
    draws = draws[np.argsort(draws[:, 0])]
    point_bytes = (
        np.ascontiguousarray(draws[:, 1:]).view(f"V{8 * (draws.shape[1] - 1)}").ravel()
    )
    return draws[np.sort(np.unique(point_bytes, return_index=True)[1])[:count]]


def choose_seeds(
    points: np.ndarray, weights: np.ndarray, k: int, seed: list[int]
) -> np.ndarray:
    """Choose initial centres from weighted candidates using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    norms = squared_norms(points)
    min_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    chosen = []
    while len(chosen) < k:
        cum_weights = sampling_weights.cumsum()
        candidates = cum_weights.searchsorted(
            rng.random(2 + int(np.log(k)) if chosen else 1) * cum_weights[-1]
        )
        new_distances = np.minimum(
            min_distances,
            np.maximum(
                norms[candidates, None] - 2 * points[candidates] @ points.T + norms, 0
            ),
        )
        best = _argmin_with_tolerance(new_distances @ weights)
        chosen.append(candidates[best])
        min_distances = new_distances[best]
        sampling_weights = new_distances[best] * weights
    return points[chosen]


def _argmin_with_tolerance(values: np.ndarray) -> np.ndarray:
    """Return the first index along the last axis whose value is within TIE_TOLERANCE of the minimum."""
    return (values <= values.min(axis=-1, keepdims=True) * (1 + TIE_TOLERANCE)).argmax(
        axis=-1
    )


def _nearest_labels(
    points: np.ndarray, centres: np.ndarray, skip: np.ndarray | None = None
) -> np.ndarray:
    (n, n_features), k, float32_info = points.shape, len(centres), np.finfo(np.float32)
    labels = np.empty(n, np.intp)
    is_ambiguous = np.empty(n, bool)
    centre_indices = np.arange(k, dtype=np.min_scalar_type(k))
    point_matrix = empty_aligned((n_features + 1, STRIP_POINTS))
    score_buffer = empty_aligned((k, STRIP_POINTS))
    point_matrix[-1] = 1
    with np.errstate(all="ignore"):
        # A score is |c|^2 - 2 p.c: the squared distance minus the point's squared norm.
        centre_matrix = np.column_stack([-2 * centres, squared_norms(centres)]).astype(
            np.float32, order="C"
        )
        all_norms = squared_norms(points).astype(np.float32)
        for strip in _iter_slices(n, STRIP_POINTS):
            norms = all_norms[strip]
            point_matrix[:-1, : len(norms)] = points[strip].T
            scores = np.matmul(
                centre_matrix,
                point_matrix[:, : len(norms)],
                out=score_buffer[:, : len(norms)],
            )
            if skip is not None:
                scores[skip[strip], np.arange(len(norms))] = np.inf
            min_scores = scores.min(axis=0)
            error_bound = (
                8
                * (n_features + 4)
                * float32_info.eps
                * (norms + np.abs(min_scores + norms))
                + float32_info.tiny
            )
            is_candidate = (scores <= min_scores + error_bound).view(np.uint8)
            labels[strip] = (is_candidate * centre_indices[:, None]).max(axis=0)
            is_ambiguous[strip] = (
                is_candidate.sum(axis=0, dtype=centre_indices.dtype) != 1
            )

        ambiguous_rows = np.flatnonzero(is_ambiguous)
        for chunk in iter_row_chunks(len(ambiguous_rows), centres.size):
            rows = ambiguous_rows[chunk]
            distances = squared_norms(
                np.subtract(points[rows, None], centres, order="C")
            )
            if skip is not None:
                distances[np.arange(len(rows)), skip[rows]] = np.inf
            labels[rows] = _argmin_with_tolerance(distances)
    return labels


def _iter_slices(n_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _hash_to_uniform(points: np.ndarray, salt: int) -> np.ndarray:
    """Hash each point to a uniform value in (0, 1) with the SplitMix64 mixer. Different salts give independent values.

    The hash uses only the coordinates rounded to six decimals, so neither row order
    nor rounding error in a scaler's aggregates affects which points are sampled.
    """
    bits = np.full(len(points), salt % 2**64, np.uint64)
    for coordinate in (points.round(6) + 0.0).T:
        bits = (bits + np.uint64(0x9E3779B97F4A7C15)) ^ coordinate.view(np.uint64)
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> 31
    return ((bits >> 12) + 0.5) / 2**52
