"""Top-k search within a block of vectors, pruned using segment means and standard deviations from coarse to fine.

For two vectors split into segments of length L, the squared distance is at least
L * sum((mean difference)^2 + (std difference)^2) over the segments (Hwang et al., 2012).
These statistics preserve the vector norm, so they also give an upper bound on the inner product.
"""

import math
from collections import Counter
from typing import Literal, NamedTuple

import numpy as np

Metric = Literal["inner_product", "squared_distance"]

# Integer scores saturate at this magnitude.
OVERFLOW = 2**63 - 1

_QUERIES_AT_ONCE = 256
_ROWS_AT_ONCE = 2048
_COMPONENTS_AT_ONCE = 1 << 16
# Cost of gathering one pair's vectors, relative to computing one entry of a matrix product.
_PAIR_COST = 16
# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_SLACK = 1e-9


class Vectors(NamedTuple):
    """Vectors sorted by ascending id, with their squared norms and segment statistics from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        order = np.argsort(ids)
        float_values = values[order].astype(float)
        lengths = [
            length for length in (512, 128, 32, 8) if length < values.shape[1]
        ] + [2]
        levels = [segment_statistics(float_values, length) for length in lengths]
        return cls(
            ids[order],
            values[order],
            np.einsum("ij,ij->i", float_values, float_values),
            levels,
        )

    def part(self, start: int, size: int) -> "Vectors":
        rows = slice(start, start + size)
        return Vectors(
            self.ids[rows],
            self.values[rows],
            self.norms[rows],
            [level[rows] for level in self.levels],
        )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so that their distances lower-bound the true distances."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def box_score_upper_bound(
    query_stats: np.ndarray, low: np.ndarray, high: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return a per-query upper bound on the score of any row whose statistics lie between `low` and `high`."""
    tolerance = _SLACK * (
        _rowwise_dot(query_stats, query_stats) + np.square(np.maximum(-low, high)).sum()
    )
    if metric == "inner_product":
        return (
            query_stats @ ((low + high) / 2)
            + np.abs(query_stats) @ ((high - low) / 2)
            + tolerance
        )
    gaps = query_stats - np.clip(query_stats, low, high)
    return tolerance - _rowwise_dot(gaps, gaps)


def search_block(
    queries: Vectors,
    rows: Vectors,
    k: int,
    metric: Metric,
    exclude_self: bool,
    min_scores: np.ndarray | None = None,
    counters: Counter | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the query ids, row ids and scores of each query's top `k` rows. Higher scores are always better.

    Rows scoring below a query's entry in `min_scores` are excluded. `counters` records the total number of
    `pairs`, and the number remaining after each pruning level (`level 1` and so on).
    """
    min_scores = (
        np.full(len(queries.ids), -np.inf)
        if min_scores is None
        else min_scores.astype(float)
    )
    counters = Counter() if counters is None else counters
    results = [(queries.ids[:0], rows.ids[:0], np.zeros(0, rows.values.dtype))]
    for query_start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_batch = queries.part(query_start, _QUERIES_AT_ONCE)
        top_k = results[0]
        thresholds = min_scores[query_start : query_start + _QUERIES_AT_ONCE]
        row_start = 0
        while row_start < len(rows.ids):
            # Start with a small batch to establish pruning thresholds for the larger batches that follow.
            row_batch = rows.part(row_start, min(row_start + 4 * k, _ROWS_AT_ONCE))
            row_start += len(row_batch.ids)
            query_idx, row_idx = _prune_pairs(
                query_batch, row_batch, thresholds, metric, counters
            )
            scores = _merits(query_batch, row_batch, query_idx, row_idx, metric)
            is_eligible = (scores >= thresholds[query_idx]) & ~(
                exclude_self & (query_batch.ids[query_idx] == row_batch.ids[row_idx])
            )
            candidates = (
                query_idx[is_eligible],
                row_batch.ids[row_idx[is_eligible]],
                scores[is_eligible],
            )
            query_idx, row_ids, scores = map(np.concatenate, zip(top_k, candidates))
            order = np.lexsort((row_ids, -scores, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_idx = order[ranks < k]
            kth_idx = order[ranks == k - 1]
            top_k, thresholds[query_idx[kth_idx]] = (
                query_idx[top_idx],
                row_ids[top_idx],
                scores[top_idx],
            ), scores[kth_idx]
        results.append((query_batch.ids[top_k[0]], *top_k[1:]))
    return tuple(map(np.concatenate, zip(*results)))


def _prune_pairs(
    queries: Vectors,
    rows: Vectors,
    thresholds: np.ndarray,
    metric: Metric,
    counters: Counter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs that pass every pruning level.

    Once few candidates remain, finer levels evaluate only those pairs instead of the full matrix product.
    """
    norms = queries.norms[:, None] + rows.norms
    # Minimum inner product of segment statistics at which a pair could still match the query's k-th best score.
    min_products = (
        thresholds[:, None]
        if metric == "inner_product"
        else (norms + thresholds[:, None]) / 2
    )
    cutoffs = (min_products - _SLACK * norms).ravel()
    is_candidate = np.ones(len(cutoffs), bool)
    n_candidates = len(cutoffs)
    counters["pairs"] += n_candidates
    for level, (query_stats, row_stats) in enumerate(
        zip(queries.levels, rows.levels, strict=True), 1
    ):
        if _PAIR_COST * n_candidates > len(cutoffs):
            is_candidate &= ~((query_stats @ row_stats.T).ravel() < cutoffs)
        else:
            for pairs in _chunk_pairs(np.flatnonzero(is_candidate), row_stats.shape[1]):
                query_idx, row_idx = np.divmod(pairs, len(rows.ids))
                is_candidate[pairs] = ~(
                    _rowwise_dot(query_stats[query_idx], row_stats[row_idx])
                    < cutoffs[pairs]
                )
        counters[f"level {level}"] += (
            n_candidates := int(np.count_nonzero(is_candidate))
        )
    return np.divmod(np.flatnonzero(is_candidate), len(rows.ids))


def _merits(
    queries: Vectors,
    rows: Vectors,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(query_idx), rows.values.dtype)
    may_overflow = (
        scores.dtype.kind == "i"
        and 4 * (queries.norms.max() + rows.norms.max()) >= OVERFLOW
    )
    for chunk in _chunk_pairs(np.arange(len(query_idx)), rows.values.shape[1]):
        a = queries.values[query_idx[chunk]]
        b = rows.values[row_idx[chunk]]
        if may_overflow:
            a, b = a.astype(object), b.astype(object)
        exact_scores = (
            _rowwise_dot(a, b)
            if metric == "inner_product"
            else _rowwise_dot(a - b, b - a)
        )
        scores[chunk] = (
            np.clip(exact_scores, -OVERFLOW, OVERFLOW) if may_overflow else exact_scores
        )
    return scores


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _chunk_pairs(pairs: np.ndarray, n_dims: int) -> list[np.ndarray]:
    chunk_size = 1 + _COMPONENTS_AT_ONCE // n_dims
    return [
        pairs[start : start + chunk_size] for start in range(0, len(pairs), chunk_size)
    ]
