"""Brute-force reference implementations used to verify the distributed clustering algorithms."""

from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd


def standardise(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    train_df = df if train_df is None else train_df
    return (df - train_df.mean()) / train_df.std(ddof=0).where(
        train_df.nunique() > 1, np.inf
    )


def squared_distances(points, centres) -> np.ndarray:
    points = np.asarray(points, float)
    return np.column_stack(
        [((points - centre) ** 2).sum(axis=1) for centre in np.asarray(centres, float)]
    )


def nearest_centre_labels(points, centres) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def lloyd(points, centres, max_iter: int = 300) -> tuple[np.ndarray, int]:
    points, centres = np.asarray(points, float), np.asarray(centres, float)
    for iteration in range(1, max_iter + 1):
        labels = nearest_centre_labels(points, centres)
        new_centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        shift, centres = ((new_centres - centres) ** 2).sum(), new_centres
        if shift <= 1e-4:
            break
    return centres, iteration


def best_inertia(points, k: int, n_starts: int = 65) -> float:
    """Return the lowest inertia across greedy k-means++ restarts, each run to convergence on all points."""
    points = np.ascontiguousarray(points, float)
    return _best_inertia(points.tobytes(), points.shape[1], k, n_starts)


@cache
def _best_inertia(packed: bytes, width: int, k: int, n_starts: int) -> float:
    points = np.frombuffer(packed).reshape(-1, width)
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(n_starts):
        centres = [points[rng.integers(len(points))]]
        min_sq_distances = squared_distances(points, centres)[:, 0]
        while len(centres) < k and min_sq_distances.any():
            candidates = points[
                rng.choice(
                    len(points),
                    2 + int(np.log(k)),
                    p=min_sq_distances / min_sq_distances.sum(),
                )
            ]
            candidate_sq_distances = np.minimum(
                min_sq_distances[:, None], squared_distances(points, candidates)
            )
            best_index = candidate_sq_distances.sum(axis=0).argmin()
            centres.append(candidates[best_index])
            min_sq_distances = candidate_sq_distances[:, best_index]
        inertias.append(
            squared_distances(points, lloyd(points, centres)[0]).min(axis=1).sum()
        )
    return min(inertias)


def assert_good_clustering(points: pd.DataFrame, labels, k: int) -> None:
    """Assert that all k clusters are used, identical points share a label, and the fit is converged and near-optimal."""
    labels = np.asarray(labels)
    means = points.groupby(labels).mean()
    assert len(means) == min(k, len(points.drop_duplicates()))
    assert set(means.index) <= set(range(k))
    assert len(points.assign(label=labels).drop_duplicates()) == len(
        points.drop_duplicates()
    )
    assert (means.index[nearest_centre_labels(points, means)] == labels).mean() >= 0.99
    assert (
        (points.to_numpy() - means.loc[labels].to_numpy()) ** 2
    ).sum() <= 1.1 * best_inertia(points, k) + 1e-9


def ward_merges(points) -> list[tuple[int, int, float, list[int]]]:
    points = np.asarray(points, float)
    groups = {i: [i] for i in range(len(points))}
    merges = []
    while len(groups) > 1:
        means = {node: points[members].mean(axis=0) for node, members in groups.items()}

        def ward_distance(left: int, right: int) -> float:
            n_left = len(groups[left])
            n_right = len(groups[right])
            return np.sqrt(2 * n_left * n_right / (n_left + n_right)) * np.linalg.norm(
                means[left] - means[right]
            )

        min_distance, left, right = min(
            (ward_distance(*pair), *pair) for pair in combinations(groups, 2)
        )
        members = groups[len(points) + len(merges)] = groups.pop(left) + groups.pop(
            right
        )
        merges.append((left, right, min_distance, members))
    return merges


def ward_groups(points, n_groups: int, merges=None) -> np.ndarray:
    """Return each point's Ward cluster label, numbering clusters in order of their lowest point index."""
    groups = [{i} for i in range(len(points))]
    for *_, members in (merges or ward_merges(points))[
        : max(len(points) - n_groups, 0)
    ]:
        groups = [group for group in groups if group.isdisjoint(members)] + [
            set(members)
        ]
    labels = {
        i: label for label, group in enumerate(sorted(groups, key=min)) for i in group
    }
    return np.array([labels[i] for i in range(len(points))])


def relabel_by_size(labels) -> np.ndarray:
    sizes = Counter(labels)
    order = sorted(sizes, key=lambda label: (-sizes[label], label))
    return np.array([order.index(label) for label in labels])


def kmodes(
    rows: list[tuple], k: int, max_iter: int = 100
) -> tuple[list[tuple], list[tuple[int, int]]]:
    """Fit k-modes and return the final modes and each row's (segment, mismatch count)."""
    counts = Counter(rows)
    frequencies = [Counter(column) for column in zip(*rows)]
    density = {
        pattern: sum(freq[value] for freq, value in zip(frequencies, pattern))
        for pattern in counts
    }

    def find_nearest_mode(pattern: tuple) -> tuple[int, int]:
        return min(
            (sum(a != b for a, b in zip(pattern, mode)), segment)
            for segment, mode in enumerate(modes)
        )[::-1]

    modes = []
    while len(modes) < min(k, len(counts)):
        modes.append(
            min(
                counts,
                key=lambda p: (
                    -density[p] * (find_nearest_mode(p)[1] if modes else 1),
                    p,
                ),
            )
        )
    for _ in range(max_iter):
        segments = {pattern: find_nearest_mode(pattern)[0] for pattern in counts}
        clusters = [
            [row for row in rows if segments[row] == segment]
            for segment in range(len(modes))
        ]
        new_modes = [
            tuple(
                min(Counter(column).items(), key=lambda item: (-item[1], item[0]))[0]
                for column in zip(*members)
            )
            or mode
            for members, mode in zip(clusters, modes)
        ]
        if new_modes == modes:
            break
        modes = new_modes
    labels = {pattern: find_nearest_mode(pattern) for pattern in counts}
    return modes, [labels[row] for row in rows]
