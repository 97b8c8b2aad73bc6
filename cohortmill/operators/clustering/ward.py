"""Hierarchical clustering of centroids with Ward's method (Ward, 1963).

Merging is quadratic, so it is applied to a model's k centroids and
never to rows. Centroids are weighted equally, regardless of cluster size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortmill.operators.clustering.arithmetic import squared_norms

MAX_LEAVES = 2000


class Merge(NamedTuple):
    """A merge of two dendrogram nodes. Leaves are nodes 0 to k - 1, and step s creates node k + s."""

    left: int
    right: int
    height: float
    leaves: list[int]


@dataclass(frozen=True)
class MergeTree:
    n_leaves: int
    merges: tuple[Merge, ...]

    def cut(self, n_groups: int) -> np.ndarray:
        """Cut the tree into `n_groups` and return each leaf's label. Groups are numbered from 0 by smallest leaf."""
        min_leaf_ids = np.arange(self.n_leaves)
        for merge in self.merges[: max(self.n_leaves - n_groups, 0)]:
            min_leaf_ids[merge.leaves] = min(merge.leaves)
        return np.unique(min_leaf_ids, return_inverse=True)[1].astype(np.int32)


def ward_tree(points: np.ndarray) -> MergeTree:
    """Build a dendrogram by repeatedly merging the pair with the lowest height, breaking ties by lowest node IDs.

    For groups of a and b points the height is sqrt(2ab / (a + b)) times the distance between their means.
    """
    k = len(points)
    if k > MAX_LEAVES:
        raise ValueError(
            f"Ward's method takes at most {MAX_LEAVES} centres. Reduce the {k} with k-means first."
        )
    leaves = {node: [node] for node in range(k)}
    means = np.vstack([points, points])
    sizes = np.ones(2 * k)
    # Only entries above the diagonal are filled, so the first minimum has the lowest pair of node IDs.
    heights = np.full((2 * k, 2 * k), np.inf)

    def update_heights(node: int) -> None:
        others = [other for other in leaves if other < node]
        weights = 2 * sizes[others] * sizes[node] / (sizes[others] + sizes[node])
        heights[others, node] = np.sqrt(
            weights * squared_norms(means[others] - means[node])
        )

    for leaf in range(k):
        update_heights(leaf)
    merges = []
    for node in range(k, 2 * k - 1):
        left, right = divmod(int(heights.argmin()), 2 * k)
        leaves[node] = leaves.pop(left) + leaves.pop(right)
        merges.append(Merge(left, right, float(heights[left, right]), leaves[node]))
        sizes[node] = len(leaves[node])
        means[node] = (
            means[left] + (means[right] - means[left]) * sizes[right] / sizes[node]
        )
        heights[[left, right], :] = heights[:, [left, right]] = np.inf
        update_heights(node)
    return MergeTree(k, tuple(merges))
