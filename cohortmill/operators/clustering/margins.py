"""Use distance bounds to skip points whose assignment cannot have changed. Most useful with many features.

A run's centres are periodically snapshotted as an anchor, and each point's label and distance margin to the other
centres are cached. By the triangle inequality, the label holds until the combined drift of the assigned centre and
another reaches the margin (Hamerly, 2010). A few centres move much faster than the rest, so centres are split into
four groups by speed, with one margin per group (after Ding et al., 2015). The cache depends only on the points and
the anchors, so a lost entry can be recomputed.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortmill.operators.clustering.arithmetic import STRIP_POINTS, squared_norms
from cohortmill.operators.clustering.quick import (
    ApproxTally,
    label_mask,
    pack_complex_pairs,
    packed_sums_by_label,
    rounding_error_bound,
)

# Group boundaries, as cumulative fractions of the centres sorted fastest first.
GROUP_ENDS = (1 / 16, 3 / 16, 7 / 16)
# Margins are quantised to one byte. This is the maximum level, which corresponds to one typical distance.
LEVELS = 255

_INF_BITS = np.float32(np.inf).view(np.int32)


class Anchor(NamedTuple):
    """A snapshot of a run's centres, their speed groups, and the distance per margin quantisation level."""

    centres: np.ndarray
    groups: list[np.ndarray]
    unit: float

    @classmethod
    def at(
        cls, centres: np.ndarray, speeds: np.ndarray, typical_distance: float
    ) -> "Anchor":
        group_ends = (len(centres) * np.array(GROUP_ENDS)).astype(int)
        return cls(
            centres,
            np.split(np.argsort(-speeds), group_ends),
            typical_distance / LEVELS,
        )

    def worn(self, centres: np.ndarray) -> np.ndarray:
        """Return the margin levels that drift since the anchor may have consumed, per assigned centre and group."""
        drift = np.sqrt(squared_norms(centres - self.centres))
        combined_drift = drift[:, None] + [
            drift[group].max(initial=0) for group in self.groups
        ]
        return np.fmin(combined_drift / self.unit, LEVELS).astype(np.uint8)


MarginCache = tuple[np.ndarray, np.ndarray, np.ndarray]


class MarginTally(ApproxTally):
    """A tally that skips points using cached margins, while assigning the same labels as `ApproxTally`."""

    def notes(self, anchor: Anchor) -> MarginCache:
        """Build the cache: each point's label and four margins, and the per-cluster sums relative to the origin."""
        k, n = len(anchor.centres), len(self._factor)
        strips = self._all_strips
        point_offsets = k * STRIP_POINTS * np.arange(len(strips))[:, None] + np.arange(
            STRIP_POINTS
        )
        order = np.concatenate(anchor.groups)
        group_bounds = np.cumsum([0, *map(len, anchor.groups)]).tolist()
        centre_offsets = STRIP_POINTS * np.argsort(order)
        min_distances = np.empty(
            (1 + len(anchor.groups), len(strips), STRIP_POINTS), np.int32
        )
        for batch, distances in self._distances(
            strips, anchor.centres, order, [k] * len(strips)
        ):
            nearest = np.minimum.reduce(distances, axis=1, out=min_distances[0, batch])
            distances.ravel()[
                centre_offsets.take(nearest & label_mask(k))
                + point_offsets[: len(nearest)]
            ] = _INF_BITS
            for row, (start, end) in enumerate(pairwise(group_bounds), 1):
                np.minimum.reduce(
                    distances[:, start:end],
                    axis=1,
                    initial=_INF_BITS,
                    out=min_distances[row, batch],
                )
        min_distances = min_distances.reshape(len(min_distances), -1)
        self.n_distances += k * n
        labels, (assigned_distance, *group_distances) = min_distances[
            0, :n
        ] & label_mask(k), min_distances[:, :n].view(np.float32)
        slack = rounding_error_bound(anchor.centres)
        error_bound = slack * self._factor[:, -1]
        margins = np.empty((n, len(group_distances)), np.uint8)
        upper_bound = np.sqrt((1 + slack) * assigned_distance + error_bound)
        for column, group_distance in enumerate(group_distances):
            levels = (
                np.sqrt((1 - slack) * group_distance - error_bound) - upper_bound
            ) / anchor.unit
            margins[:, column] = np.minimum(np.fmax(levels, 0), LEVELS)
        return (
            labels.astype(np.min_scalar_type(k)),
            margins,
            packed_sums_by_label(labels, self._paired_moments, k),
        )

    def since(
        self, cache: MarginCache, drift_levels: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        """Relabel the points with an exhausted margin and return the cached sums adjusted for reassignments."""
        labels, margins, sums = cache
        # Each point's four bytes are gathered, and then tested, as a single uint32.
        is_exhausted = margins.ravel() <= drift_levels.view(np.uint32).take(
            labels
        ).view(np.uint8)
        stale_rows = np.flatnonzero(is_exhausted.view(np.uint32) != 0)
        new_labels = self._labels(centres, stale_rows)
        old_labels = labels.take(stale_rows)
        reassigned = np.flatnonzero(new_labels != old_labels)
        moments = pack_complex_pairs(self._moments_of(stale_rows.take(reassigned)))
        added, removed = (
            packed_sums_by_label(assignments.take(reassigned), moments, len(centres))
            for assignments in (new_labels, old_labels)
        )
        return self._around(centres, sums + added - removed)
