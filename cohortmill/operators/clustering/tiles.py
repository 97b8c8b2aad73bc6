"""Tile-based pruning of candidate centres, effective for low-dimensional data.

Points are sorted across the cluster by a space-filling curve, and within each block by recursive bisection, so
consecutive points have a small bounding box. A centre that is farther than another from every corner of the box
cannot be nearest to any of its points (Kanungo et al., 2002). Boxes shrink as the row count grows,
so more tiles have a single candidate and are aggregated without computing point distances. Patches of
neighbouring tiles are pruned first, so each tile is checked only against its patch's few remaining candidates.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortmill.functions.sql import quoted
from cohortmill.operators.clustering.arithmetic import empty_aligned, squared_norms
from cohortmill.operators.clustering.quick import (
    ApproxTally,
    centre_factor,
    label_mask,
    numbered,
    point_factor,
    rounding_error_bound,
    sums_by_label,
)

TILE_POINTS = 64
PATCH_TILES = 16
PATCH_POINTS = PATCH_TILES * TILE_POINTS
# Bisection continues within a tile down to this many points, so that consecutive points usually share a centre.
LEAF_POINTS = 4
# Above this many features, bounding boxes are too wide for effective pruning.
MAX_TILED_FEATURES = 8


def with_z_order(df: DataFrame, features: Sequence[str], name: str) -> DataFrame:
    """Add a Z-order index column. The grid assumes standardised features; other scales only affect speed."""
    n_bits = min(60 // len(features), 30)
    cells = [f"_cell{i}" for i in range(len(features))]
    scaled = (
        f"(1 + {value} / (4 + abs({value}))) / 2" for value in map(quoted, features)
    )
    grid_df = df.selectExpr(
        "*", *(f"bigint({s} * {2**n_bits - 1}) AS {c}" for s, c in zip(scaled, cells))
    )
    feature_bits = (
        " | ".join(
            f"shiftleft({cell} & {1 << bit}, {bit * (len(cells) - 1) + i})"
            for bit in range(n_bits)
        )
        for i, cell in enumerate(cells)
    )
    return grid_df.selectExpr("*", f"({') | ('.join(feature_bits)}) AS {name}").drop(
        *cells
    )


def tile_order(points: np.ndarray) -> np.ndarray:
    """Return indices that group nearby points into patches and tiles by bisecting on the highest-variance feature."""
    order, bounds = np.arange(len(points)), np.array([0, len(points)])
    while (sizes := np.diff(bounds)).max() > LEAF_POINTS:
        shifted = points[order] - points[0]
        sums, squares = (
            np.add.reduceat(values, bounds[:-1])
            for values in (shifted, shifted * shifted)
        )
        split_features = (squares - sums * sums / sizes[:, None]).argmax(axis=1)
        run_ids = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        order = order[
            np.lexsort(
                (shifted[np.arange(len(shifted)), split_features[run_ids]], run_ids)
            )
        ]
        units = np.select(
            [sizes > PATCH_POINTS, sizes > TILE_POINTS], [PATCH_POINTS, TILE_POINTS], 1
        )
        bounds = np.union1d(bounds, bounds[:-1] + units * (-(-sizes // units) // 2))
    return order


class Boxes(NamedTuple):
    """Bounding boxes in feature-major layout: midpoint `point_factor`, side lengths and rounding error scale."""

    middles: np.ndarray
    sides: np.ndarray
    reach: np.ndarray

    @classmethod
    def between(
        cls, low: np.ndarray, high: np.ndarray, shape: tuple[int, ...]
    ) -> "Boxes":
        midpoints, sides = (
            np.ascontiguousarray(values.T, np.float32).reshape(values.shape[1], *shape)
            for values in (point_factor((low + high) / 2), high - low)
        )
        error_scale = (
            4 * squared_norms(np.maximum(-low, high)).astype(np.float32)
            + np.finfo(np.float32).tiny
        )
        return cls(midpoints, sides, error_scale.reshape(shape))


class TiledTally(ApproxTally):
    """Assigns the same labels as `ApproxTally`, using tile-based pruning. Points should be in `tile_order`."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, origin: np.ndarray):
        padding = -len(points) % PATCH_POINTS
        super().__init__(
            np.pad(points, [(0, padding), (0, 0)], "edge"),
            np.pad(weights, (0, padding)),
            origin,
        )
        self._tiles = (
            self._factor.reshape(-1, TILE_POINTS, self._factor.shape[1])
            .transpose(0, 2, 1)
            .copy()
        )
        low, high = (
            reducer(self._tiles[:, :-2], axis=2).astype(float)
            for reducer in (np.min, np.max)
        )
        by_patch = np.arange(len(self._tiles)).reshape(-1, PATCH_TILES)
        self._boxes = Boxes.between(low, high, by_patch.shape)
        self._tile_at = by_patch.T.ravel()
        self._patches = Boxes.between(
            low[by_patch].min(axis=1), high[by_patch].max(axis=1), (len(by_patch),)
        )
        moments = self._moments_of(np.arange(len(self._factor)))
        self._running = (
            moments.reshape(-1, TILE_POINTS, moments.shape[1])
            .cumsum(axis=1)
            .reshape(moments.shape)
        )
        self._picked = empty_aligned(self._tiles.shape)
        self._room = empty_aligned((0, TILE_POINTS))

    def __call__(self, centres: np.ndarray) -> np.ndarray:
        k = len(centres)
        factor = centre_factor(centres - self._origin)
        slack = rounding_error_bound(centres)
        candidates, counts = self._tile_contenders(
            factor, self._patch_contenders(factor, slack), slack
        )
        by_count = np.argsort(counts.astype(np.min_scalar_type(k)), kind="stable")
        tiles, offsets, counts = (
            arr.take(by_count)
            for arr in (self._tile_at, counts.cumsum() - counts, counts)
        )

        # Batch tiles with similar candidate counts, padding each list by repeating its last candidate.
        # Candidates are sorted by centre ID, so breaking ties by slot is the same as breaking them by ID.
        best_slots = np.zeros(len(self._factor), np.min_scalar_type(k))
        batch_bounds = counts.searchsorted(
            2 ** np.arange((k - 1).bit_length() + 1), "right"
        ).tolist()
        for start, end in (
            bounds for bounds in pairwise(batch_bounds) if bounds[0] < bounds[1]
        ):
            slots = np.arange(counts[end - 1], dtype=np.int32)[:, None]
            centre_ids = candidates.take(
                offsets[start:end] + np.minimum(slots, counts[start:end] - 1)
            )
            distances = self._measured(tiles[start:end], factor, centre_ids)
            best_slots[start * TILE_POINTS : end * TILE_POINTS] = np.minimum.reduce(
                numbered(distances, slots, k)
            )
        best_slots &= label_mask(k)
        return self._around(
            centres,
            self._sums(best_slots, tiles, batch_bounds[0], candidates, offsets, k),
        )

    def _measured(
        self, tiles: np.ndarray, factor: np.ndarray, centre_ids: np.ndarray
    ) -> np.ndarray:
        """Return (slot, point) squared distances to the centres in the (slot, tile) array `centre_ids`."""
        if centre_ids.size > len(self._room):
            self._room = empty_aligned((2 * centre_ids.size, TILE_POINTS))
        distances = self._room[: centre_ids.size].reshape(
            *centre_ids.shape, TILE_POINTS
        )
        selected_tiles = self._tiles.take(
            tiles, axis=0, out=self._picked[: len(tiles)], mode="clip"
        )
        np.matmul(
            factor.take(centre_ids.T, axis=0),
            selected_tiles,
            out=distances.transpose(1, 0, 2),
        )
        self.n_distances += distances.size
        return distances.reshape(len(centre_ids), -1)

    def _patch_contenders(self, factor: np.ndarray, slack: float) -> np.ndarray:
        """Return a (patch, centre) candidate mask, vectorising `find_candidate_centres` over all patches."""
        midpoints, sides, error_scale = self._patches
        distances = midpoints.T @ factor.T
        coordinates = np.ascontiguousarray(factor[:, :-2].T) / 2
        self.n_distances += distances.size
        nearest = distances.argmin(axis=1)
        thresholds = distances[np.arange(len(distances)), nearest] + slack * error_scale
        deltas = np.abs(coordinates.T[nearest, :, None] - coordinates)
        return ~(
            (1 - slack) * distances - (sides.T[:, None] @ deltas)[:, 0]
            > thresholds[:, None]
        )

    def _tile_contenders(
        self, factor: np.ndarray, patch_mask: np.ndarray, slack: float
    ) -> tuple[np.ndarray, ...]:
        """Prune each patch's candidates per tile. Return the remaining centre IDs and counts in `_tile_at` order."""
        (midpoints, sides, error_scale), k = self._boxes, len(factor)
        patches, centre_ids = np.divmod(np.flatnonzero(patch_mask), k)
        candidate_factors = (
            factor.T[:, :, None].repeat(PATCH_TILES, axis=2).take(centre_ids, axis=1)
        )
        distances = np.einsum(
            "fpt,fpt->pt", candidate_factors, midpoints.take(patches, axis=1)
        )
        self.n_distances += distances.size
        packed = numbered(distances, centre_ids.astype(np.int32)[:, None], k)
        min_packed = np.minimum.reduceat(
            packed, patches.searchsorted(np.arange(len(patch_mask)))
        )
        thresholds = min_packed.view(np.float32) + slack * error_scale
        deltas = (
            factor.T[:-2].take(min_packed & label_mask(k), axis=1).take(patches, axis=1)
        )
        deltas -= candidate_factors[:-2]
        margin = (
            np.einsum(
                "fpt,fpt->pt", np.abs(deltas, out=deltas), sides.take(patches, axis=1)
            )
            / 2
        )
        is_candidate = ~(
            (1 - slack) * distances - margin > thresholds.take(patches, axis=0)
        )
        tile_positions, pairs = np.divmod(np.flatnonzero(is_candidate.T), len(patches))
        return centre_ids.take(pairs), np.bincount(
            tile_positions * len(patch_mask) + patches.take(pairs)
        )

    def _sums(
        self,
        slots: np.ndarray,
        tiles: np.ndarray,
        n_single: int,
        candidates: np.ndarray,
        offsets: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Sum moments by label, using per-tile prefix sums for runs of points assigned to the same candidate slot.

        The first `n_single` entries of `tiles` have a single candidate.
        """
        multi_candidate_slots = slots[n_single * TILE_POINTS :]
        is_run_end = np.empty(len(multi_candidate_slots), bool)
        np.not_equal(
            multi_candidate_slots[:-1], multi_candidate_slots[1:], out=is_run_end[:-1]
        )
        is_run_end[TILE_POINTS - 1 :: TILE_POINTS] = True
        single_candidate_ends = np.arange(
            TILE_POINTS - 1, n_single * TILE_POINTS, TILE_POINTS
        )
        run_ends = np.concatenate(
            [single_candidate_ends, n_single * TILE_POINTS + np.flatnonzero(is_run_end)]
        )
        tile_positions = run_ends // TILE_POINTS
        sums = self._running.take(
            run_ends + TILE_POINTS * (tiles.take(tile_positions) - tile_positions),
            axis=0,
        )
        previous_sums = sums[n_single:-1].copy()
        previous_sums[
            np.flatnonzero(
                tile_positions[n_single:-1] != tile_positions[n_single + 1 :]
            )
        ] = 0
        sums[n_single + 1 :] -= previous_sums
        return sums_by_label(
            candidates.take(offsets.take(tile_positions) + slots.take(run_ends)),
            sums.T,
            k,
        )
