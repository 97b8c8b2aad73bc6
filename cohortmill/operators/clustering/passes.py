"""Full-data passes shared by many active k-means runs, with pruning to skip unnecessary distance computations."""

import pickle
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from cohortmill.operators.clustering.arithmetic import (
    INERTIA,
    SIZE,
    squared_norms,
    tally,
)
from cohortmill.operators.clustering.margins import Anchor, MarginTally
from cohortmill.operators.clustering.points import Block, KeyedMatrices, Points
from cohortmill.operators.clustering.starts import SearchSpec
from cohortmill.operators.clustering.tiles import TiledTally

# Margins are first cached once the typical centre shift falls below this fraction of the RMS point-to-centre distance.
SMALL_SHIFT_THRESHOLD = 0.02
# Approximate costs of building the margin cache (in full passes) and launching a Spark job (in distances per core).
CACHE_BUILD_PASSES = 1.5
JOB_DISTANCES = 10_000_000

_WORK_COUNTER_KEY = -1


class TallyRequest(NamedTuple):
    """The centres to compute one run's cluster statistics for, and whether to use double precision."""

    centres: np.ndarray
    is_exact: bool


class TallyRunner:
    """Computes cluster statistics, pruning by tile if the points are tiled and by cached margins otherwise.

    Pruning does not change the results. `origins` holds a central point for each group, which limits
    single-precision rounding error. `work` records the computed and possible distance counts of each pass,
    excluding exact requests. Call `close` to unpersist the margin cache.
    """

    def __init__(self, points: Points, origins: Mapping[int, np.ndarray]):
        self._plain = self._noted = points
        self._origins = dict(origins)
        self._anchors: dict[SearchSpec, Anchor] = {}
        self._last: dict[SearchSpec, tuple[np.ndarray, np.ndarray]] = {}
        self._shares_since_noting: list[float] = []
        self.work: list[tuple[float, float]] = []

    def tally(
        self, requests: Mapping[SearchSpec, TallyRequest]
    ) -> dict[SearchSpec, np.ndarray]:
        """Compute cluster statistics in one pass. Each task returns one matrix per run, regardless of row count."""
        cache_refreshed = not self._plain.is_tiled and self._note_if_due(requests)
        stats_by_spec, (n_computed, n_possible) = _one_pass(
            self._noted, requests, self._anchors, self._origins
        )
        self._last = {
            spec: (requests[spec].centres, stats)
            for spec, stats in stats_by_spec.items()
        }
        self._shares_since_noting.append(n_computed / max(n_possible, 1))
        self.work.append((n_computed + cache_refreshed * n_possible, n_possible))
        return stats_by_spec

    def close(self) -> None:
        if self._noted is not self._plain:
            self._noted.blocks.unpersist()
        self._noted, self._anchors = self._plain, {}

    def _note_if_due(self, requests: Mapping[SearchSpec, TallyRequest]) -> bool:
        approx_runs = {
            spec: request.centres
            for spec, request in requests.items()
            if not request.is_exact
        }
        # A cache that prunes few points, or mostly covers finished runs, costs more to read than it saves.
        if self._anchors and (
            self._shares_since_noting[-1] > 1 / 2
            or 4 * len(approx_runs) < len(self._anchors)
        ):
            self.close()
        if not (approx_runs and self._last and self._is_worth_noting()):
            return False
        anchors, relative_shifts = {}, []
        for spec, centres in approx_runs.items():
            previous_centres, stats = self._last[spec]
            shifts = np.sqrt(squared_norms(centres - previous_centres))
            sizes = stats[:, SIZE]
            rms_distance = float(np.sqrt(stats[:, INERTIA].sum() / sizes.sum())) or 1.0
            anchors[spec] = Anchor.at(centres, shifts, rms_distance)
            relative_shifts.append(np.average(shifts, weights=sizes) / rms_distance)
        if not self._anchors and np.median(relative_shifts) >= SMALL_SHIFT_THRESHOLD:
            return False
        self.close()
        self._anchors, self._shares_since_noting = anchors, []
        self._noted = _with_block_metadata(self._plain, anchors, self._origins)
        return True

    def _is_worth_noting(self) -> bool:
        """Return whether building or refreshing the margin cache is worth the cost.

        A refresh is due once a pass costs more than the average since the last build, including the build itself.
        """
        pass_costs = self._shares_since_noting
        n_cores = self._plain.spark.sparkContext.defaultParallelism
        job_overhead = JOB_DISTANCES * n_cores / max(self.work[-1][1], 1)
        if not self._anchors:
            return job_overhead < 1
        return (
            pass_costs[-1] * len(pass_costs)
            > sum(pass_costs) + CACHE_BUILD_PASSES + job_overhead
        )


def _with_block_metadata(
    points: Points,
    anchors: Mapping[SearchSpec, Anchor],
    origins: Mapping[int, np.ndarray],
) -> Points:
    def build_metadata(block: Block) -> list[bytes]:
        group_anchors = {
            tuple(spec): anchor
            for spec, anchor in anchors.items()
            if spec.group == block.group
        }
        with np.errstate(all="ignore"):
            margin_tally = MarginTally(
                block.points, block.weights, origins[block.group]
            )
            return [
                pickle.dumps((key, margin_tally.notes(anchor)))
                for key, anchor in group_anchors.items()
            ]

    return points.with_notes(build_metadata)


def _one_pass(
    points: Points,
    requests: Mapping[SearchSpec, TallyRequest],
    anchors: Mapping[SearchSpec, Anchor],
    origins: Mapping[int, np.ndarray],
) -> tuple[dict[SearchSpec, np.ndarray], np.ndarray]:
    specs = list(requests)
    requests_by_group = defaultdict(list)
    tally_cls = TiledTally if points.is_tiled else MarginTally
    for index, (spec, (centres, is_exact)) in enumerate(requests.items()):
        drift = anchors[spec].worn(centres) if spec in anchors else None
        requests_by_group[spec.group].append(
            (index, tuple(spec), centres, is_exact, drift)
        )

    def compute_block_stats(block: Block) -> KeyedMatrices:
        if block.group not in requests_by_group:
            return []
        block_stats = []
        n_possible = 0
        metadata = dict(map(pickle.loads, block.notes))
        with np.errstate(all="ignore"):
            approx = tally_cls(block.points, block.weights, origins[block.group])
            for index, key, centres, is_exact, drift in requests_by_group[block.group]:
                if is_exact:
                    block_stats.append(
                        (index, tally(block.points, block.weights, centres))
                    )
                    continue
                block_stats.append(
                    (
                        index,
                        (
                            approx(centres)
                            if drift is None
                            else approx.since(metadata[key], drift, centres)
                        ),
                    )
                )
                n_possible += len(block.points) * len(centres)
        return [
            *block_stats,
            (_WORK_COUNTER_KEY, np.array([[approx.n_distances, n_possible]], float)),
        ]

    results = points.aggregate(compute_block_stats)
    distance_counts = results.pop(_WORK_COUNTER_KEY)[0]
    return {specs[index]: stats for index, stats in results.items()}, distance_counts
