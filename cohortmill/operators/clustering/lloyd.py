"""Iterate multiple k-means runs to convergence, sharing each pass over the full dataset."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortmill.operators.clustering.arithmetic import (
    INERTIA,
    SIZE,
    cluster_means,
    squared_norms,
)
from cohortmill.operators.clustering.passes import TallyRunner, TallyRequest
from cohortmill.operators.clustering.points import Points
from cohortmill.operators.clustering.starts import SearchSpec, sample_points

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
# Convergence threshold for the sum of squared centre shifts in one Lloyd step.
MOVE_TOLERANCE = 1e-4
# MOVE_TOLERANCE assumes standardised features. To handle smaller scales, also bound the relative inertia improvement.
GAIN_TOLERANCE = 1e-5
# Centres drift in one direction for dozens of steps. Adding this fraction of the previous step halves the step count.
MOMENTUM = 0.9


@dataclass(eq=False)
class RunState:
    """The state of one k-means run. Its passes use the approximate tally until `is_exact` is set."""

    centres: np.ndarray
    is_exact: bool = False
    n_passes: int = 0
    n_iterations: int = 0
    sums: np.ndarray | None = None
    last_means: np.ndarray | None = None
    last_inertia: float = np.inf
    had_momentum: bool = False

    def advance(self, sums: np.ndarray, max_iter: int) -> bool:
        """Update the state from the tally of the current centres. Return True if those centres are final."""
        self.sums, sizes, inertia = sums, sums[:, SIZE], sums[:, INERTIA].sum()
        self.n_passes += 1
        means = cluster_means(self.centres, sums)
        squared_shifts = squared_norms(means - self.centres)
        converged = (
            squared_shifts.sum() <= MOVE_TOLERANCE
            and sizes @ squared_shifts <= GAIN_TOLERANCE * inertia
        )
        should_stop = (
            (converged and sizes.all()) or inertia == 0 or self.n_iterations >= max_iter
        )
        improved = inertia < self.last_inertia
        if self.is_exact and should_stop:
            return True
        # Only an exact tally may stop a run or confirm an empty cluster. No gain without momentum signals rounding error.
        if not self.is_exact and (
            should_stop or not sizes.all() or not (improved or self.had_momentum)
        ):
            self.is_exact = True
            return False
        self.had_momentum = improved and sizes.all() and self.last_means is not None
        self.centres = (
            means + MOMENTUM * (means - self.last_means) if self.had_momentum else means
        )
        self.last_means, self.last_inertia = means if sizes.all() else None, inertia
        self.n_iterations += 1
        return False


class PassResult(NamedTuple):
    """The runs that finished in a pass, and those still in progress."""

    finished: dict[SearchSpec, RunState]
    running: dict[SearchSpec, RunState]


def converge(
    points: Points,
    runs: Mapping[SearchSpec, RunState],
    origins: Mapping[int, np.ndarray],
    max_iter: int,
) -> Iterator[PassResult]:
    """Advance all runs together from their current states, yielding a result after each pass."""
    running = dict(runs)
    with closing(TallyRunner(points, origins)) as runner:
        while running:
            requests = {
                spec: TallyRequest(run.centres, run.is_exact)
                for spec, run in running.items()
            }
            finished_specs = [
                spec
                for spec, sums in runner.tally(requests).items()
                if running[spec].advance(sums, max_iter)
            ]
            finished = {spec: running.pop(spec) for spec in finished_specs}
            _relocate_empty_centres(
                points,
                {spec: run for spec, run in running.items() if requests[spec].is_exact},
            )
            yield PassResult(finished, dict(running))
    n_computed, n_possible = np.sum([(0, 0), *runner.work], axis=0)
    log.info(
        "%d k-means starts: %d passes, %d of %d distances",
        len(runs),
        len(runner.work),
        n_computed,
        n_possible,
    )


def _relocate_empty_centres(
    points: Points, runs: Mapping[SearchSpec, RunState]
) -> None:
    """Reseed empty clusters with points far from all other centres. Each run's sample depends on its own pass count."""
    empty_indices = {
        spec: np.flatnonzero(run.sums[:, SIZE] == 0) for spec, run in runs.items()
    }
    runs_to_reseed = {
        spec: run for spec, run in runs.items() if len(empty_indices[spec])
    }
    for n_passes in {run.n_passes for run in runs_to_reseed.values()}:
        new_centres = {
            spec: run.centres.copy()
            for spec, run in runs_to_reseed.items()
            if run.n_passes == n_passes
        }
        for spec, samples in sample_points(
            points, new_centres, max(map(len, empty_indices.values())), 1 + n_passes
        ).items():
            for index, point in zip(empty_indices[spec], samples):
                new_centres[spec][index] = point
            runs[spec].centres = new_centres[spec]
