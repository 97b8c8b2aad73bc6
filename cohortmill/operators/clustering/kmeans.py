"""Euclidean k-means.

MLlib's estimator fits one run at a time and does not accept initial centres. Here
each pass over the rows is shared by all models being fitted, whether they differ by
initialisation, seed, number of clusters or group. A given seed produces the same fit
regardless of row order or partitioning. Passes skip most distance computations, but only
those that provably change no label; see `tiles` and `margins`.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise
from time import monotonic

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.sql import squared_distance
from cohortmill.operators.clustering.arithmetic import (
    INERTIA,
    OFFSETS,
    SIZE,
    cluster_means,
    squared_norms,
)
from cohortmill.operators.clustering.centres import Centres
from cohortmill.operators.clustering.groups import GROUP_NO, fit_by_group
from cohortmill.operators.clustering.lloyd import (
    MAX_ITERATIONS,
    MOVE_TOLERANCE,
    RunState,
    converge,
)
from cohortmill.operators.clustering.points import (
    Points,
    cached_points,
    to_weighted_points,
)
from cohortmill.operators.clustering.progress import (
    Progress,
    load_progress,
    save_progress,
)
from cohortmill.operators.clustering.settled import Settling
from cohortmill.operators.clustering.starts import (
    SearchSpec,
    initialise_centres,
    build_seed_candidates,
    summary_size,
    tally_points,
)
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise, small_table
from cohortmill.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Every task returns sums for each group in a wave (a batch fitted together). This caps the result at a few megabytes.
MAX_SUMMARY_VALUES_PER_WAVE = 500_000
# Minimum interval between checkpoints. In practice, large fits checkpoint after every pass and small ones never do.
SAVE_SECONDS = 60


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """Fitted centres, with the size, inertia and mean of each cluster."""

    centres: Centres
    means: Centres
    sizes: np.ndarray
    inertias: np.ndarray
    n_iterations: int

    @classmethod
    def from_tally(
        cls, centres: Centres, sums: np.ndarray | None, n_iterations: int
    ) -> "KMeansModel":
        """Build a model from the per-cluster sums of one pass; `sums` is None if there were no rows."""
        if sums is None:
            sums = np.zeros((len(centres), OFFSETS + len(centres.features)))
        means = centres.moved_to(cluster_means(centres.points, sums))
        return cls(
            centres,
            means,
            sums[:, SIZE].astype(np.int64),
            sums[:, INERTIA],
            n_iterations,
        )

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def squared_moves(self) -> np.ndarray:
        """The squared distance that each centre would move in the next iteration."""
        return squared_norms(self.means.points - self.centres.points)

    def occupied(self) -> "KMeansModel":
        """Return a copy of the model without its empty clusters."""
        non_empty = self.sizes > 0
        centres = self.centres.only(non_empty)
        means = self.means.only(non_empty)
        return KMeansModel(
            centres,
            means,
            self.sizes[non_empty],
            self.inertias[non_empty],
            self.n_iterations,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.centres.to_table(spark, n_rows=self.sizes, inertia=self.inertias)


def kmeans_fit(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    n_init: int,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
    workspace: Workspace | None = None,
) -> KMeansModel:
    """Fit k clusters and return the best of `n_init` k-means++ runs, each iterated to convergence on all rows.

    There are fewer than k clusters only if there are fewer distinct points. With a dedicated `workspace`, an
    interrupted fit resumes under the same run key, losing at most the current pass and the SAVE_SECONDS before it.
    """
    if workspace is None:
        return kmeans_fit_seeds(df, cols, k, n_init, [seed], max_iter)[seed]
    models = _search_with_checkpoints(
        df, cols, SearchSpec(k, seed), n_init, max_iter, workspace, SAVE_SECONDS
    )
    return _best(models) if models else _empty_model(cols)


def kmeans_fit_seeds(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    n_init: int,
    seeds: Sequence[int],
    max_iter: int = MAX_ITERATIONS,
) -> dict[int, KMeansModel]:
    """Fit a model per seed as in `kmeans_fit`, using only as many passes as the slowest seed needs."""
    with cached_points(to_weighted_points(df, cols), cols) as points:
        models = _search(
            points, [SearchSpec(k, seed) for seed in seeds], n_init, max_iter
        )
    return {spec.seed: model for spec, model in models.items()}


def kmeans_sweep(
    df: DataFrame,
    cols: Sequence[str],
    k_values: Sequence[int],
    n_init: int,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
) -> dict[int, KMeansModel]:
    """Fit a model per k as in `kmeans_fit`, using shared passes. Inertia never increases with k."""
    specs = [SearchSpec(k, seed) for k in sorted(set(k_values))]
    with cached_points(to_weighted_points(df, cols), cols) as points:
        models = _search(points, specs, n_init, max_iter)
        for smaller, larger in pairwise(specs):
            if models[larger].inertia > models[smaller].inertia:
                # Warm-start from the better fit. The duplicate centres used as padding get no rows and are relocated.
                padded = np.resize(
                    models[smaller].centres.points, models[larger].centres.points.shape
                )
                models |= _run_to_convergence(
                    points,
                    {larger: RunState(padded)},
                    {0: padded.mean(axis=0)},
                    max_iter,
                )
    return {spec.k: model for spec, model in models.items()}


def kmeans_fit_resumable(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    n_init: int,
    workspace: Workspace,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
) -> KMeansModel:
    """Fit as in `kmeans_fit`, checkpointing every run to `starts` and `running_starts` after each pass.

    A later call with the same run key skips finished runs, resumes the others from the checkpoint, and returns
    the same fit. On completion, `start_inertias` lists the final inertia of each run and flags the selected one.
    """
    spark = workspace.spark
    models = _search_with_checkpoints(
        df, cols, SearchSpec(k, seed), n_init, max_iter, workspace, save_seconds=0
    )
    if not models:
        return _empty_model(cols)
    best = _best(models)
    rows = [
        (start_no, model.inertia, model is best)
        for start_no, model in sorted(models.items())
    ]
    workspace.write_reports(
        {
            "start_inertias": small_table(
                spark, rows, "start_no int, inertia double, kept boolean"
            )
        }
    )
    return best


def kmeans_refine(
    df: DataFrame,
    start: Centres,
    max_iter: int = MAX_ITERATIONS,
    tolerance: float = MOVE_TOLERANCE,
    workspace: Workspace | None = None,
    checkpoint_interval: int = 25,
) -> KMeansModel:
    """Run Lloyd's algorithm from the given centres. The fit is deterministic, and empty clusters are not relocated.

    Stops after the first iteration whose squared centre shifts sum to at most
    `tolerance`. With a workspace, the centres are checkpointed to `progress` every
    `checkpoint_interval` iterations, and a later call with the same run key resumes from there.
    Once the shifts are small, passes over a large table read only the points that may be reassigned; see `settled`.
    """
    centres, iteration, converged = start, 0, False
    if workspace and workspace.finished("progress"):
        checkpoint_df = workspace.read("progress")
        centres = Centres.from_table(checkpoint_df, start.features)
        iteration, converged = checkpoint_df.select("iteration", "converged").first()
    weighted_df = to_weighted_points(df, start.features)
    with cached_points(weighted_df, start.features) as points, closing(
        Settling(points)
    ) as settling:
        model = _evaluate_centres(points, centres, iteration)
        while len(start) and not converged and iteration < max_iter:
            iteration += 1
            converged = bool(model.squared_moves.sum() <= tolerance)
            if workspace and (converged or iteration % checkpoint_interval == 0):
                state = {"iteration": F.lit(iteration), "converged": F.lit(converged)}
                workspace.write_reports(
                    {"progress": model.means.to_table(points.spark).withColumns(state)}
                )
            # The final pass computes the model's inertias, so it must read every point.
            if converged or iteration == max_iter:
                active_points = points
            else:
                shifts = np.sqrt(model.squared_moves)
                active_points = settling.points_for(
                    model.means.points, shifts, model.sizes, model.inertia
                )
            model = _evaluate_centres(active_points, model.means, iteration)
    log.info(
        "k-means %s after %d iterations",
        "converged" if converged else "stopped",
        iteration,
    )
    return model


def kmeans_by_group(
    df: DataFrame,
    group: str,
    cols: Sequence[str],
    k: int,
    n_init: int,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
) -> DataFrame:
    """Fit a separate model per group. Returns `(group, centres, means, sizes)`, with one array entry per cluster.

    Groups share passes and their rows stay distributed across executors,
    so a large group is fitted as fast as a standalone table of the same size.
    """

    def fit_batch(batch_df: DataFrame, n_groups: int) -> DataFrame:
        with cached_points(batch_df, cols, GROUP_NO) as points:
            models = _search(
                points,
                [SearchSpec(k, seed, group_no) for group_no in range(n_groups)],
                n_init,
                max_iter,
            )
        rows = [
            (
                spec.group,
                model.centres.points.tolist(),
                model.means.points.tolist(),
                model.sizes.tolist(),
            )
            for spec, model in models.items()
        ]
        schema = f"{GROUP_NO} int, centres array<array<double>>, means array<array<double>>, sizes array<bigint>"
        return small_table(df.sparkSession, rows, schema)

    groups_per_batch = max(
        MAX_SUMMARY_VALUES_PER_WAVE // (max(summary_size(k), n_init * k) * len(cols)), 1
    )
    return fit_by_group(
        materialise(to_weighted_points(df, cols, [group])),
        group,
        fit_batch,
        groups_per_batch,
    )


def kmeans_assign_by_group(
    df: DataFrame, models_df: DataFrame, group: str, cols: Sequence[str]
) -> DataFrame:
    """Add each row's `centre_id` using its group's model, and its `distance` to that cluster's mean."""
    distances_sql = f"transform(_centres, (_centre, centre_id) -> struct({squared_distance(cols, '_centre')}, centre_id))"
    return (
        lookup(
            df,
            models_df.select(
                group,
                F.col("centres").alias("_centres"),
                F.col("means").alias("_means"),
            ),
            [group],
        )
        .withColumn("centre_id", F.expr(f"array_min({distances_sql}).centre_id"))
        .withColumn(
            "distance", F.expr(f"sqrt({squared_distance(cols, '_means[centre_id]')})")
        )
        .drop("_centres", "_means")
    )


def _search(
    points: Points, specs: Sequence[SearchSpec], n_init: int, max_iter: int
) -> dict[SearchSpec, KMeansModel]:
    """Return the best model of `n_init` runs for each search spec."""
    _require_positive(n_init, max_iter, *(spec.k for spec in specs))
    models = defaultdict(dict)
    for spec, model in _run_to_convergence(
        points, *_initialise_runs(points, specs, range(n_init)), max_iter
    ).items():
        models[spec._replace(start=0)][spec.start] = model
    return {
        spec: _best(models[spec]) if spec in models else _empty_model(points.features)
        for spec in specs
    }


def _initialise_runs(
    points: Points, specs: Sequence[SearchSpec], start_numbers: Sequence[int]
) -> tuple[dict[SearchSpec, RunState], dict[int, np.ndarray]]:
    """Return the initial states of the given runs for each spec that has rows, and the mean of each group."""
    if not (
        specs and start_numbers and (summaries := build_seed_candidates(points, specs))
    ):
        return {}, {}
    origins = {
        spec.group: np.average(summary.means, 0, summary.weights)
        for spec, summary in summaries.items()
    }
    return {
        spec: RunState(centres)
        for spec, centres in initialise_centres(
            points, summaries, start_numbers
        ).items()
    }, origins


def _run_to_convergence(
    points: Points,
    runs: Mapping[SearchSpec, RunState],
    origins: Mapping[int, np.ndarray],
    max_iter: int,
) -> dict[SearchSpec, KMeansModel]:
    passes = converge(points, runs, origins, max_iter)
    return {
        spec: _model(points.features, run)
        for result in passes
        for spec, run in result.finished.items()
    }


def _search_with_checkpoints(
    df: DataFrame,
    cols: Sequence[str],
    spec: SearchSpec,
    n_init: int,
    max_iter: int,
    workspace: Workspace,
    save_seconds: float,
) -> dict[int, KMeansModel]:
    """Return the final models by start number. Checkpoint after a pass once `save_seconds` have elapsed since the last save."""
    _require_positive(n_init, max_iter, spec.k)
    checkpoint = load_progress(workspace, n_init)
    saved_at = monotonic()
    finished, unsaved = checkpoint.finished, {}
    if len(finished) < n_init:
        with cached_points(to_weighted_points(df, cols), cols) as points:
            for progress in _resume_runs(points, spec, n_init, max_iter, checkpoint):
                unsaved |= progress.finished
                if monotonic() - saved_at >= save_seconds:
                    save_progress(workspace, progress._replace(finished=unsaved))
                    finished, unsaved, saved_at = finished | unsaved, {}, monotonic()
    return {
        start_no: _model(cols, run) for start_no, run in (finished | unsaved).items()
    }


def _resume_runs(
    points: Points, spec: SearchSpec, n_init: int, max_iter: int, checkpoint: Progress
) -> Iterator[Progress]:
    """Complete the unfinished runs. After each pass, yield the newly finished runs and those still in progress."""
    uninitialised = [
        start_no
        for start_no in range(n_init)
        if start_no not in checkpoint.finished | checkpoint.running
    ]
    runs, origins = _initialise_runs(points, [spec], uninitialised)
    runs |= {
        spec._replace(start=start_no): run
        for start_no, run in checkpoint.running.items()
    }
    origin = origins.get(spec.group, checkpoint.origin)
    for result in converge(points, runs, {spec.group: origin}, max_iter):
        finished, running = (
            {run_spec.start: run for run_spec, run in states.items()}
            for states in result
        )
        yield Progress(finished, running, origin)


def _require_positive(*values: int) -> None:
    if min(values) < 1:
        raise ValueError(
            "The numbers of clusters, starts and iterations must be positive."
        )


def _model(features: Sequence[str], end: RunState) -> KMeansModel:
    return KMeansModel.from_tally(
        Centres.numbered(features, end.centres), end.sums, end.n_iterations
    )


def _best(models: Mapping[int, KMeansModel]) -> KMeansModel:
    """Return the first model with minimum inertia, allowing for rounding error between runs with the same clusters."""
    min_inertia = min(model.inertia for model in models.values())
    return models[
        min(
            start_no
            for start_no, model in models.items()
            if model.inertia <= min_inertia * (1 + 1e-12)
        )
    ]


def _evaluate_centres(
    points: Points, centres: Centres, n_iterations: int
) -> KMeansModel:
    spec = SearchSpec(len(centres))
    sums = (
        tally_points(points, {spec: centres.points}).get(spec) if len(centres) else None
    )
    return KMeansModel.from_tally(centres, sums, n_iterations)


def _empty_model(features: Sequence[str]) -> KMeansModel:
    return KMeansModel.from_tally(
        Centres.numbered(features, np.empty((0, len(features)))), None, 0
    )
