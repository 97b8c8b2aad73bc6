"""Three-pass k-means++ initialisation for many runs, and data passes shared across models.

Standard k-means++ scans the table once per centre. Instead, as in k-means|| (Bahmani et al.,
2012), candidates are heavily oversampled from all rows, each is weighted by the
number of rows nearest to it, and every run picks its initial centres among them.
The candidates are used only for initialisation.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortmill.operators.clustering.arithmetic import (
    SIZE,
    choose_seeds,
    draw,
    select_smallest_draws,
    cluster_means,
    tally,
)
from cohortmill.operators.clustering.points import Block, KeyedMatrices, MergeFn, Points

CELLS_PER_CLUSTER = 20
MIN_CELLS = 1000


class SearchSpec(NamedTuple):
    """One k-means run: `k` clusters for the rows of `group`, using random `seed` and restart index `start`."""

    k: int
    seed: int = 0
    group: int = 0
    start: int = 0


class Cells(NamedTuple):
    means: np.ndarray
    weights: np.ndarray


def summary_size(k: int) -> int:
    return max(MIN_CELLS, CELLS_PER_CLUSTER * k)


def build_seed_candidates(
    points: Points, specs: Sequence[SearchSpec]
) -> dict[SearchSpec, Cells]:
    """Return each spec's seed candidates as weighted Voronoi cells. Specs with no rows are omitted.

    A quarter of the candidates are sampled by row density and the rest favour points
    far from those, so that small outlying clusters get their own cells.
    """
    max_k = max(spec.k for spec in specs)
    n_cells = summary_size(max_k)
    # Specs that differ only in k share the candidates built for the largest k.
    shared_specs = {spec: spec._replace(k=max_k) for spec in specs}
    density_samples = sample_points(
        points, dict.fromkeys(shared_specs.values()), n_cells // 4, salt=0
    )
    distant_samples = sample_points(
        points, density_samples, n_cells - n_cells // 4, salt=1
    )
    candidates = {
        spec: np.vstack([density_samples[spec], distant_samples[spec]])
        for spec in density_samples
    }
    cells = {
        spec: Cells(cluster_means(candidates[spec], stats), stats[:, SIZE])
        for spec, stats in tally_points(points, candidates).items()
    }
    return {
        spec: cells[shared_spec]
        for spec, shared_spec in shared_specs.items()
        if shared_spec in cells
    }


def initialise_centres(
    points: Points, candidates: Mapping[SearchSpec, Cells], restarts: Sequence[int]
) -> dict[SearchSpec, np.ndarray]:
    """Choose initial centres for each spec and restart index, in parallel across the executors."""
    sc, specs, restarts = points.spark.sparkContext, list(candidates), list(restarts)
    # Safe to broadcast: the number of candidates is bounded regardless of table size.
    candidates_bc = sc.broadcast(
        [(*candidates[spec], spec.k, spec.seed % 2**64) for spec in specs]
    )

    def initialise_run(run_id: int) -> bytes:
        restart_pos, spec_pos = divmod(run_id, len(candidates_bc.value))
        means, weights, k, seed = candidates_bc.value[spec_pos]
        return choose_seeds(means, weights, k, [seed, restarts[restart_pos]]).tobytes()

    def initialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "centres",
                pa.array(map(initialise_run, batch["id"].to_pylist()), pa.binary()),
            )

    n_runs = len(specs) * len(restarts)
    runs_df = points.spark.range(
        0, n_runs, numPartitions=min(n_runs, sc.defaultParallelism)
    )
    try:
        rows = sorted(
            runs_df.mapInArrow(
                initialise_partition, "id bigint, centres binary"
            ).collect()
        )
    finally:
        candidates_bc.destroy()
    centres = [
        np.frombuffer(row.centres).reshape(-1, len(points.features)) for row in rows
    ]
    return dict(
        zip(
            (spec._replace(start=restart) for restart in restarts for spec in specs),
            centres,
            strict=True,
        )
    )


def tally_points(
    points: Points, centres: Mapping[SearchSpec, np.ndarray]
) -> dict[SearchSpec, np.ndarray]:
    """Assign each spec's rows to their nearest centres and aggregate the cluster statistics, in one pass."""
    return _one_pass(
        points,
        {
            spec: partial(tally, centres=spec_centres)
            for spec, spec_centres in centres.items()
        },
    )


def sample_points(
    points: Points,
    away_from: Mapping[SearchSpec, np.ndarray | None],
    count: int,
    salt: int,
) -> dict[SearchSpec, np.ndarray]:
    """Sample up to `count` distinct points per spec in one pass, favouring points far from those in `away_from`."""
    samplers = {
        spec: partial(
            draw, salt=(spec.seed << 32) + salt, count=count, away_from=reference_points
        )
        for spec, reference_points in away_from.items()
    }
    samples = _one_pass(
        points, samplers, lambda a, b: select_smallest_draws(np.vstack([a, b]), count)
    )
    return {spec: sample[:, 1:] for spec, sample in samples.items()}


def _one_pass(
    points: Points,
    map_fns: Mapping[SearchSpec, Callable[..., np.ndarray]],
    merge_fn: MergeFn = np.add,
) -> dict[SearchSpec, np.ndarray]:
    """Apply each spec's function to the `(points, weights)` of every block in its group, and merge the results."""
    specs = list(map_fns)
    map_fns_by_group = defaultdict(list)
    for index, spec in enumerate(specs):
        map_fns_by_group[spec.group].append((index, map_fns[spec]))

    def map_block(block: Block) -> KeyedMatrices:
        for index, map_fn in map_fns_by_group[block.group]:
            yield index, map_fn(block.points, block.weights)

    return {
        specs[index]: result
        for index, result in points.aggregate(map_block, merge_fn).items()
    }
