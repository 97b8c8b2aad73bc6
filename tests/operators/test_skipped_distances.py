"""Tile and margin pruning must skip most distance computations without changing cluster assignments."""

import numpy as np
import pandas as pd
import pytest

from cohortmill.operators.clustering import kmeans, lloyd, passes, tiles
from cohortmill.operators.clustering.arithmetic import (
    SIZE,
    find_candidate_centres,
    tally,
)
from cohortmill.operators.clustering.margins import Anchor, MarginTally
from cohortmill.operators.clustering.quick import ApproxTally
from cohortmill.operators.clustering.tiles import TiledTally, tile_order
from tests import brute_force
from tests.support import to_spark_df, spy_on_calls


def generate_points(rng, kind: str, n: int, n_features: int) -> np.ndarray:
    """Sample `n` points from the named distribution. "lattice" yields many exact nearest-centre ties."""
    return {
        "lattice": rng.integers(0, 9, (n, n_features)).astype(float),
        "long_tail": rng.lognormal(0, 1.5, (n, n_features)),
        "remote": 300 + rng.normal(size=(n, n_features)),
    }[kind]


def assert_tallies_close(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_array_equal(actual[:, SIZE], expected[:, SIZE])
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-3)


def run_lloyd_without_pruning(
    points: np.ndarray, initial_centres: np.ndarray, origin: np.ndarray
) -> lloyd.RunState:
    """Run Lloyd's algorithm locally from one initialisation, computing all distances in every iteration."""
    state = lloyd.RunState(initial_centres)
    weights = np.ones(len(points))
    approx_tally = ApproxTally(points, weights, origin)
    while True:
        sums = (
            tally(points, weights, state.centres)
            if state.is_exact
            else approx_tally(state.centres)
        )
        if state.advance(sums, lloyd.MAX_ITERATIONS):
            return state


@pytest.mark.parametrize("kind", ["lattice", "long_tail", "remote"])
@pytest.mark.parametrize(
    ("n", "width", "k"),
    [(20_001, 2, 12), (9000, 5, 100), (3000, 1, 300), (70, 8, 1), (1, 3, 4)],
)
def test_tiled_tally_matches_unpruned_tally(kind, n, width, k):
    rng = np.random.default_rng(n)
    points = generate_points(rng, kind, n, width)
    centres = generate_points(rng, kind, k, width)
    order = tile_order(points)
    assert sorted(order) == list(range(n))
    block = points[order], rng.integers(1, 1000, n).astype(float), np.zeros(width)
    assert_tallies_close(TiledTally(*block)(centres), ApproxTally(*block)(centres))


def test_tiled_tally_preaggregates_neighbours_with_same_centre(monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(20_000, 3))
    centres = rng.normal(size=(30, 3))
    block = points[tile_order(points)], np.ones(len(points)), np.zeros(3)
    sum_calls = spy_on_calls(monkeypatch, tiles, "sums_by_label")
    assert_tallies_close(TiledTally(*block)(centres), ApproxTally(*block)(centres))
    assert sum(len(labels) for labels, _, _ in sum_calls) < len(points) / 4


def test_points_near_origin_skip_distant_centres_without_changing_labels():
    rng = np.random.default_rng(4)
    centres = np.vstack([20 * rng.normal(size=(30, 12)), rng.normal(size=(10, 12))])
    points = np.vstack(
        [rng.normal(size=(8000, 12)), centres[:30] + 1, 0.51 * centres[:30]]
    )
    points, weights = points[np.argsort(np.linalg.norm(points, axis=1))], np.ones(
        len(points)
    )
    approx_tally = ApproxTally(points, weights, np.zeros(12))
    sums = approx_tally(centres)
    np.testing.assert_array_equal(
        sums[:, SIZE], np.bincount(brute_force.nearest_centre_labels(points, centres))
    )
    assert_tallies_close(sums, tally(points, weights, centres))
    assert approx_tally.n_distances < len(points) * len(centres) / 2


def test_approx_tally_batches_matrix_products_and_column_sums(monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(20_000, 11))
    weights = np.ones(20_000)
    centres = rng.normal(size=(70, 11))
    expected = tally(points, weights, centres)
    approx_tally = ApproxTally(points, weights, np.zeros(11))
    matmul_calls, bincount_calls = (
        spy_on_calls(monkeypatch, np, name) for name in ("matmul", "bincount")
    )
    assert_tallies_close(approx_tally(centres), expected)
    assert len(matmul_calls) <= 10 and not bincount_calls


def test_bounding_box_prunes_most_centres_but_keeps_nearest_and_tied():
    rng = np.random.default_rng(1)
    centres = generate_points(rng, "lattice", 200, 3)
    points = rng.integers(2, 5, (500, 3)).astype(float)
    distances = brute_force.squared_distances(points, centres)
    candidates = find_candidate_centres(
        points.min(axis=0), points.max(axis=0), centres, slack=1e-9
    )
    assert (
        set(np.nonzero(distances == distances.min(axis=1, keepdims=True))[1])
        <= set(candidates)
        and len(candidates) < 60
    )


def test_denser_data_needs_fewer_distance_computations_per_point():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 2))
    distances_per_point = []
    for half_width in (2, 0.2):
        points = rng.uniform(-half_width, half_width, (20_000, 2))
        tiled_tally = TiledTally(
            points[tile_order(points)], np.ones(len(points)), np.zeros(2)
        )
        tiled_tally(centres)
        distances_per_point.append(tiled_tally.n_distances / len(points))
    assert distances_per_point[0] < 4 and distances_per_point[1] < 1


def test_tiles_are_compared_only_with_nearby_centres():
    rng = np.random.default_rng(7)
    points = rng.random((80_000, 2))
    centres = rng.random((300, 2))
    block = points[tile_order(points)], np.ones(len(points)), np.full(2, 0.5)
    tiled_tally = TiledTally(*block)
    assert_tallies_close(tiled_tally(centres), ApproxTally(*block)(centres))
    assert tiled_tally.n_distances < len(points) / tiles.TILE_POINTS * len(centres)


@pytest.mark.parametrize("kind", ["lattice", "long_tail", "remote"])
@pytest.mark.parametrize("k", [1, 3, 70, 300])
def test_margin_tally_matches_unpruned_tally_for_any_centre_shift(kind, k):
    rng = np.random.default_rng(k)
    points = generate_points(rng, kind, 2500, 12)
    centres = generate_points(rng, kind, k, 12)
    shifts = rng.normal(size=centres.shape) * rng.lognormal(size=(k, 1))
    margin_tally = MarginTally(
        points, rng.integers(1, 1000, 2500).astype(float), np.zeros(12)
    )
    # The centre speed estimates are deliberately wrong: they may affect performance, but never results.
    anchor = Anchor.at(centres, rng.random(k), typical_distance=3.0)
    with np.errstate(all="ignore"):
        margin_cache = margin_tally.notes(anchor)
    one_centre_moved = np.vstack([points[0], centres[1:]])
    for shifted in [
        *(centres + scale * shifts for scale in (0, 1e-7, 0.003, 0.05, 40)),
        one_centre_moved,
    ]:
        assert_tallies_close(
            margin_tally.since(margin_cache, anchor.worn(shifted), shifted),
            margin_tally(shifted),
        )


@pytest.mark.parametrize(("width", "most"), [(3, 0.2), (10, 0.7)])
def test_kmeans_fit_matches_unpruned_fit_after_cache_eviction(
    spark, monkeypatch, width, most
):
    points = np.random.default_rng(5).normal(size=(24_000, width))
    features = [f"x{i}" for i in range(width)]
    monkeypatch.setattr(passes, "JOB_DISTANCES", 0)
    pass_calls = spy_on_calls(
        monkeypatch, passes, "_one_pass", before_call={25: spark.catalog.clearCache}
    )
    close_calls = spy_on_calls(monkeypatch, passes.TallyRunner, "close")
    model = kmeans.kmeans_fit(
        to_spark_df(spark, pd.DataFrame(points, columns=features)),
        features,
        k=40,
        n_init=2,
    )

    _, first_steps, _, origins = pass_calls[0]
    reference_runs = [
        run_lloyd_without_pruning(points, step.centres, origins[0])
        for step in first_steps.values()
    ]
    best_run = min(
        reference_runs,
        key=lambda run: brute_force.squared_distances(points, run.centres)
        .min(axis=1)
        .sum(),
    )
    np.testing.assert_allclose(model.centres.points, best_run.centres, atol=1e-9)
    assert model.n_iterations == best_run.n_iterations
    n_computed, n_possible = np.sum(close_calls[-1][0].work, axis=0)
    assert n_computed < most * n_possible
