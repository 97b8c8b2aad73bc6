import numpy as np
import pytest
from pyspark.errors import PySparkException

from cohortmill.llm import segment_bounds
from cohortmill.llm.segment_bounds import Vectors, search_block, segment_statistics
from cohortmill.llm.top_k import exact_top_k, create_search_accumulator
from tests.support import fail_first_task_attempt, collect_sorted_rows, spy_on_calls


def brute_force(
    vectors: np.ndarray, query_ids: range, k: int, metric: str
) -> list[tuple]:
    rows = []
    for q in query_ids:
        scores = (
            vectors @ vectors[q]
            if metric == "inner_product"
            else ((vectors - vectors[q]) ** 2).sum(axis=1)
        )
        order = np.argsort(
            -scores if metric == "inner_product" else scores, kind="stable"
        )
        rows += [
            (q, rank, i, scores[i]) for rank, i in enumerate(order[order != q][:k], 1)
        ]
    return rows


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize(("kind", "unit"), [("bigint", 1), ("double", 0.25)])
def test_blockwise_search_matches_brute_force_with_many_ties(table, metric, kind, unit):
    vectors = np.random.default_rng(5).integers(-4, 5, (900, 19)) * unit
    vectors[::3] = vectors[0]
    df = table(
        list(enumerate(vectors.tolist())), f"vec_id bigint, embedding array<{kind}>"
    )
    neighbours = exact_top_k(
        df.filter("vec_id % 2 = 0"),
        fail_first_task_attempt(df),
        5,
        metric,
        block_components=5000,
    )
    assert collect_sorted_rows(neighbours) == brute_force(
        vectors, range(0, 900, 2), 5, metric
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_queries_on_clustered_vectors_probe_few_cells(spark, table, metric):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-200, 200, (12, 40))[
        rng.integers(12, size=2400)
    ] + rng.integers(-9, 9, (2400, 40))
    df = table(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<int>")
    counter = create_search_accumulator(spark)
    neighbours = exact_top_k(
        df.filter("vec_id % 3 = 0"),
        df,
        5,
        metric,
        block_components=6000,
        counter=counter,
    )
    assert collect_sorted_rows(neighbours) == brute_force(
        vectors, range(0, 2400, 3), 5, metric
    )
    pair_counts = [
        counter.value[name] for name in ("pairs", "level 1", "level 2", "level 3")
    ]
    assert (
        0.2 * 800 * 2400
        > pair_counts[0]
        >= pair_counts[1]
        >= pair_counts[2]
        > pair_counts[3]
        > 0
    )


def test_finer_segments_give_tighter_lower_bounds():
    a, b = np.random.default_rng(1).normal(size=(2, 200, 61))
    bounds = [
        ((segment_statistics(a, n) - segment_statistics(b, n)) ** 2).sum(axis=1)
        for n in (64, 32, 8)
    ]
    assert (np.diff([*bounds, ((a - b) ** 2).sum(axis=1)], axis=0) > -1e-9).all()


def test_bounds_prune_most_pairs_when_neighbours_are_close(monkeypatch):
    random_walks = np.random.default_rng(2).integers(-9, 10, (6000, 64)).cumsum(axis=1)
    exact_score_calls = spy_on_calls(monkeypatch, segment_bounds, "_merits")
    vectors = Vectors.of(np.arange(6000), random_walks)
    _, neighbour_ids, _ = search_block(
        vectors.part(0, 300), vectors, 3, "squared_distance", exclude_self=True
    )
    assert neighbour_ids.tolist() == [
        row[2] for row in brute_force(random_walks, range(300), 3, "squared_distance")
    ]
    assert sum(len(call[2]) for call in exact_score_calls) < 0.02 * 300 * 6000


def test_handles_edge_case_vectors(table):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [float("nan"), 1.0]),
        (10, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.0, 5.0]),
        (2, [3.0]),
        (3, []),
        *invalid_rows,
    ]
    df = table(
        [(*row, "x") for row in rows],
        "vec_id bigint, embedding array<float>, score string",
    )
    assert collect_sorted_rows(
        exact_top_k(df.filter("vec_id NOT IN (2, 3)"), df, 5)
    ) == [(1, 1, 2, 3), (1, 2, 3, 0)]
    assert collect_sorted_rows(
        exact_top_k(df.filter("vec_id = 1"), df, 1, exclude_self=False)
    ) == [(1, 1, 1, 5)]
    assert (
        exact_top_k(df, df.limit(0), 5).collect()
        == exact_top_k(df.limit(0), df, 5).collect()
        == []
    )


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(table):
    big = 2**30 + 1
    max_factor = (2**63 - 2) // big
    rows = [
        (0, [big, 1]),
        (1, [big, 0]),
        (2, [big, 1]),
        (3, [max_factor, 0]),
        (4, [max_factor, 1]),
        (5, [-(2**62), 0]),
    ]
    df = table(rows, "vec_id bigint, embedding array<bigint>")
    actual = collect_sorted_rows(exact_top_k(df.filter("vec_id = 0"), df, 4))
    assert actual == [
        (0, 1, 4, big * max_factor + 1),
        (0, 2, 3, big * max_factor),
        (0, 3, 2, big**2 + 1),
        (0, 4, 1, big**2),
    ]
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        exact_top_k(df.filter("vec_id = 0"), df, 5).collect()
