import sys

import pytest

from cohortmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from cohortmill.llm.minhash import Banding
from tests.llm.made_up import DOCS, ODD_TEXTS, apply_random_edits, prose, words_of
from tests.support import fail_first_task_attempt, collect_sorted_rows, spy_on_calls


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int]]:
    word_lists = [words_of(text) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for a in shingle_sets
    ]
    cluster_ids, previous_ids = list(range(len(shingle_sets))), None
    while cluster_ids != previous_ids:
        cluster_ids, previous_ids = [
            min(cluster_ids[j] for j in neighbours) for neighbours in adjacency
        ], cluster_ids
    return [
        (i, cluster_ids[i], len(neighbours) - 1)
        for i, neighbours in enumerate(adjacency)
    ]


def test_clusters_and_link_counts_match_brute_force_when_large_buckets_span_many_blocks(
    documents, rng
):
    base = prose(rng, 120)
    passage = prose(rng, 60)
    long_text = prose(rng, 20_000)
    chain = [prose(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    unique_words = [f"n{i}" for i in range(104)]
    texts = [
        *[base] * 100,
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)),
        *(f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(60)),
        *(prose(rng, rng.randint(1, 80)) for _ in range(40)),
        *(" ".join(unique_words[:size]) for size in (104, 84, 67)),
        *chain,
        *chain[:4],
        *ODD_TEXTS,
        "one",
        base.replace(" ", "\t "),
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    rng.shuffle(texts)
    expected = brute_force(texts)
    assert (
        collect_sorted_rows(
            jaccard_join(fail_first_task_attempt(documents(texts)), block_words=5000)
        )
        == expected
    )
    assert collect_sorted_rows(
        jaccard_join(documents(texts), count_links=False, block_words=2000)
    ) == [row[:2] for row in expected]


def test_near_duplicates_are_shuffled_only_twice_without_link_counts(
    documents, rng, monkeypatch
):
    base = prose(rng, 200)
    docs = documents(
        [
            *(apply_random_edits(rng, base, 1) for _ in range(1500)),
            *(prose(rng, 50) for _ in range(3000)),
        ]
    )
    verify_calls = spy_on_calls(
        monkeypatch, sys.modules[jaccard_join.__module__], "_verified"
    )
    clusters_df = jaccard_join(docs, count_links=False, block_words=5000)
    assert collect_sorted_rows(clusters_df) == [
        (i, 0 if i < 1500 else i) for i in range(4500)
    ]
    assert [
        assignments_df.selectExpr("explode(partners)").count()
        for _, assignments_df in verify_calls
    ] == [3000, 0]


def test_resolves_near_duplicates_and_template_pages_without_pairwise_comparison(
    documents, rng, monkeypatch
):
    base, template = prose(rng, 250), prose(rng, 170)
    near_duplicates = [
        apply_random_edits(rng, base, rng.randint(1, 2)) for _ in range(300)
    ]
    pages = [f"{template} {prose(rng, rng.randint(30, 40))}" for _ in range(300)]
    texts = [
        *near_duplicates,
        *near_duplicates[:9],
        apply_random_edits(rng, base, 4),
        *pages,
        apply_random_edits(rng, pages[0], 1),
    ]
    verify_calls = spy_on_calls(
        monkeypatch, sys.modules[jaccard_join.__module__], "_verified"
    )
    assert collect_sorted_rows(
        jaccard_join(documents(texts), block_words=5000)
    ) == brute_force(texts)
    [(_, assignments_df)] = verify_calls
    assert assignments_df.selectExpr("explode(partners)").count() < 2 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(table, rng):
    text = prose(rng, 200)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (6, apply_random_edits(rng, text, 1), "b"),
        (None, text, "c"),
    ]
    rows += [(7, "either this", "f"), (7, "or that", "f"), (8, None, "d"), (9, "", "e")]
    docs = table(rows, f"{DOCS}, class_id string")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.drop("text")) == [
        (None, "c"),
        (5, "a"),
        (7, "f"),
        (8, "d"),
    ]


def test_empty_input_returns_no_clusters(documents):
    assert jaccard_join(documents([])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99)]
)
def test_chooses_most_selective_banding_that_meets_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192 and banding.chance(threshold) >= recall
    assert Banding(banding.bands - 1, banding.rows).chance(threshold) < recall
    assert (
        Banding(192 // (banding.rows + 1), banding.rows + 1).chance(threshold) < recall
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)
