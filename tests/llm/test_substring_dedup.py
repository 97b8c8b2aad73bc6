import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import substring_dedup
from cohortmill.llm.lempel_ziv import Factor, ReferenceBlock
from cohortmill.llm.substring_dedup import remove_duplicate_spans
from tests.llm.made_up import DOCS, ODD_TEXTS, apply_random_edits, prose, words_of
from tests.support import fail_first_task_attempt, collect_sorted_rows, spy_on_calls

WORDS = st.lists(st.sampled_from([b"a", b"a", b"b", b"c"]), max_size=40)


def brute_force(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + d
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for d in range(window)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(cleaned, texts: list[str | None], window: int) -> None:
    words = [words_of(text) for text in texts]
    for row, original, expected in zip(
        sorted(cleaned.collect()), words, brute_force(texts, window), strict=True
    ):
        assert (words_of(row.text), row.n_words, row.n_removed) == (
            expected,
            len(original),
            len(original) - len(expected),
        )
        for start, stop, src_id, src_start in row.spans:
            assert (
                src_id < row.doc_id
                and original[start:stop]
                == words[src_id][src_start : src_start + stop - start]
            )


@settings(deadline=None, max_examples=1000)
@given(WORDS, WORDS, st.integers(1, 7))
def test_long_factors_are_valid_and_cover_all_shared_ngrams(reference, target, n):
    covered = set()
    for start, length, src_start in ReferenceBlock(reference).long_factors(target, n):
        assert (
            length >= n
            and target[start : start + length]
            == reference[src_start : src_start + length]
        )
        covered.update(range(start, start + length))
    match_starts = [
        i
        for i in range(len(target) - n + 1)
        if b"".join(target[i : i + n]) in b"".join(reference)
    ]
    assert covered == {i + d for i in match_starts for d in range(n)}


def test_finds_match_spanning_greedy_parse_boundary():
    block = ReferenceBlock(b"x a b - a b c d".split())
    assert list(block.long_factors(b"x a b c d".split(), 4)) == [Factor(1, 4, 4)]


def test_deduplicates_exact_copies_edited_copies_and_frequent_passage(documents, rng):
    base = prose(rng, 400)
    passage = prose(rng, 70)
    long_text = prose(rng, 6000)
    window_words = words_of(long_text)[1000:1050]
    texts = [
        *[base] * 30,
        *(apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(40)),
        *(
            f"{prose(rng, rng.randrange(40))}\n{passage} {prose(rng, rng.randrange(40))}"
            for _ in range(60)
        ),
        *(prose(rng, 100) for _ in range(20)),
        *ODD_TEXTS,
        *ODD_TEXTS,
        " ".join(window_words),
        " ".join(window_words[1:]),
        long_text,
        f"shifted {apply_random_edits(rng, long_text, 20)}",
        " ".join([prose(rng, 80)] * 3),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        remove_duplicate_spans(fail_first_task_attempt(documents(texts))), texts, 50
    )


def test_hot_reference_block_is_split_by_load(documents, rng, monkeypatch):
    words = words_of(prose(rng, 1000))
    texts = [
        " ".join(words),
        *(" ".join(words[start : start + 52]) for start in range(0, 900, 2)),
    ]
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_TASK", 60)
    map_calls = spy_on_calls(monkeypatch, substring_dedup, "_map_rows")
    assert_matches_brute_force(remove_duplicate_spans(documents(texts)), texts, 50)
    requests = map_calls[0][0].selectExpr("inline(wanted)").filter("NOT is_reference")
    assert (
        max(n_passages for _, n_passages in requests.groupBy("tile").count().collect())
        < 90
    )


@pytest.mark.parametrize(("window", "block_words"), [(12, 16), (9, 1024)])
def test_overlapping_spans_from_two_word_vocabulary_match_brute_force(
    documents, rng, window, block_words
):
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(80)]
    assert_matches_brute_force(
        remove_duplicate_spans(documents(texts), window, block_words=block_words),
        texts,
        window,
    )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(table):
    rows = [
        (None, "p q r"),
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (3, None),
        (4, "p q r"),
    ]
    rows += [(2, " x\n\ny a\tb  c z\n"), (2, " x\n\ny a\tb  c z\n"), (2, "a b c stays")]
    docs = table(
        [(*row, "kept", "old") for row in rows], f"{DOCS}, version string, spans string"
    )
    cleaned = remove_duplicate_spans(docs, window=3)
    assert cleaned.columns == [
        "doc_id",
        "text",
        "version",
        "n_words",
        "n_removed",
        "spans",
    ]
    assert collect_sorted_rows(
        cleaned.filter("version = 'kept'").select("doc_id", "text", "n_removed")
    ) == [
        (None, "a b c", 0),
        (None, "p q r", 0),
        *[(1, "a b c", 0)] * 2,
        *[(2, " x\n\ny z\n", 3)] * 2,
        (2, "stays", 3),
        (3, None, 0),
        (4, "p q r", 0),
    ]
    assert remove_duplicate_spans(docs.limit(0)).collect() == []
