import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cohortmill.llm.alignment import (
    OUTPUTS,
    Intervals,
    align_tokens,
    coalesce_intervals,
    count_links,
    with_link_support,
)
from cohortmill.operators import joins
from tests.llm.made_up import DOCS, ODD_TEXTS, prose
from tests.support import (
    fail_first_task_attempt,
    get_executed_plan,
    collect_sorted_rows,
)

LINK_RULES = {
    "overlap": lambda a, b: a[0] < b[1] and b[0] < a[1],
    "same_start": lambda a, b: a[0] == b[0],
    "same_end": lambda a, b: a[1] == b[1],
    "same_span": lambda a, b: a == b,
}


@pytest.fixture(scope="module")
def paths(tokenizer_file) -> tuple[str, str]:
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@cache
def library(path: str):
    """Return a reference encoder that maps text to `(id, bytes)` tokens using the tokenizer's own library."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def get_token_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return lambda text: [(i, get_token_bytes(i)) for i in model.encode(text)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)) - set(alphabet))
    codepoint_to_byte = dict(zip(alphabet[-len(unprintable) :], unprintable))

    def encode(text: str) -> list[tuple[int, bytes]]:
        ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids
        return [
            (i, tokenizer.id_to_token(i).translate(codepoint_to_byte).encode("latin-1"))
            for i in ids
        ]

    return encode


def brute_force(text: str | None, paths, links: str) -> dict:
    encodings = [library(path)(text or "") for path in paths]
    if not text or any(
        b"".join(token_bytes for _, token_bytes in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        encodings = [[], []]
    ids_a, ids_b = ([i for i, _ in tokens] for tokens in encodings)
    spans_a, spans_b = (
        list(
            pairwise(
                accumulate((len(token_bytes) for _, token_bytes in tokens), initial=0)
            )
        )
        for tokens in encodings
    )
    boundary_index_a, boundary_index_b = (
        {0: 0} | {end: i + 1 for i, (_, end) in enumerate(spans)}
        for spans in (spans_a, spans_b)
    )
    shared_boundaries = sorted(boundary_index_a.keys() & boundary_index_b.keys())
    groups = [
        (
            range(boundary_index_a[s], boundary_index_a[e]),
            range(boundary_index_b[s], boundary_index_b[e]),
        )
        for s, e in pairwise(shared_boundaries)
    ]
    pairs = [
        (i, j)
        for group_a, group_b in groups
        for i in group_a
        for j in group_b
        if LINK_RULES[links](spans_a[i], spans_b[j])
    ]
    formatted_groups = [
        f"{','.join(str(ids_a[i]) for i in a)}|{','.join(str(ids_b[j]) for j in b)}"
        for a, b in groups
    ]
    return {
        "ids_a": ids_a,
        "ids_b": ids_b,
        "group_sizes_a": [len(a) for a, _ in groups],
        "group_sizes_b": [len(b) for _, b in groups],
        "group_ends": [boundary - 1 for boundary in shared_boundaries[1:]],
        "notation": ";".join(formatted_groups),
        "links_a": [i for i, _ in pairs],
        "links_b": [j for _, j in pairs],
        "linked_ids": [ids_a[i] << 32 | ids_b[j] for i, j in pairs],
    }


def expected_support(linked_ids: list[list[int]]) -> list[tuple[int, int, int]]:
    counts = Counter(pair for pairs in linked_ids for pair in pairs)
    max_counts = Counter()
    for pair, n in counts.items():
        max_counts[pair % 2**32] = max(max_counts[pair % 2**32], n)
    return [
        (
            len(pairs),
            sum(counts[p] == max_counts[p % 2**32] for p in pairs),
            sum(counts[p] for p in pairs),
        )
        for pairs in linked_ids
    ]


def random_texts(rng, n: int) -> list[str]:
    parts = [
        *"aZé.,'1  \n\n\r\t  　à漢🙂\x1c",
        "the",
        "'s",
        "ing",
        "<|endoftext|>",
        "</s>",
        "<0x41>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(n)]


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_intervals_splits_at_shared_boundaries_and_lists_each_overlap_once(
    inner_a, inner_b
):
    boundaries = [np.array([0, *sorted(inner), 30]) for inner in (inner_a, inner_b)]
    group_bounds, overlaps = coalesce_intervals(
        *(Intervals(offsets[:-1], offsets[1:]) for offsets in boundaries)
    )
    assert (
        boundaries[0][group_bounds[0]].tolist()
        == boundaries[1][group_bounds[1]].tolist()
        == [0, *sorted(inner_a & inner_b), 30]
    )
    spans_a, spans_b = (list(enumerate(pairwise(offsets))) for offsets in boundaries)
    assert list(zip(*overlaps)) == [
        (i, j) for i, x in spans_a for j, y in spans_b if LINK_RULES["overlap"](x, y)
    ]


@pytest.mark.parametrize("links", LINK_RULES)
def test_ids_groups_and_links_match_reference_tokenizers(documents, paths, rng, links):
    texts = [*ODD_TEXTS, *random_texts(rng, 1500), prose(rng, 5000), None]
    tokenizer_paths = paths[::-1] if links == "same_start" else paths
    actual = (
        align_tokens(documents(texts).coalesce(1), *tokenizer_paths, links)
        .select(*OUTPUTS)
        .toArrow()
        .to_pylist()
    )
    for text, row in zip(texts, actual, strict=True):
        assert row == brute_force(text, tokenizer_paths, links), text


def test_tokenizer_without_word_splitting_encodes_whole_texts(
    documents, paths, rng, tmp_path
):
    config = json.loads(Path(paths[0]).read_bytes())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    tokenizer_paths = (str(tmp_path / "unsplit.json"), paths[0])
    texts = random_texts(rng, 300)
    actual = (
        align_tokens(documents(texts).coalesce(1), *tokenizer_paths)
        .select(*OUTPUTS)
        .toArrow()
        .to_pylist()
    )
    assert actual == [brute_force(text, tokenizer_paths, "overlap") for text in texts]
    assert any(row["ids_a"] != row["ids_b"] for row in actual)


def test_alignment_handles_text_longer_than_slice_and_column_name_collisions(
    table, paths, rng
):
    text = (prose(rng, 500) + "\n") * 400
    docs = table(
        [(None, text, 1, "kept"), (None, "▁", 2, "kept")],
        f"{DOCS}, group_ends int, row string",
    ).coalesce(1)
    aligned_df = align_tokens(docs, *paths, outputs=["group_ends"])
    assert aligned_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        aligned_df
    )
    assert collect_sorted_rows(
        aligned_df.selectExpr("try_element_at(group_ends, -1)", "row")
    ) == [(None, "kept"), (len(text), "kept")]
    assert with_link_support(align_tokens(docs.limit(0), *paths)).collect() == []


@pytest.mark.parametrize("is_small", [True, False])
def test_link_support_counts_duplicates_and_ties_with_or_without_broadcast(
    table, rng, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: is_small)
    pairs = [1 << 32 | 1] * 10 + [a << 32 | b for a in range(5) for b in range(4)]
    linked_ids = [rng.choices(pairs, k=rng.randrange(9)) for _ in range(60)] * 2 + [
        [7 << 32 | 9, 8 << 32 | 9],
        None,
    ]
    links_df = table(
        [(ids, "old", "kept") for ids in linked_ids],
        "linked_ids array<bigint>, n_best string, row_no string",
    )
    result_df = (
        with_link_support(fail_first_task_attempt(links_df.coalesce(2)))
        .filter("row_no = 'kept'")
        .drop("row_no")
    )
    expected = [
        (ids, *support)
        for ids, support in zip(
            linked_ids, expected_support([ids or [] for ids in linked_ids])
        )
    ]
    assert collect_sorted_rows(result_df) == [expected.pop(), *sorted(expected)]
    assert collect_sorted_rows(count_links(links_df).filter("id_b = 9")) == [
        (7, 9, 1, True),
        (8, 9, 1, True),
    ]


def test_rejects_unknown_link_rule(documents, paths):
    with pytest.raises(ValueError, match="Choose links"):
        align_tokens(documents(["a"]), *paths, links="near")
