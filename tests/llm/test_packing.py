import math

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortmill.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from cohortmill.llm.tokens import tokenise_into_pieces
from tests.llm.made_up import ODD_TEXTS, prose
from tests.support import to_pandas_df, largest_partition_share, collect_sorted_rows


def assert_valid(packed_pdf, rules: PackingRules) -> None:
    for _, sequence in packed_pdf.sort_values("offset").groupby("sequence_id"):
        lengths = sequence.length
        assert sequence.offset.tolist() == (lengths.cumsum() - lengths).tolist()
        assert (
            [lengths.sum(), len(lengths), (lengths**2).sum()] <= rules.capacity
        ).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_contain_reference_token_ids_followed_by_eos(
    documents, tokenizer_file, rng, name
):
    parts = [
        *"aZÉßÿµ×.,!)*' \n1İ\u0301\u00a0",
        "the",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(500)]
    texts = [
        *ODD_TEXTS,
        *random_texts,
        prose(rng, 20_000),
        "a " * 62 + "a",
        "a " * 63 + "a",
    ]
    pieces_pdf = to_pandas_df(
        tokenise_into_pieces(
            documents(texts), tokenizer_file(name), max_tokens=64, end_id=0
        )
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in enumerate(texts):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        doc_pieces = pieces_pdf[pieces_pdf.doc_id == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == ids
        assert doc_pieces.start.tolist() == list(range(0, len(ids), 64))
        assert doc_pieces.length.tolist() == [
            len(ids[start : start + 64]) for start in doc_pieces.start
        ]


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_best_fit_selects_tightest_bin_within_capacity_limits(choice):
    def get_last_piece_bin(lengths, **rule_kwargs):
        return pack_best_fit(lengths, PackingRules(10, choice=choice, **rule_kwargs))[
            0
        ][-1]

    assert get_last_piece_bin([6, 8, 2]) == 1
    assert get_last_piece_bin([6, 8, 2], max_attention=66) == 0
    assert get_last_piece_bin([6, 8, 1, 1]) == 1
    assert get_last_piece_bin([6, 8, 1, 1], max_documents=2) == 0
    assert get_last_piece_bin([4, 4, 7, 1], weights=(1, 0, 0)) == 0
    assert get_last_piece_bin([4, 4, 7, 1], weights=(0, 0, 1)) == 1


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_assigns_each_piece_to_lowest_cost_feasible_bin(rng, choice):
    rules = PackingRules(
        100, max_documents=5, max_attention=4000, choice=choice, weights=(1, 0.3, 0.5)
    )
    lengths, bins = [rng.randint(1, 60) for _ in range(600)], []

    def compute_load(contents: list[int]) -> np.ndarray:
        return (
            np.array(
                [sum(contents), len(contents), sum(length**2 for length in contents)]
            )
            / rules.capacity
        )

    def compute_cost(contents: list[int], length: int) -> float:
        terms = (
            (1 - compute_load([*contents, length])) ** 2
            if choice == "residual_norm"
            else -compute_load(contents) * compute_load([length])
        )
        return terms @ rules.weights

    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, rules)):
        costs = {
            i: compute_cost(contents, length)
            for i, contents in enumerate(bins)
            if compute_load([*contents, length]).max() <= 1
        }
        if not costs:
            costs, bins = {len(bins): 0}, [*bins, []]
        assert (costs[bin_id], offset) == (
            pytest.approx(min(costs.values())),
            sum(bins[bin_id]),
        )
        bins[bin_id].append(length)


def test_sharded_packing_is_near_optimal_and_independent_of_input_partitioning(
    table, rng
):
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.2, 1))) for _ in range(9000)]
    pieces_df = table(list(enumerate(lengths)), "doc_id bigint, length bigint")
    packed_df = pack_pieces(pieces_df, shard_pieces=3000)
    packed_pdf = to_pandas_df(packed_df)
    assert_valid(packed_pdf, PackingRules())
    assert sorted(packed_pdf.doc_id) == list(range(9000))
    assert packed_pdf.sequence_id.nunique() <= 1.005 * math.ceil(sum(lengths) / 2048)
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), shard_pieces=3000)
    ) == collect_sorted_rows(packed_df)


def test_heavily_duplicated_row_does_not_skew_shards(table, rng):
    rows = [(None, 1000)] * 3000 + [(i, rng.randint(1, 2048)) for i in range(6000)]
    packed_df = pack_pieces(
        table(rows, "doc_id bigint, length bigint"), shard_pieces=900
    )
    assert largest_partition_share(packed_df) < 0.13
    packed_pdf = to_pandas_df(packed_df)
    assert (
        len(packed_pdf),
        packed_pdf.doc_id.isna().sum(),
        packed_pdf.sequence_id.isna().sum(),
    ) == (9000, 3000, 0)
    assert_valid(packed_pdf, PackingRules())


def test_enforces_token_document_and_attention_limits_together(table, rng):
    rules = PackingRules(100, max_documents=4, max_attention=3000)
    pieces_df = table(
        [(i, rng.randint(1, 54)) for i in range(500)], "doc_id bigint, length bigint"
    )
    packed_pdf = to_pandas_df(pack_pieces(pieces_df, rules))
    assert packed_pdf.sequence_id.notna().all()
    assert_valid(packed_pdf, rules)


def test_pack_pieces_handles_edge_cases(table):
    rows = [
        (None, 3, "a", "x"),
        (None, 3, "a", "x"),
        (1, None, "b", "x"),
        (2, 11, "c", "x"),
        (3, -1, None, "x"),
    ]
    pieces_df = table(rows, "doc_id bigint, length int, shard string, offset string")
    assert collect_sorted_rows(pack_pieces(pieces_df, PackingRules(10))) == [
        (None, 3, "a", 0, 0),
        (None, 3, "a", 0, 3),
        (1, None, "b", None, None),
        (2, 11, "c", None, None),
        (3, -1, None, None, None),
    ]
    assert pack_pieces(pieces_df.limit(0)).collect() == []


def test_assemble_sequences_concatenates_pieces_in_offset_order(
    documents, tokenizer_file, rng
):
    docs = documents([None, *(prose(rng, rng.randint(1, 60)) for _ in range(30))])
    packed_df = pack_pieces(
        tokenise_into_pieces(docs, tokenizer_file("word_bpe_49k.json"), 64, 0),
        PackingRules(64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(piece.ids) for piece in pieces
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.documents, sequence.offsets)
