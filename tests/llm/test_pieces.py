from pathlib import Path

import pytest
import sentencepiece

from cohortmill.llm.pieces import decode_pieces, encode_pieces
from tests.llm.made_up import ODD_TEXTS, prose
from tests.support import get_executed_plan


def encode_model_field(field_number: int, payload: bytes) -> bytes:
    """Encode a protobuf field to append to a model file, using a three-byte varint for its length."""
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


@pytest.fixture
def plain_model(tokenizer_file) -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(
    params=[
        None,
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc_cf", False, True),
    ]
)
def model(request, plain_model, tmp_path) -> str:
    """Return the path to the base model, or to a variant with a standard normalisation rule and a symbol exempt from it."""
    if request.param is None:
        return plain_model
    rule, dummy_prefix, collapse_whitespace = request.param
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=dummy_prefix,
        escape_whitespaces=True,
        remove_extra_whitespaces=collapse_whitespace,
    )
    user_symbol = encode_model_field(
        1, encode_model_field(1, "<ＫＥＥＰ>".encode()) + bytes([3 << 3, 4])
    )
    path = tmp_path / "model"
    path.write_bytes(
        Path(plain_model).read_bytes()
        + user_symbol
        + encode_model_field(3, normaliser.serialized_normalizer_spec())
    )
    return str(path)


def test_ids_spans_and_decoded_text_match_sentencepiece(documents, model, rng):
    parts = [
        *"ab Ａﬁ½\u0301é▁\t\n\u3000𝄞ｶﾞ㍿¨",
        "  ",
        "the",
        "<ＫＥＥＰ>",
        "\u1100\u1161\u11a8",
        "x\x01",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)
    ]
    texts = [*ODD_TEXTS, prose(rng, 30_000), *random_texts]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    for text, row in zip(
        texts,
        encode_pieces(documents(texts), model, round_trip=True).collect(),
        strict=True,
    ):
        expected = reference_tokenizer.encode(
            text or "", return_type="offset_mapping", return_bytes=True
        )
        assert row.ids == expected["ids"], text
        assert list(zip(row.begins, row.ends)) == expected["offsets"], text
        assert row.decoded == (reference_tokenizer.decode(row.ids) if row.ids else "")


def test_concatenated_spans_reconstruct_original_bytes(documents, plain_model):
    encoded_df = encode_pieces(documents(ODD_TEXTS), plain_model)
    assert "Exchange" not in get_executed_plan(encoded_df)
    for row in encoded_df.collect():
        text_bytes = (row.text or "").encode()
        assert (
            b"".join(text_bytes[begin:end] for begin, end in zip(row.begins, row.ends))
            == text_bytes
        )


def test_decoding_round_trips_and_handles_nulls(documents, table, plain_model):
    texts = [text for text in ODD_TEXTS[1:] if "▁" not in text]
    decoded_df = decode_pieces(
        encode_pieces(documents(texts), plain_model), plain_model
    )
    assert [row.decoded for row in decoded_df.collect()] == texts
    null_ids_df = table([(None,), ([None, 1, 264, 2],)], "ids array<bigint>")
    assert [
        row.decoded for row in decode_pieces(null_ids_df, plain_model).collect()
    ] == ["", "a"]


def test_overwrites_existing_output_columns_and_handles_empty_input(
    table, documents, plain_model
):
    docs = table(
        [(None, "a", "old", 5)] * 2,
        "doc_id bigint, text string, ids string, _work0 int",
    )
    assert (
        encode_pieces(docs, plain_model).collect()
        == [(None, "a", [264], 5, [0], [1])] * 2
    )
    assert encode_pieces(documents([]), plain_model).collect() == []
