"""A common interface to Hugging Face tokenizers and SentencePiece for batch encoding and token byte lookup."""

import json
import re
from collections.abc import Callable
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from cohortmill.functions.missing import WHITE_SPACE
from cohortmill.llm.arrays import from_utf8_buffers, to_utf8_buffers
from cohortmill.llm.piece_model import SPACE_MARK, PieceModel
from cohortmill.llm.word_cache import WordCache

# A byte-level vocabulary maps these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# The standard byte-level pre-tokenizer does not split words that match this pattern.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text `i` are `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray


class Vocabulary(NamedTuple):
    """Holds each token's bytes and a function that encodes strings into flattened ids and per-string token counts.

    `by_word` indicates whether text can safely be split with `find_word_boundaries` before encoding.
    No special tokens are added, and their strings are encoded as ordinary text.
    """

    token_bytes: pa.Array
    segment: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    by_word: bool

    @classmethod
    def load(cls, content: bytes) -> "Vocabulary":
        """Load a vocabulary from the contents of a byte-level `tokenizers` file or a SentencePiece model."""
        return (
            _load_byte_level_vocabulary
            if content.startswith(b"{")
            else _load_sentencepiece_vocabulary
        )(content)


class PairEncoder:
    """Encodes texts with two vocabularies. If both support per-word encoding, each distinct word is encoded once."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._a, self._b = a, b
        self._cache = WordCache(self._segment)

    def __call__(self, prefixed_texts: pa.Array) -> list[Tokens]:
        """Encode with both vocabularies. Each text must have a leading space, representing SentencePiece's dummy prefix."""
        data, offsets = to_utf8_buffers(prefixed_texts)
        boundaries = (
            find_word_boundaries(data, offsets)
            if self._a.by_word and self._b.by_word
            else offsets
        )
        combined_ids, word_offsets = self._cache.tokens(
            from_utf8_buffers(data, boundaries)
        )
        text_offsets = word_offsets[boundaries.searchsorted(offsets)]
        indices_a = np.flatnonzero(combined_ids >= 0)
        indices_b = np.flatnonzero(combined_ids < 0)
        return [
            Tokens(combined_ids[indices_a], indices_a.searchsorted(text_offsets)),
            Tokens(~combined_ids[indices_b], indices_b.searchsorted(text_offsets)),
        ]

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as its ids in vocabulary A, followed by the bitwise complements of its ids in B."""
        (ids_a, sizes_a), (ids_b, sizes_b) = self._a.segment(words), self._b.segment(
            words
        )
        return (
            np.insert(ids_a, np.repeat(sizes_a.cumsum(), sizes_b), ~ids_b),
            sizes_a + sizes_b,
        )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return `offsets` plus the positions of spaces or newlines after a word and periods or commas after an ASCII letter."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, WHITE_SPACE):
        is_whitespace_suffix[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    is_boundary[whitespace_indices + 2] = ~is_whitespace_suffix[
        data[whitespace_indices], data[whitespace_indices + 1]
    ]
    punctuation_indices = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[punctuation_indices + 1] = (data[punctuation_indices] | 0x20) - ord(
        "a"
    ) < 26
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    if not isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
        raise ValueError(
            "A file of the tokenizers library must hold a byte-level tokenizer."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte_to_unicode = dict(
        zip((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), count(0x100))
    )
    unicode_to_byte = {code_point: byte for byte, code_point in byte_to_unicode.items()}
    added_tokens = tokenizer.get_added_tokens_decoder()
    entries = (
        (i, tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        (
            entry.encode()
            if i in added_tokens
            else entry.translate(unicode_to_byte).encode("latin-1")
        )
        for i, entry in entries
    ]

    pre_tokenizer = json.loads(content)["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    by_word = (
        bool(is_standard)
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens.values())
    )
    tokenize_word = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if by_word and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in tokenize_word(
                    text.encode().decode("latin-1").translate(byte_to_unicode)
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return Vocabulary(
        pa.array(token_bytes, pa.binary()),
        lambda texts: _flatten_ids(list(map(encode, texts))),
        by_word,
    )


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = PieceModel.parse(content)
    full_text_processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece, is_byte in zip(
            model.pieces, full_text_processor.is_byte(list(range(len(model.pieces))))
        )
    ]
    token_bytes = pa.array(piece_bytes, pa.binary())
    # Merges cannot cross a word boundary unless some piece contains one.
    has_internal_boundary = (
        len(find_word_boundaries(*to_utf8_buffers(token_bytes))) > len(token_bytes) + 1
    )
    by_word = model.segments_words_alone() and not (
        model.character_map or model.squeeze_spaces or has_internal_boundary
    )
    processor = (
        sentencepiece.SentencePieceProcessor(model_proto=model.for_normalised_text())
        if by_word
        else full_text_processor
    )
    prefix_length = int(model.dummy_prefix and not by_word)

    def segment(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            processor.encode([text[prefix_length:] for text in texts], num_threads=1)
            if texts
            else []
        )

    return Vocabulary(token_bytes, segment, by_word)


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
        map(len, ids), np.int64
    )
