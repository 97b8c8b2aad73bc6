"""Tokenise documents and split them into pieces that fit a training sequence."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)
from cohortmill.llm.frames import column, map_text_batches
from cohortmill.llm.word_cache import WordCache
from cohortmill.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# A plain word contains only Latin letters and may be followed by characters from _PUNCTUATION.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LETTERS = "".join(filter(_PLAIN_WORD.match, map(chr, range(256))))
_PUNCTUATION = '.,:;!?)"#$%&*'
_PROBE_TEXT = "One  two,\tthree's\n\n4 5.6 (seven)\r\néight "


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the ids into pieces of at most `max_tokens`.

    Returns `(id_col, piece, start, length, ids)`. `tokenizer_path` is a Hugging Face `tokenizers` file; no
    special tokens are added. `ids` contains little-endian uint32 values, the format that training code
    memory-maps from disk. Null or empty text produces one piece containing only `end_id`.
    Every row gets its own pieces, even if its id is null or duplicated, and empty input produces empty output.
    Very long texts are tokenised in full, using tens of bytes of memory per input byte.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = map_text_batches(
        lambda: _TokenChunker(tokenizer_json, max_tokens, end_id),
        "array<binary>",
        text_col,
    )
    tokenised = docs.select(column(id_col).alias("id"), pieces.alias("pieces"))
    return tokenised.select("id", F.posexplode("pieces").alias("piece", "ids")).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class _TokenChunker:
    """Tokenises and chunks texts with the fastest encoder that matches the library's token ids on the probe texts."""

    def __init__(self, tokenizer_json: str, max_tokens: int, end_id: int):
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                _LETTERS,
                f"word{_PUNCTUATION}",
                *(f"Word{mark}" for mark in _PUNCTUATION),
                *added_tokens,
            ]
        )
        reference_encoder = partial(_encode_texts, tokenizer)
        encoders = (
            _CachedWordEncoder(tokenizer, _spelling(tokenizer)),
            _CachedWordEncoder(tokenizer, None),
            reference_encoder,
        )
        self._encode = next(
            encoder
            for encoder in encoders
            if np.array_equal(encoder(probe)[0], reference_encoder(probe)[0])
        )
        self._max_tokens = max_tokens
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._encode(texts)
        ids = np.insert(ids, offsets[1:], self._end_id)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // self._max_tokens)
        starts = np.repeat(offsets[:-1], n_pieces) + self._max_tokens * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        pieces = from_utf8_buffers(
            ids, ID_TYPE.itemsize * np.append(starts, len(ids)), pa.binary()
        )
        return to_list_array(pieces, sizes_to_offsets(n_pieces))


class _CachedWordEncoder:
    """Encodes each distinct word once and caches the result. Requires a tokenizer that discards whitespace.

    The library spends two thirds of its time on normalisation and pre-tokenisation. With a `char_map`, plain
    words are split from their trailing punctuation and passed directly to the tokenizer's model.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, char_map: dict[int, str] | None
    ):
        self._tokenizer = tokenizer
        self._spelling = char_map
        self._cache = WordCache(self._encode_new)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids, offsets = self._cache.tokens(
            self._stems_and_marks(dict_encoded.dictionary)
        )
        word_idx = dict_encoded.indices.to_numpy()
        n_tokens = np.diff(offsets[::2])[word_idx]
        return (
            ids[concat_ranges(offsets[::2][word_idx], n_tokens)],
            sizes_to_offsets(n_tokens)[words.bounds],
        )

    def _stems_and_marks(self, words: pa.Array) -> pa.Array:
        """Split each word into a stem and a punctuation suffix. The suffix is empty unless the stem is a plain word."""
        data, offsets = to_utf8_buffers(words)
        split_offsets = np.repeat(offsets, 2)[1:]
        if self._spelling:
            stems = pc.ascii_rtrim(words, _PUNCTUATION)
            is_plain = pc.match_substring_regex(
                stems, f"^{_PLAIN_WORD.pattern}$"
            ).to_numpy(zero_copy_only=False)
            split_offsets[1::2] = np.where(
                is_plain, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
            )
        return from_utf8_buffers(data, split_offsets)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if self._spelling and _PLAIN_WORD.fullmatch(word):
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)


def _spelling(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Build a `str.translate` table that maps each plain letter to its normalised, pre-tokenised form."""

    def normalise_letter(letter: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    return {ord(letter): normalise_letter(letter) for letter in _LETTERS}


def _encode_texts(
    tokenizer: tokenizers.Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))
