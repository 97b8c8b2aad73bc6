"""SentencePiece encoding and decoding. Encoding preserves each piece's byte offsets in the original text."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    from_utf8_buffers,
    to_struct_array,
    to_utf8_buffers,
)
from cohortmill.llm.frames import column, map_text_batches, with_struct_fields
from cohortmill.llm.normalise import (
    SPACE,
    NormalisedTexts,
    Normaliser,
    is_character_start,
)
from cohortmill.llm.piece_model import SPACE_MARK, PieceModel
from cohortmill.llm.word_cache import WordCache

_ENCODED_SCHEMA = "ids array<int>, begins array<int>, ends array<int>"


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add `ids`, matching the sentencepiece library's output, and the byte span `begins[i]:ends[i]` of each piece.

    Spans are contiguous and index into the original UTF-8 text. They cover everything
    except what the model trims from either end. When one character produces several
    pieces, the last gets the character's span and the others get empty spans.
    `round_trip` also adds `decoded`, as `decode_pieces` would, in the same pass.

    Null or empty text yields no pieces, and empty input yields empty output. Rows are processed independently,
    without a shuffle. Long texts are not chunked and need tens of bytes of memory per input byte.
    The model is read on the driver and shipped to executors in the task closure.
    """
    serialised = Path(model_path).read_bytes()
    result_type = (
        f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA
    )
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda: _Encoder(serialised, round_trip), result_type, text_col
        ),
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode piece ids into a `decoded` text column. Null ids are skipped, and a null array is treated as empty."""
    serialised = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=serialised)
        for ids in batches:
            offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            yield _decode_ids(processor, ids.flatten().to_numpy(), offsets)

    return df.withColumn(
        "decoded",
        F.arrow_udf(decode, "string")(
            F.array_compact(column(ids_col).cast("array<int>"))
        ),
    )


def _decode_ids(
    processor: sentencepiece.SentencePieceProcessor,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    return pa.array(
        [processor.decode(ids[a:b]) if a < b else "" for a, b in pairwise(offsets)],
        pa.string(),
    )


class _Encoder:
    """Normalises text with offset tracking, segments it with SentencePiece and maps pieces back to source offsets."""

    def __init__(self, serialised: bytes, round_trip: bool):
        model = PieceModel.parse(serialised)
        self._normalise = Normaliser(model)
        self._by_word = model.segments_words_alone()
        self._segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model.for_normalised_text()
        )
        self._decoder = (
            sentencepiece.SentencePieceProcessor(model_proto=serialised)
            if round_trip
            else None
        )
        is_byte = np.array(self._segmenter.is_byte(list(range(len(model.pieces)))))
        self._widths = np.where(
            is_byte, 1, [len(piece) for piece in model.pieces]
        ).astype(np.int32)
        self._continues = is_byte & np.array(
            ["<0x80>" <= piece <= "<0xBF>" for piece in model.pieces]
        )
        self._cache = WordCache(self._segment)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        text = self._normalise(texts)
        split_offsets = self._cuts(text)
        tokens, word_offsets = self._cache.tokens(
            from_utf8_buffers(text.data, split_offsets)
        )
        ids, widths = np.ascontiguousarray(tokens.T)
        offsets = word_offsets[np.searchsorted(split_offsets, text.bounds)]

        counts = np.diff(offsets)
        origins = to_utf8_buffers(texts)[1][:-1].astype(np.int32)
        begins = text.source[is_character_start(text.data)][
            sizes_to_offsets(widths)[:-1]
        ] - np.repeat(origins, counts)
        ends = np.roll(begins, -1)
        ends[offsets[1:][counts > 0] - 1] = (text.ends - origins)[counts > 0]

        fields = {
            "ids": to_list_array(ids, offsets),
            "begins": to_list_array(begins, offsets),
            "ends": to_list_array(ends, offsets),
        }
        if self._decoder is not None:
            fields["decoded"] = _decode_ids(self._decoder, ids, offsets)
        return to_struct_array(**fields)

    def _cuts(self, text: NormalisedTexts) -> np.ndarray:
        """Return split offsets into the normalised bytes: text boundaries and, if the model allows, word ends."""
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self._by_word:
            previous = text.data[:-1]
            is_boundary[1:-1] = (
                (text.data[1:] == SPACE)
                & (previous != SPACE)
                & (previous != SPACE_MARK.encode()[-1])
            )
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return `(id, number of normalised characters completed)` for each piece, and the piece count per word."""
        encoded = self._segmenter.encode(words, num_threads=1) if words else []
        sizes = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        widths = self._widths[ids]
        offsets = sizes_to_offsets(sizes)
        widths[:-1][self._continues[ids[1:]]] = 0
        # An unknown piece can cover several characters, so its width must come from its text rather than its id.
        for i in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
            - 1
        ):
            widths[offsets[i] : offsets[i + 1]] = list(
                map(len, self._segmenter.encode_as_pieces(words[i]))
            )
        return np.column_stack([ids, widths]), sizes
