"""Per-document text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortmill.llm.arrays import (
    distinct,
    row_indices,
    concat_ranges,
    to_struct_array,
    to_utf8_buffers,
)
from cohortmill.llm.frames import map_text_batches, with_struct_fields
from cohortmill.llm.words import (
    HASH_MULTIPLIER,
    hash_ngrams,
    hash_strings,
    split_words,
    sliding_windows,
)

REPEAT_WINDOW = 8

# Byte values counted by each statistic. Every UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the STATISTICS columns, computed over the full text. All are 0 for null or empty text.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines,
    and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts the words covered by any n-gram of REPEAT_WINDOW words that occurs more than once.
    """
    result_type = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_struct_fields(
        docs, map_text_batches(lambda: _count_as_struct, result_type, text_col)
    )


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    hashes = hash_strings(words.values)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.bounds),
        **_count_byte_classes(texts),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(hashes, words.bounds),
        "n_distinct_words": _count_distinct(
            row_indices(np.diff(words.bounds)),
            (hashes >> 24).astype(np.int64),
            len(texts),
        ),
    }


def _count_as_struct(texts: pa.Array) -> pa.StructArray:
    return to_struct_array(**count_statistics(texts))


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _count_distinct(row_idx: np.ndarray, codes: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the distinct 40-bit codes in each row."""
    return np.bincount(distinct(row_idx << 40 | codes) >> 40, minlength=n_rows)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_idx = row_indices(lines_per_text.value_lengths().to_numpy())[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    return np.bincount(row_idx, minlength=len(texts)), _count_distinct(
        row_idx, codes, len(texts)
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    row_idx, starts = sliding_windows(offsets, REPEAT_WINDOW)
    keys = (
        hash_ngrams(hashes, REPEAT_WINDOW)[starts]
        + row_idx.astype(np.uint64) * HASH_MULTIPLIER
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = distinct(
        starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    )
    # Truncate each window at the start of the next to avoid double-counting overlapping words.
    covered_idx = concat_ranges(
        repeat_starts,
        np.minimum(np.diff(repeat_starts, append=len(hashes)), REPEAT_WINDOW),
    )
    return np.diff(np.searchsorted(covered_idx, offsets))
