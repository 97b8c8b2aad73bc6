"""Vectorised word tokenisation and n-gram hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    to_utf8_buffers,
)

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_STRING_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words(
        word_lists.flatten(),
        sizes_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def sliding_windows(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat start offset of every window of `n` values that fits within one row."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return row_indices(counts), concat_ranges(bounds[:-1], counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Hashing of short strings is vectorised, eight bytes at a time."""
    data, bounds = to_utf8_buffers(strings)
    starts, sizes = bounds[:-1], np.diff(bounds)
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mixed(
        sizes.astype(np.uint64) * HASH_MULTIPLIER
        + (uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_STRING_BYTES, 8):
        bytes_left = sizes[pending] - offset
        hashes[pending] = mixed(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
        )
        pending = pending[bytes_left > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[bounds[i] : bounds[i + 1]]) for i in pending
    ]
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram at each position by window doubling. Use `sliding_windows` to exclude n-grams that span rows."""
    ngrams, width = hashes, 1
    for bit in bin(n)[3:]:
        ngrams = ngrams[:-width] * pow(HASH_MULTIPLIER, width, 1 << 64) + ngrams[width:]
        width = 2 * width
        if bit == "1":
            ngrams = ngrams[:-1] * HASH_MULTIPLIER + hashes[width:]
            width = width + 1
    return mixed(ngrams)


def sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """Return the minimum of each sliding window of `n` values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
