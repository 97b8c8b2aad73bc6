"""MinHash LSH over word n-grams, with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from cohortmill.llm.words import (
    hash_ngrams,
    hash_strings,
    mixed,
    split_words,
    sliding_windows,
)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are candidates if all `rows` MinHash values match in any of `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within `max_hashes` that reaches `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}."
        )

    def chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def signatures(texts: pa.Array, n: int, banding: Banding, seed: int) -> pa.StructArray:
    """Return each text's 128-bit word sequence digest (`wording`), word count (`size`) and band hashes (`bands`)."""
    words = split_words(texts)
    hashes, offsets = _pad_short_rows(hash_strings(words.values), words.bounds, n)
    rows, starts = sliding_windows(offsets, n)
    row_starts = np.searchsorted(rows, np.arange(len(texts)))
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    ngrams = (hash_ngrams(hashes, n)[starts] >> 32).astype(np.uint32) | 1
    factors = (
        np.random.default_rng(seed).integers(
            1 << 32, size=(banding.rows, banding.bands), dtype=np.uint32
        )
        | 1
    )
    bands = mixed(np.arange(1, banding.bands + 1, dtype=np.uint64))
    permuted = np.empty_like(ngrams)
    for row in factors:
        minhashes = [
            np.minimum.reduceat(np.multiply(ngrams, factor, out=permuted), row_starts)
            for factor in row
        ]
        bands = mixed(bands + np.column_stack(minhashes))
    return to_struct_array(
        wording=pa.array(
            [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets)]
        ),
        size=np.diff(offsets),
        bands=to_list_array(
            bands.view(np.int64).ravel(), banding.bands * np.arange(len(texts) + 1)
        ),
    )


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit n-gram hashes and the row offsets. Hashes are stable across tasks."""
    words = split_words(texts)
    hashes, offsets = _pad_short_rows(hash_strings(words.values), words.bounds, n)
    rows, starts = sliding_windows(offsets, n)
    encoded = pa.array(
        hash_ngrams(hashes, n)[starts].view(np.int64)
    ).dictionary_encode()
    row_ngrams = distinct(rows << 32 | encoded.indices.to_numpy())
    return encoded.dictionary.to_numpy()[row_ngrams & 0xFFFFFFFF], sizes_to_offsets(
        np.bincount(row_ngrams >> 32)
    )


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ids and the row offsets. Dictionary encoding avoids hash collisions."""
    words = split_words(texts)
    codes, offsets = _pad_short_rows(
        words.values.dictionary_encode().indices.to_numpy() + 1, words.bounds, n
    )
    rows, starts = sliding_windows(offsets, n)
    ngrams = np.lib.stride_tricks.sliding_window_view(codes, n)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(n * codes.itemsize), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    row_ngrams = distinct(rows << 32 | packed.dictionary_encode().indices.to_numpy())
    return row_ngrams & 0xFFFFFFFF, sizes_to_offsets(np.bincount(row_ngrams >> 32))


def verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, across a tile's two blocks or within its single block.

    Pairs are counted rather than emitted. Returns one row per matched text: its `id`, the number of matching
    documents including copies (`links`), and the minimum id in its connected component within the tile (`root`).
    """
    ids, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    ngrams, offsets = ngram_sets(tile["text"].combine_chunks(), n)
    sizes = np.diff(offsets)
    is_diagonal = tile["low"][0] == tile["high"][0]

    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    in_current = np.zeros(len(ngrams), bool)
    for i in range(1, len(ids)):
        candidates = np.flatnonzero(
            (bands[:i] == bands[i]).any(axis=1)
            & (is_diagonal | (blocks[:i] != blocks[i]))
        )
        if not len(candidates):
            continue
        current_ngrams = ngrams[offsets[i] : offsets[i + 1]]
        in_current[current_ngrams] = True
        hits = in_current[ngrams[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_current[current_ngrams] = False
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            intersection / (sizes[i] + sizes[candidates] - intersection) >= threshold
        ]
        if len(matches):
            links[matches] += copies[i]
            links[i] += copies[matches].sum()
            roots[np.isin(roots, roots[matches])] = roots[i] = roots[matches].min()
    return pa.table([ids, links, ids[roots]], ["id", "links", "root"]).filter(links > 0)


def _pad_short_rows(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad rows with fewer than `n` values so that every row has at least one n-gram."""
    pad_sizes = np.maximum(n - np.diff(offsets), 0)
    return np.insert(
        values, np.repeat(offsets[1:], pad_sizes), 0
    ), offsets + sizes_to_offsets(pad_sizes)
