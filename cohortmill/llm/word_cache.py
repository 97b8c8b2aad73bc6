"""A cache that avoids tokenising the same word repeatedly."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from cohortmill.llm.arrays import sizes_to_offsets, concat_ranges

MAX_BYTES = 48 << 20
# Memory overhead of a Python string and its dictionary entry, excluding the characters.
ENTRY_BYTES = 120


class WordCache:
    """Caches the result of `encode` for each word. The cache is cleared once it exceeds `max_bytes`.

    `encode` takes a list of words and returns their tokens as one flat array, plus the token count for each word.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = MAX_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of all words, concatenated in order, and each word's offsets into that array."""
        if self._bytes > self._max_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)
        starts = self._bounds[slots]
        codes = encoded.indices.to_numpy()
        sizes = (self._bounds[slots + 1] - starts)[codes]
        return self._tokens.take(
            concat_ranges(starts[codes], sizes), axis=0
        ), sizes_to_offsets(sizes)

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        words = distinct_words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(slots < 0)
        if len(cache_misses):
            new_words = words[cache_misses].tolist()
            tokens, sizes = self._encode(new_words)
            slots[cache_misses] = len(self._slots) + np.arange(len(new_words))
            self._slots.update(zip(new_words, slots[cache_misses].tolist()))
            self._tokens = np.concatenate([self._tokens, tokens])
            self._bounds = np.concatenate(
                [self._bounds, self._bounds[-1] + np.cumsum(sizes)]
            )
            self._bytes += (
                ENTRY_BYTES * len(new_words) + sum(map(len, new_words)) + tokens.nbytes
            )
        return slots

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._tokens, self._bounds, self._bytes = (
            self._encode([])[0],
            np.zeros(1, np.int64),
            0,
        )
