"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, 2010)."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, repeat
from typing import NamedTuple

# Sentinel for any word that is not in the reference.
_LITERAL = "\0"


class Factor(NamedTuple):
    """A match of `length` words, at offset `start` in the target and offset `source` in the reference."""

    start: int
    length: int
    source: int


class ReferenceBlock:
    """A suffix array over a few thousand words, each encoded as one character so that suffixes sort as strings."""

    def __init__(self, words: Sequence[bytes]):
        self._alphabet = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        self._text = self._spelt(words)
        self._suffixes = sorted(range(len(words)), key=self._suffix)

    def long_factors(self, words: Sequence[bytes], min_length: int) -> Iterator[Factor]:
        """Yield factors of at least `min_length` words that together cover every such match with the reference.

        Greedy parsing takes the longest match and resumes after it, so it can split a long
        match that starts inside a factor. Each factor boundary is therefore checked for such matches.
        """
        for segment in re.finditer(
            f"[^{_LITERAL}]{{{min_length},}}", self._spelt(words)
        ):
            target, start = segment.group(), 0
            while start + min_length <= len(target):
                greedy_match = self._longest_match(target, start)
                for factor in (
                    greedy_match,
                    *self._across_the_end(target, greedy_match, min_length),
                ):
                    if factor.length >= min_length:
                        yield factor._replace(start=segment.start() + factor.start)
                start += greedy_match.length

    def _across_the_end(
        self, target: str, factor: Factor, min_length: int
    ) -> Iterator[Factor]:
        """Yield matches that start within `min_length` of a factor's end and cross it, each extending past the last."""
        max_end = end = factor.start + factor.length
        starts = range(
            max(factor.start, end - min_length) + 1,
            min(end, len(target) - min_length + 1),
        )
        # A match that starts later never ends earlier, so the last start shows whether any can be long enough.
        if (
            not starts
            or starts[-1] + self._longest_match(target, starts[-1]).length
            < starts[0] + min_length
        ):
            return
        for start in starts:
            match = self._longest_match(target, start)
            if start + match.length > max_end:
                max_end = start + match.length
                yield match

    def _longest_match(self, target: str, start: int) -> Factor:
        query = target[start:]
        index = bisect_left(self._suffixes, query, key=self._suffix)
        neighbours = self._suffixes[max(index - 1, 0) : index + 1]
        return max(
            Factor(start, _common_prefix_length(query, self._suffix(source)), source)
            for source in neighbours
        )

    def _suffix(self, start: int) -> str:
        return self._text[start:]

    def _spelt(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._alphabet.get, words, repeat(_LITERAL)))


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: not b.startswith(a[: i + 1])
    )
