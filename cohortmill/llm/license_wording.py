"""Compare tokenised text with licence templates by compression, exact matching and word-level diffs."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import cached_property
from itertools import pairwise

import zstandard

from cohortmill.llm.license_templates import Template

# Restrictive or conditional phrases. They make a nearby statement unconfirmed and never match a name placeholder.
RESTRICTION_REGEX = (
    r"(?:(?:prohibit|forbid|restrict|revok|except|exclu|disallow|(?:non)?commercial)\S*|denied|unless|only|solely"
    r"|cannot|(?:may|must|shall|can|do|does) not|not (?:for|be|permitted|allowed|granted|licensed|apply|applicable)"
    r"|no (?:longer|permission|use)|(?:additional|further) (?:terms?|conditions?)|provided that|on condition)"
)
# Maximum number of words in a name placeholder, and before a statement's first keyword.
NAME_WORDS, LEAD_WORDS = 12, 32

# Letters and digits are tokenised separately, as is the v in GPLv3.
_WORD = re.compile(r"[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+|\d+(?:\.\d+)*")
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "v": "version",
}
_SENTENCE_END = re.compile(r"[.!?][^\s.!?]*+\s|\n[^\n]*\n")
# A line break after one of these words is treated as a line wrap, even before a capital letter.
_CONTINUATION_WORDS = {
    "a",
    "an",
    "the",
    "of",
    "under",
    "not",
    "never",
    "longer",
    "is",
    "and",
    "or",
    "nor",
    "but",
    "gnu",
}
_MARKUP_TO_REGEX = {
    "[": "(?:",
    "]": ")?",
    "{": "(?:",
    "}": ")",
    "|": "|",
    "<": rf"(?:(?!{RESTRICTION_REGEX} )\S+ ){{1,{NAME_WORDS}}}",
}
_N_WORDINGS = 4
# Padding so that even a two-word block is worth compressing and is searched to its end.
_FILLER = bytes(64)
# Templates with more words than this are only tried when a bigram containing the keyword occurs in the template.
_MANY_WORDS = 500


def plain_words(text: str) -> list[str]:
    return [_SPELLINGS.get(word, word) for word in map(str.lower, _WORD.findall(text))]


def as_block(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _FILLER


def compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    # Small hash tables keep each call down to microseconds. With a target length, this strategy leaves literals
    # uncompressed, so savings reflect matched text rather than incidental gains from Huffman coding.
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=13,
        min_match=4,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class TokenisedText:
    """A text with its normalised words and their character spans."""

    def __init__(self, text: str):
        self.text = text
        self.words = plain_words(text)
        self.spans = [word.span() for word in _WORD.finditer(text)]

    def sentence_bounds(self, window: range) -> list[int]:
        """Return the positions in `window` (stop included) that start a sentence or standalone line, or end the text."""
        return [
            pos
            for pos in range(window.start, window.stop + 1)
            if pos in (0, len(self.words)) or self._is_new(pos)
        ]

    def sentences_around(self, begin: int, end: int) -> range:
        """Expand the word range from `begin` to `end` to sentence boundaries, by at most LEAD_WORDS on each side."""
        window = range(
            max(begin - LEAD_WORDS, 0), min(end + LEAD_WORDS, len(self.words))
        )
        bounds = [window.start, *self.sentence_bounds(window), window.stop]
        return range(
            bounds[bisect_right(bounds, begin) - 1], bounds[bisect_left(bounds, end)]
        )

    def _is_new(self, pos: int) -> bool:
        gap = self.text[self.spans[pos - 1][1] : self.spans[pos][0]]
        first_char = self.text[self.spans[pos][0]]
        is_standalone_line = (
            "\n" in gap
            and not first_char.islower()
            and self.words[pos - 1] not in _CONTINUATION_WORDS
        )
        return is_standalone_line or bool(_SENTENCE_END.search(gap))


class CompiledTemplate:
    """A template compiled into a compression dictionary and a pattern of allowed words."""

    def __init__(self, template: Template):
        self.template = template
        variants = list(
            map(plain_words, dict.fromkeys(map(template.wording, range(_N_WORDINGS))))
        )
        self.words = variants[0]
        self._pairs = set(pairwise(variants[0]))
        self._longest = max(variants, key=len)
        self._allowed = set(
            plain_words(" ".join([template.before, template.text, template.after]))
        )
        self.compressor = compressor(
            b"".join(
                map(
                    as_block,
                    variants[:1] if len(self.words) > _MANY_WORDS else variants,
                )
            )
        )
        block = as_block(self.words)
        self.full_saving = max(
            1, len(compressor().compress(block)) - len(self.compressor.compress(block))
        )
        # Words of lookahead after a keyword. A power of two lets templates of similar length share blocks.
        self.reach = 1 << (len(self._longest) * 5 // 4 + 8).bit_length()

    def is_worth_trying(self, words: list[str], pos: int) -> bool:
        return len(self.words) <= _MANY_WORDS or not self._pairs.isdisjoint(
            pairwise(words[max(pos - 1, 0) : pos + 2])
        )

    def resembles(self, words: list[str]) -> bool:
        """Return whether `words` contains more than a third of the template's bigrams."""
        return 3 * len(self._pairs.intersection(pairwise(words))) > len(self._pairs)

    def exact_match(self, doc: TokenisedText, window: range, pos: int) -> range | None:
        """Return the range of whole sentences around `pos` that match the template, allowing only marked variations."""
        if len(self.words) > _MANY_WORDS and not self.resembles(
            doc.words[window.start : window.stop]
        ):
            return None
        bounds = doc.sentence_bounds(window)
        for start in reversed(bounds[: bisect_right(bounds, pos)]):
            candidate_text = " ".join(doc.words[start : window.stop]) + " "
            match = self._pattern.match(candidate_text)
            if match and match[1] and start + match[1].count(" ") in bounds:
                continue
            # Backtrack, since an optional part may have consumed the first words of the next sentence.
            while match and (end := start + match[0].count(" ")) > pos:
                if end in bounds:
                    return range(start, end)
                match = self._pattern.match(candidate_text, 0, match.end() - 1)
        return None

    def differences(
        self, doc: TokenisedText, window: range, pos: int
    ) -> tuple[range, list[str], list[str]] | None:
        """Return the range of sentences matching over half of the template, with the missing and added words."""
        if not self.resembles(doc.words[window.start : window.stop]):
            return None
        alignment = _align_to_template(
            self.words, doc.words, window, doc.sentences_around(pos, pos + 1)
        )
        if 2 * len(alignment) <= len(self.words):
            return None
        span, matched = doc.sentences_around(
            min(pos, *alignment), max(pos, *alignment) + 1
        ), set(alignment.values())
        span = range(max(span.start, window.start), span.stop)
        unmatched = [doc.words[i] for i in span if i not in alignment]
        out_of_vocab = [word for word in unmatched if word not in self._allowed]
        return (
            span,
            [word for i, word in enumerate(self.words) if i not in matched],
            out_of_vocab or unmatched,
        )

    @cached_property
    def _pattern(self) -> re.Pattern:
        """The template regex. Group 1 captures the prefix, which must not be a separate sentence."""
        before, text, after = map(
            _markup_to_regex,
            (self.template.before, self.template.text, self.template.after),
        )
        return re.compile(f"({before}){text}{after}")


def _markup_to_regex(marked: str) -> str:
    def escape_words(part: str) -> str:
        return "".join(f"{re.escape(word)} " for word in plain_words(part))

    return "".join(
        _MARKUP_TO_REGEX.get(part[:1]) or escape_words(part)
        for part in re.split(r"(<[^>]*>|[\[\]{}|])", marked)
    )


def _align_to_template(
    template: list[str], words: list[str], window: range, sentence: range
) -> dict[int, int]:
    """Map matched word positions to template positions, in the span around `sentence` maximising matches minus gaps."""
    matcher = SequenceMatcher(
        None,
        template,
        words[window.start : window.stop],
        autojunk=len(template) > _MANY_WORDS,
    )
    alignment = {
        window.start + b + i: a + i
        for a, b, size in matcher.get_matching_blocks()
        for i in range(size)
    }
    if not (anchors := [pos for pos in sentence if pos in alignment]):
        return {}

    def extend_match(positions: range) -> int:
        score, best = 0, (0, positions.start)
        for pos in positions:
            score += 1 if pos in alignment else -1
            best = (score, pos) if score >= best[0] else best
        return best[1]

    first = extend_match(range(anchors[0], window.start - 1, -1))
    last = extend_match(range(anchors[-1], window.stop))
    return {pos: i for pos, i in alignment.items() if first <= pos <= last}
