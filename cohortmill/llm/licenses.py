"""Licence detection by conditional compression.

A block containing a licence statement compresses better with that licence's text as the compression
dictionary, even if it is rewrapped or lightly edited. Compression cannot distinguish version 2 from
version 3, or a grant from a denial, so the top-scoring templates are then compared word by word.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortmill.llm.frames import map_text_batches
from cohortmill.llm.license_templates import (
    RIGHTS_RESERVED,
    SPDX_TAG,
    TEMPLATES,
    Template,
)
from cohortmill.llm.license_wording import (
    LEAD_WORDS,
    RESTRICTION_REGEX,
    TokenisedText,
    CompiledTemplate,
    as_block,
    compressor,
)

# The window around any word containing one of these keywords is a candidate block.
LICENSE_KEYWORDS = (
    "license",
    "licence",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "commons",
    "domain",
    "gpl",
)
EXACT, UNCONFIRMED = "exact", "unconfirmed"
# A restriction within this many words of a statement may apply to it.
RESTRICTION_WINDOW_WORDS = 50

_FINDINGS_SCHEMA = (
    "array<struct<license: string, status: string, begin: int, end: int, saving: double,"
    " missing: array<string>, added: array<string>>>"
)
_RESTRICTION_PATTERN = re.compile(rf"(?<!\S){RESTRICTION_REGEX}(?!\S)")
# Matches the rest of an SPDX line or sentence, excluding any closing comment delimiter.
_SPDX_EXPRESSION = re.compile(r"[:\s]*+((?:(?![.!?]\s)[^\n\r])*[\w)+])?")
_VERSION_RANGE = re.compile(r"(?<=GPL-\d\.\d)(-ONLY|-OR-LATER|\+)\Z")


class Finding(NamedTuple):
    license: str
    status: str
    begin: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    n_winners: int | None = 12,
    min_saving: float | None = 0.15,
    text_col: str = "text",
) -> DataFrame:
    """Add `findings` (each text's licence statements, in order) and `licenses` (the confirmed licence names, sorted).

    A finding holds its character range, its compression `saving` relative to the template's saving on itself, and
    the words `missing` from or `added` to the template. It is `exact` only if its whole sentences differ from the
    template solely in case, punctuation, layout and marked variations, and there is no restriction nearby.
    Otherwise it is `unconfirmed`: it needs manual review, and no other statement in the text can confirm its
    licence. An SPDX line is reported under its full expression, and is exact if all its identifiers are known.

    For each block, only the top `n_winners` templates saving at least `min_saving` are compared; None disables a limit.

    Null and empty texts have no findings, and empty input produces empty output. Rows are processed independently,
    with no shuffle. Very long texts are not truncated and, if they contain a keyword from `cues`, need about
    thirty bytes of memory per input byte.
    """
    keyword_regex = "|".join(re.escape(word.lower()) for word in cues)
    for template in templates:
        if not re.search(
            keyword_regex, f"{template.before} {template.text} {template.after}".lower()
        ):
            raise ValueError(
                f"A template of {template.license} holds no cue, so it could never be found."
            )
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def make_scan_fn():
        scanner = LicenseScanner(
            list(map(CompiledTemplate, templates)),
            re.compile(keyword_regex),
            n_winners,
            min_saving,
        )

        def scan_batch(texts: pa.Array) -> pa.Array:
            has_keyword = pc.match_substring_regex(
                texts, keyword_regex, ignore_case=True
            ).to_pylist()
            return pa.array(
                [
                    scanner.scan(t.as_py()) if hit else []
                    for t, hit in zip(texts, has_keyword)
                ],
                result_type,
            )

        return scan_batch

    def licenses_sql(status: str) -> str:
        return f"filter(findings, finding -> finding.status = '{status}').license"

    scanned = docs.withColumn(
        "findings", map_text_batches(make_scan_fn, _FINDINGS_SCHEMA, text_col)
    )
    return scanned.withColumn(
        "licenses",
        F.expr(
            f"array_sort(array_except({licenses_sql(EXACT)}, {licenses_sql(UNCONFIRMED)}))"
        ),
    )


class LicenseScanner(NamedTuple):
    """Finds licence statements in a text. Findings use word offsets until `scan` converts them to character offsets."""

    wordings: list[CompiledTemplate]
    cue: re.Pattern
    n_winners: int | None
    min_saving: float | None

    def scan(self, text: str) -> list[Finding]:
        doc = TokenisedText(text)
        findings = []
        prev_end = 0
        for pos, word in enumerate(doc.words):
            if (
                pos >= prev_end
                and self.cue.search(word)
                and (best := self._best(doc, pos, prev_end))
            ):
                findings.append(best)
                prev_end = best.end
        ends = [0, *(f.end for f in findings)]
        begins = [*(f.begin for f in findings[1:]), len(doc.words)]
        checked = (
            _apply_nearby_restrictions(doc, f, range(start, stop))
            for f, start, stop in zip(findings, ends, begins)
        )
        return [
            f._replace(begin=doc.spans[f.begin][0], end=doc.spans[f.end - 1][1])
            for f in checked
        ]

    def _best(self, doc: TokenisedText, pos: int, prev_end: int) -> Finding | None:
        """Return the longest exact match at a keyword, or the best fuzzy match if it is much longer or none is exact."""
        candidates = self._winners(doc, pos, prev_end)
        exact_matches = []
        fuzzy_matches = []
        for compiled, window, saving in candidates:
            if compiled.template == SPDX_TAG:
                if doc.words[max(pos - 1, 0) : pos + 2] == compiled.words:
                    return self._expression(doc, pos - 1, pos + 2, saving)
            elif exact_span := compiled.exact_match(doc, window, pos):
                finding = Finding(
                    compiled.template.license,
                    EXACT,
                    exact_span.start,
                    exact_span.stop,
                    saving,
                    [],
                    [],
                )
                exact_matches.append((len(exact_span), finding))
        exact_length, best = max(exact_matches, default=(0, None))
        for compiled, window, saving in candidates:
            should_diff = (
                len(compiled.words) > 2 * exact_length + LEAD_WORDS * bool(best)
                and compiled.template != SPDX_TAG
            )
            if should_diff and (diff := compiled.differences(doc, window, pos)):
                span, missing, added = diff
                finding = Finding(
                    compiled.template.license,
                    UNCONFIRMED,
                    span[0],
                    span.stop,
                    saving,
                    missing,
                    added,
                )
                fuzzy_matches.append(
                    (len(compiled.words) - 2 * len(missing), -len(added), finding)
                )
        return max(fuzzy_matches)[-1] if fuzzy_matches else best

    def _winners(
        self, doc: TokenisedText, pos: int, prev_end: int
    ) -> list[tuple[CompiledTemplate, range, float]]:
        """Return the templates that best compress the words around a keyword, each with its window and saving."""

        @cache
        def get_block(lookahead: int) -> tuple[range, bytes, int]:
            window = range(
                max(pos - LEAD_WORDS, prev_end),
                min(pos + lookahead + 1, len(doc.words)),
            )
            block = as_block(doc.words[window.start : window.stop])
            return window, block, len(baseline_compressor.compress(block))

        def score_template(
            compiled: CompiledTemplate,
        ) -> tuple[CompiledTemplate, range, float]:
            window, block, baseline_size = get_block(compiled.reach)
            return (
                compiled,
                window,
                (baseline_size - len(compiled.compressor.compress(block)))
                / compiled.full_saving,
            )

        baseline_compressor = compressor()
        scored = [
            score_template(compiled)
            for compiled in self.wordings
            if compiled.is_worth_trying(doc.words, pos)
        ]
        candidates = [
            entry
            for entry in scored
            if self.min_saving is None or entry[-1] >= self.min_saving
        ]
        return sorted(candidates, key=lambda entry: -entry[-1])[: self.n_winners]

    def _expression(
        self, doc: TokenisedText, begin: int, end: int, saving: float
    ) -> Finding:
        """Build the finding for an SPDX tag and the expression that follows it."""
        match = _SPDX_EXPRESSION.match(doc.text, doc.spans[end - 1][1])
        while end < len(doc.words) and doc.spans[end][1] <= match.end():
            end += 1
        expression = " ".join((match[1] or "").split())
        known_ids = {
            compiled.template.license.upper()
            for compiled in self.wordings
            if compiled.template != SPDX_TAG
        }
        license_ids = [name.strip("() ") for name in re.split(" AND | OR ", expression)]
        unknown_ids = [
            name
            for name in license_ids
            if _VERSION_RANGE.sub("", name.upper()) not in known_ids
        ]
        return Finding(
            expression,
            UNCONFIRMED if unknown_ids else EXACT,
            begin,
            end,
            saving,
            [],
            unknown_ids,
        )


def _apply_nearby_restrictions(
    doc: TokenisedText, finding: Finding, bounds: range
) -> Finding:
    """Downgrade an exact licence grant to unconfirmed if a restriction appears nearby, outside other statements."""
    if finding.status != EXACT or finding.license == RIGHTS_RESERVED.license:
        return finding
    after = range(finding.end, min(finding.end + RESTRICTION_WINDOW_WORDS, bounds.stop))
    for window in (
        after,
        range(
            max(finding.begin - RESTRICTION_WINDOW_WORDS, bounds.start), finding.begin
        ),
    ):
        if restriction := _RESTRICTION_PATTERN.search(
            window_text := " ".join(doc.words[window.start : window.stop])
        ):
            pos = window.start + window_text.count(" ", 0, restriction.start())
            sentence = doc.sentences_around(pos, pos + 1)
            return finding._replace(
                status=UNCONFIRMED, added=doc.words[sentence.start : sentence.stop]
            )
    return finding
