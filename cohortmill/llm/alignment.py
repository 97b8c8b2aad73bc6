"""Token alignment between two tokenizers on the same text, for cross-tokenizer distillation.

Each token is a byte interval of the text. Merging the overlapping intervals of both tokenizers gives
the smallest token groups that cover the same bytes. Links pair individual tokens within a group.
"""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    from_utf8_buffers,
    to_struct_array,
    to_utf8_buffers,
)
from cohortmill.llm.frames import map_text_batches, stored, with_struct_fields
from cohortmill.llm.vocabularies import PairEncoder, Tokens, Vocabulary
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise

LinkRule = Literal["overlap", "same_start", "same_end", "same_span"]

OUTPUTS = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "group_sizes_a": "array<int>",
    "group_sizes_b": "array<int>",
    "group_ends": "array<int>",
    "notation": "string",
    "links_a": "array<int>",
    "links_b": "array<int>",
    "linked_ids": "array<bigint>",
}
SUPPORT_COLUMNS = ("n_links", "n_best", "count_sum")

# Boundaries that two overlapping tokens must share under each link rule.
_SHARED_BOUNDARIES = {
    "overlap": (),
    "same_start": ("starts",),
    "same_end": ("ends",),
    "same_span": ("starts", "ends"),
}
# Separators in `notation`: within a side, between sides A and B, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs_df: DataFrame,
    path_a: str,
    path_b: str,
    links: LinkRule = "overlap",
    outputs: Sequence[str] = tuple(OUTPUTS),
    text_col: str = "text",
) -> DataFrame:
    """Encode each text, prefixed with a space, with tokenizers A and B, and add the requested `outputs` columns.

        ids_a, ids_b                    token ids, without special tokens
        group_sizes_a, group_sizes_b    number of tokens in each group
        group_ends                      end byte offset of each group in the text
        notation                        grouped token ids as a string: `a1,a2|b1;a3|b2,b3`
        links_a, links_b                positions of the two tokens in each link
        linked_ids                      token ids of each link, packed as `id_a << 32 | id_b`

    Each path is a byte-level `tokenizers` file or a SentencePiece model. Two tokens are linked
    if they overlap; the stricter `links` rules also require the same start, end or both.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip its exact bytes.
    Rows, including duplicates, are processed independently and without a shuffle. Very long texts are not
    split, and need about 100 bytes of memory per input byte. Empty input returns an empty DataFrame.
    """
    if (
        links not in _SHARED_BOUNDARIES
        or not outputs
        or not OUTPUTS.keys() >= set(outputs)
    ):
        raise ValueError(
            f"Choose links from {', '.join(_SHARED_BOUNDARIES)}, and outputs from {', '.join(OUTPUTS)}."
        )
    tokenizer_bytes = [Path(path).read_bytes() for path in (path_a, path_b)]
    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_struct_fields(
        docs_df,
        map_text_batches(
            lambda: _Aligner(tokenizer_bytes, links, outputs), schema, text_col
        ),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count each token id pair in `linked_ids`, returning a vocabulary mapping `(id_a, id_b, count, is_best)`.

    `is_best` marks the most frequent pairs for each B id, including ties. Counts are partially
    aggregated within each task, and the number of pairs per id is bounded by the other vocabulary's size.
    """
    counts_df = (
        aligned_df.select(F.explode("linked_ids").alias("pair")).groupBy("pair").count()
    )
    pairs_df = counts_df.selectExpr(
        "int(shiftright(pair, 32)) AS id_a", "int(pair & 4294967295) AS id_b", "count"
    )
    return pairs_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def with_link_support(
    aligned_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Add frequency statistics for each row's `linked_ids`.

    `n_links` is the number of links, `n_best` the number marked `is_best`, and `count_sum` the sum of their pair counts.

    `counts_df` defaults to `count_links` of the input, but may come from another corpus; missing pairs count as 0.
    The input is stored once to avoid tokenising twice. Duplicate rows each count, and rows without links get zeros.
    """
    packed_df = aligned_df.drop(*SUPPORT_COLUMNS).select(F.struct("*").alias("row"))
    rows_df = stored(packed_df.withColumn("row_no", F.monotonically_increasing_id()))
    links_df = rows_df.select("row_no", "row.linked_ids")
    counts_df = count_links(links_df) if counts_df is None else counts_df
    lookup_df = materialise(
        counts_df.selectExpr(
            "shiftleft(bigint(id_a), 32) | id_b AS pair", "count", "is_best"
        )
    )
    joined_df = lookup(
        links_df.select("row_no", F.explode("linked_ids").alias("pair")),
        lookup_df,
        ["pair"],
    )
    support_df = (
        joined_df.groupBy("row_no")
        .agg(F.count("*"), F.count_if("is_best"), F.sum("count"))
        .toDF("row_no", *SUPPORT_COLUMNS)
    )
    return (
        rows_df.join(support_df, "row_no", "left")
        .fillna(0, SUPPORT_COLUMNS)
        .select("row.*", *SUPPORT_COLUMNS)
    )


class Intervals(NamedTuple):
    """Contiguous byte ranges."""

    starts: np.ndarray
    ends: np.ndarray


class CoalescedIntervals(NamedTuple):
    """For each of A and B: the group offsets into its intervals, and its interval index in each overlapping pair."""

    bounds: tuple[np.ndarray, np.ndarray]
    overlaps: tuple[np.ndarray, np.ndarray]


def coalesce_intervals(a: Intervals, b: Intervals) -> CoalescedIntervals:
    """Merge two segmentations of the same bytes into groups of overlapping intervals.

    A new group begins where an interval starts at or after the end of all earlier intervals.
    """
    starts = np.concatenate([a.starts, b.starts])
    ends = np.concatenate([a.ends, b.ends])
    is_b = np.repeat([False, True], [len(a.starts), len(b.starts)])
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])

    # Every interval except a group's first overlaps the other side's most recent one, which yields each pair once.
    cum_b = np.cumsum(order >= len(a.starts))
    start_idx = np.flatnonzero(is_group_start)
    overlap_idx = np.flatnonzero(~is_group_start)
    n_b_at_start = cum_b[start_idx]
    n_b_at_overlap = cum_b[overlap_idx]
    offsets = np.append(start_idx - n_b_at_start, len(a.starts)), np.append(
        n_b_at_start, len(b.starts)
    )
    return CoalescedIntervals(
        offsets, (overlap_idx - n_b_at_overlap, n_b_at_overlap - 1)
    )


class _Aligner:
    """Aligns a batch of texts in one pass by treating them as a single concatenated sequence."""

    def __init__(
        self, tokenizer_bytes: Sequence[bytes], links: LinkRule, outputs: Sequence[str]
    ):
        self._vocabularies = [Vocabulary.load(content) for content in tokenizer_bytes]
        self._encode = PairEncoder(*self._vocabularies)
        self._widths = [
            pc.binary_length(vocabulary.token_bytes).to_numpy()
            for vocabulary in self._vocabularies
        ]
        self._edges = _SHARED_BOUNDARIES[links]
        self._outputs = outputs

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        a, b = encodings = self._faithful_tokens(texts)
        byte_offsets = [
            sizes_to_offsets(widths[tokens.ids])
            for widths, tokens in zip(self._widths, encodings)
        ]
        spans = [Intervals(offsets[:-1], offsets[1:]) for offsets in byte_offsets]
        groups, (idx_a, idx_b) = coalesce_intervals(*spans)
        for boundary in self._edges:
            matches = np.flatnonzero(
                getattr(spans[0], boundary)[idx_a] == getattr(spans[1], boundary)[idx_b]
            )
            idx_a, idx_b = idx_a[matches], idx_b[matches]

        group_offsets = np.searchsorted(groups[0], a.bounds)
        link_offsets = np.searchsorted(idx_a, a.bounds)
        builders = {
            "ids_a": lambda: to_list_array(*a),
            "ids_b": lambda: to_list_array(*b),
            "group_sizes_a": lambda: _to_relative_lists(
                np.diff(groups[0]), group_offsets
            ),
            "group_sizes_b": lambda: _to_relative_lists(
                np.diff(groups[1]), group_offsets
            ),
            "group_ends": lambda: _to_relative_lists(
                byte_offsets[0][groups[0][1:]],
                group_offsets,
                byte_offsets[0][a.bounds[:-1]] + 1,
            ),
            "notation": lambda: self._notation(a, b, *groups),
            "links_a": lambda: _to_relative_lists(idx_a, link_offsets, a.bounds[:-1]),
            "links_b": lambda: _to_relative_lists(idx_b, link_offsets, b.bounds[:-1]),
            "linked_ids": lambda: to_list_array(
                a.ids[idx_a].astype(np.int64) << 32 | b.ids[idx_b], link_offsets
            ),
        }
        return to_struct_array(**{name: builders[name]() for name in self._outputs})

    def _faithful_tokens(self, texts: pa.Array) -> list[Tokens]:
        """Encode with both tokenizers, dropping the tokens of texts that are empty or fail to round-trip in either."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        encodings, is_valid = (
            self._encode(prefixed),
            pc.binary_length(texts).to_numpy() > 0,
        )
        for vocabulary, tokens in zip(self._vocabularies, encodings):
            data, offsets = to_utf8_buffers(vocabulary.token_bytes.take(tokens.ids))
            decoded = from_utf8_buffers(data, offsets[tokens.bounds], pa.binary())
            is_valid &= pc.equal(decoded, prefixed.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        if is_valid.all():
            return encodings
        sizes = [np.diff(tokens.bounds) for tokens in encodings]
        return [
            Tokens(tokens.ids[np.repeat(is_valid, n)], sizes_to_offsets(is_valid * n))
            for tokens, n in zip(encodings, sizes)
        ]

    def _notation(
        self, a: Tokens, b: Tokens, offsets_a: np.ndarray, offsets_b: np.ndarray
    ) -> pa.Array:
        entries = np.empty(len(a.ids) + len(b.ids), np.int32)
        entries[
            np.arange(len(a.ids)) + np.repeat(offsets_b[:-1], np.diff(offsets_a))
        ] = (len(_SEPARATORS) * a.ids)
        entries[
            np.arange(len(b.ids)) + np.repeat(offsets_a[1:], np.diff(offsets_b))
        ] = (len(_SEPARATORS) * b.ids)
        text_offsets = a.bounds + b.bounds
        entries[offsets_a[1:] + offsets_b[:-1] - 1] |= _SEPARATORS.index("|")
        entries[offsets_a[1:] + offsets_b[1:] - 1] |= _SEPARATORS.index(";")
        entries[text_offsets[text_offsets > 0] - 1] |= _SEPARATORS.index("")
        data, offsets = to_utf8_buffers(self._written_ids.take(entries))
        return from_utf8_buffers(data, offsets[text_offsets])

    @cached_property
    def _written_ids(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, once with each separator appended."""
        return pa.array(
            [
                f"{i}{separator}"
                for i in range(max(map(len, self._widths)))
                for separator in _SEPARATORS
            ]
        )


def _to_relative_lists(
    values: np.ndarray, offsets: np.ndarray, origins: np.ndarray | None = None
) -> pa.ListArray:
    """Split `values` into one list per row, subtracting each row's origin if `origins` is given."""
    shifted = (
        values if origins is None else values - np.repeat(origins, np.diff(offsets))
    )
    return to_list_array(shifted.astype(np.int32), offsets)
