"""SentencePiece normalisation that tracks the source offset of each output byte."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortmill.llm.arrays import sizes_to_offsets, concat_ranges, to_utf8_buffers
from cohortmill.llm.piece_model import SPACE_MARK, PieceModel

SPACE = ord(" ")


class NormalisedTexts(NamedTuple):
    """Normalised texts. `source` and `ends` are byte offsets into the concatenated original texts."""

    data: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    ends: np.ndarray


def is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Normaliser:
    """Applies the model's precompiled character map using greedy longest-prefix matching.

    The map is a double-array trie over UTF-8, followed by the replacement strings. Traversal
    is vectorised over every character of every text and advances one byte per step.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_bytes], "<u4"
        ).astype(np.int64)
        self._replacements = np.frombuffer(
            model.character_map[4 + trie_bytes :], np.uint8
        )
        self._terminators = np.flatnonzero(self._replacements == 0)

    def __call__(self, texts: pa.Array) -> NormalisedTexts:
        data, offsets = to_utf8_buffers(texts)
        text = NormalisedTexts(
            data, offsets, np.arange(len(data), dtype=np.int32), offsets[1:]
        )
        if len(self._units):
            text = self._rewritten(text)
        if self._model.squeeze_spaces:
            text = _collapse_spaces(text)
            non_empty = np.diff(text.bounds) > 0
            source_starts = text.source[text.bounds[:-1][non_empty]]
        else:
            non_empty = np.diff(offsets) > 0
            source_starts = offsets[:-1][non_empty]
        if not self._model.dummy_prefix:
            return text
        insert_at = text.bounds[:-1][non_empty]
        data = np.insert(text.data, insert_at, SPACE)
        source = np.insert(text.source, insert_at, source_starts)
        return NormalisedTexts(
            data, text.bounds + sizes_to_offsets(non_empty), source, text.ends
        )

    def _rewritten(self, text: NormalisedTexts) -> NormalisedTexts:
        data = text.data
        text_ends = np.repeat(text.ends, np.diff(text.bounds))
        match_lengths, replacement_offsets = self._longest_prefixes(data, text_ends)
        # User-defined symbols take precedence over the character map and are left unchanged.
        for symbol in sorted(self._model.protected, key=len):
            for match in re.finditer(b"(?=" + re.escape(symbol) + b")", data):
                if match.start() + len(symbol) <= text_ends[match.start()]:
                    match_lengths[match.start()], replacement_offsets[match.start()] = (
                        len(symbol),
                        -1,
                    )

        match_starts, prev_end = [], 0
        for start, size in zip(
            np.flatnonzero(match_lengths).tolist(),
            match_lengths[match_lengths > 0].tolist(),
        ):
            if start >= prev_end:
                match_starts.append(start)
                prev_end = start + size
        starts = np.array(match_starts, np.int64)
        starts = starts[replacement_offsets[starts] >= 0]

        copy_from = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        new_offsets = replacement_offsets[starts]
        sizes[concat_ranges(starts, match_lengths[starts])] = 0
        sizes[starts] = (
            self._terminators[np.searchsorted(self._terminators, new_offsets)]
            - new_offsets
        )
        copy_from[starts] = len(data) + new_offsets
        output = np.concatenate([data, self._replacements])[
            concat_ranges(copy_from, sizes)
        ]
        return NormalisedTexts(
            output,
            sizes_to_offsets(sizes)[text.bounds],
            np.repeat(text.source, sizes),
            text.ends,
        )

    def _longest_prefixes(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest key starting at each byte (0 if none) and its replacement's offset."""
        match_lengths = np.zeros(len(data), np.int64)
        replacement_offsets = np.zeros(len(data), np.int64)
        starts = np.flatnonzero(is_character_start(data))
        nodes = np.full(len(starts), _child_offset(self._units[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            units = self._units.take(nodes ^ labels, mode="clip")
            is_match = units & 0x800000FF == labels
            starts = starts[is_match]
            nodes = (nodes ^ labels)[is_match]
            units = units[is_match]
            nodes = nodes ^ _child_offset(units)
            depth = depth + 1
            is_key = units & 0x100 != 0
            match_lengths[starts[is_key]] = depth
            replacement_offsets[starts[is_key]] = (
                self._units[nodes[is_key]] & 0x7FFFFFFF
            )
            has_more = starts + depth < text_ends[starts]
            starts, nodes = starts[has_more], nodes[has_more]
        return match_lengths, replacement_offsets


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _collapse_spaces(text: NormalisedTexts) -> NormalisedTexts:
    """Trim each text and collapse repeated spaces. Trailing `SPACE_MARK` characters are also removed."""
    is_space = text.data == SPACE
    after_space = np.append(True, is_space)
    after_space[text.bounds] = True
    keep_mask = ~(is_space & after_space[:-1])
    ends = text.ends.copy()
    raw = text.data.tobytes()
    suffixes = (b" ", SPACE_MARK.encode())
    for row, (start, stop) in enumerate(
        zip(text.bounds[:-1].tolist(), text.bounds[1:].tolist())
    ):
        end = stop
        while suffix := next(
            (suffix for suffix in suffixes if raw.endswith(suffix, start, end)), None
        ):
            end -= len(suffix)
        if end < stop:
            keep_mask[end:stop], ends[row] = False, text.source[end]
    return NormalisedTexts(
        text.data[keep_mask],
        sizes_to_offsets(keep_mask)[text.bounds],
        text.source[keep_mask],
        ends,
    )
