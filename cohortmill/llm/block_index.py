"""Index that maps each passage to the candidate reference blocks it should be parsed against.

Every document is split into reference blocks. Parsing against all of them would take quadratic
time and rarely find a match. A block can only contain a long factor if it shares a full
window with the passage, and one earlier occurrence of each window is sufficient.

An index of every window would be larger than the text, so windows are indexed in runs. A window's
anchor is its minimizer, the minimum hash of its shorter n-grams, so equal windows have equal anchors.
A run (or stretch) is a sequence of consecutive windows with the same anchor. Individual windows are
indexed only where an anchor occurs in runs with different content, i.e. at the edges of copied passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import row_indices, concat_ranges, iter_bounded_batches
from cohortmill.llm.frames import stored, with_group_aggregates
from cohortmill.llm.words import (
    hash_ngrams,
    hash_strings,
    sliding_minimum,
    split_words,
    sliding_windows,
)

KEY_COLUMNS = ["id", "version"]
_ENTRY_SCHEMA = "id bigint, version int, start int, size int, wording bigint"


@dataclass(frozen=True)
class BlockIndex:
    """Window index in which a document's block `b` covers `block_words` window starts from word `b * block_words`."""

    window: int
    block_words: int

    def routes(self, texts_df: DataFrame) -> DataFrame:
        """Return `(id, version, start, stop, source)`, pairing passages with a block of an earlier document.

        Every window that occurs in an earlier document is covered by a passage whose source block contains it.
        """
        runs_df = stored(
            texts_df.select(*KEY_COLUMNS, "text").mapInArrow(
                self._stretches, f"{_ENTRY_SCHEMA}, anchor bigint"
            )
        )
        in_multiple_docs = F.min("id") < F.max("id")
        content_differs = F.min("wording") < F.max("wording")
        shared_df = with_group_aggregates(
            runs_df, ["anchor"], "id", having=in_multiple_docs, varied=content_differs
        )
        sourced_df = stored(self._with_source(stored(shared_df), ["anchor", "wording"]))

        boundary_runs_df = sourced_df.filter("varied AND source.id = id")
        ranges_df = boundary_runs_df.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "size")).alias("wanted")
        )
        windows_df = texts_df.join(
            ranges_df.hint("shuffle_hash"), KEY_COLUMNS
        ).mapInArrow(self._single_windows, _ENTRY_SCHEMA)
        entries_df = self._with_source(
            windows_df, ["wording"], in_multiple_docs
        ).unionByName(sourced_df.drop("anchor", "varied"))
        by_passage = entries_df.filter("source.id < id").groupBy(
            *KEY_COLUMNS, self._block(), "source"
        )
        return by_passage.agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("size") + (self.window - 1)).alias("stop"),
        ).drop("block")

    def _block(self) -> Column:
        return F.expr(f"int(start div {self.block_words}) AS block")

    def _with_source(
        self, entries_df: DataFrame, keys: list[str], having: Column | None = None
    ) -> DataFrame:
        earliest_block = F.min(F.struct(*KEY_COLUMNS, self._block()))
        return with_group_aggregates(
            entries_df, keys, "id", having, source=earliest_block
        )

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shorter anchors give longer runs, but match by chance more often.
        anchor_words = max(1, self.window // 4)
        for batch in iter_bounded_batches(batches):
            words = split_words(batch["text"])
            word_hashes = hash_strings(words.values)
            rows, starts = sliding_windows(words.bounds, self.window)
            anchors = sliding_minimum(
                hash_ngrams(word_hashes, anchor_words), self.window - anchor_words + 1
            )[starts]
            positions = starts - words.bounds[rows]
            run_starts = np.flatnonzero(
                (positions % self.block_words == 0) | (anchors != np.roll(anchors, 1))
            )
            run_hashes = np.add.reduceat(
                hash_ngrams(word_hashes, self.window)[starts], run_starts
            )
            entries = _build_entry_batch(
                batch,
                rows[run_starts],
                positions[run_starts],
                np.diff(run_starts, append=len(starts)),
                run_hashes,
            )
            yield entries.append_column(
                "anchor", pa.array(anchors[run_starts].view(np.int64))
            )

    def _single_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = split_words(batch["text"])
            starts, sizes = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()
            )
            rows = np.repeat(
                row_indices(batch["wanted"].value_lengths().to_numpy()), sizes
            )
            positions = concat_ranges(starts, sizes)
            window_hashes = hash_ngrams(hash_strings(words.values), self.window)[
                words.bounds[rows] + positions
            ]
            yield _build_entry_batch(
                batch, rows, positions, np.ones_like(positions), window_hashes
            )


def _build_entry_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    content_hashes: np.ndarray,
) -> pa.RecordBatch:
    arrays = [
        starts.astype(np.int32),
        sizes.astype(np.int32),
        content_hashes.view(np.int64),
    ]
    return pa.record_batch(
        [*batch.select(KEY_COLUMNS).take(rows).columns, *arrays],
        [*KEY_COLUMNS, "start", "size", "wording"],
    )
