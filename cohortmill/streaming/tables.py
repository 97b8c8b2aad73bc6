"""Streaming output tables with idempotent micro-batch writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortmill.operators.latest import latest_per_key
from cohortmill.sources.workspace import ALL_BATCHES, NO_BATCH, Workspace

END_BATCH_ID = ALL_BATCHES.stop


def read_state_before(
    workspace: Workspace, name: str, batch_id: int = END_BATCH_ID
) -> DataFrame | None:
    """Read the last batch written before `batch_id`, so a replayed batch never reads its own earlier output."""
    last_batch_id = workspace.last_batch(name, range(batch_id))
    return (
        None
        if last_batch_id == NO_BATCH
        else workspace.read_batches(name, [last_batch_id])
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the greatest `order_by` for each key.

    Each batch writes only its own rows, and reads select the latest row per
    key. Every `compact_every` batches the table is compacted into a snapshot,
    so reads do not slow down as batches accumulate.
    """

    workspace: Workspace
    name: str
    key: str
    order_by: Sequence[str]
    compact_every: int = 20

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's rows and return them as written."""
        written_df = self.workspace.append(f"{self.name}/changes", changes_df, batch_id)
        if len(self._folders(batch_id + 1)) > self.compact_every:
            self.workspace.append(
                f"{self.name}/snapshots", self.read(batch_id + 1), batch_id
            )
        return written_df

    def read(self, before: int = END_BATCH_ID) -> DataFrame | None:
        """Read the current table, or its version before a given batch. Return None if nothing had been written."""
        history_df = self.history(before)
        return (
            None
            if history_df is None
            else latest_per_key(history_df, self.key, self.order_by)
        )

    def history(self, before: int = END_BATCH_ID) -> DataFrame | None:
        """Like `read`, but include superseded rows so that callers can filter before deduplicating."""
        folders = self._folders(before)
        return self.workspace.spark.read.parquet(*folders) if folders else None

    def last_batch(self) -> int:
        return self.workspace.last_batch(f"{self.name}/changes")

    def _folders(self, before: int) -> list[str]:
        """Return the paths of the last snapshot before a batch and of the changes since that snapshot."""
        snapshot_batch_id = self.workspace.last_batch(
            f"{self.name}/snapshots", range(before)
        )
        snapshot_paths = self.workspace.batches(
            f"{self.name}/snapshots", [snapshot_batch_id]
        )
        change_paths = self.workspace.batches(
            f"{self.name}/changes", range(snapshot_batch_id + 1, before)
        )
        return [*snapshot_paths.values(), *change_paths.values()]
