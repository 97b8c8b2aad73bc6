from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmill.sources.feed import stream_updates
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import (
    finish,
    deduplicate_updates,
    read_appended,
    start_appending,
)
from cohortmill.streaming.tables import UpsertTable
from tests import made_up
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("horizon, n_remembered", [(None, 3), ("2 days", 1)])
def test_late_duplicate_is_dropped_with_or_without_state_eviction(
    spark, tmp_path, horizon, n_remembered
):
    landing_dir = tmp_path / "landing"
    workspace = Workspace(spark, tmp_path / "out")
    landing_dir.mkdir()
    for i, days in enumerate([[1, 1, 10], [1, 20, 20]]):
        rows = [
            {"update_id": day, "received_at": datetime(2020, 1, day)} for day in days
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(made_up.SCHEMAS["donor_updates"])),
            landing_dir / str(i),
        )
        updates_df = stream_updates(spark, landing_dir).select(
            "update_id", "received_at"
        )
        finish(
            query := start_appending(
                deduplicate_updates(updates_df, horizon),
                workspace,
                "distinct",
                every=None,
            )
        )
    assert collect_sorted_rows(
        read_appended(workspace, "distinct").select("update_id")
    ) == [(1,), (10,), (20,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == n_remembered


def test_compaction_shrinks_history_without_changing_results(spark, table, tmp_path):
    upsert_table = UpsertTable(
        Workspace(spark, tmp_path), "segments", "id", ["time"], compact_every=2
    )
    assert upsert_table.read() is None
    batches = [
        [(1, 5, "a"), (2, 5, "b")],
        [(1, 6, "c")],
        [(1, 4, "late"), (3, 1, "d")],
        [(2, 7, "e")],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        upsert_table.upsert(
            table(batches[batch_id], "id int, time int, segment string"), batch_id
        )
    assert collect_sorted_rows(upsert_table.read()) == [
        (1, 6, "c"),
        (2, 7, "e"),
        (3, 1, "d"),
    ]
    assert collect_sorted_rows(upsert_table.read(before=2)) == [
        (1, 6, "c"),
        (2, 5, "b"),
    ]
    assert upsert_table.history().count() == 4
