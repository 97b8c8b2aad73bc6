"""The state a Python worker holds in memory at one time must not grow with the size of the master table."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from cohortmill.sources.workspace import Workspace
from cohortmill.streaming import records
from cohortmill.streaming.running import finish, start_query


def test_bucket_without_updates_emits_placeholder_row_to_flush_state():
    master = np.zeros(3, records._RECORD)
    state_updates = []
    master["donor_id"], master["time"] = [1, 2, 3], records.MASTER_TIME
    state = SimpleNamespace(exists=False, update=state_updates.append)
    [changes_pdf] = records._update_bucket_state(
        (0,), iter([pd.DataFrame({"records": [master.tobytes()]})]), state
    )
    assert (changes_pdf.values.tolist(), state_updates) == (
        [[b"", b""]],
        [(master.tobytes(),)],
    )


def test_query_uses_small_arrow_batches_without_changing_session_conf(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pd.DataFrame({"size": [len(pdf)]}) for pdf in batches)

    spark.range(1200, numPartitions=1).write.parquet(str(tmp_path / "landing"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "landing"))
    sizes = []
    writer = stream_df.mapInPandas(get_batch_sizes, "size bigint").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: sizes.extend(row.size for row in batch_df.collect())
    )
    conf_before = [spark.conf.get(key, None) for key in records.STATE_SETTINGS]
    query = start_query(
        writer,
        Workspace(spark, tmp_path / "out"),
        "sizes",
        None,
        records.STATE_SETTINGS,
    )
    conf_after = [spark.conf.get(key, None) for key in records.STATE_SETTINGS]
    finish(query)
    assert (sizes, conf_after) == ([500, 500, 200], conf_before)
