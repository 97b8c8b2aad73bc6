"""Keep each donor's current measures in streaming state, so an update can look up the record it replaces by key."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortmill.runtime import coalesce_batches
from cohortmill.sources.tables import DONOR_ID, MEASURES, UPDATE_ID

# Each Python call handles a bucket of roughly this many donors, and an update only rewrites its own bucket.
DONORS_PER_BUCKET = 128
# Spark sizes a stateful function's input and output batches by row count, ignoring the attached state.
# Each row may carry a whole bucket, so this limits the state in a Python worker to a small multiple of 15 MB.
STATE_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
RECORDS_PER_PACK = 20_000
# Sentinel timestamps: master records sort first, then updates without a timestamp, then all other updates.
MASTER_TIME, UNKNOWN_TIME = -(2**62), -(2**61)
ORDER_COLUMNS = ("time", UPDATE_ID)

_RECORD = np.dtype(
    [
        *((name, "<i8") for name in (DONOR_ID, *ORDER_COLUMNS)),
        *((name, "<f8") for name in MEASURES),
    ]
)
_SCHEMA = ", ".join(
    f"{name} {'double' if name in MEASURES else 'bigint'}" for name in _RECORD.names
)


def with_order_columns(records_df: DataFrame) -> DataFrame:
    """Encode the recency of master records or updates as the two integer ORDER_COLUMNS."""
    micros_expr = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', changed_at)"
    time_expr = f"if(update_id IS NULL, {MASTER_TIME}, coalesce({micros_expr}, {UNKNOWN_TIME})) AS time"
    return records_df.selectExpr(
        DONOR_ID, time_expr, "coalesce(update_id, 0) AS update_id", *MEASURES
    )


def stream_replacements(records_df: DataFrame, n_buckets: int) -> DataFrame:
    """Emit each update that becomes a donor's latest record, plus the record it replaces, flagged with `is_old`.

    The input stream must come from `with_order_columns`.
    `n_buckets` must stay the same for the life of a checkpoint. Start the query with STATE_SETTINGS.
    """
    bucketed_df = records_df.withColumn(
        "bucket", F.pmod(F.xxhash64(DONOR_ID), F.lit(n_buckets))
    )
    bucket_groups = bucketed_df.mapInArrow(
        _deduplicate_and_pack, "bucket bigint, records binary"
    ).groupBy("bucket")
    replacements_df = bucket_groups.applyInPandasWithState(
        _update_bucket_state,
        "new binary, old binary",
        "records binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return replacements_df.where("length(new) > 0").mapInPandas(
        _unpack_replacements, f"{_SCHEMA}, is_old boolean"
    )


def _newest(records: np.ndarray) -> np.ndarray:
    """Return the index of each donor's latest record, breaking ties by first occurrence."""
    order = np.lexsort((~records[UPDATE_ID], ~records["time"], records[DONOR_ID]))
    return order[np.unique(records[DONOR_ID][order], return_index=True)[1]]


def _deduplicate_and_pack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest record per donor in each batch and serialise the records by bucket.

    Deduplicating before the shuffle prevents skew from frequently updated donors.
    """
    for batch in coalesce_batches(batches, RECORDS_PER_PACK):
        records = np.empty(len(batch), _RECORD)
        buckets = batch["bucket"].to_numpy()
        for name in _RECORD.names:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        latest_indices = _newest(records)
        sorted_indices = latest_indices[
            np.argsort(buckets[latest_indices], kind="stable")
        ]
        bucket_ids, bucket_starts = np.unique(
            buckets[sorted_indices], return_index=True
        )
        offsets = (
            np.append(bucket_starts, len(sorted_indices)) * _RECORD.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records[sorted_indices].tobytes()),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
        yield pa.record_batch([bucket_ids, packed], ["bucket", "records"])


def _update_bucket_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current = previous = np.frombuffer(state.get[0] if state.exists else b"", _RECORD)
    for frame in frames:
        combined = np.frombuffer(
            b"".join([current.tobytes(), *frame["records"]]), _RECORD
        )
        current = combined[_newest(combined)]
    state.update((current.tobytes(),))
    applied_ids = previous[UPDATE_ID][previous["time"] != MASTER_TIME]
    new_records = current[
        (current["time"] != MASTER_TIME) & ~np.isin(current[UPDATE_ID], applied_ids)
    ]
    old_records = previous[np.isin(previous[DONOR_ID], new_records[DONOR_ID])]
    # Yield a row even for an unchanged bucket: the worker buffers updated state until it has a batch of rows to send.
    yield pd.DataFrame({"new": [new_records.tobytes()], "old": [old_records.tobytes()]})


def _unpack_replacements(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for column in ("new", "old"):
            yield pd.DataFrame(np.frombuffer(b"".join(frame[column]), _RECORD)).assign(
                is_old=column == "old"
            )
