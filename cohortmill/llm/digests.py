"""Digests of id sets that may be too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm.frames import column

# Ids that differ only in this many low-order bits are serialised in the same chunk.
CHUNK_BITS = 14
_DIGESTS_PER_BATCH = 10_000


def compute_id_digests(members: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return `(group_col, sha256)`: the hex SHA-256 of each group's distinct integer ids, sorted and comma-separated.

    Ids are sorted and serialised in chunks across the cluster. SHA-256 itself cannot be parallelised,
    so a group's chunks are then streamed through a single hasher and never all held in memory.
    """
    ids = members.select(
        column(group_col).alias("key"), column(id_col).cast("bigint").alias("id")
    ).dropna(subset="id")
    serialised_ids = F.array_join(
        F.sort_array(F.collect_set("id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = ids.groupBy("key", F.shiftright("id", CHUNK_BITS).alias("chunk")).agg(
        serialised_ids.alias("written")
    )
    schema = StructType([ids.schema["key"]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["written"].to_pylist())
        )
        for key, group_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(group_rows)[1])
            for _, chunk in group_rows:
                hasher.update(b"," + chunk)
            yield key, hasher.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "chunk")
    return sorted_chunks.mapInArrow(iter_digest_batches, schema).withColumnRenamed(
        "key", group_col
    )
